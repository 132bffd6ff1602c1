"""The manifest of delivered ledger files: supersession chains and the current-rows table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalink.operators.relational import join_keys
from fiscalink.session import checkpointed
from fiscalink.sources.tables import current_rows

CURRENT_COLUMNS = [
    "file_id",
    "line_no",
    "year",
    "province",
    "city",
    "name",
    "county_type",
    "revenue",
    "expenditure",
    "source_id",
    "remark",
    "received_at",
]


def supersede_chain(files: DataFrame) -> DataFrame:
    """Map every manifest file to the latest correction that replaces it.

    Edges run from a file to the file that supersedes it. A file nobody supersedes maps
    to itself with 0 hops. A file superseded by two files (a fork), or whose chain
    enters a cycle, maps to null, as does every file whose chain reaches one.

    Pointer jumping: each round every unresolved file jumps to the pointer of the file it
    points at, doubling the distance covered, so ``ceil(log2(n)) + 1`` rounds resolve
    every chain; files still unresolved then lie on or lead into a cycle. Each round is
    checkpointed to keep the plan small.
    """
    ids = files.select("file_id").distinct()
    succ = (
        files.where(F.col("supersedes").isNotNull())
        .groupBy(F.col("supersedes").alias("file_id"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("file_id").alias("_next"))
    )
    state = join_keys(ids, succ, ["file_id"], "left", null_safe=False).select(
        "file_id",
        F.when(F.col("_n") == 1, F.col("_next")).otherwise(F.col("file_id")).alias("ptr"),
        F.when(F.col("_n") == 1, F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        F.when(F.col("_n") > 1, F.lit("fork")).when(F.col("_n").isNull(), F.lit("end")).otherwise(F.lit("open")).alias("status"),
    )
    n = ids.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    state = checkpointed(state)
    for _ in range(rounds):
        nxt = state.select(
            F.col("file_id").alias("_p"),
            F.col("ptr").alias("_p_ptr"),
            F.col("hops").alias("_p_hops"),
            F.col("status").alias("_p_status"),
        )
        joined = state.join(nxt, F.col("ptr") == F.col("_p"), "left")
        # An open file takes over the pointer, distance and status of the file it points
        # at (an end file points at itself with 0 hops). A pointer that leaves the
        # manifest ends the chain there.
        jump = (F.col("status") == "open") & F.col("_p").isNotNull()
        stop = (F.col("status") == "open") & F.col("_p").isNull()
        state = joined.select(
            "file_id",
            F.when(jump, F.col("_p_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(jump, F.col("hops") + F.col("_p_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(jump, F.col("_p_status")).when(stop, F.lit("end")).otherwise(F.col("status")).alias("status"),
        )
        state = checkpointed(state)
        if state.where(F.col("status") == "open").limit(1).count() == 0:
            break
    done = F.col("status") == "end"
    return state.select(
        "file_id",
        F.when(done, F.col("ptr")).alias("current_file_id"),
        F.when(done, F.col("hops")).cast("int").alias("hops"),
    )


def current_ledger(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (file_id, line_no) of files nobody supersedes, with the file's year
    and arrival time."""
    meta = files.select("file_id", F.col("year").alias("_file_year"), "received_at")
    rows = current_rows(ledger, files).dropDuplicates(["file_id", "line_no"])
    rows = join_keys(rows, meta, ["file_id"], "inner", null_safe=False)
    return rows.withColumn("year", F.col("_file_year")).select(*CURRENT_COLUMNS)
