"""What corrected ledger files changed, and what was known of a year's money at a given time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalink.functions.names import keep_han, name_prefix, parse_integer
from fiscalink.operators.ordered import BLK, DEFAULT_BLOCK_LINES, co_locate_blocks, line_blocks, order_pass
from fiscalink.operators.relational import join_keys
from fiscalink.session import stored

LINE = ["line_no", "revenue", "expenditure"]


def named_occurrences(ledger: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Each line once, with its Han-only name (missing: empty) and the how-manieth line of that
    name it is in its file. Names are counted by blocks of lines, so one that fills a file is
    still spread over tasks."""
    lines = line_blocks(ledger.select("file_id", "name", *LINE), block_lines).withColumn("name", F.coalesce(keep_han(F.col("name")), F.lit("")))
    lines = stored(co_locate_blocks(lines), "named-lines")
    earlier = Window.partitionBy("file_id", "name").orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file_id", "name", BLK).count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    lines = lines.join(counts.drop("count"), ["file_id", "name", BLK])
    place = F.row_number().over(Window.partitionBy("file_id", "name", BLK).orderBy("line_no"))
    return lines.select("file_id", "name", (place + F.col("_before")).cast("int").alias("occurrence"), *LINE)


def revision_changes(ledger: DataFrame, files: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Lines that a corrected file added, dropped or gave other money, against the file it
    supersedes. Lines match by name and occurrence; missing money equals missing money."""
    pairs = stored(files.where("supersedes is not null").select("file_id", "supersedes", "year"), "revisions")
    ids = pairs.select("file_id").union(pairs.select("supersedes")).distinct()
    lines = stored(named_occurrences(ledger.join(ids, "file_id", "left_semi"), block_lines), "occurrences")
    side = lambda label: lines.select(F.col("file_id").alias("_file"), "name", "occurrence", *[F.col(c).alias(f"{label}_{c}") for c in LINE])
    key = [*pairs.columns, "name", "occurrence"]
    new = pairs.join(side("new"), F.col("file_id") == F.col("_file")).drop("_file")
    old = pairs.join(side("old"), F.col("supersedes") == F.col("_file")).drop("_file")
    both = new.join(old, key, "full")
    change = (F.when(F.col("old_line_no").isNull(), "added").when(F.col("new_line_no").isNull(), "dropped")
              .when(~F.col("old_revenue").eqNullSafe(F.col("new_revenue")) | ~F.col("old_expenditure").eqNullSafe(F.col("new_expenditure")), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        *key, "change", "old_line_no", "new_line_no", "old_revenue", "new_revenue", "old_expenditure", "new_expenditure")


def replaced_in(files: DataFrame) -> DataFrame:
    """(file_id, replaced): for each superseded file, the least ``received`` of all files that
    replace it, directly or through others.

    Every file passes what it knows to the file one, two, four and more steps further back, so
    the passes grow with the logarithm of the longest chain; one that runs in a circle ends
    with the number of files."""
    state = stored(files.select("file_id", F.col("supersedes").alias("back"), F.col("received").alias("least")), "chain")
    for _ in range(math.ceil(math.log2(max(2, files.count()))) + 1):
        if not state.where("back is not null").limit(1).count():
            break
        given = state.where("back is not null").groupBy(F.col("back").alias("file_id")).agg(F.min("least").alias("given"))
        further = state.select(F.col("file_id").alias("back"), F.col("back").alias("further"))
        state = stored(state.join(given, "file_id", "left").join(further, "back", "left")
                       .select("file_id", F.col("further").alias("back"), F.least("least", "given").alias("least")), "chain")
    direct = files.where("supersedes is not null").select("file_id", "supersedes")
    return direct.join(state.select("file_id", "least"), "file_id").groupBy(F.col("supersedes").alias("file_id")).agg(F.min("least").alias("replaced"))


def totals_as_known(ledger: DataFrame, files: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """County money by ledger year and province, as known at the end of every calendar year in
    which one of the year's files came in: files received by then that no other file
    received by then replaces."""
    at = F.col("received_at")
    if isinstance(files.schema["received_at"].dataType, T.TimestampType):
        at = F.to_utc_timestamp(at, F.current_timezone())
    files = stored(files.withColumn("received", F.year(at)).select("file_id", "year", "layout", "supersedes", "received"), "received-files")
    known = files.where("layout in ('B', 'C')")
    as_of = known.select("year", F.col("received").alias("as_of")).distinct()
    counting = join_keys(known, replaced_in(files), ["file_id"], "left", null_safe=False).join(as_of, "year").where(
        "as_of >= received and (replaced is null or as_of < replaced)").select("file_id", "year", "as_of")

    lines = line_blocks(ledger.select("file_id", "line_no", "province", "county_type", "revenue", "expenditure"), block_lines)
    lines = order_pass(lines.join(known.select("file_id"), "file_id", "left_semi"), fill=["province"], id_scope=()).where(parse_integer(F.col("county_type")).isin(3, 4))
    sums = [F.sum("revenue").alias("revenue"), F.sum("expenditure").alias("expenditure")]
    # Summed by file first: a file is counted again for each year's end, its lines are not.
    per_file = lines.groupBy("file_id", name_prefix(F.col("province")).alias("province")).agg(F.count("*").alias("ledger_lines"), *sums)
    return stored(per_file, "file-sums").join(counting, "file_id").groupBy("year", "as_of", "province").agg(
        F.count("*").alias("files"), F.sum("ledger_lines").alias("ledger_lines"), *sums)
