"""Ingest of coded ledger files (layout D), stored as bytes with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalink.functions.names import CLEAN_INT
from fiscalink.operators.relational import join_keys
from fiscalink.session import stored
from fiscalink.sources.csv_records import CSV_RULES, allow_legacy_charsets, cell, cell_count, content_lines, csv_records, number

HEADER = "name3,code,revenue,expenditure"
CELLS = ", ".join(f"{name} string" for name in HEADER.split(","))
ENCODING = "GB2312"
OUTPUT_COLUMNS = ["file_id", "line_no", "year", "name3", "code", "revenue", "expenditure"]


def parse_coded_records(raw: DataFrame, block_lines: int | None = None) -> DataFrame:
    """Every record after the header of every file (``raw``: file_id, year, content): typed
    cells, or a quarantine ``reason`` (bad_header, unclosed_quote, cell_count), and ``text``.

    ``line_no`` counts records from 1; one whose cells hold line breaks counts once."""
    allow_legacy_charsets(raw.sparkSession)
    lines = content_lines(raw.select("file_id", "content"), F.decode("content", ENCODING), *([block_lines] if block_lines else []))
    records = stored(csv_records(lines.drop("content")), "coded-records")
    headers = records.where("record_no = 1").select("file_id", (F.col("text") == HEADER).alias("header_ok"))
    records = join_keys(records.where("record_no > 1"), headers, ["file_id"], "inner", null_safe=False)
    records = join_keys(records, raw.select("file_id", "year"), ["file_id"], "inner", null_safe=False)
    reason = (F.when(~F.col("header_ok"), "bad_header").when(~F.col("closed"), "unclosed_quote")
              .when(cell_count(F.col("text")) != len(HEADER.split(",")), "cell_count"))
    cells = F.when(F.col("reason").isNull(), F.from_csv("text", CELLS, CSV_RULES))
    records = records.withColumn("reason", reason).withColumn("cells", cells)
    code = cell(F.col("cells.code"))
    return records.select(
        "file_id", (F.col("record_no") - 1).alias("line_no"), "year", cell(F.col("cells.name3")).alias("name3"),
        F.when(code.rlike(CLEAN_INT), code.try_cast("bigint")).alias("code"),
        number(cell(F.col("cells.revenue"))).alias("revenue"), number(cell(F.col("cells.expenditure"))).alias("expenditure"), "reason", "text")
