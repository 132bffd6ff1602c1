"""Hierarchy recovery and level split for report-style ledgers.

A ledger names a province or city only on the first row of its block. These functions
drop heading rows, clean names, derive the city from totals, fill parents down in file
order, number rows and tell province, city and county rows apart, for each layout:

* layout A (1993): levels are told apart by name; provincial summary rows are labelled;
* layout B (1999-2003): three levels, province rows found after the fill;
* layout C (2004-2005): two levels, nothing dropped;
* layout D (2006): a coded ledger whose summary lines are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalink.functions.names import (
    HEADING,
    HEADING_A,
    MUNICIPAL_PREFIXES_A,
    PROV_BLOCK,
    SUMMARY_A,
    SUMMARY_D,
    extract_prefecture,
    keep_han,
    name_prefix,
    parse_integer,
    strip_total_suffix,
)
from fiscalink.operators.ordered import (
    BLK,
    DEFAULT_BLOCK_LINES,
    cyclic_label,
    line_blocks,
    order_pass,
)
from fiscalink.sources.tables import current_rows

LEDGER_COLUMNS = [
    "year",
    "id_fiscal",
    "file_id",
    "line_no",
    "province",
    "city",
    "name",
    "county_type",
    "revenue",
    "expenditure",
]


def heading_rows_dropped(ledger: DataFrame, variant: str = "B") -> DataFrame:
    """Drop rows whose raw name is null, names a municipality, or ends in 省 / 自治区.

    Text is tested as stored, so trailing spaces defeat the end test."""
    pattern = HEADING if variant == "B" else HEADING_A
    name = F.col("name")
    return ledger.where(name.isNotNull() & ~name.rlike(pattern))


def city_from_prefecture(city: F.Column, clean_name: F.Column) -> F.Column:
    """Where a city cell is present, the prefecture at the start of the cleaned name,
    if any, else the cell unchanged; a missing cell stays missing."""
    return F.when(city.isNotNull(), F.coalesce(extract_prefecture(clean_name), city))


def blocked_current_ledger(
    ledger: DataFrame,
    files: DataFrame,
    years: Sequence[int] | None,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Current lines (files nobody supersedes) of ``years``, tagged with their block for
    the order-dependent operators, which also drop copies of a line."""
    rows = ledger if years is None else ledger.where(F.col("year").isin(list(years)))
    # Tagged only: the order pass aggregates its block summary before shuffling and then
    # shuffles the lines once by (file_id, _blk), dropping copies in place; every later
    # window keeps that partitioning.
    return line_blocks(current_rows(rows, files), block_lines)


def _clean_and_fill(df: DataFrame) -> DataFrame:
    """Number rows per year, clean names, derive cities and fill parents down."""
    df = df.withColumn("city", city_from_prefecture(F.col("city"), keep_han(F.col("name"))))
    # Parsed before the shuffle: the levels test the type many times, and each test of a column
    # that is computed after it would parse the cell again.
    df = df.withColumn("county_type", parse_integer(F.col("county_type")))
    df = order_pass(df, fill=["province", "city"], id_col="id_fiscal")
    # Cleaned after the shuffle, which then moves each name once.
    return df.withColumn("raw_name", F.col("name")).withColumn("name", keep_han(F.col("name")))


def ledger_levels_b(blocked: DataFrame) -> DataFrame:
    """Layout B: headings dropped, ids, cleaned names, filled parents and three levels.

    Province rows have equal filled province and city and no type; county rows have
    type 3 or 4; every other row is a city row whose missing type becomes 9."""
    df = _clean_and_fill(heading_rows_dropped(blocked, "B"))
    ct = F.col("county_type")
    is_prov = (F.col("province") == F.col("city")) & ct.isNull()
    level = (
        F.when(is_prov, F.lit("province"))
        .when(ct.isin(3, 4), F.lit("county"))
        .otherwise(F.lit("city"))
    )
    df = df.withColumn("level", level)
    return df.withColumn("county_type", F.when(F.col("level") == "city", F.coalesce(ct, F.lit(9))).otherwise(ct))


def ledger_levels_c(blocked: DataFrame) -> DataFrame:
    """Layout C: nothing dropped; county rows have type 3 or 4, all others are city rows."""
    df = _clean_and_fill(blocked)
    level = F.when(F.col("county_type").isin(3, 4), F.lit("county")).otherwise(F.lit("city"))
    return df.withColumn("level", level)


def prepare_layout_a(blocked: DataFrame) -> DataFrame:
    """Layout A preparation: headings dropped (no 重庆), city from the total's name,
    type defaulting to 4, parents filled down, and the provincial summary flag."""
    df = heading_rows_dropped(blocked, "A")
    df = df.withColumn("city", F.when(F.col("city").isNotNull(), strip_total_suffix(F.col("name"))))
    df = df.withColumn("county_type", F.coalesce(parse_integer(F.col("county_type")), F.lit(4)))
    df = order_pass(df, fill=["province", "city"])
    summary = (F.col("county_type") != 3) & F.col("city").rlike(PROV_BLOCK)
    return df.withColumn("_summary", F.coalesce(summary, F.lit(False)))


def province_summary_a(prepared: DataFrame) -> DataFrame:
    """Provincial summary rows of layout A, labelled A, B, C, A, ... in file order per year."""
    rows = prepared.where(F.col("_summary"))
    rows = order_pass(rows, id_col="_pos", co_locate=False)
    return rows.select(
        "year",
        "file_id",
        "line_no",
        "source_id",
        "province",
        F.col("province").alias("city"),
        "name",
        cyclic_label(F.col("_pos"), ["A", "B", "C"]).alias("label"),
        "revenue",
        "expenditure",
        BLK,
    )


def ledger_levels_a(prepared: DataFrame) -> DataFrame:
    """Layout-A rows left after the provincial summary, split by name: names ending in
    计 or 级 are city level, the rest county level. County rows keep the first two
    characters of the province, and municipalities get that prefix plus 市 as city."""
    rows = prepared.where(~F.col("_summary"))
    is_city = F.col("name").rlike(SUMMARY_A)
    level = F.when(is_city, F.lit("city")).otherwise(F.lit("county"))
    p2 = name_prefix(F.col("province"))
    county = level == "county"
    city = F.when(county & p2.isin(MUNICIPAL_PREFIXES_A), F.concat(p2, F.lit("市"))).otherwise(F.col("city"))
    return rows.select(
        "year",
        "file_id",
        "line_no",
        "source_id",
        F.when(county, p2).otherwise(F.col("province")).alias("province"),
        city.alias("city"),
        "name",
        "county_type",
        "revenue",
        "expenditure",
        level.alias("level"),
        BLK,
    )


def coded_ledger_kind(name3: F.Column) -> F.Column:
    """'summary' for own-level, total and subtotal lines, 'detail' for other named
    lines, null when the name is missing."""
    return F.when(name3.rlike(SUMMARY_D), F.lit("summary")).when(name3.isNotNull(), F.lit("detail"))
