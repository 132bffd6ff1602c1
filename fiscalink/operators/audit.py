"""Audits of inputs and linkage results, returned as DataFrames.

Group sizes are counted with map-side-combined aggregates and joined back, never with
a window over a possibly hot key such as the missing code shared by all unlinked rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.functions.names import CLEAN_INT, parse_integer, trim_space
from fiscalink.operators.relational import join_keys, repeated_rows


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Corrected names with more than one correction row: the row count, the sorted
    distinct counties and whether they disagree."""
    grouped = aliases.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("county")).alias("counties"),
    )
    return grouped.where(F.col("n_rows") > 1).withColumn("conflict", F.size("counties") > 1)


def repeated_codes(linked: DataFrame) -> DataFrame:
    """Linked rows whose code occurs on two or more rows of the same year (a missing
    code counts as one value, so unlinked rows appear together)."""
    out = repeated_rows(linked, ["year", "code"], "n")
    return out.select(
        "year", "code", "n", "id_fiscal", "file_id", "line_no", "province", "city", "county", "name", "match_stage"
    )


def repeated_ledger_rows(linked: DataFrame) -> DataFrame:
    """Linked rows whose ledger row id occurs on two or more rows (fan-out; code-only
    rows share the missing id and appear together)."""
    out = repeated_rows(linked, ["year", "id_fiscal"], "n")
    return out.select(
        "year", "id_fiscal", "n", "code", "file_id", "line_no", "province", "city", "county", "name", "match_stage"
    )


def match_stage_counts(linked: DataFrame) -> DataFrame:
    """Rows, linked, ledger-only and code-only counts per year and stage."""
    has_id, has_code = F.col("id_fiscal").isNotNull(), F.col("code").isNotNull()
    return linked.groupBy("year", "match_stage").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(has_id & has_code, 1)).alias("linked"),
        F.count(F.when(~has_code, 1)).alias("ledger_only"),
        F.count(F.when(~has_id, 1)).alias("code_only"),
        F.countDistinct("id_fiscal").alias("distinct_ledger_rows"),
    )


def unlinked_county_rows(linked: DataFrame) -> DataFrame:
    """Ledger rows that ended without a code, with the stage that released them. A row that the
    linkage gives several times, as its province or correction isn't unique, stays repeated."""
    rows = linked.where(F.col("id_fiscal").isNotNull() & F.col("code").isNull())
    return rows.select(
        "year",
        "id_fiscal",
        "file_id",
        "line_no",
        "match_stage",
        "province",
        "city",
        "name",
        "raw_name",
    )


def codes_without_ledger_row(pools: DataFrame, linked: DataFrame) -> DataFrame:
    """Codes of each year that no linked ledger row carries, one row per (year, code)
    (the smallest county, nulls last, when a code has several rows), with its pool."""
    used = linked.where(F.col("id_fiscal").isNotNull() & F.col("code").isNotNull()).select("code", "year").distinct()
    # The code comes first, as it tells more rows apart than the year when they are sorted.
    unused = join_keys(pools, used, ["code", "year"], "left_anti", null_safe=False)
    order = Window.partitionBy("code", "year").orderBy(
        F.col("county").asc_nulls_last(),
        F.col("province").asc_nulls_last(),
        F.col("prov_code").asc(),
        F.col("city").asc_nulls_last(),
    )
    unused = unused.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
    return unused.select("year", "code", "province", "prov_code", "city", "county", "pool")


def stale_aliases(aliases: DataFrame, county_names: DataFrame) -> DataFrame:
    """Corrections whose name is null or occurs in no cleaned ledger county row."""
    names = county_names.select("name").where(F.col("name").isNotNull()).distinct()
    return join_keys(aliases, names, ["name"], "left_anti", null_safe=False)


def distinct_names_estimate(county_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (year, province): exact row count and a HyperLogLog++ estimate of distinct
    cleaned names (nulls not counted), to size matching blocks before linkage."""
    return county_rows.groupBy("year", "province").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate"),
    )


def county_type_issues(ledger: DataFrame) -> DataFrame:
    """Type cells that are not clean integers, with what they parse to and why."""
    raw = F.col("county_type")
    parsed = parse_integer(raw)
    issue = (
        F.when(trim_space(raw).rlike(CLEAN_INT), F.lit("padded"))
        .when(parsed.isNotNull(), F.lit("fraction_zero"))
        .otherwise(F.lit("unparsable"))
    )
    rows = ledger.where(raw.isNotNull() & ~raw.rlike(CLEAN_INT))
    return rows.select("file_id", "line_no", "county_type", parsed.alias("parsed"), issue.alias("issue"))


def ledger_file_reconciliation(files: DataFrame, ledger: DataFrame, coded: DataFrame) -> DataFrame:
    """Manifest files against loaded rows: counts, repeated loads, missing lines and
    whether a later file supersedes them."""
    lines = ledger.select("file_id", "line_no").unionByName(coded.select("file_id", "line_no"))
    loaded = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.countDistinct("line_no").alias("distinct_lines"),
    )
    superseded = files.where(F.col("supersedes").isNotNull()).select(
        F.col("supersedes").alias("file_id"), F.lit(True).alias("superseded")
    ).distinct()
    out = join_keys(files.select("file_id", "year", "layout", F.col("row_count").alias("expected_rows")), loaded, ["file_id"], "left", null_safe=False)
    out = join_keys(out, superseded, ["file_id"], "left", null_safe=False)
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    times = F.when(distinct > 0, F.floor(loaded_rows / distinct)).otherwise(F.lit(0)).cast("long")
    return out.select(
        "file_id",
        "year",
        "layout",
        F.col("expected_rows").cast("long").alias("expected_rows"),
        loaded_rows.alias("loaded_rows"),
        distinct.alias("distinct_lines"),
        times.alias("times_loaded"),
        (F.col("expected_rows") - distinct).cast("long").alias("missing_lines"),
        F.coalesce(F.col("superseded"), F.lit(False)).alias("superseded"),
    )
