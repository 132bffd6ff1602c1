"""End-to-end jobs per ledger layout, and the audits over their results.

Every job takes the years it processes as a list and keeps ``year`` in each window and
join key, so one job covers any number of years without a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.functions.names import keep_han
from fiscalink.operators.audit import alias_conflicts
from fiscalink.operators.codes import (
    canonical_province,
    code_occurrence_split,
    code_rows,
    code_snapshot,
    stored_pools,
)
from fiscalink.operators.hierarchy import (
    LEDGER_COLUMNS,
    blocked_current_ledger,
    coded_ledger_kind,
    ledger_levels_a,
    ledger_levels_b,
    ledger_levels_c,
    prepare_layout_a,
    province_summary_a,
)
from fiscalink.operators.linkage import LINKED_COLUMNS, link_counties
from fiscalink.operators.ordered import BLK
from fiscalink.operators.relational import join_keys, union_all_by_name
from fiscalink.session import stored
from fiscalink.sources.tables import Tables, layout_years

COUNTY_INPUT = [
    "year",
    "id_fiscal",
    "file_id",
    "line_no",
    BLK,
    "province",
    "city",
    "name",
    "county_type",
    "revenue",
    "expenditure",
    "raw_name",
]


class AliasConflictError(ValueError):
    """Raised when one corrected name maps to several counties."""


def check_aliases(aliases: DataFrame, on_conflict: str = "raise") -> None:
    """Fail before linkage when a corrected name maps to two counties, unless told to
    proceed (``on_conflict='proceed'``), in which case every correction is applied."""
    if on_conflict == "proceed":
        return
    bad = alias_conflicts(aliases).where(F.col("conflict")).limit(5).collect()
    if bad:
        names = ", ".join(str(r.name) for r in bad)
        raise AliasConflictError(f"conflicting corrections for: {names}")


# ---------------------------------------------------------------- levels


def levels_b(t: Tables, years: Sequence[int]) -> DataFrame:
    """Cleaned, filled and levelled layout-B rows (with internal ``_blk``/``raw_name``)."""
    return ledger_levels_b(blocked_current_ledger(t.fiscal_ledger, t.ledger_files, years))


def levels_c(t: Tables, years: Sequence[int]) -> DataFrame:
    """Cleaned, filled and levelled layout-C rows (with internal ``_blk``/``raw_name``)."""
    return ledger_levels_c(blocked_current_ledger(t.fiscal_ledger, t.ledger_files, years))


def public_levels(levels: DataFrame, keep_level: bool = True) -> DataFrame:
    return levels.select(*LEDGER_COLUMNS, *(["level"] if keep_level else []))


# ---------------------------------------------------------------- layout B / C


def county_rows_b(levels: DataFrame, codes: DataFrame) -> DataFrame:
    """County rows with their official province (rows without one vanish)."""
    rows = levels.where(F.col("level") == "county").select(*COUNTY_INPUT)
    return canonical_province(rows, codes)


def alias_application(levels: DataFrame, aliases: DataFrame) -> DataFrame:
    """Layout C: typed rows paired with every correction of their cleaned name (nulls
    equal); ``target`` is the correction, else the name; county rows only."""
    typed = levels.where(F.col("county_type").isNotNull()).select(*COUNTY_INPUT)
    # Stored first, so Spark knows the corrections' size and ships them whole while it is small.
    corr = stored(aliases.select("name", F.col("county").alias("_a_county")), "corrections")
    paired = join_keys(typed, corr, ["name"], "left", null_safe=True)
    paired = paired.withColumn("target", F.coalesce(F.col("_a_county"), F.col("name"))).drop("_a_county")
    return paired.where(F.col("county_type").isin(3, 4))


def county_rows_c(levels: DataFrame, aliases: DataFrame, codes: DataFrame) -> DataFrame:
    return canonical_province(alias_application(levels, aliases), codes)


def run_b(
    t: Tables, years: Sequence[int], on_alias_conflict: str = "raise", levels: DataFrame | None = None,
    pools: DataFrame | None = None, only: int | None = None,
) -> DataFrame:
    """Layout B: hierarchy, levels, province resolution and the seven rules, with the
    corrections applied in the last rule. Returns the linked county rows. ``levels``
    and ``pools``: the levelled rows and the pooled codes of ``years`` when the caller
    already holds them. ``only``: see :func:`link_counties`."""
    aliases = t.name_aliases
    check_aliases(aliases, on_alias_conflict)
    codes = pools.where(F.col("year").isin(list(years))) if pools is not None else stored_pools(t.admin_codes, years)
    rows = county_rows_b(levels if levels is not None else levels_b(t, years), code_rows(t.admin_codes, years))
    return link_counties(rows, codes, aliases, "B", only)


def run_c(
    t: Tables, years: Sequence[int], on_alias_conflict: str = "raise", levels: DataFrame | None = None,
    pools: DataFrame | None = None, only: int | None = None,
) -> DataFrame:
    """Layout C: as layout B, but corrections are applied first and the last rule
    requires the full city to agree."""
    aliases = t.name_aliases
    check_aliases(aliases, on_alias_conflict)
    codes = pools.where(F.col("year").isin(list(years))) if pools is not None else stored_pools(t.admin_codes, years)
    rows = county_rows_c(levels if levels is not None else levels_c(t, years), aliases, code_rows(t.admin_codes, years))
    return link_counties(rows, codes, aliases, "C", only)


def linked_public(linked: DataFrame) -> DataFrame:
    return linked.select(*LINKED_COLUMNS)


def stage_rows(linked: DataFrame, stage: int, with_city_fiscal: bool = False) -> DataFrame:
    """The rows one rule contributed, in the per-stage column layout."""
    cols = ["year", "province", "prov_code", "city", "county", "code", "id_fiscal", "name", "county_type"]
    if with_city_fiscal:
        cols.append("city_fiscal")
    return linked.where(F.col("match_stage") == stage).select(*cols, "match_stage")


# ---------------------------------------------------------------- layout A


def run_a(t: Tables, years: Sequence[int]) -> dict[str, DataFrame]:
    """Layout A: provincial summary rows (labelled A, B, C), city and county rows, and
    the unmatched / homonym audits against first and later code occurrences."""
    prepared = prepare_layout_a(blocked_current_ledger(t.fiscal_ledger, t.ledger_files, years))
    summary = province_summary_a(prepared)
    levels = ledger_levels_a(prepared)
    codes_all = t.admin_codes
    occ = code_occurrence_split(codes_all.where(F.col("year").isin(list(years))))
    county = levels.where(F.col("level") == "county")
    paired = canonical_province(county, codes_all, by_year=False)
    first = occ.where(F.col("occurrence") == "first").select("province", "prov_code", F.col("county").alias("name"))
    unmatched = join_keys(paired, first, ["province", "prov_code", "name"], "left_anti", null_safe=True)
    later = occ.where(F.col("occurrence") == "later").select(
        "province", "prov_code", "city", F.col("county").alias("name"), "code"
    )
    homonym = join_keys(paired, later, ["province", "prov_code", "city", "name"], "inner", null_safe=True)
    province_table = summary.select(
        "year",
        "file_id",
        "line_no",
        "source_id",
        "province",
        "city",
        "name",
        F.col("label").alias("county_type"),
        "revenue",
        "expenditure",
    )
    return {
        "summary": summary.drop(BLK),
        "province": province_table,
        "levels": levels.drop(BLK),
        "unmatched": unmatched.select(
            "file_id", "line_no", "source_id", "province", "prov_code", "city", "name", "county_type"
        ),
        "homonym": homonym.select("file_id", "line_no", "source_id", "province", "prov_code", "city", "name", "code"),
        "occurrences": occ,
    }


def link_a(t: Tables, years: Sequence[int], on_alias_conflict: str = "raise") -> DataFrame:
    """Layout A: its county rows linked by the rules of layout B, with the codes of their year.
    ``id_fiscal`` is the id printed in the file, which can be missing or repeated."""
    check_aliases(t.name_aliases, on_alias_conflict)
    levels = ledger_levels_a(prepare_layout_a(blocked_current_ledger(t.fiscal_ledger, t.ledger_files, years)))
    rows = levels.where(F.col("level") == "county").withColumns(
        {"id_fiscal": F.col("source_id"), "raw_name": F.col("name"), "name": keep_han(F.col("name"))})
    rows = canonical_province(rows.select(*COUNTY_INPUT), t.admin_codes, by_year=False)
    return link_counties(rows, stored_pools(t.admin_codes, years), t.name_aliases, "B")


# ---------------------------------------------------------------- layout D


def run_d(t: Tables, years: Sequence[int]) -> dict[str, DataFrame]:
    """Layout D: summary lines set aside; every code of the year joined to its detail
    lines, codes without one kept once. Detail lines with a null or unknown code drop out."""
    ledger = t.coded_ledger.where(F.col("year").isin(list(years)))
    ledger = ledger.withColumn("kind", coded_ledger_kind(F.col("name3")))
    detail = ledger.where(F.col("kind") == "detail").select(
        "year", "code", "file_id", "line_no", "name3", "revenue", "expenditure"
    )
    codes = code_snapshot(t.admin_codes, years)
    matched = join_keys(codes, detail, ["year", "code"], "inner", null_safe=False)
    used = detail.select("year", "code").distinct()
    unused = join_keys(codes, used, ["year", "code"], "left_anti", null_safe=False)
    linked = union_all_by_name([matched, unused]).select(
        "code",
        "year",
        "province",
        "prov_code",
        "city",
        "county",
        "file_id",
        "line_no",
        "name3",
        "revenue",
        "expenditure",
    )
    summary = ledger.where(F.col("kind") == "summary").drop("kind")
    return {"linked": linked, "summary": summary, "detail": detail}


def coded_ledger_unknown_codes(t: Tables) -> DataFrame:
    """Detail lines of the coded ledger whose code is null or in no code list of that year."""
    ledger = t.coded_ledger.withColumn("kind", coded_ledger_kind(F.col("name3")))
    detail = ledger.where(F.col("kind") == "detail").select("file_id", "line_no", "year", "name3", "code")
    known = t.admin_codes.select("year", "code").distinct()
    unknown = join_keys(detail, known, ["year", "code"], "left_anti", null_safe=False)
    reason = F.when(F.col("code").isNull(), F.lit("null_code")).otherwise(F.lit("unknown_code"))
    return unknown.withColumn("reason", reason)


# ---------------------------------------------------------------- helpers for audits


def cleaned_county_names(t: Tables, b_years: Sequence[int], c_years: Sequence[int]) -> DataFrame:
    """Cleaned names of county rows (type 3 or 4) in layout B and C years."""
    frames = []
    if b_years:
        frames.append(levels_b(t, b_years).where(F.col("level") == "county").select("year", "province", "name"))
    if c_years:
        frames.append(levels_c(t, c_years).where(F.col("level") == "county").select("year", "province", "name"))
    return union_all_by_name(frames)


# ---------------------------------------------------------------- all years


def all_years_tables(t: Tables, on_alias_conflict: str = "proceed") -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Province, city and county tables of every ledger year, each layout handled by its
    own job, aligned by column name and tagged with the layout. One Spark job per table
    covers all years; ``year`` is the partition column of each.

    Also returns the frames persisted for the level and linkage steps to share (the
    levelled B and C rows); unpersist them once the tables are written."""
    files = t.ledger_files
    years = {k: layout_years(files, k) for k in "ABCD"}
    province, city, county, cached = [], [], [], []
    pools = stored_pools(t.admin_codes, years["B"] + years["C"])

    def tag(df: DataFrame, layout: str) -> DataFrame:
        return df.withColumn("layout", F.lit(layout))

    if years["A"]:
        a = run_a(t, years["A"])
        province.append(tag(a["province"], "A"))
        city.append(tag(a["levels"].where(F.col("level") == "city").drop("level"), "A"))
        county.append(tag(a["levels"].where(F.col("level") == "county").drop("level"), "A"))
    if years["B"]:
        lv = levels_b(t, years["B"]).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(lv)
        province.append(tag(lv.where(F.col("level") == "province").select(*LEDGER_COLUMNS), "B"))
        city.append(tag(lv.where(F.col("level") == "city").select(*LEDGER_COLUMNS), "B"))
        county.append(tag(linked_public(run_b(t, years["B"], on_alias_conflict, lv, pools)), "B"))
    if years["C"]:
        lv = levels_c(t, years["C"]).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(lv)
        city.append(tag(lv.where(F.col("level") == "city").select(*LEDGER_COLUMNS), "C"))
        county.append(tag(linked_public(run_c(t, years["C"], on_alias_conflict, lv, pools)), "C"))
    if years["D"]:
        county.append(tag(run_d(t, years["D"])["linked"], "D"))
    province = [p.withColumn("county_type", F.col("county_type").cast("string")) for p in province]
    out = {"province": province, "city": city, "county": county}
    return {k: union_all_by_name(v) for k, v in out.items() if v}, cached


# ---------------------------------------------------------------- panel


def county_panel(linked_bc: DataFrame, linked_d: DataFrame) -> DataFrame:
    """One row per (year, code) carried by any linked ledger row: the number of distinct
    ledger lines linked to the code, how many of them are also linked to another code
    (their money then counts for each), and the revenue and expenditure they sum to.

    ``linked_bc``: linked county rows of layouts B and C ; ``linked_d``: the layout-D linked
    table. Copies of a ledger row linked to the same code count once in both."""
    cols = ["year", "code", "file_id", "line_no", "revenue", "expenditure"]
    bc = linked_bc.where(F.col("id_fiscal").isNotNull() & F.col("code").isNotNull()).select(*cols)
    d = linked_d.where(F.col("file_id").isNotNull() & F.col("code").isNotNull()).select(*cols)
    # One shuffle, by line, serves both the removal of copies and the count of a line's codes.
    line = ["year", "file_id", "line_no"]
    rows = bc.unionByName(d).repartition(*line).dropDuplicates()
    rows = rows.withColumn("_codes", F.size(F.collect_set("code").over(Window.partitionBy(*line))))
    return rows.groupBy("year", "code").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count(F.when(F.col("_codes") > 1, 1)).alias("shared_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("expenditure").alias("expenditure"),
    )
