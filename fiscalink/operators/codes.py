"""The administrative code list: yearly snapshots, matching pools and province lookup.

The code list is a dimension (one row per county-level unit per year), so the windows
here shuffle only codes; ledger rows meet codes through small lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.functions.names import AUTONOMOUS, BANNER, MUNI, blank_to_null, name_prefix
from fiscalink.operators.relational import join_keys
from fiscalink.session import stored

CODE_COLUMNS = ["code", "year", "province", "prov_code", "city", "county"]


def clean_code_list(codes: DataFrame) -> DataFrame:
    """Trim text cells (empty becomes null) and keep each distinct row once."""
    text = {c: blank_to_null(F.col(c)) for c in ("province", "city", "county")}
    return codes.select(*CODE_COLUMNS).withColumns(text).distinct()


def code_rows(codes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Code rows of exactly ``years``, text as stored, which may repeat."""
    return codes.where(F.col("year").isin(list(years))).select(*CODE_COLUMNS)


def code_snapshot(codes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Codes of exactly ``years``, exact repeats removed, text as stored."""
    return code_rows(codes, years).distinct()


def stored_pools(codes: DataFrame, years: Sequence[int]) -> DataFrame:
    """The pooled codes of ``years``, written once for all steps that read them."""
    return stored(code_pools(code_rows(codes, years)), "code-pools")


def code_pools(codes: DataFrame) -> DataFrame:
    """Give each distinct code row the first matching pool that fits, per year.

    municipal (province names a municipality), then nothing for a missing province or
    county, autonomous (county ends 自治县), banner (ends 旗), homonym ((province,
    county) repeats among codes not yet pooled), lookalike ((province, city prefix,
    county prefix) repeats among codes still not pooled), plain.

    Repeated rows are removed and both repeats counted where the codes lie after one shuffle, by
    province and the first two characters of the name. A code that already has its pool, or a
    missing name, is keyed by itself, so the windows' groups are no larger than the repeats
    they count."""
    prov, county, city = F.col("province"), F.col("county"), F.col("city")
    muni = F.coalesce(prov.rlike(MUNI), F.lit(False))
    early = (
        F.when(muni, F.lit("municipal"))
        .when(prov.isNull() | county.isNull(), F.lit("none"))
        .when(county.rlike(AUTONOMOUS), F.lit("autonomous"))
        .when(county.rlike(BANNER), F.lit("banner"))
    )

    def repeats(*keys: str | Column) -> Column:
        open_ = F.col("pool").isNull()
        # The start of the name comes first, as it tells most codes apart when they are sorted.
        group = Window.partitionBy("_start", "province", "year", *keys, F.when(~open_, F.col("code")))
        return open_ & (F.count(F.when(open_, 1)).over(group) > 1)

    df = codes.withColumn("_start", F.coalesce(name_prefix(county), F.col("code").cast("string")))
    df = df.repartition("year", "province", "_start").dropDuplicates().withColumn("pool", early)
    df = df.withColumn("pool", F.when(repeats("county"), "homonym").otherwise(F.col("pool")))
    df = df.withColumn("pool", F.when(repeats(name_prefix(city)), "lookalike").otherwise(F.col("pool")))
    return df.withColumn("pool", F.nullif(F.coalesce("pool", F.lit("plain")), F.lit("none"))).drop("_start")


def province_lookup(codes: DataFrame, by_year: bool = True) -> DataFrame:
    """Distinct (province, prov_code) with the two-character prefix ledgers are matched on.

    One row per province (per year), so the lookup is bounded by the number of provinces."""
    cols = (["year"] if by_year else []) + ["province", "prov_code"]
    return (
        codes.select(*cols)
        .distinct()
        .withColumn("_p2", name_prefix(F.col("province")))
        .where(F.col("_p2").isNotNull())
    )


def canonical_province(rows: DataFrame, codes: DataFrame, by_year: bool = True) -> DataFrame:
    """Swap in the official province name and prov_code by the first two characters.

    Rows with no such province (or a null one) are dropped; a prefix shared by two
    provinces yields one row per province. ``by_year`` limits the lookup to the row's year."""
    # One row per province (and year), stored so that Spark knows how small it is and
    # ships it whole: the ledger is not shuffled for it.
    lookup = stored(province_lookup(codes, by_year), "provinces")
    keys = (["year"] if by_year else []) + ["_p2"]
    r = rows.withColumn("_p2", name_prefix(F.col("province"))).drop("province")
    return join_keys(r, lookup, keys, "inner", null_safe=False).drop("_p2")


def code_occurrence_split(snapshot_with_repeats: DataFrame) -> DataFrame:
    """Split codes into first and later occurrences of each county name nationwide,
    in (code, county nulls first) order; flag autonomous and banner names among firsts.

    Exact copies are counted once per distinct row; the smallest row of each county (in
    that order, then province, prov_code and city) gives one first occurrence and its
    other copies, like every other row of the county, are later ones. Both steps are
    aggregates, so a county name shared by many codes, or the missing name, is no hot
    window partition."""
    cols = ["code", "province", "prov_code", "city", "county"]
    order = F.struct("code", "county", "province", "prov_code", "city")
    rows = snapshot_with_repeats.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = rows.groupBy("county").agg(F.min(order).alias("_first"))
    rows = join_keys(rows, firsts, ["county"], "left", null_safe=True)
    is_first = order == F.col("_first")
    later = F.array_repeat(F.lit("later"), (F.col("_copies") - F.when(is_first, 1).otherwise(0)).cast("int"))
    labels = F.when(is_first, F.concat(F.array(F.lit("first")), later)).otherwise(later)
    df = rows.select(*cols, F.explode(labels).alias("occurrence"))
    first, county = F.col("occurrence") == "first", F.col("county")
    return df.select(
        *cols,
        "occurrence",
        (first & F.coalesce(county.contains("自治县"), F.lit(False))).alias("autonomous"),
        (first & F.coalesce(county.contains("旗"), F.lit(False))).alias("banner"),
    )


def code_renames(codes: DataFrame) -> DataFrame:
    """Codes whose county names change from one snapshot of the code to the next.

    Per (code, year): the sorted distinct non-null county names (after trimming, as in
    :func:`clean_code_list`) and the province. One row per (code, year) whose names
    differ from the code's last earlier year with a name, with both years and name lists.
    The names are aggregated first, so the window over a code's snapshots holds at most
    one row per year."""
    clean = clean_code_list(codes)
    snaps = clean.groupBy("code", "year").agg(
        F.sort_array(F.collect_set("county")).alias("counties"),
        F.min("province").alias("province"),
    ).where(F.size("counties") > 0)
    history = Window.partitionBy("code").orderBy("year")
    snaps = snaps.withColumns(
        {"prev_year": F.lag("year").over(history), "prev_counties": F.lag("counties").over(history)}
    )
    changed = F.col("prev_year").isNotNull() & (F.col("prev_counties") != F.col("counties"))
    return snaps.where(changed).select("code", "province", "prev_year", "year", "prev_counties", "counties")
