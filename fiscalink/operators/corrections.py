"""Name corrections: which one is in force, and which ones the unlinked names suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.functions.names import keep_han, name_prefix
from fiscalink.operators.relational import join_keys
from fiscalink.session import stored


def corrections_in_force(corrections: DataFrame) -> DataFrame:
    """One row for each corrected name, with the county of its newest correction; none, and
    ``conflict``, if several of the newest disagree. ``corrections``: name, county and
    ``corrected_at``. Undated ones are older than all others."""
    han = {c: keep_han(F.col(c)) for c in ("name", "county")}
    rows = stored(corrections.select("name", "county", "corrected_at").withColumns(han).where("name <> '' and county <> ''"), "dated-corrections")
    names = rows.groupBy("name").agg(F.max("corrected_at").alias("newest"), F.count("*").alias("corrections"), F.count_distinct("county").alias("counties"))
    latest = join_keys(rows, names.select("name", F.col("newest").alias("corrected_at")), ["name", "corrected_at"], "inner", null_safe=["corrected_at"])
    latest = latest.groupBy("name").agg(F.min("county").alias("first"), F.max("county").alias("last"))
    conflict = F.col("first") != F.col("last")
    return names.join(latest, "name").select(
        "name", F.when(~conflict, F.col("first")).alias("county"), conflict.alias("conflict"), F.col("newest").alias("corrected_at"), "corrections", "counties")


def correction_candidates(unlinked: DataFrame, unused: DataFrame) -> DataFrame:
    """Codes that an unlinked ledger name may stand for: unused ones of its year and province
    whose county begins with the same two characters, closest first.

    ``unlinked``: rows of :func:`~fiscalink.operators.audit.unlinked_county_rows`; ``unused``:
    of :func:`~fiscalink.operators.audit.codes_without_ledger_row`. Names are brought
    together before they meet codes, so a name costs the same however many lines bear it."""
    key = ["year", "province", "name"]
    names = unlinked.where(F.length("name") >= 2).groupBy(*key).agg(F.count_distinct("file_id", "line_no").alias("ledger_lines"))
    names = names.withColumn("_start", name_prefix(F.col("name")))
    codes = unused.select("year", "province", "code", "city", "county", keep_han(F.col("county")).alias("_county")).where(F.length("_county") >= 2)
    pairs = names.join(codes.withColumn("_start", name_prefix(F.col("_county"))), ["year", "province", "_start"])
    pairs = pairs.withColumn("distance", F.levenshtein("name", "_county"))
    closer = Window.partitionBy(*key).orderBy("distance")
    return pairs.select(*key, "code", "city", "county", "distance", "ledger_lines", F.rank().over(closer).alias("rank"))


def recovered_codes(coded_ledger: DataFrame, detail: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes for the detail lines of one year that carry none or an unknown one, found by name.

    A free code, one that no line carries, fits a line if its county has the line's name and
    lies in a province of the line's file. It is given to the line if nothing else fits
    either. ``codes``: the code list of that year."""
    known, carried = codes.select("code").distinct(), coded_ledger.select("file_id", "code").where("code is not null").distinct()
    open_lines = stored(join_keys(detail.dropDuplicates(["file_id", "line_no"]), known, ["code"], "left_anti", null_safe=False), "open-lines")
    provinces = carried.join(codes.select("code", "province"), "code").where("province is not null").select("file_id", "province").distinct()
    free = join_keys(codes, carried.select("code").distinct(), ["code"], "left_anti", null_safe=False)
    free = free.select("province", "code", keep_han(F.col("county")).alias("_name")).distinct()
    named = open_lines.select("file_id", "line_no", keep_han(F.col("name3")).alias("_name")).where("_name <> ''")
    fits = stored(named.join(provinces, "file_id").join(free, ["province", "_name"]).select("file_id", "line_no", "code").distinct(), "fitting-codes")
    lines = fits.groupBy("file_id", "line_no").agg(F.count("*").alias("candidates"), F.min("code").alias("_only"))
    rivals = fits.groupBy(F.col("code").alias("_only")).agg(F.count("*").alias("_lines"))
    out = join_keys(open_lines.withColumnRenamed("code", "delivered_code"), lines.join(rivals, "_only"), ["file_id", "line_no"], "left", null_safe=False)
    sure = (F.col("candidates") == 1) & (F.col("_lines") == 1)
    return out.select("file_id", "line_no", "year", "name3", "delivered_code", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                      F.when(sure, F.col("_only")).alias("code"))
