"""Reports over linked county money, for all layouts that carry codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.operators.relational import join_keys

LINE = ["file_id", "line_no"]
LINKED = ["year", "code", "province", "city", *LINE, "revenue", "expenditure"]


def region_report(linked: DataFrame) -> DataFrame:
    """Money by year for each city, province and the country. A ledger line linked to several
    codes counts once in every region that one of them lies in. ``linked``: rows with LINKED
    columns, each with a code and a line."""
    region = ["year", "level", "province", "city"]
    none = F.lit(None).cast("string")
    level = lambda name, province, city: F.struct(F.lit(name).alias("level"), province.alias("province"), city.alias("city"))

    def by_region(keys: list[str], *values: str) -> DataFrame:
        """Each code or line once in every region that it lies in. Its rows are brought together
        before they are repeated for the levels, so they are shuffled once."""
        rows = linked.select(*keys, "province", "city", *values).repartition(*keys)
        rows = rows.groupBy(*keys).agg(F.collect_set(F.struct("province", "city")).alias("_places"), *[F.first(v).alias(v) for v in values])
        levels = F.flatten(F.transform("_places", lambda at: F.array(
            level("city", at["province"], at["city"]), level("province", at["province"], none), level("country", none, none))))
        return rows.select("year", *values, F.explode(F.array_distinct(levels)).alias("_at")).select("year", "_at.*", *values)

    codes = by_region(["year", "code"]).groupBy(*region).agg(F.count("*").alias("codes"))
    sums = by_region(["year", *LINE], "revenue", "expenditure").groupBy(*region).agg(
        F.count("*").alias("ledger_lines"), F.sum("revenue").alias("revenue"), F.sum("expenditure").alias("expenditure"))
    out = join_keys(codes, sums, region, "inner", null_safe=["province", "city"])
    return out.withColumn("coverage", F.when(F.col("expenditure") != 0, F.col("revenue") / F.col("expenditure")))


def unit_errors(linked: DataFrame) -> DataFrame:
    """Lines whose money looks a thousand times too large for their code: dividing it brings it
    nearer, in ratio, to the median of the code's positive figures in all other years."""
    key = ["year", "code", *LINE]
    # One shuffle, by code, serves all steps: the lines, their repetition for the code's other
    # years, the medians and the join.
    rows = linked.select(*key, "revenue", "expenditure").repartition("code")
    rows = rows.groupBy(*key).agg(F.first("revenue").alias("revenue"), F.first("expenditure").alias("expenditure"))
    years = F.collect_set("year").over(Window.partitionBy("code"))
    others = rows.withColumn("_years", years).select("code", "revenue", "expenditure", F.explode(F.array_except("_years", F.array("year"))).alias("year"))
    # Exact medians; a code has one group of figures for each of its years.
    usual = others.groupBy("code", "year").agg(
        *[F.percentile(F.when(F.col(m) > 0, F.col(m)), 0.5).alias(f"usual_{m}") for m in ("revenue", "expenditure")])
    usual = usual.groupBy("code").agg(F.collect_list(F.struct("year", "usual_revenue", "usual_expenditure")).alias("_usual"))
    of_year = F.filter("_usual", lambda usual: usual["year"] == F.col("year"))
    rows = rows.join(usual, "code", "left").withColumn("_usual", F.get(of_year, F.lit(0))).select("*", "_usual.usual_revenue", "_usual.usual_expenditure")
    suspect = lambda m: F.coalesce((F.col(m) > 0) & (F.col(m) > F.col(f"usual_{m}") * F.sqrt(F.lit(1000.0))), F.lit(False)).alias(f"{m}_suspect")
    out = rows.select(*key, "revenue", "usual_revenue", suspect("revenue"), "expenditure", "usual_expenditure", suspect("expenditure"))
    return out.where("revenue_suspect or expenditure_suspect")
