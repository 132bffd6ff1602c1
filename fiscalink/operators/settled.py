"""Totals of report-style ledgers against the rows beneath them.

A total row's parts are the rows after it up to the next total; a provincial total also covers
the city totals after it, up to the next provincial one. Each line carries the numbers of the
totals above it, filled down over blocks of lines, so parts meet their total in aggregates
and joins and no file or city has to fit into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalink.functions.names import TOTAL_SUFFIX, keep_han, strip_total_suffix
from fiscalink.operators.ordered import BLK, DEFAULT_BLOCK_LINES, line_blocks, order_pass
from fiscalink.operators.relational import join_keys
from fiscalink.session import stored

MONEY = ("revenue", "expenditure")
TOLERANCE = 0.5


def with_totals(ledger: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Each line once, with ``is_total`` and the line numbers of the nearest total
    (``total_line``) and provincial total (``prov_line``) at or above it in its file, and the
    province carried down as ``above``."""
    clean = keep_han(F.col("name"))
    is_total = F.coalesce(clean.rlike(TOTAL_SUFFIX), F.lit(False))
    rows = line_blocks(ledger, block_lines).withColumns({
        "is_total": is_total, "total_line": F.when(is_total, F.col("line_no")), "above": F.col("province"),
        "prov_line": F.when(is_total & F.col("province").isNotNull(), F.col("line_no"))})
    return order_pass(rows, fill=["total_line", "prov_line", "above"], id_scope=()).drop(BLK)


def agrees(total: Column, parts: Column) -> Column:
    return F.abs(F.round(total - parts, 2)) <= TOLERANCE


def level_totals_check(ledger: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row for every total: what it states, what its parts sum to, and whether they agree
    to half a unit of money."""
    rows = stored(with_totals(ledger, block_lines), "ledger-totals")
    is_total, city_total = F.col("is_total"), F.col("is_total") & ~F.col("total_line").eqNullSafe(F.col("prov_line"))
    # A line is a part of the total above it; a city total is one of the provincial total above it.
    parts = rows.where(~is_total & F.col("total_line").isNotNull()).select("file_id", F.col("total_line").alias("line_no"), *MONEY)
    parts = parts.unionByName(rows.where(city_total & F.col("prov_line").isNotNull()).select("file_id", F.col("prov_line").alias("line_no"), *MONEY))
    sums = parts.groupBy("file_id", "line_no").agg(F.count("*").alias("parts"), *[F.sum(m).alias(f"parts_{m}") for m in MONEY])
    out = join_keys(rows.where(is_total), sums, ["file_id", "line_no"], "left", null_safe=False)
    summed = {m: F.coalesce(F.col(f"parts_{m}"), F.lit(0.0)) for m in MONEY}
    money = [c for m in MONEY for c in (F.col(m), summed[m].alias(f"parts_{m}"), agrees(F.col(m), summed[m]).alias(f"{m}_agrees"))]
    return out.select(
        "file_id", "line_no", "year", F.when(F.col("province").isNotNull(), "province").otherwise("city").alias("level"), F.col("above").alias("province"),
        F.nullif(strip_total_suffix(keep_han(F.col("name"))), F.lit("")).alias("city"), F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"), *money)


def _repaired(rows: DataFrame, group: Column) -> DataFrame:
    """Examine each group, a total and its parts (a line outside of all groups has a null
    ``group``), and mend the one figure that explains why they differ."""
    key, is_total = ["file_id", "_group"], F.col("is_total") & (F.col("line_no") == F.col("_group"))
    rows = rows.withColumn("_group", group)
    facts = [F.count(F.when(~is_total, 1)).alias("_parts")]
    for m in MONEY:
        facts += [F.count(F.when(F.col(m).isNull(), 1)).alias(f"_{m}_nulls"), F.max(F.when(is_total, F.col(m))).alias(f"_{m}_total"),
                  F.coalesce(F.sum(F.when(~is_total, F.col(m))), F.lit(0.0)).alias(f"_{m}_sum")]
    groups = rows.where("_group is not null").groupBy(*key).agg(*facts).where("_parts > 0")
    rows = join_keys(rows, stored(groups, "total-groups"), key, "left", null_safe=False)

    fits = {}
    for m in MONEY:
        value, total, parts = F.col(m), F.col(f"_{m}_total"), F.col(f"_{m}_sum")
        smaller = F.when(is_total, agrees(value / 1000, parts)).otherwise(agrees(total, parts - value + value / 1000))
        fits[f"_{m}_fits"] = F.coalesce((F.col(f"_{m}_nulls") == 0) & ~agrees(total, parts) & smaller, F.lit(False))
    rows = stored(rows.withColumns(fits), "total-candidates")
    any_fits = F.col("_revenue_fits") | F.col("_expenditure_fits")
    counts = rows.where(any_fits).groupBy(*key).agg(*[F.count(F.when(F.col(f"_{m}_fits"), 1)).alias(f"_{m}_n") for m in MONEY])
    rows = join_keys(rows, stored(counts, "total-faults"), key, "left", null_safe=False)

    mended = {}
    for m in MONEY:
        value, total, parts = F.col(m), F.col(f"_{m}_total"), F.col(f"_{m}_sum")
        missing = F.coalesce(value.isNull() & (F.col(f"_{m}_nulls") == 1), F.lit(False))
        unit = F.col(f"_{m}_fits") & (F.col(f"_{m}_n") == 1)
        mended[m] = F.when(missing, F.round(F.when(is_total, parts).otherwise(total - parts), 2)).when(unit, value / 1000).otherwise(value)
        mended[f"{m}_fault"] = F.when(missing, "missing").when(unit, "unit").otherwise(F.col(f"{m}_fault"))
    return rows.withColumns(mended).drop(*[c for c in rows.columns if c.startswith("_")])


def repaired_ledger(ledger: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every line once, with a missing figure filled in or one a thousand times too large divided
    where a total and its parts leave only one such figure; city totals go first.
    ``revenue_fault`` and ``expenditure_fault`` say what was done: missing, unit or null."""
    rows = with_totals(ledger, block_lines).withColumns({f"{m}_fault": F.lit(None).cast("string") for m in MONEY})
    provincial = F.coalesce(F.col("total_line") == F.col("prov_line"), F.lit(False))
    rows = _repaired(rows, F.when(~provincial, F.col("total_line")))
    rows = _repaired(rows, F.when(provincial | F.col("is_total"), F.col("prov_line")))
    return rows.select("file_id", "line_no", "year", "province", "city", "name", "county_type", *[c for m in MONEY for c in (m, f"{m}_fault")])
