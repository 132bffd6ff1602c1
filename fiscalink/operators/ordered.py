"""Order-dependent operators over ledger lines: dense ids, fill-down, cyclic labels.

A ledger file's meaning lives in its line order, so these operators need an explicit
order, ``(file_id, line_no)``. A plain window ordered over a whole file or year would
send all of its rows to one task. Instead every file is cut into blocks of
``block_lines`` consecutive lines (``_blk``) and rows are hash-partitioned by
``(file_id, _blk)`` (with the year when ids are numbered per year); a tiny per-block summary (distinct line count and last non-null
values), aggregated before the shuffle, is windowed to give each block its id offset
and the values carried in from the blocks above it. Every row-level window and
aggregate afterwards partitions by a superset of ``(file_id, _blk)``, so the ledger
rows are shuffled once, however large a single file or province is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.session import stored

BLK = "_blk"
# Lines per block: big enough that the summary stays small (one row per block),
# small enough that one block comfortably fits in a task.
DEFAULT_BLOCK_LINES = 1 << 18
# File ids that are numbered together in one task.
FILE_RANGE = 1 << 14


def line_blocks(df: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Tag each line with its block of ``block_lines`` consecutive lines (no shuffle)."""
    blk = F.floor((F.col("line_no") - F.lit(1)) / F.lit(block_lines)).cast("long")
    return df.withColumn(BLK, blk)


def co_locate_blocks(df: DataFrame, keys: Sequence[str] = ("file_id", BLK)) -> DataFrame:
    """Hash-partition tagged lines by ``keys`` (file_id, block and optionally columns
    that are constant within a file, such as year) and keep each (file_id, line_no)
    once (copies of a line are identical rows); the de-duplication runs in place."""
    keys = list(keys)
    return df.repartition(*keys).dropDuplicates([*keys, "line_no"])


def order_pass(
    df: DataFrame,
    fill: Sequence[str] = (),
    id_col: str | None = None,
    id_scope: Sequence[str] = ("year",),
    co_locate: bool = True,
    file_range: int = FILE_RANGE,
) -> DataFrame:
    """Fill columns down and number rows densely, in (file_id, line_no) order.

    ``fill``: each column takes the value of the nearest row at or above it in the same
    file whose value is non-null (columns fill independently; leading nulls stay null).
    ``id_col``: 1-based dense row number within each ``id_scope`` group, ordered by
    file_id then line_no. The input carries ``_blk`` (:func:`line_blocks`) and may hold
    copies of a line; each (file_id, line_no) comes out once.

    The per-block summary (distinct lines, last non-null values) is aggregated before
    any shuffle: only (block, line) pairs with the partial last values, null on most
    lines, are shuffled to count distinct lines. The rows themselves are shuffled once, by
    (file_id, block), and every window here reuses that partitioning. Pass
    ``co_locate=False`` when the input is already co-located and free of copies (the
    output of an earlier pass).
    """
    fill = list(fill)
    scope = list(id_scope)
    keys = scope + ["file_id", BLK]
    aggs: list[Column] = []
    if id_col:
        aggs.append(F.count_distinct("line_no").alias("_n"))
    for c in fill:
        last_line = F.when(F.col(c).isNotNull(), F.col("line_no"))
        aggs.append(F.max_by(F.col(c), last_line).alias(f"_last_{c}"))
    if not aggs:
        return df if not co_locate else co_locate_blocks(df, keys)
    summary = df.groupBy(*keys).agg(*aggs)
    carried: list[str] = []
    if fill:
        above = Window.partitionBy("file_id").orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
        for c in fill:
            summary = summary.withColumn(f"_carry_{c}", F.last(f"_last_{c}", ignorenulls=True).over(above))
            carried.append(f"_carry_{c}")
    if id_col:
        # Blocks are numbered within ranges of ``file_range`` file ids, and only the ranges'
        # totals are summed in one place.
        summary = stored(summary.withColumn("_range", F.floor(F.col("file_id") / file_range)), "line-blocks")
        earlier = lambda *keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        sums = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
        ranges = summary.groupBy(*scope, "_range").agg(F.sum("_n").alias("_total")).select(
            *scope, "_range", sums("_total", earlier(*scope, by=["_range"])).alias("_base"))
        inside = sums("_n", earlier(*scope, "_range", by=["file_id", BLK]))
        summary = summary.withColumn("_inside", inside).join(ranges, [*scope, "_range"], "left").withColumn(
            "_offset", F.col("_inside") + F.col("_base"))
        carried.append("_offset")
    # Rows are partitioned by exactly the summary's key, so whichever join Spark picks
    # (the summary shipped whole when its measured size allows, else a join by key) and
    # every window below reuse this one shuffle of the lines.
    rows = co_locate_blocks(df, keys) if co_locate else df
    out = rows.join(summary.select(*keys, *carried), on=keys, how="left")
    ordered = Window.partitionBy(*keys).orderBy("line_no")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    new_cols = {c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"_carry_{c}")) for c in fill}
    if id_col:
        new_cols[id_col] = (F.row_number().over(ordered) + F.col("_offset")).cast("long")
    return out.withColumns(new_cols).drop(*carried)


def cyclic_label(position: Column, labels: Sequence[str]) -> Column:
    """Label 1-based positions labels[0], labels[1], ..., wrapping around."""
    arr = F.array(*[F.lit(x) for x in labels])
    idx = ((position - F.lit(1)) % F.lit(len(labels)) + F.lit(1)).cast("int")
    return F.element_at(arr, idx)
