"""Relational helpers whose semantics differ from Spark's defaults.

Ledger joins treat two missing keys as equal, group-size filters keep every row of a
qualifying group, and unions align columns by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.session import stored


def join_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | dict[str, str],
    how: str = "inner",
    null_safe: Sequence[str] | bool = True,
) -> DataFrame:
    """Equi-join where key columns appear once, taken from ``left``.

    ``keys`` lists shared key names, or maps left names to right names. Keys named in
    ``null_safe`` (all keys when True) match when both sides are null. Right-side key
    columns are renamed first, so self-joins and derived frames never clash.
    """
    pairs = dict(keys) if isinstance(keys, dict) else {k: k for k in keys}
    safe = set(pairs) if null_safe is True else set(null_safe or ())
    tmp = {r: f"__r_{i}" for i, r in enumerate(pairs.values())}
    r = right.withColumnsRenamed(tmp)
    cond = []
    for lk, rk in pairs.items():
        lc, rc = F.col(lk), F.col(tmp[rk])
        cond.append(lc.eqNullSafe(rc) if lk in safe else lc == rc)
    out = left.join(r, reduce(lambda a, b: a & b, cond), how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*tmp.values())


def repeated_rows(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Every row whose key occurs on two or more rows, with the count.

    Counts are computed with a map-side-combined aggregate and joined back null-safely,
    so a hot key (for instance the missing code of all unlinked rows) never lands in a
    single window partition."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    # Stored, so Spark ships few repeated keys whole and else splits the join's hot partitions.
    return join_keys(df, stored(counts, "repeated-keys"), list(keys), "inner", null_safe=True)


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
