"""Order-dependent operators against a brute-force sequential version."""

import random

import pytest
from pyspark.sql import functions as F

from fiscalink.operators.ordered import (
    BLK,
    cyclic_label,
    line_blocks,
    order_pass,
)


def made_up_lines(seed: int, files: int = 5):
    """Random files of lines with sparse province/city cells, long all-null runs and
    repeated lines (every copy identical)."""
    rnd = random.Random(seed)
    rows = []
    for file_id in range(1, files + 1):
        year = 2000 + file_id % 2
        n = rnd.randint(0, 40)
        for line in range(1, n + 1):
            prov = rnd.choice([None] * 6 + ["甲省", "乙", ""])
            city = rnd.choice([None] * 4 + ["x", "丙市"])
            row = (file_id, line, year, prov, city)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    rnd.shuffle(rows)
    return rows


def brute_force(rows):
    seen = sorted(set(rows), key=lambda r: (r[0], r[1]))
    out, last, ids = {}, {}, {}
    for f, line, year, prov, city in seen:
        lp, lc = last.get(f, (None, None))
        lp = prov if prov is not None else lp
        lc = city if city is not None else lc
        last[f] = (lp, lc)
        ids[year] = ids.get(year, 0) + 1
        out[(f, line)] = (lp, lc, ids[year])
    return out


@pytest.mark.parametrize("seed,files,block_lines,file_range",
                         [(1, 5, 1, 1), (1, 5, 3, 2), (2, 5, 7, 4), (2, 5, 1 << 18, 1 << 14), (4, 60, 16, 7)])
def test_fill_and_ids_match_sequential(spark, seed, files, block_lines, file_range):
    rows = made_up_lines(seed, files)
    df = spark.createDataFrame(rows, "file_id long, line_no long, year int, province string, city string")
    got = order_pass(line_blocks(df, block_lines), fill=["province", "city"], id_col="id_fiscal", file_range=file_range).collect()
    expected = brute_force(rows)
    assert len(got) == len(expected)
    for r in got:
        assert (r.province, r.city, r.id_fiscal) == expected[(r.file_id, r.line_no)]


def test_fill_is_idempotent(spark):
    rows = made_up_lines(3)
    df = spark.createDataFrame(rows, "file_id long, line_no long, year int, province string, city string")
    once = order_pass(line_blocks(df, 4), fill=["province", "city"], id_scope=())
    twice = order_pass(line_blocks(once.drop(BLK), 5), fill=["province", "city"], id_scope=())
    a = sorted((r.file_id, r.line_no, r.province, r.city) for r in once.collect())
    b = sorted((r.file_id, r.line_no, r.province, r.city) for r in twice.collect())
    assert a == b


def test_leading_nulls_stay_null_and_city_not_reset(spark):
    rows = [(1, 1, 2000, None, None), (1, 2, 2000, "甲", "a"), (1, 3, 2000, "乙", None), (1, 4, 2000, None, "b")]
    df = spark.createDataFrame(rows, "file_id long, line_no long, year int, province string, city string")
    got = order_pass(line_blocks(df, 2), fill=["province", "city"]).orderBy("line_no").collect()
    assert [(r.province, r.city) for r in got] == [(None, None), ("甲", "a"), ("乙", "a"), ("乙", "b")]


def test_cyclic_label(spark):
    df = spark.range(1, 5).withColumnRenamed("id", "pos")
    out = df.select(
        "pos",
        cyclic_label(F.col("pos"), ["A", "B", "C"]).alias("label"),
    ).orderBy("pos").collect()
    assert [r.label for r in out] == ["A", "B", "C", "A"]
