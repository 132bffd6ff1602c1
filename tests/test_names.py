"""Column functions on small made-up names."""

import pytest
from pyspark.sql import functions as F

from fiscalink.functions.names import (
    extract_prefecture,
    keep_han,
    parse_integer,
    strip_total_suffix,
    strip_unit_suffix,
)


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_keep_han(spark):
    assert apply(spark, keep_han, ["青山县1*", "abc", "㐀山县", " 长　宁县 ", None]) == ["青山县", "", "山县", "长宁县", None]


def test_keep_han_is_idempotent(spark):
    once = apply(spark, keep_han, ["青山县1*", "（原）桥东区", "x"])
    assert apply(spark, keep_han, once) == once


def test_strip_total_suffix(spark):
    assert apply(spark, strip_total_suffix, ["甲小计", "甲统计", "县级合计", "乙总计 "]) == ["甲", "甲统计", "县级", "乙总计 "]


def test_strip_unit_suffix(spark):
    assert apply(spark, strip_unit_suffix, ["沙市区", "市辖区", "东湖县", "西岭"]) == ["沙市", "市辖", "东湖", "西岭"]


def test_extract_prefecture(spark):
    values = ["保定地区小计", "兴安盟小计", "广州市市辖区", "唐山市地方级", "苏州合计", "沙市", None]
    assert apply(spark, extract_prefecture, values) == ["保定地区", "兴安盟", "广州市市辖区", "唐山市地", None, None, None]


@pytest.mark.parametrize(
    "cell,expected",
    [("4", 4), (" 4 ", 4), ("4.0", 4), ("3.0", 3), ("", None), ("NA", None), ("4.5", None), ("x", None), (None, None), ("-2", -2),
     ("-0", 0), ("1e2", 100), ("2147483647.5", None), ("2147483648", None), ("99999999999999999999", None), ("1e999", None)],
)
def test_parse_integer(spark, cell, expected):
    assert apply(spark, parse_integer, [cell]) == [expected]
