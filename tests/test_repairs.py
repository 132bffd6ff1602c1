"""Cells, exports and tables in the states that are easy to get wrong. All rows are made up."""

import csv
import glob

from pyspark.sql import functions as F

from fiscalink.functions.names import CLEAN_INT, parse_integer, strip_total_suffix
from fiscalink.operators.codes import code_renames
from fiscalink.plans.layouts import county_panel
from fiscalink.sources.ledger_csv import parse_ledger_csv


def test_cells(spark):
    df = spark.createDataFrame([("4",), ("4\n",), ("4d",), ("4f",), (" 4.0 ",), ("-3",), ("4.5",), ("NaN",)], "c string")
    out = df.select(parse_integer(F.col("c")).alias("n"), F.col("c").rlike(CLEAN_INT).alias("clean")).collect()
    assert [r.n for r in out] == [4, 4, None, None, 4, -3, None, None]
    assert [r.clean for r in out] == [True, False, False, False, False, True, False, False]
    names = spark.createDataFrame([("甲|计",), ("甲小计",), ("甲合计",), ("甲总计",)], "c string")
    assert [r.c for r in names.select(strip_total_suffix(F.col("c")).alias("c")).collect()] == ["甲|计", "甲", "甲", "甲"]


def test_delivered_cells_with_doubled_quotes_and_a_final_backslash(spark):
    text = 'province,city,name,county_type,revenue,expenditure\nNA,NA,"甲""乙""县",4,1.5,2\nNA,NA,"甲县\\",3,1,2\n'
    raw = spark.createDataFrame([(1, "f", bytearray(text.encode("gb2312")))], "file_id bigint, path string, content binary")
    files = spark.createDataFrame([(1, 2000, "B", "GB2312")], "file_id bigint, year int, layout string, encoding string")
    rows, quarantine = parse_ledger_csv(raw, files)
    assert [(r.name, r.county_type, r.revenue) for r in rows.orderBy("line_no").collect()] == [('甲"乙"县', 4, 1.5), ("甲县\\", 3, 1.0)]
    assert quarantine.count() == 0


def test_renames_look_past_years_without_a_name(spark):
    rows = [(1, y, "省", 10, "市", c) for y, c in [(2000, "甲县"), (2001, None), (2002, "甲区"), (2003, None), (2004, "甲区")]]
    codes = spark.createDataFrame(rows, "code bigint, year int, province string, prov_code int, city string, county string")
    assert [(r.prev_year, r.year, r.prev_counties, r.counties) for r in code_renames(codes).collect()] == [(2000, 2002, ["甲县"], ["甲区"])]


def test_panel_counts_a_line_once_for_a_code_listed_twice(spark):
    schema = "year int, code bigint, id_fiscal bigint, file_id bigint, line_no bigint, revenue double, expenditure double"
    coded = spark.createDataFrame([(2006, 7, None, 1, 1, 5.0, 6.0)] * 2 + [(2006, 7, None, 1, 2, 1.0, 1.0)], schema)
    assert [tuple(r) for r in county_panel(coded.limit(0), coded).collect()] == [(2006, 7, 2, 0, 6.0, 7.0)]


def test_money_with_a_type_letter_is_no_number(spark):
    text = "province,city,name,county_type,revenue,expenditure\nNA,NA,甲县,4,12d,1.5\n"
    raw = spark.createDataFrame([(1, "f", bytearray(text.encode("gb2312")))], "file_id bigint, path string, content binary")
    files = spark.createDataFrame([(1, 2000, "B", "GB2312")], "file_id bigint, year int, layout string, encoding string")
    assert [(r.revenue, r.expenditure) for r in parse_ledger_csv(raw, files)[0].collect()] == [(None, 1.5)]
