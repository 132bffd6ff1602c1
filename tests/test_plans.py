"""Physical plans of the ledger jobs: no cartesian products, no Python evaluation, and
ledger rows shuffled once, never gathered into a single partition."""

import re

import pytest
from pyspark.sql import functions as F

from fiscalink.functions.names import NUMBER
from fiscalink.operators.codes import code_pools, code_rows, code_snapshot
from fiscalink.operators.linkage import rows_with_codes, staged_codes
from fiscalink.operators.regions import region_report, unit_errors
from fiscalink.plans import layouts as L
from fiscalink.session import stored
from fiscalink.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_county_rows_plan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    rows = L.county_rows_b(L.levels_b(t, [2003]), code_snapshot(t.admin_codes, [2003]))
    text = plan_text(rows)
    for node in FORBIDDEN:
        assert node not in text
    # Lines are shuffled once, by (year, file_id, block); the blocks' summary is stored before.
    # Nothing is keyed by (file_id, block) alone, which would mean a second shuffle of the lines.
    assert len(re.findall(r"Exchange hashpartitioning\(year#\d+, file_id#\d+L, _blk#\d+L, \d+\)", text)) == 1
    assert not re.findall(r"Exchange hashpartitioning\(file_id#\d+L, _blk#\d+L", text)


@pytest.mark.parametrize("layout,year", [("B", 2003), ("C", 2004)])
def test_types_are_parsed_once_before_lines_are_shuffled(spark, data_dir, layout, year):
    """The level of a line is tested in many places, none of which may parse the type cell again."""
    levels = (L.levels_b if layout == "B" else L.levels_c)(Tables(spark, f"{data_dir}/sf0.001"), [year])
    above, below = plan_text(levels.where("level = 'county'")).split("Exchange hashpartitioning(year", 1)
    assert NUMBER in below
    assert NUMBER not in above


@pytest.mark.parametrize("layout,year", [("B", 2003), ("C", 2004)])
def test_linkage_shuffles_ledger_rows_few_times(spark, data_dir, layout, year):
    """Without any broadcast, as with lookups of any size, each ledger row moves once for all
    rules and the choice among its copies, and in layout B again for the corrections."""
    t = Tables(spark, f"{data_dir}/sf0.01")
    codes = code_snapshot(t.admin_codes, [year])
    rows = L.county_rows_b(L.levels_b(t, [year]), codes) if layout == "B" else L.county_rows_c(L.levels_c(t, [year]), t.name_aliases, codes)
    rows, staged = stored(rows, "county-rows"), stored(staged_codes(code_pools(codes)), "codes")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(rows_with_codes(rows, staged, t.name_aliases, layout))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for node in FORBIDDEN:
        assert node not in text
    # One join is between codes and corrections.
    joins = 3 if layout == "B" else 2
    assert text.count("SortMergeJoin") == joins
    # What an exchange moves stands between it and the next one; only ledger rows have an id.
    moved = [part for part in text.split("Exchange hashpartitioning")[1:] if "id_fiscal" in part.split("\n", 1)[1]]
    assert len(moved) == joins - 1


def test_pools_shuffle_codes_once(spark, data_dir):
    codes = Tables(spark, f"{data_dir}/sf0.001").admin_codes
    assert plan_text(code_pools(code_rows(codes, [2003]))).count("Exchange hashpartitioning") == 1


LINKED_SCHEMA = "year int, code long, province string, city string, file_id long, line_no long, revenue double, expenditure double"


def test_region_report_shuffles_rows_before_repeating_them(spark, scratch):
    spark.createDataFrame([(2003, 1, "p", "c", 1, 1, 1.0, 1.0)], LINKED_SCHEMA).write.parquet(f"{scratch}/lines")
    text = plan_text(region_report(spark.read.parquet(f"{scratch}/lines")))
    below = [part.rsplit("Exchange", 1)[1] for part in text.split("FileScan")[:-1]]
    assert len(below) == 2 and all("Generate" not in part for part in below)


def test_unit_errors_shuffle_by_code_only(spark, scratch):
    spark.createDataFrame([(2003, 1, "p", "c", 1, 1, 1.0, 1.0)], LINKED_SCHEMA).write.parquet(f"{scratch}/lines")
    text = plan_text(unit_errors(spark.read.parquet(f"{scratch}/lines")))
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", text)
    assert 1 <= len(keys) <= 2 and all(re.fullmatch(r"code#\d+L", key) for key in keys)


def test_panel_shuffles_lines_once(spark, scratch):
    spark.createDataFrame([(2003, 1, "p", "c", 1, 1, 1.0, 1.0)], LINKED_SCHEMA).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    text = plan_text(L.county_panel(lines.withColumn("id_fiscal", F.lit(1)), lines))
    # By line, then the sums by code.
    assert text.count("Exchange hashpartitioning") == 2
