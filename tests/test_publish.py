"""Publishing jobs write their tables year-partitioned, replace only the years they
process, and return exactly what they stored."""

import os
from fiscalink.plans import queries as Q


def partitions(path):
    return sorted(d for d in os.listdir(path) if d.startswith("year="))


def test_workbook_ingest_appends_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = Q.alias_workbook_ingest(spark, folder, out=scratch).count()
    Q.alias_workbook_ingest(spark, folder, out=scratch)
    assert spark.read.parquet(f"{scratch}/aliases").count() == first
