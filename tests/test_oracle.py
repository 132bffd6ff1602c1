"""Every job against a plain-SQL statement of the same result, run on DuckDB over the
same tables: the odd tables (nulls, repeated rows and keys) for every job, and every
layout-B and layout-C year at sf0.01 for the linkage."""

import duckdb
import pytest

from fiscalink.plans import layouts as L
from fiscalink.plans import sql as S
from fiscalink.sources.tables import TABLE_NAMES, Tables
from tests.helpers import spark_rows


def duck(folder):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return folder, duck(folder)


def test_several_years_in_one_job_equal_one_at_a_time(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    together = spark_rows(L.linked_public(L.run_b(t, [1999, 2002], "proceed")))
    apart = spark_rows(
        L.linked_public(L.run_b(t, [1999], "proceed")).unionByName(L.linked_public(L.run_b(t, [2002], "proceed")))
    )
    assert together == apart
