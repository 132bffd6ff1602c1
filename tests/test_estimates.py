"""The distinct-name estimate per (year, province) against exact counts."""

import duckdb

from fiscalink.plans import queries as Q
from fiscalink.plans import sql as S
from fiscalink.sources.tables import TABLE_NAMES


def exact_counts(folder):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    part = "SELECT year, province, name FROM levels WHERE level = 'county'"
    b = f"WITH {S.levels(S.B_YEARS, True)} {part}"
    c = f"WITH {S.levels(S.C_YEARS, False)} {part}"
    sql = (
        f"SELECT year, province, count(*) AS rows, count(DISTINCT name) AS names "
        f"FROM (({b}) UNION ALL ({c})) GROUP BY year, province"
    )
    return {(r[0], r[1]): (r[2], r[3]) for r in con.execute(sql).fetchall()}


def test_estimate_within_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {(r.year, r.province): (r.rows, r.names_estimate) for r in Q.distinct_county_names_approx(spark, folder).collect()}
    exact = exact_counts(folder)
    assert set(got) == set(exact)
    errors = []
    for key, (rows, names) in exact.items():
        assert got[key][0] == rows
        errors.append(abs(got[key][1] - names) / names if names else abs(got[key][1]))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
