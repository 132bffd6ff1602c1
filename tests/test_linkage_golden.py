"""A small made-up province ledger that reaches every linkage rule, for layouts B and C."""

import datetime

import pytest
from pyspark.sql import functions as F

from fiscalink.operators import audit
from fiscalink.operators.codes import code_pools, code_snapshot
from fiscalink.plans import layouts as L
from tests.helpers import ALIASES_SCHEMA, CODES_SCHEMA, FILES_SCHEMA, LEDGER_SCHEMA, write_tables

# (province, prov_code, city, county, code, expected pool); place names are made up.
CODES = [
    ("北京市", 11, "北京市", "东湖区", 110101, "municipal"),
    ("北京市", 11, "北京市", "西岭区", 110102, "municipal"),
    ("河北省", 13, "青川市", "白石满族自治县", 130101, "autonomous"),
    ("河北省", 13, "青川市", "黑水回族自治县", 130102, "autonomous"),
    ("河北省", 13, "青川市", "桥东区", 130103, "homonym"),
    ("河北省", 13, "云台市", "桥东区", 130201, "homonym"),
    ("河北省", 13, "云台市", "金沙县", 130202, "lookalike"),
    ("河北省", 13, "云台市", "金沙矿区", 130203, "lookalike"),
    ("河北省", 13, "云台市", "长宁县", 130204, "plain"),
    ("河北省", 13, "云台市", "新安市", 130205, "plain"),
    ("河北省", 13, "云台市", "永和县", 130206, "plain"),
    ("河北省", 13, "云台市", "空谷县", 130207, "plain"),
    ("内蒙古自治区", 15, "松原盟", "红格左旗", 150101, "banner"),
]
# (line_no, province, city, name, county_type); x marks a city total row.
LEDGER = [
    (1, "北京市", "北京市", "北京市", None),
    (2, "北京", "北京", "合计", None),
    (3, None, None, "东湖县", "4"),
    (4, None, None, "南坪区", "3"),
    (5, "河北省", None, "河北省", None),
    (6, "河北", "河北", "合计", None),
    (7, None, "x", "青川市合计", None),
    (8, None, None, "青川市本级", "1"),
    (9, None, None, "白石县*", "4"),
    (10, None, None, "白石桥区", "3"),
    (11, None, None, "桥东区", "3"),
    (12, None, None, "永和县", "4"),
    (13, None, "x", "云台地区小计", None),
    (14, None, None, "桥东区", "3"),
    (15, None, None, "金沙县", "4"),
    (16, None, None, "长 宁县", "4"),
    (17, None, None, "旧安县", "4"),
    (18, "内蒙", "x", "松原盟合计", "2"),
    (19, None, None, "红格左旗", "4"),
    (20, "某地", "x", "孤山县", "4"),
]
# line_no -> (stage, code) in layout B and in layout C
EXPECTED_B = {3: (0, 110101), 4: (0, None), 9: (1, 130101), 10: (1, 130101), 19: (2, 150101), 11: (3, 130103),
              15: (4, 130202), 16: (5, 130204), 17: (6, 130205), 12: (6, 130206), 14: (6, None)}
EXPECTED_C = {**EXPECTED_B, 17: (5, 130205), 12: (6, None)}
CODE_ONLY = {(1, 130102), (3, 130201), (4, 130203)}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    t0 = datetime.datetime(2005, 1, 1)
    ledger, files = [], []
    for file_id, year, layout in [(1, 2003, "B"), (2, 2004, "C")]:
        files.append((file_id, year, layout, f"f{file_id}.csv", "GB2312", None, t0, None, len(LEDGER)))
        for line, prov, city, name, ct in LEDGER:
            ledger.append((file_id, line, year, prov, city, name, ct, float(line), float(line), None, None))
    codes = [(c[4], y, c[0], c[1], c[2], c[3]) for y in (2003, 2004, 2010) for c in CODES]
    # Copied rows in another year must change nothing.
    codes += [(c[4] + 1, 2010, c[0], c[1], "别市", c[3]) for c in CODES]
    aliases = [("旧安县", "新安市", "更正", t0)]
    return write_tables(
        spark,
        folder,
        fiscal_ledger=(ledger, LEDGER_SCHEMA),
        ledger_files=(files, FILES_SCHEMA),
        admin_codes=(codes, CODES_SCHEMA),
        name_aliases=(aliases, ALIASES_SCHEMA),
    )


def test_pools(golden):
    pools = code_pools(code_snapshot(golden.admin_codes, [2003])).collect()
    assert {r.code: r.pool for r in pools} == {c[4]: c[5] for c in CODES}


@pytest.mark.parametrize("layout,year,expected", [("B", 2003, EXPECTED_B), ("C", 2004, EXPECTED_C)])
def test_links(golden, layout, year, expected):
    run = L.run_b if layout == "B" else L.run_c
    rows = run(golden, [year], "proceed").collect()
    ledger_rows = {r.line_no: (r.match_stage, r.code) for r in rows if r.line_no is not None}
    assert ledger_rows == expected
    assert {(r.match_stage, r.code) for r in rows if r.id_fiscal is None} == CODE_ONLY
    assert len(rows) == len(expected) + len(CODE_ONLY)
    assert all(r.year == year for r in rows)
    by_line = {r.line_no: r for r in rows if r.line_no is not None}
    assert by_line[4].city is None and by_line[4].county is None
    assert by_line[19].province == "内蒙古自治区"
    if layout == "B":
        assert by_line[12].city == "云台市" and by_line[12].city_fiscal == "青川市"
        assert by_line[14].county == "桥东区" and by_line[14].city == "云台地区"
    else:
        assert by_line[12].county == "永和县" and by_line[12].city == "青川市"
        assert all(r.city_fiscal is None for r in rows)


@pytest.mark.parametrize("layout,year,lines", [("B", 2003, {4, 9, 10, 14}), ("C", 2004, {4, 9, 10, 12, 14})])
def test_repeated_codes_audit(golden, layout, year, lines):
    run = L.run_b if layout == "B" else L.run_c
    out = audit.repeated_codes(run(golden, [year], "proceed")).collect()
    assert {r.line_no for r in out} == lines


def test_repeated_rows_audit(golden):
    out = audit.repeated_ledger_rows(L.run_b(golden, [2003], "proceed")).collect()
    assert {r.code for r in out} == {130102, 130201, 130203}
    assert all(r.n == 3 for r in out)


def test_levels(golden):
    b = {r.line_no: r.level for r in L.levels_b(golden, [2003]).collect()}
    assert 1 not in b and 5 not in b
    assert b[2] == "province" and b[6] == "province" and b[7] == "city" and b[18] == "city" and b[3] == "county"
    c = {r.line_no: r.level for r in L.levels_c(golden, [2004]).collect()}
    assert c[1] == "city" and c[2] == "city" and c[5] == "city" and c[9] == "county"
    city_types = {r.line_no: r.county_type for r in L.levels_b(golden, [2003]).where(F.col("level") == "city").collect()}
    assert city_types[7] == 9 and city_types[8] == 1


def test_alias_conflict_stops_the_run(golden, spark, tmp_path):
    folder = str(tmp_path)
    t0 = datetime.datetime(2005, 1, 1)
    conflicting = [("旧安县", "新安市", "a", t0), ("旧安县", "长宁县", "b", t0)]
    t = write_tables(spark, folder, name_aliases=(conflicting, ALIASES_SCHEMA))
    with pytest.raises(L.AliasConflictError):
        L.check_aliases(t.name_aliases)
    L.check_aliases(t.name_aliases, "proceed")
