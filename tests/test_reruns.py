"""Made-up ledgers whose rows repeat or vanish between two runs."""

import datetime

from fiscalink.operators.audit import unlinked_county_rows
from fiscalink.plans import layouts as L
from tests.helpers import ALIASES_SCHEMA, CODED_SCHEMA, CODES_SCHEMA, FILES_SCHEMA, LEDGER_SCHEMA, write_tables

ENTERED = datetime.datetime(2004, 1, 1)


def _tables(spark, folder, ledger, aliases=()):
    files = [(i, year, layout, f"f{i}", "UTF-8", None, ENTERED, None, 9) for i, (year, layout) in enumerate([(2003, "B"), (2002, "B"), (2004, "C"), (2006, "D"), (1993, "A")], 1)]
    # 甲省 has two province codes, so its rows are repeated.
    codes = [(100000 + 10 * y + p, y, "甲甲省", p, "乙市", "丙县") for y in (2002, 2003, 2004) for p in (1, 2)] + [(200000 + y, y, "丁丁省", 3, "戊市", "己县") for y in (2002, 2003, 2004)]
    return write_tables(
        spark, folder, fiscal_ledger=(ledger, LEDGER_SCHEMA), ledger_files=(files, FILES_SCHEMA), admin_codes=(codes, CODES_SCHEMA),
        name_aliases=([(n, c, "s", ENTERED) for n, c in aliases], ALIASES_SCHEMA), coded_ledger=([(4, 1, 2006, "x", 1, 1.0, 1.0)], CODED_SCHEMA))


def _county(file_id, line_no, year, province, name):
    return (file_id, line_no, year, province, "x", name, "4", 1.0, 2.0, None, None)


def test_unlinked_rows_appear_as_often_as_the_linkage_gives_them(spark, scratch):
    ledger = [_county(1, 1, 2003, "甲甲", "无名县"), _county(1, 2, 2003, "丁丁", "旧名县"), _county(1, 3, 2003, "丁丁", "己县"), _county(1, 1, 2003, "甲甲", "无名县")]
    t = _tables(spark, scratch, ledger, [("旧名县", "一县"), ("旧名县", "二县")])
    found = unlinked_county_rows(L.run_b(t, [2003], "proceed")).collect()
    # Two province codes, and two corrections that lead nowhere.
    assert sorted((r.line_no, r.name) for r in found) == [(1, "无名县")] * 2 + [(2, "旧名县")] * 2
