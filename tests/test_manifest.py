"""Manifest jobs: supersession chains, current rows and reconciliation, on small
made-up manifests and ledger lines."""

import datetime


from fiscalink.operators.audit import county_type_issues, ledger_file_reconciliation
from fiscalink.operators.manifest import current_ledger, supersede_chain
from tests.helpers import CODED_SCHEMA, FILES_SCHEMA, LEDGER_SCHEMA


def files_frame(spark, edges):
    t0 = datetime.datetime(2000, 1, 1)
    rows = [(f, 2000, "B", f"f{f}", "GB2312", None, t0 + datetime.timedelta(days=f), s, 3) for f, s in edges]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def brute_chain(edges):
    ids = [f for f, _ in edges]
    succ = {}
    for f, s in edges:
        if s is not None:
            succ.setdefault(s, []).append(f)
    out = {}
    for f in ids:
        seen, cur, hops = set(), f, 0
        while True:
            nxt = succ.get(cur, [])
            if len(nxt) > 1 or cur in seen:
                out[f] = (None, None)
                break
            if not nxt:
                out[f] = (cur, hops)
                break
            seen.add(cur)
            cur, hops = nxt[0], hops + 1
    return out


def test_supersede_chain_with_forks_and_cycles(spark):
    # 1 <- 2 <- 3 <- 4 (a long chain), 5 alone, 6 superseded by both 7 and 8 (a fork),
    # 9 superseded by 10, 10 and 11 supersede each other (a cycle), 12 points outside.
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, None), (7, 6), (8, 6),
             (9, None), (10, 9), (11, 10), (12, 99)]
    edges = [e if e != (10, 9) else (10, 11) for e in edges] + [(13, None)]
    got = {r.file_id: (r.current_file_id, r.hops) for r in supersede_chain(files_frame(spark, edges)).collect()}
    assert got == brute_chain(edges)
    assert got[1] == (4, 3) and got[5] == (5, 0) and got[6] == (None, None) and got[10] == (None, None)


def test_current_ledger_drops_superseded_and_repeated(spark):
    files = files_frame(spark, [(1, None), (2, 1), (3, None)])
    rows = []
    for f in (1, 2, 3):
        for line in (1, 2):
            rows.append((f, line, 2000, None, None, f"名{f}{line}", "4", 1.0, 1.0, None, None))
    rows += rows[-2:]  # file 3 loaded twice
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = sorted((r.file_id, r.line_no) for r in current_ledger(ledger, files).collect())
    assert got == [(2, 1), (2, 2), (3, 1), (3, 2)]


def test_reconciliation(spark):
    files = files_frame(spark, [(1, None), (2, 1), (3, None), (4, None)])
    rows = [(1, i, 2000, None, None, "x", None, None, None, None, None) for i in (1, 2, 3)]
    rows += [(2, i, 2000, None, None, "x", None, None, None, None, None) for i in (1, 2, 1, 2)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    coded = spark.createDataFrame([(3, 1, 2000, "x", 1, None, None)], CODED_SCHEMA)
    got = {r.file_id: r for r in ledger_file_reconciliation(files, ledger, coded).collect()}
    assert (got[1].loaded_rows, got[1].distinct_lines, got[1].times_loaded, got[1].missing_lines, got[1].superseded) == (3, 3, 1, 0, True)
    assert (got[2].loaded_rows, got[2].distinct_lines, got[2].times_loaded, got[2].missing_lines) == (4, 2, 2, 1)
    assert (got[4].loaded_rows, got[4].distinct_lines, got[4].times_loaded, got[4].missing_lines) == (0, 0, 0, 3)


def test_county_type_issues(spark):
    cells = ["4", " 4 ", "4.0", "", "NA", "x", None, "-3", "3.5"]
    rows = [(1, i, 2000, None, None, "x", c, None, None, None, None) for i, c in enumerate(cells)]
    out = county_type_issues(spark.createDataFrame(rows, LEDGER_SCHEMA)).orderBy("line_no").collect()
    assert [(r.county_type, r.parsed, r.issue) for r in out] == [
        (" 4 ", 4, "padded"), ("4.0", 4, "fraction_zero"), ("", None, "unparsable"), ("NA", None, "unparsable"),
        ("x", None, "unparsable"), ("3.5", None, "unparsable"),
    ]
    assert out[0].line_no == 1
