"""Coded ledger files and files read in splits, against the standard library's CSV reader."""

import csv
import io
import random

import pytest
from fiscalink.sources.coded_csv import parse_coded_records

HEADER = "name3,code,revenue,expenditure\n"
# Made-up cells with commas, line breaks, doubled quotes, backslashes and white space.
CELLS = ["东湖县", "", "NA", " x ", '"', "a,b", "线\n县", "\r\n", "\\", '\\"', "甲（原\"乙\"）\n\n丙", "1.5", "12d", "-7", "4.0", "007", "1e3", '""']


def expected(content: bytes):
    """Records by Python's reader: typed rows, and the numbers of those with another cell count."""
    rows, bad = {}, set()
    for i, cells in enumerate(list(csv.reader(io.StringIO(content.decode("gb2312"), newline="")))[1:], 1):
        if len(cells) != 4:
            bad.add(i)
            continue
        name, code, *money = [c if c not in ("", "NA") else None for c in (c.strip(" \t\n\r\x0b\x0c") for c in cells)]

        def plain(text, kind):
            try:
                return kind(text)
            except (TypeError, ValueError):
                return None

        rows[i] = (name, plain(code, int), *(plain(m, float) for m in money))
    return rows, bad


@pytest.mark.parametrize("block_lines", [2, None])
def test_coded_files_equal_a_plain_reading(spark, block_lines):
    pick = random.Random(5)
    files = []
    for i in range(12):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n" if i % 2 else "\r\n", quoting=csv.QUOTE_ALL if i % 3 == 0 else csv.QUOTE_MINIMAL)
        for _ in range(pick.randrange(30)):
            writer.writerow(pick.choices(CELLS, k=4 if pick.random() < 0.9 else pick.choice([2, 3, 5])))
        files.append((i, 2006, bytearray((HEADER + out.getvalue()).encode("gb2312"))))
    found = parse_coded_records(spark.createDataFrame(files, "file_id bigint, year int, content binary"), block_lines).collect()
    for i, _, content in files:
        rows, bad = expected(bytes(content))
        mine = [r for r in found if r.file_id == i]
        assert {r.line_no: (r.name3, r.code, r.revenue, r.expenditure) for r in mine if r.reason is None} == rows
        assert {r.line_no for r in mine if r.reason == "cell_count"} == bad and len(mine) == len(rows) + len(bad)


def test_coded_files_with_a_wrong_header_or_an_open_quote_go_to_quarantine(spark):
    # Made-up files.
    files = [(1, 2006, bytearray(b"code,name3\n1,2\n")), (2, 2006, bytearray((HEADER + 'a,1,2,3\n"b,1,2,3\nc,1,2,3\n').encode())), (3, 2006, bytearray(HEADER.encode())), (4, 2006, bytearray())]
    found = parse_coded_records(spark.createDataFrame(files, "file_id bigint, year int, content binary")).collect()
    assert sorted((r.file_id, r.line_no, r.reason, r.text) for r in found if r.reason) == [(1, 1, "bad_header", "1,2"), (2, 2, "unclosed_quote", '"b,1,2,3')]
    assert [(r.file_id, r.line_no, r.name3) for r in found if not r.reason] == [(2, 1, "a")]
