"""Raw CSV ingest, correction workbooks and the CSV export, on small made-up files."""

import io
import zipfile


from fiscalink.sources.ledger_csv import parse_ledger_csv
from fiscalink.sources.workbooks import read_correction_workbooks

MANIFEST = "file_id bigint, year int, layout string, encoding string"


def test_csv_ingest_layouts_and_quarantine(spark):
    # Made-up ledger files: a UTF-8 layout-A file with a title line, and a GB2312 layout-B
    # file with quoted cells, NA, padding, a short line and a line with a stray quote.
    a = "1993年 决算表\nid1993,province,city,name,county_type,revenue,expenditure\n7,甲省,NA,甲省,NA,1.5,2\n8,NA,x,\"乙市, 合计\",4.0,,3\n"
    b = (
        "province,city,name,county_type,revenue,expenditure\r\n"
        "北京,北京,合计,,900,901\r\n"
        "NA,NA, 东湖县 , 3 ,10,11\r\n"
        "NA,NA,短行\r\n"
        "NA,NA,\"坏,3,4,5,6\r\n"
    )
    raw = spark.createDataFrame(
        [(1, "a.csv", bytearray(a.encode("utf-8"))), (2, "b.csv", bytearray(b.encode("gb2312")))],
        "file_id bigint, path string, content binary",
    )
    manifest = spark.createDataFrame([(1, 1993, "A", "UTF-8"), (2, 2003, "B", "GB2312")], MANIFEST)
    rows, quarantine = parse_ledger_csv(raw, manifest)
    got = {(r.file_id, r.line_no): r for r in rows.collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (2, 2)}
    r = got[(1, 2)]
    assert (r.source_id, r.province, r.city, r.name, r.county_type, r.revenue, r.expenditure) == (8, None, "x", "乙市, 合计", 4, None, 3.0)
    assert got[(1, 1)].county_type is None and got[(1, 1)].year == 1993
    r = got[(2, 2)]
    assert (r.source_id, r.name, r.county_type, r.revenue) == (None, "东湖县", 3, 10.0)
    q = {(r.file_id, r.line_no): r.reason for r in quarantine.collect()}
    assert q == {(2, 3): "cell_count", (2, 4): "unbalanced_quotes"}


def test_csv_ingest_rejects_bad_header(spark):
    raw = spark.createDataFrame([(3, "c.csv", bytearray(b"a,b\n1,2\n"))], "file_id bigint, path string, content binary")
    manifest = spark.createDataFrame([(3, 2003, "B", "UTF-8")], MANIFEST)
    rows, quarantine = parse_ledger_csv(raw, manifest)
    assert rows.count() == 0
    assert [r.reason for r in quarantine.collect()] == ["bad_header"]


def workbook(first_rows, second_rows=None, shared=False):
    """A minimal .xlsx; the first sheet's rows are lists of cell texts (None for no cell)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings = []

    def sheet(rows):
        out = []
        for i, cells in enumerate(rows, start=1):
            cs = []
            for j, v in enumerate(cells):
                if v is None:
                    continue
                ref = f"{chr(65 + j)}{i}"
                if shared:
                    strings.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
            out.append(f'<row r="{i}">{"".join(cs)}</row>')
        return f'<worksheet {ns}><sheetData>{"".join(out)}</sheetData></worksheet>'

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheets = [sheet(first_rows)] + ([sheet(second_rows)] if second_rows else [])
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        entries = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>{entries}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, s in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", s)
        if shared:
            si = "".join(f"<si><t>{v}</t></si>" for v in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{si}</sst>")
    return bytearray(buf.getvalue())


def test_workbook_ingest(spark):
    # Made-up corrections: padded cells, a blank row, a repeated row, a half-filled row.
    first = [["name", "county"], [" 旧安县 ", "新安市"], [None, None], ["旧安县", "新安市"], ["甲县", " "]]
    books = [
        ("w1.xlsx", workbook(first, [["备注"], ["name", "county"], ["示例县", "示例市"]])),
        ("w2.xlsx", workbook([["county", "name"], ["乙市", "乙县"]], shared=True)),
        ("broken.xlsx", bytearray(b"not a zip file")),
    ]
    df = spark.createDataFrame(books, "path string, content binary")
    rows, quarantine = read_correction_workbooks(df)
    got = sorted((r.path, r.row_no, r.name, r.county) for r in rows.collect())
    assert got == [
        ("w1.xlsx", 2, "旧安县", "新安市"),
        ("w1.xlsx", 4, "旧安县", "新安市"),
        ("w1.xlsx", 5, "甲县", None),
        ("w2.xlsx", 2, "乙县", "乙市"),
    ]
    assert [r.path for r in quarantine.collect()] == ["broken.xlsx"]


def test_csv_files_on_disk_read_in_order(spark, scratch):
    # Made-up GB2312 ledger file written to disk, plus a file the manifest does not list.
    lines = ["province,city,name,county_type,revenue,expenditure"]
    lines += [f"NA,NA,东湖{i}县,4,{i},{i}" for i in range(1, 2001)]
    with open(f"{scratch}/ledger2003_a.csv", "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("gb2312"))
    with open(f"{scratch}/unlisted.csv", "wb") as fh:
        fh.write(b"a,b\n1,2\n")
    from fiscalink.sources.ledger_csv import read_ledger_csv_files, split_parsed_lines

    manifest = spark.createDataFrame(
        [(5, 2003, "B", "GB2312", "ledger2003_a.csv")], "file_id bigint, year int, layout string, encoding string, file_name string"
    )
    # Whole, and in splits of 5,000 bytes.
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    for split in (before, "5000"):
        spark.conf.set(setting, split)
        try:
            rows, quarantine = split_parsed_lines(read_ledger_csv_files(spark, scratch, manifest))
        finally:
            spark.conf.set(setting, before)
        got = sorted((r.line_no, r.name, r.revenue) for r in rows.collect())
        assert got == [(i, f"东湖{i}县", float(i)) for i in range(1, 2001)]
        assert quarantine.count() == 0


def _python_parse(content: bytes, layout: str, encoding: str):
    """A plain-Python reading of one delivered file, line by line, with the csv module."""
    import csv
    import math

    text = content.decode("gb2312" if encoding == "GB2312" else "utf-8", errors="replace")
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    skip = 1 if layout == "A" else 0
    width = 7 if layout == "A" else 6
    rows, bad = {}, set()

    def cell(v):
        v = v.strip(" \t\n\r\f\v")
        return None if v in ("", "NA") else v

    def number(v):
        try:
            return float(v) if v is not None else None
        except ValueError:
            return None

    for i, line in enumerate(lines[skip + 1 :], start=1):
        cells = next(csv.reader([line]))
        if len(cells) != width:
            bad.add(i)
            continue
        cells = [cell(c) for c in cells]
        source_id = None
        if layout == "A":
            source_id = int(number(cells[0])) if number(cells[0]) is not None else None
            cells = cells[1:]
        ct = number(cells[3])
        ct = int(ct) if ct is not None and not math.isnan(ct) and ct == int(ct) else None
        rows[i] = (source_id, cells[0], cells[1], cells[2], ct, number(cells[4]), number(cells[5]))
    return rows, bad


def test_csv_ingest_equals_python_reading(spark, data_dir):
    from fiscalink.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.1")
    rows, quarantine = parse_ledger_csv(t.ledger_csv, t.ledger_files)
    manifest = {r.file_id: (r.layout, r.encoding) for r in t.ledger_files.collect()}
    expected, expected_bad = {}, set()
    for f in t.ledger_csv.collect():
        layout, encoding = manifest[f.file_id]
        parsed, bad = _python_parse(bytes(f.content), layout, encoding)
        expected.update({(f.file_id, i): v for i, v in parsed.items()})
        expected_bad |= {(f.file_id, i) for i in bad}
    got = {
        (r.file_id, r.line_no): (r.source_id, r.province, r.city, r.name, r.county_type, r.revenue, r.expenditure)
        for r in rows.collect()
    }
    assert got == expected
    assert {(r.file_id, r.line_no) for r in quarantine.collect()} == expected_bad
