"""Reports and repairs against plain Python versions, over whole tables and made-up rows."""

import datetime
import math
import re
import statistics
from collections import defaultdict

import pandas as pd
import pytest

from fiscalink.operators import corrections as C
from fiscalink.operators.regions import region_report, unit_errors
from fiscalink.operators.revisions import revision_changes, totals_as_known
from fiscalink.operators.settled import level_totals_check, repaired_ledger
from fiscalink.plans import queries as Q
from tests.helpers import FILES_SCHEMA, LEDGER_SCHEMA, rows_of, spark_rows

TABLES = ["odd", "sf0.01"]
SETTLED = "file_id bigint, line_no bigint, year int, province string, city string, name string, county_type string, revenue double, expenditure double"
MONEY = ("revenue", "expenditure")


def han(text):
    return None if text is None else re.sub("[^一-龥]", "", text)


def lines_of(df):
    """Plain rows of a ledger by file, each line once, in line order; missing values are None."""
    files = defaultdict(dict)
    for r in df.collect():
        files[r.file_id][r.line_no] = r.asDict()
    return {f: [rows[n] for n in sorted(rows)] for f, rows in files.items()}


def total_groups(rows):
    """(total, its parts, is it provincial) of one file; parts of provincial totals hold city totals too."""
    totals = [i for i, r in enumerate(rows) if re.search("(合计|小计|总计)$", han(r["name"]) or "")]
    out = []
    for k, i in enumerate(totals):
        end = totals[k + 1] if k + 1 < len(totals) else len(rows)
        parts, provincial = rows[i + 1 : end], rows[i]["province"] is not None
        if provincial:
            for j in totals[k + 1 :]:
                if rows[j]["province"] is not None:
                    break
                parts.append(rows[j])
        out.append((rows[i], parts, provincial))
    return out


def agree(total, parts):
    return abs(round(total - parts, 2)) <= 0.5


def plain_check(files):
    out = []
    for rows in files.values():
        for total, parts, provincial in total_groups(rows):
            above = [r["province"] for r in rows if r["line_no"] <= total["line_no"] and r["province"] is not None]
            line = [total["file_id"], total["line_no"], total["year"], "province" if provincial else "city", above[-1] if above else None,
                    re.sub("(合计|小计|总计)$", "", han(total["name"])) or None, len(parts)]
            for m in MONEY:
                s = math.fsum(p[m] or 0 for p in parts)
                line += [total[m], s, None if total[m] is None else agree(total[m], s)]
            out.append(line)
    return out


def plain_repair(files):
    for rows in files.values():
        groups = total_groups(rows)
        for r in rows:
            r.update({f"{m}_fault": None for m in MONEY})
        for total, parts, _ in [g for g in groups if not g[2]] + [g for g in groups if g[2]]:
            for m in MONEY if parts else ():
                figures = [total, *parts]
                empty = [f for f in figures if f[m] is None]
                s = math.fsum(p[m] or 0 for p in parts)
                if len(empty) == 1:
                    empty[0][m], empty[0][f"{m}_fault"] = round(s if empty[0] is total else total[m] - s, 2), "missing"
                elif not empty and not agree(total[m], s):
                    fit = [f for f in figures if (agree(f[m] / 1000, s) if f is total else agree(total[m], s - f[m] + f[m] / 1000))]
                    if len(fit) == 1:
                        fit[0][m], fit[0][f"{m}_fault"] = fit[0][m] / 1000, "unit"
    columns = ["file_id", "line_no", "year", "province", "city", "name", "county_type", "revenue", "revenue_fault", "expenditure", "expenditure_fault"]
    return [[r[c] for c in columns] for rows in files.values() for r in rows]


def same(df, want):
    assert spark_rows(df) == rows_of(pd.DataFrame(want, columns=df.columns, dtype=object))


@pytest.mark.parametrize("table", TABLES)
def test_totals_and_repairs_over_whole_tables(spark, data_dir, table):
    ledger = spark.read.parquet(f"{data_dir}/{table}/settled_ledger.parquet")
    same(Q.ledger_level_totals_check(spark, f"{data_dir}/{table}"), plain_check(lines_of(ledger)))
    same(Q.settled_ledger_repair(spark, f"{data_dir}/{table}"), plain_repair(lines_of(ledger)))


def test_totals_across_blocks_of_two_lines(spark):
    # Made-up file: a total short of a thousandfold part, one with a missing part, one without parts, and a line before any total.
    rows = [("甲省", None, "甲省", None), ("甲", "甲", "合计", 66.0), (None, "x", "乙市小计", 30.0), (None, None, "丙县", 10000.0), (None, None, "丁县*", 20.0),
            (None, "x", "戊市总 计", None), (None, None, "己县", 36.0), (None, "x", "庚市合计", None), (None, None, None, None), (None, None, "辛县", None)]
    rows = [(1, i, 2003, p, c, n, None, m, m) for i, (p, c, n, m) in enumerate(rows, 1)]
    ledger = spark.createDataFrame(rows + rows[2:4], SETTLED)
    found = {r.line_no: r for r in level_totals_check(ledger, block_lines=2).collect()}
    assert [(n, r.level, r.city, r.parts, r.parts_revenue, r.revenue_agrees) for n, r in sorted(found.items())] == [
        (2, "province", None, 3, 30.0, False), (3, "city", "乙市", 2, 10020.0, False), (6, "city", "戊市", 1, 36.0, None), (8, "city", "庚市", 2, 0.0, None)]
    mended = {r.line_no: (r.revenue, r.revenue_fault) for r in repaired_ledger(ledger, block_lines=2).collect()}
    assert mended[4] == (10.0, "unit") and mended[6] == (36.0, "missing") and mended[8] == (0.0, "missing") and mended[9] == (None, None)
    same(repaired_ledger(ledger, block_lines=2), plain_repair(lines_of(ledger)))


def plain_changes(files, manifest):
    def named(rows):
        seen, out = defaultdict(int), {}
        for r in rows:
            name = han(r["name"]) or ""
            seen[name] += 1
            out[name, seen[name]] = r
        return out

    out = []
    for f in manifest:
        if f["supersedes"] is None:
            continue
        new, old = named(files.get(f["file_id"], [])), named(files.get(f["supersedes"], []))
        for key in new.keys() | old.keys():
            n, o = new.get(key, {}), old.get(key, {})
            equal = all(n.get(m) == o.get(m) or str(n.get(m)) == str(o.get(m)) == "nan" for m in MONEY)
            if not (n and o and equal):
                out.append([f["file_id"], f["supersedes"], f["year"], *key, "added" if not o else "dropped" if not n else "changed", o.get("line_no"), n.get("line_no"),
                            *[side.get(m) for m in MONEY for side in (o, n)]])
    return out


@pytest.mark.parametrize("table", TABLES)
def test_revision_changes_over_whole_tables(spark, data_dir, table):
    ledger, files = (spark.read.parquet(f"{data_dir}/{table}/{t}.parquet") for t in ("fiscal_ledger", "ledger_files"))
    same(Q.ledger_revision_changes(spark, f"{data_dir}/{table}"), plain_changes(lines_of(ledger), [r.asDict() for r in files.collect()]))


def _file(file_id, year, received, supersedes=None, layout="B"):
    return (file_id, year, layout, f"f{file_id}", "UTF-8", None, datetime.datetime(received, 12, 31, 23, tzinfo=datetime.timezone.utc), supersedes, 0)


def test_revisions_of_repeated_names_and_missing_money(spark):
    nan = float("nan")
    rows = [(1, 1, "甲 县", 1.0, nan), (1, 2, "甲县", 2.0, None), (1, 3, None, 3.0, 3.0), (1, 4, "乙县", 4.0, 4.0),
            (2, 5, "甲县*", 1.0, nan), (2, 6, "甲县", 2.5, None), (2, 7, "甲县", 2.0, None), (2, 8, "12", 3.0, 3.0), (2, 8, "12", 3.0, 3.0)]
    ledger = spark.createDataFrame([(f, n, 2003, None, None, name, "4", r, e, None, None) for f, n, name, r, e in rows], LEDGER_SCHEMA)
    files = spark.createDataFrame([_file(1, 2003, 2004), _file(2, 2003, 2005, 1), _file(3, 2003, 2006, 2)], FILES_SCHEMA)
    found = revision_changes(ledger, files, block_lines=2)
    assert sorted(tuple(r)[:8] for r in found.where("file_id = 2").collect()) == [
        (2, 1, 2003, "乙县", 1, "dropped", 4, None), (2, 1, 2003, "甲县", 2, "changed", 2, 6), (2, 1, 2003, "甲县", 3, "added", None, 7)]
    assert [r.change for r in found.where("file_id = 3").collect()] == ["dropped"] * 4


def plain_known(files, manifest):
    by_id = {f["file_id"]: f for f in manifest}
    replaced = defaultdict(set)  # file -> years in which a file that replaces it came in
    for f in manifest:
        back, seen = f["supersedes"], set()
        while back is not None and back not in seen:
            seen.add(back)
            replaced[back].add(f["received_at"].year)
            back = by_id[back]["supersedes"] if back in by_id else None
    groups = defaultdict(lambda: [set(), 0, [], []])
    for f in manifest:
        if f["layout"] not in ("B", "C"):
            continue
        for as_of in {g["received_at"].year for g in manifest if g["year"] == f["year"] and g["layout"] in ("B", "C")}:
            if f["received_at"].year > as_of or any(y <= as_of for y in replaced[f["file_id"]]):
                continue
            province = None
            for r in files.get(f["file_id"], []):
                province = r["province"] if r["province"] is not None else province
                if re.fullmatch(r"\s*0*[34](\.0*)?\s*", r["county_type"] or "", re.A):
                    g = groups[f["year"], as_of, province and province[:2]]
                    g[0].add(f["file_id"])
                    g[1] += 1
                    g[2].append(r["revenue"])
                    g[3].append(r["expenditure"])
    total = lambda money: math.fsum(m for m in money if m is not None) if any(m is not None for m in money) else None
    return [[*key, len(g[0]), g[1], total(g[2]), total(g[3])] for key, g in groups.items()]


@pytest.mark.parametrize("table", TABLES)
def test_totals_as_known_over_whole_tables(spark, data_dir, table):
    ledger, files = (spark.read.parquet(f"{data_dir}/{table}/{t}.parquet") for t in ("fiscal_ledger", "ledger_files"))
    same(Q.county_totals_as_known(spark, f"{data_dir}/{table}"), plain_known(lines_of(ledger), [r.asDict() for r in files.collect()]))


def test_totals_as_known_follow_chains_forks_and_late_files(spark):
    ledger = [(f, n, 2003, "甲省" if n == 1 else None, None, "x", "4.0" if n > 1 else None, 10.0 * f, None, None, None) for f in range(1, 7) for n in (1, 2, 3)]
    manifest = [_file(1, 2003, 2003), _file(2, 2003, 2005, 1), _file(3, 2003, 2004, 2), _file(4, 2003, 2006, 1), _file(5, 2003, 2003), _file(6, 2002, 2004, 5, "D")]
    ledger, files = spark.createDataFrame(ledger, LEDGER_SCHEMA), spark.createDataFrame(manifest, FILES_SCHEMA)
    found = totals_as_known(ledger, files, block_lines=2)
    same(found, plain_known(lines_of(ledger), [r.asDict() for r in files.collect()]))
    assert {r.as_of: r.files for r in found.collect()} == {2003: 2, 2004: 1, 2005: 1, 2006: 2}


def test_region_report_counts_a_line_once_per_region(spark):
    schema = "year int, code bigint, province string, city string, file_id bigint, line_no bigint, revenue double, expenditure double"
    rows = [(2003, 1, "甲", "一", 1, 1, 5.0, 10.0), (2003, 2, "甲", "二", 1, 1, 5.0, 10.0), (2003, 3, "甲", "二", 1, 1, 5.0, 10.0), (2003, 3, "甲", "二", 1, 2, None, 0.0), (2003, 4, None, None, 2, 1, None, None)]
    found = {(r.level, r.province, r.city): tuple(r)[4:] for r in region_report(spark.createDataFrame(rows, schema)).collect()}
    assert found == {("city", "甲", "一"): (1, 1, 5.0, 10.0, 0.5), ("city", "甲", "二"): (2, 2, 5.0, 10.0, 0.5), ("city", None, None): (1, 1, None, None, None),
                     ("province", "甲", None): (3, 2, 5.0, 10.0, 0.5), ("province", None, None): (1, 1, None, None, None), ("country", None, None): (4, 3, 5.0, 10.0, 0.5)}


def test_unit_errors_compare_with_the_other_years(spark, data_dir):
    lines = Q._coded_lines(Q.tables(spark, f"{data_dir}/sf0.01"))
    rows = {(r.year, r.code, r.file_id, r.line_no): (r.revenue, r.expenditure) for r in lines.collect()}
    by_code = defaultdict(list)
    for (year, code, *_), money in rows.items():
        by_code[code].append((year, money))
    want = []
    for (year, code, *line), money in rows.items():
        out, any_suspect = [year, code, *line], False
        for i in (0, 1):
            others = [m[i] for y, m in by_code[code] if y != year and m[i] is not None and m[i] > 0]
            usual = statistics.median(others) if others else None
            suspect = usual is not None and money[i] is not None and money[i] > usual * math.sqrt(1000)
            out += [money[i], usual, suspect]
            any_suspect |= suspect
        want += [out] if any_suspect else []
    assert want
    same(unit_errors(lines), want)


def test_corrections_in_force_take_the_newest(spark):
    day = lambda n: datetime.datetime(2005, 1, n)
    rows = [("甲县", "乙县", day(1)), ("甲 县", "丙县", day(2)), ("甲县", "丙县*", day(2)), ("甲县", "丁县", None), ("戊县", "一县", day(3)), ("戊县", "二县", day(3)), ("戊县", "一县", day(1)),
            ("己县", "三县", None), ("己县", "三县", None), ("x", "三县", day(1)), ("庚县", None, day(1)), (None, "三县", day(1))]
    found = C.corrections_in_force(spark.createDataFrame(rows, "name string, county string, corrected_at timestamp"))
    assert sorted(map(tuple, found.collect())) == sorted([("甲县", "丙县", False, day(2), 4, 3), ("戊县", None, True, day(3), 3, 2), ("己县", "三县", False, None, 2, 1)])


def test_correction_candidates_rank_by_distance(spark):
    unlinked = spark.createDataFrame([(2003, "甲省", n, f, line) for n, f, line in [("东湖旧县", 1, 1), ("东湖旧县", 1, 1), ("东湖旧县", 2, 1), ("东", 1, 2), (None, 1, 3), ("西岭", 1, 4)]],
                                     "year int, province string, name string, file_id bigint, line_no bigint")
    unused = spark.createDataFrame([(2003, "甲省", code, "市", county) for code, county in [(1, " 东湖县"), (2, "东湖新县"), (3, "东湖"), (4, "东"), (5, None), (6, "北山县")]] + [(2002, "甲省", 7, "市", "东湖旧县"), (2003, "乙省", 8, "市", "东湖旧县")],
                                   "year int, province string, code bigint, city string, county string")
    found = C.correction_candidates(unlinked, unused).collect()
    assert sorted((r.name, r.code, r.county, r.distance, r.ledger_lines, r["rank"]) for r in found) == [
        ("东湖旧县", 1, " 东湖县", 1, 2, 1), ("东湖旧县", 2, "东湖新县", 1, 2, 1), ("东湖旧县", 3, "东湖", 2, 2, 3)]


def test_recovered_codes_are_given_once(spark, data_dir):
    table = f"{data_dir}/odd"
    ledger = [r for r in spark.read.parquet(f"{table}/coded_ledger.parquet").collect() if r.year == 2006]
    codes = {tuple(r) for r in spark.read.parquet(f"{table}/admin_codes.parquet").where("year = 2006").select("code", "province", "county").collect()}
    known, carried = {c for c, *_ in codes}, {r.code for r in ledger}
    provinces = defaultdict(set)
    for r in ledger:
        provinces[r.file_id] |= {p for c, p, _ in codes if c == r.code and p is not None}
    fits = {}
    for r in ledger:
        if r.name3 is not None and not re.search("本级|[总合小]计", r.name3) and r.code not in known:
            name = han(r.name3)
            fits[r] = {c for c, p, county in codes if name and c not in carried and p in provinces[r.file_id] and han(county) == name}
    only = lambda r: next(iter(fits[r])) if len(fits[r]) == 1 and sum(fits[r] <= f for f in fits.values() if fits[r] & f) == 1 else None
    assert fits
    same(Q.coded_ledger_code_recovery(spark, table), [[r.file_id, r.line_no, r.year, r.name3, r.code, len(fits[r]), only(r)] for r in fits])
