"""Plain-SQL statements of what the jobs return, written stage by stage over the tables
registered as views under their own names, for checking the Spark jobs against an
independent engine (DuckDB)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The years of each ledger layout, as the manifest lists them.
B_YEARS = "(SELECT year FROM ledger_files WHERE layout = 'B')"
C_YEARS = "(SELECT year FROM ledger_files WHERE layout = 'C')"

LINKED = (
    "year, province, prov_code, city, county, code, id_fiscal, file_id, line_no, name, county_type, "
    "city_fiscal, revenue, expenditure, match_stage"
)
STAGE = "year, province, prov_code, city, county, code, id_fiscal, name, county_type"
LEDGER = "year, id_fiscal, file_id, line_no, province, city, name, county_type, revenue, expenditure"


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    """A preamble file without its comment lines."""
    return "\n".join(line for line in _text(name).splitlines() if not line.startswith("--"))


def plain(name: str, **params) -> str:
    """The SQL text ``<name>.sql``, with ``{placeholders}`` filled when ``params`` are given."""
    text = _text(name)
    return text.format(**params) if params else text


def levels(years: str, layout_b: bool) -> str:
    """The ledger preamble as a WITH list (no leading WITH)."""
    return _body("_ledger_levels").format(years=years, layout_b="TRUE" if layout_b else "FALSE")


def linked(layout: str, years: str, final: str = f"SELECT {LINKED} FROM linked") -> str:
    """Linked county rows of a layout's ``years``, ending in ``final``."""
    pre = levels(years, layout == "B")
    text = _text(f"linked_counties_layout_{layout.lower()}")
    return text.replace("{preamble}", pre).replace("{final}", final)


def linked_counties_a(year: int) -> str:
    """Linked county rows of a layout-A year: its own levels under the stages of layout B. The
    stages tell rows apart by a number of their own, as printed ids repeat."""
    pre = levels(f"({year})", True).replace("\nlevels AS (", "\nunused_levels AS (").replace("\nprovs AS (", "\nunused_provs AS (")
    own = (
        f"levels AS (WITH {_body('_layout_a').format(year=year)} "
        f"SELECT {year} AS year, file_id * 10000000 + line_no AS id_fiscal, file_id, line_no, province, city, "
        "regexp_replace(name, '[^\u4e00-\u9fa5]', '', 'g') AS name, name AS raw_name, county_type AS ct, revenue, expenditure, level FROM levels_a), "
        f"provs AS (SELECT DISTINCT {year} AS year, province, prov_code FROM admin_codes WHERE province IS NOT NULL)"
    )
    columns = LINKED.replace("id_fiscal", "l.source_id AS id_fiscal").replace("file_id", "linked.file_id").replace("line_no", "linked.line_no")
    columns = ", ".join(c if "." in c else f"linked.{c}" for c in columns.split(", "))
    source = "(SELECT DISTINCT file_id, line_no, source_id FROM fiscal_ledger) l"
    final = f"SELECT {columns} FROM linked LEFT JOIN {source} ON l.file_id = linked.file_id AND l.line_no = linked.line_no"
    return _text("linked_counties_layout_b").replace("{preamble}", f"{pre},\n{own}").replace("{final}", final)


def _years(year: int | None, layout: str) -> str:
    if year is not None:
        return f"({year})"
    return B_YEARS if layout == "B" else C_YEARS


def linked_counties(layout: str, year: int | None = None) -> str:
    return linked(layout, _years(year, layout))


def stage_rows(layout: str, year: int, stage: int, with_city_fiscal: bool = False) -> str:
    cols = STAGE + (", city_fiscal" if with_city_fiscal else "")
    return linked(layout, f"({year})", f"SELECT {cols}, match_stage FROM linked WHERE match_stage = {stage}")


def repeated_codes(layout: str, year: int) -> str:
    final = (
        "SELECT year, code, n, id_fiscal, file_id, line_no, province, city, county, name, match_stage "
        "FROM (SELECT *, count(*) OVER (PARTITION BY year, code) AS n FROM linked) WHERE n > 1"
    )
    return linked(layout, f"({year})", final)


def repeated_ledger_rows(layout: str, year: int) -> str:
    final = (
        "SELECT year, id_fiscal, n, code, file_id, line_no, province, city, county, name, match_stage "
        "FROM (SELECT *, count(*) OVER (PARTITION BY year, id_fiscal) AS n FROM linked) WHERE n > 1"
    )
    return linked(layout, f"({year})", final)


def _all_linked() -> str:
    final = "SELECT * FROM linked"
    return f"(({linked('B', B_YEARS, final)}) UNION ALL ({linked('C', C_YEARS, final)}))"


def stage_counts() -> str:
    return (
        "SELECT year, match_stage, count(*) AS rows, "
        "count(*) FILTER (WHERE id_fiscal IS NOT NULL AND code IS NOT NULL) AS linked, "
        "count(*) FILTER (WHERE code IS NULL) AS ledger_only, "
        "count(*) FILTER (WHERE id_fiscal IS NULL) AS code_only, "
        "count(DISTINCT id_fiscal) AS distinct_ledger_rows "
        f"FROM {_all_linked()} GROUP BY year, match_stage"
    )


def unlinked_rows() -> str:
    return (
        "SELECT year, id_fiscal, file_id, line_no, match_stage, province, city, name, raw_name "
        f"FROM {_all_linked()} WHERE id_fiscal IS NOT NULL AND code IS NULL"
    )


def unused_codes() -> str:
    final = (
        "SELECT year, code, province, prov_code, city, county, pool FROM ("
        "  SELECT p.*, row_number() OVER (PARTITION BY year, code ORDER BY county NULLS LAST,"
        "         province NULLS LAST, prov_code, city NULLS LAST) AS rn"
        "  FROM pools p WHERE NOT EXISTS (SELECT 1 FROM linked u WHERE u.year = p.year AND u.code = p.code"
        "                                 AND u.id_fiscal IS NOT NULL)"
        ") WHERE rn = 1"
    )
    return f"({linked('B', B_YEARS, final)}) UNION ALL ({linked('C', C_YEARS, final)})"


def ledger_levels(layout: str, year: int | None = None, level: str | None = None) -> str:
    """Levelled ledger rows of a layout (one year, or all its years), optionally one level."""
    b = layout == "B"
    ct = "CASE WHEN level = 'city' THEN coalesce(ct, 9) ELSE ct END" if b else "ct"
    where = f" WHERE level = '{level}'" if level else ""
    cols = LEDGER.replace("county_type", f"{ct} AS county_type")
    tail = "" if level else ", level"
    return f"WITH {levels(_years(year, layout), b)} SELECT {cols}{tail} FROM levels{where}"


def county_rows_with_province(year: int) -> str:
    return (
        f"WITH {levels(f'({year})', True)} "
        "SELECT l.id_fiscal, l.file_id, l.line_no, p.province, p.prov_code, l.city, l.name, l.ct AS county_type "
        "FROM levels l JOIN provs p ON p.year = l.year AND substr(p.province, 1, 2) = substr(l.province, 1, 2) "
        "WHERE l.level = 'county'"
    )


def corrected_county_rows(year: int) -> str:
    return (
        f"WITH {levels(f'({year})', False)} "
        "SELECT l.id_fiscal, l.file_id, l.line_no, l.province, l.city, l.name, "
        "coalesce(a.county, l.name) AS county, l.ct AS county_type "
        "FROM levels l LEFT JOIN name_aliases a ON a.name IS NOT DISTINCT FROM l.name "
        "WHERE l.ct IN (3, 4)"
    )


def pooled_codes(year: int) -> str:
    return f"WITH {levels(f'({year})', True)} SELECT code, year, province, prov_code, city, county, pool FROM pools"


def stale_corrections() -> str:
    names = "SELECT name FROM levels WHERE level = 'county'"
    b = f"WITH {levels(B_YEARS, True)} {names}"
    c = f"WITH {levels(C_YEARS, False)} {names}"
    return (
        f"SELECT a.* FROM name_aliases a WHERE a.name IS NULL OR NOT EXISTS ("
        f"SELECT 1 FROM (({b}) UNION ALL ({c})) n WHERE n.name = a.name)"
    )


def _layout_a(year: int, final: str) -> str:
    return f"WITH {_body('_layout_a').format(year=year)} {final}"


def province_summary_a(year: int) -> str:
    return _layout_a(year, "SELECT * FROM summary_rows")


def provincial_table_a(year: int) -> str:
    return _layout_a(
        year,
        "SELECT file_id, line_no, source_id, province, city, name, label AS county_type, revenue, expenditure "
        "FROM summary_rows",
    )


def ledger_levels_a(year: int) -> str:
    return _layout_a(year, "SELECT * FROM levels_a")


def code_occurrences_a(year: int) -> str:
    return _layout_a(year, "SELECT * FROM occurrences")


def unmatched_county_rows_a(year: int) -> str:
    return _layout_a(
        year,
        "SELECT * FROM paired p WHERE NOT EXISTS (SELECT 1 FROM occurrences o WHERE o.occurrence = 'first' "
        "AND o.province IS NOT DISTINCT FROM p.province AND o.prov_code IS NOT DISTINCT FROM p.prov_code "
        "AND o.county IS NOT DISTINCT FROM p.name)",
    )


def homonym_county_rows_a(year: int) -> str:
    return _layout_a(
        year,
        "SELECT p.file_id, p.line_no, p.source_id, p.province, p.prov_code, p.city, p.name, o.code "
        "FROM paired p JOIN occurrences o ON o.occurrence = 'later' "
        "AND o.province IS NOT DISTINCT FROM p.province AND o.prov_code IS NOT DISTINCT FROM p.prov_code "
        "AND o.city IS NOT DISTINCT FROM p.city AND o.county IS NOT DISTINCT FROM p.name",
    )


def county_panel() -> str:
    d = plain("codes_with_detail_lines", year=0).replace("year = 0", "year IN (SELECT year FROM ledger_files WHERE layout = 'D')")
    linked_rows = _all_linked()[1:-1]
    text = _text("county_panel")
    return text.replace("{linked}", linked_rows).replace("{layout_d}", d)
