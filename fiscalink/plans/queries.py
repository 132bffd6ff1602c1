"""The catalogue of jobs, each a function of (spark, folder) returning a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Jobs that process "a year" use the
year given, defaulting to the year each layout is best known for: layout A 1993,
layout B 2003, layout C 2004, layout D 2006. Jobs named for all years process every
year of their layout found in the manifest, in one Spark job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalink.functions.names import keep_han
from fiscalink.operators import audit, corrections, revisions, settled
from fiscalink.operators import codes as codes_ops
from fiscalink.operators.codes import clean_code_list, code_occurrence_split, code_pools, code_rows, code_snapshot, stored_pools
from fiscalink.operators.hierarchy import LEDGER_COLUMNS, city_from_prefecture, coded_ledger_kind, heading_rows_dropped
from fiscalink.operators.linkage import LINKED_COLUMNS
from fiscalink.operators.manifest import supersede_chain
from fiscalink.operators.ordered import BLK, line_blocks, order_pass
from fiscalink.operators.regions import LINKED, region_report, unit_errors
from fiscalink.operators.relational import union_all_by_name
from fiscalink.plans import layouts as L
from fiscalink.session import apply_job_defaults, checkpointed, shared_scratch, stored
from fiscalink.sources.coded_csv import OUTPUT_COLUMNS as CODED_CSV_COLUMNS
from fiscalink.sources.coded_csv import parse_coded_records
from fiscalink.sources.ledger_csv import OUTPUT_COLUMNS as CSV_COLUMNS
from fiscalink.sources.ledger_csv import parse_ledger_lines, read_ledger_csv_files, split_parsed_lines
from fiscalink.sources.tables import Tables, layout_years
from fiscalink.sources.workbooks import append_new_corrections, parse_workbooks, split_workbook_rows
from fiscalink.streaming.upsert import land_by_arrival, upsert_current

YEAR_A, YEAR_B, YEAR_C, YEAR_D = 1993, 2003, 2004, 2006
# Corrections with several counties are applied as given; alias_key_validation reports them.
ON_CONFLICT = "proceed"


def tables(spark: SparkSession, folder: str) -> Tables:
    apply_job_defaults(spark)
    return Tables(spark, folder)


def _run_year(t: Tables, year: int, only: int | None = None) -> DataFrame:
    """Linked county rows of a layout-B or layout-C year, chosen by the manifest."""
    run = L.run_c if year in layout_years(t.ledger_files, "C") else L.run_b
    return run(t, [year], ON_CONFLICT, only=only)


def _linked_years(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Linked county rows of all layout-B and layout-C years, and the pooled codes of these years."""
    b, c = layout_years(t.ledger_files, "B"), layout_years(t.ledger_files, "C")
    pools = stored_pools(t.admin_codes, b + c)
    return union_all_by_name([run(t, years, ON_CONFLICT, pools=pools) for run, years in ((L.run_b, b), (L.run_c, c)) if years]), pools


def _all_linked(t: Tables) -> DataFrame:
    return _linked_years(t)[0]


def _coded_lines(t: Tables) -> DataFrame:
    """Every linked pair of a code and a ledger line, of all years and layouts B, C and D."""
    lines = lambda df: df.where("code is not null and file_id is not null").select(*LINKED)
    # The linkage stores its own rows.
    return union_all_by_name([lines(_all_linked(t)), stored(lines(L.run_d(t, [YEAR_D])["linked"]), "coded-lines")])


def _blocked_all(t: Tables) -> DataFrame:
    """Every ledger line (all files, superseded or not), tagged with its block; the order
    pass keeps each line once."""
    return line_blocks(t.fiscal_ledger)


# ---------------------------------------------------------------- cleaning steps


def ledger_without_headings(spark, folder, variant: str = "B") -> DataFrame:
    """Ledger rows left after removing heading rows, unchanged."""
    ledger = tables(spark, folder).fiscal_ledger
    cols = ["file_id", "line_no", "year", "province", "city", "name", "county_type", "revenue", "expenditure"]
    return heading_rows_dropped(ledger, variant).select(*cols)


def ledger_name_cleaning(spark, folder) -> DataFrame:
    """Place names reduced to the basic Han block."""
    ledger = tables(spark, folder).fiscal_ledger
    return ledger.select("file_id", "line_no", "name", keep_han(F.col("name")).alias("clean_name"))


def prefecture_cities(spark, folder) -> DataFrame:
    """City cells replaced by the prefecture found at the start of the cleaned name."""
    ledger = tables(spark, folder).fiscal_ledger
    new_city = city_from_prefecture(F.col("city"), keep_han(F.col("name")))
    return ledger.select("file_id", "line_no", "city", "name", new_city.alias("new_city"))


def hierarchy_fill_down(spark, folder) -> DataFrame:
    """Province and city carried down within each file, in line order."""
    rows = _blocked_all(tables(spark, folder)).select("file_id", "line_no", BLK, "year", "province", "city")
    filled = order_pass(rows, fill=["province", "city"], id_scope=())
    return filled.select(
        "file_id", "line_no", F.col("province").alias("filled_province"), F.col("city").alias("filled_city")
    )


def ledger_row_ids(spark, folder) -> DataFrame:
    """Dense 1-based row ids per year in (file_id, line_no) order."""
    rows = _blocked_all(tables(spark, folder)).select("year", "file_id", "line_no", BLK)
    return order_pass(rows, id_col="id_fiscal").select("year", "file_id", "line_no", "id_fiscal")


def county_type_validation(spark, folder) -> DataFrame:
    """Type cells that are not clean integers."""
    return audit.county_type_issues(tables(spark, folder).fiscal_ledger)


# ---------------------------------------------------------------- levels


def ledger_levels_layout_b(spark, folder, year: int = YEAR_B) -> DataFrame:
    return L.public_levels(L.levels_b(tables(spark, folder), [year]))


def ledger_levels_layout_c(spark, folder, year: int = YEAR_C) -> DataFrame:
    return L.public_levels(L.levels_c(tables(spark, folder), [year]))


def province_summary_layout_a(spark, folder, year: int = YEAR_A) -> DataFrame:
    return L.run_a(tables(spark, folder), [year])["summary"].drop("year")


def ledger_levels_layout_a(spark, folder, year: int = YEAR_A) -> DataFrame:
    return L.run_a(tables(spark, folder), [year])["levels"].drop("year")


def coded_ledger_subtotal_split(spark, folder) -> DataFrame:
    ledger = tables(spark, folder).coded_ledger
    return ledger.select("file_id", "line_no", "name3", "code", coded_ledger_kind(F.col("name3")).alias("kind"))


# ---------------------------------------------------------------- codes


def pooled_codes(spark, folder, year: int = YEAR_B) -> DataFrame:
    t = tables(spark, folder)
    return code_pools(code_rows(t.admin_codes, [year]))


def code_occurrence_split_layout_a(spark, folder, year: int = YEAR_A) -> DataFrame:
    t = tables(spark, folder)
    return code_occurrence_split(t.admin_codes.where(F.col("year") == year))


def county_rows_with_province(spark, folder, year: int = YEAR_B) -> DataFrame:
    t = tables(spark, folder)
    codes = code_snapshot(t.admin_codes, [year])
    rows = L.county_rows_b(L.levels_b(t, [year]), codes)
    return rows.select("id_fiscal", "file_id", "line_no", "province", "prov_code", "city", "name", "county_type")


def corrected_county_rows(spark, folder, year: int = YEAR_C) -> DataFrame:
    t = tables(spark, folder)
    rows = L.alias_application(L.levels_c(t, [year]), t.name_aliases)
    return rows.select(
        "id_fiscal", "file_id", "line_no", "province", "city", "name", F.col("target").alias("county"), "county_type"
    )


def alias_key_validation(spark, folder) -> DataFrame:
    return audit.alias_conflicts(tables(spark, folder).name_aliases)


# ---------------------------------------------------------------- linkage


def _stage(spark, folder, stage: int, year: int, with_city_fiscal: bool = False) -> DataFrame:
    return L.stage_rows(_run_year(tables(spark, folder), year, only=stage), stage, with_city_fiscal)


def match_municipal(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 0, year)


def match_autonomous(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 1, year)


def match_banner(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 2, year)


def match_homonym(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 3, year)


def match_lookalike(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 4, year)


def match_plain(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 5, year)


def match_residual_alias(spark, folder, year: int = YEAR_B) -> DataFrame:
    return _stage(spark, folder, 6, year, with_city_fiscal=True)


def match_residual_strict(spark, folder, year: int = YEAR_C) -> DataFrame:
    return _stage(spark, folder, 6, year)


# ---------------------------------------------------------------- audits


def audit_repeated_codes(spark, folder, year: int = YEAR_B) -> DataFrame:
    return audit.repeated_codes(_run_year(tables(spark, folder), year))


def audit_repeated_rows(spark, folder, year: int = YEAR_B) -> DataFrame:
    return audit.repeated_ledger_rows(_run_year(tables(spark, folder), year))


def audit_unmatched_layout_a(spark, folder, year: int = YEAR_A) -> DataFrame:
    return L.run_a(tables(spark, folder), [year])["unmatched"]


def audit_homonym_layout_a(spark, folder, year: int = YEAR_A) -> DataFrame:
    return L.run_a(tables(spark, folder), [year])["homonym"]


def match_stage_counts(spark, folder) -> DataFrame:
    return audit.match_stage_counts(_all_linked(tables(spark, folder)))


def unlinked_county_rows(spark, folder) -> DataFrame:
    return audit.unlinked_county_rows(_all_linked(tables(spark, folder)))


def codes_without_ledger_row(spark, folder) -> DataFrame:
    linked, pools = _linked_years(tables(spark, folder))
    return audit.codes_without_ledger_row(pools, linked)


def correction_candidates(spark, folder) -> DataFrame:
    """Codes that the unlinked ledger names may stand for, closest first."""
    linked, pools = _linked_years(tables(spark, folder))
    return corrections.correction_candidates(audit.unlinked_county_rows(linked), audit.codes_without_ledger_row(pools, linked))


def corrections_in_force(spark, folder) -> DataFrame:
    """One correction for each ledger name, from the correction table and all workbooks."""
    t = tables(spark, folder)
    books, _ = split_workbook_rows(parse_workbooks(t.alias_workbooks))
    books = books.join(t.alias_workbooks.select("path", F.col("modified_at").alias("corrected_at")), "path")
    table = t.name_aliases.select("name", "county", F.col("entered_at").alias("corrected_at"))
    return corrections.corrections_in_force(table.unionByName(books.select("name", "county", "corrected_at")))


def coded_ledger_code_recovery(spark, folder, year: int = YEAR_D) -> DataFrame:
    """Codes found by name for the detail lines that carry none or an unknown one."""
    t = tables(spark, folder)
    ledger = t.coded_ledger.where(F.col("year") == year)
    detail = ledger.where(coded_ledger_kind(F.col("name3")) == "detail")
    return corrections.recovered_codes(ledger, detail, code_snapshot(t.admin_codes, [year]))


def ledger_level_totals_check(spark, folder) -> DataFrame:
    """Every total of the settled ledgers against the rows beneath it."""
    return settled.level_totals_check(tables(spark, folder).settled_ledger)


def settled_ledger_repair(spark, folder) -> DataFrame:
    """The settled ledgers with money restored where the totals show what it must be."""
    return settled.repaired_ledger(tables(spark, folder).settled_ledger)


def ledger_revision_changes(spark, folder) -> DataFrame:
    """What each corrected file changed against the one it supersedes."""
    t = tables(spark, folder)
    return revisions.revision_changes(t.fiscal_ledger, t.ledger_files)


def county_totals_as_known(spark, folder) -> DataFrame:
    """County money by ledger year and province, as known at each year's end."""
    t = tables(spark, folder)
    return revisions.totals_as_known(t.fiscal_ledger, t.ledger_files)


def stale_aliases(spark, folder) -> DataFrame:
    t = tables(spark, folder)
    names = L.cleaned_county_names(t, layout_years(t.ledger_files, "B"), layout_years(t.ledger_files, "C"))
    return audit.stale_aliases(t.name_aliases, names)


def distinct_county_names_approx(spark, folder) -> DataFrame:
    t = tables(spark, folder)
    rows = L.cleaned_county_names(t, layout_years(t.ledger_files, "B"), layout_years(t.ledger_files, "C"))
    return audit.distinct_names_estimate(rows)


def coded_ledger_unknown_codes(spark, folder) -> DataFrame:
    return L.coded_ledger_unknown_codes(tables(spark, folder))


def ledger_file_reconciliation(spark, folder) -> DataFrame:
    t = tables(spark, folder)
    return audit.ledger_file_reconciliation(t.ledger_files, t.fiscal_ledger, t.coded_ledger)


def file_supersede_chain(spark, folder) -> DataFrame:
    return supersede_chain(tables(spark, folder).ledger_files)


# ---------------------------------------------------------------- ingest, upsert, export


def alias_workbook_ingest(spark, folder, out: str | None = None) -> DataFrame:
    """Read every correction workbook's first sheet: corrections are appended to the
    alias table ``out/aliases`` (rows of a (path, row_no) already there are not added
    again, so a rerun adds nothing) and unreadable workbooks go to ``out/quarantine``.
    Returns this run's corrections."""
    root = out or shared_scratch(spark, "alias_workbooks")
    parsed = parse_workbooks(tables(spark, folder).alias_workbooks).persist(StorageLevel.MEMORY_AND_DISK)
    corrections, quarantine = split_workbook_rows(parsed)
    result = checkpointed(corrections)
    append_new_corrections(result, f"{root}/aliases")
    quarantine.write.mode("append").parquet(f"{root}/quarantine")
    parsed.unpersist()
    return result


def ledger_upsert_current(spark, folder, table_path: str | None = None) -> DataFrame:
    """The current-rows table, merged into ``table_path`` (a new shared folder by default)."""
    t = tables(spark, folder)
    path = table_path or shared_scratch(spark, "current_ledger")
    return upsert_current(spark, t.fiscal_ledger, t.ledger_files, path)


def ledger_file_stream_upsert(spark, folder) -> DataFrame:
    """The current-rows table as the stream leaves it after all files have arrived in order."""
    t = tables(spark, folder)
    root = shared_scratch(spark, "ledger-stream")
    return land_by_arrival(spark, t.fiscal_ledger, t.ledger_files, f"{root}/landing", f"{root}/current", f"{root}/checkpoint")


def county_unit_errors(spark, folder) -> DataFrame:
    """Linked money that looks a thousand times too large beside the code's other years."""
    return unit_errors(_coded_lines(tables(spark, folder)))


def linked_county_panel(spark, folder) -> DataFrame:
    """Per code and year, across every layout-B, C and D year: linked ledger lines,
    lines shared with another code, and their revenue and expenditure."""
    t = tables(spark, folder)
    d_years = layout_years(t.ledger_files, "D")
    linked_d = L.run_d(t, d_years)["linked"] if d_years else None
    linked_bc = _all_linked(t)
    if linked_d is None:
        linked_d = linked_bc.select("year", "code", "file_id", "line_no", "revenue", "expenditure").limit(0)
    return L.county_panel(linked_bc, linked_d)


def code_renames(spark, folder) -> DataFrame:
    """Codes whose county names change between the code's yearly snapshots."""
    return codes_ops.code_renames(tables(spark, folder).admin_codes)
