"""Ingest of correction workbooks (.xlsx) stored as bytes, one row per file.

Spark has no spreadsheet source, so each workbook is opened inside a task by
``mapInPandas`` with the standard library (a workbook is a zip of XML parts). Only the
first sheet counts; its first row names the ``name`` and ``county`` columns.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fiscalink.session import checkpointed

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "path string, row_no int, name string, county string, error string"


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{MAIN}t"))


def _column(ref: str) -> str:
    return re.sub(r"[0-9]+", "", ref or "")


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = book.find(f"{MAIN}sheets/{MAIN}sheet")
    rid = first.get(f"{REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _sheet_rows(content: bytes) -> Iterator[tuple[int, dict[str, str]]]:
    """(row number, {column letter: cell text}) for every row of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.iter(f"{MAIN}si")]
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    for row in sheet.iter(f"{MAIN}row"):
        cells = {}
        for c in row.iter(f"{MAIN}c"):
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find(f"{MAIN}v")
                value = None if v is None else (v.text or "")
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[_column(c.get("r"))] = value
        yield int(row.get("r")), cells


def _clean(value):
    if value is None:
        return None
    value = value.strip()
    return value or None


def _parse(path: str, content: bytes) -> list[dict]:
    rows = iter(_sheet_rows(content))
    try:
        _, header = next(rows)
    except StopIteration:
        raise ValueError("empty first sheet")
    names = {(_clean(v) or ""): k for k, v in header.items()}
    if "name" not in names or "county" not in names:
        raise ValueError("header lacks name and county")
    out = []
    for row_no, cells in rows:
        if not any(_clean(v) for v in cells.values()):
            continue
        out.append(
            {
                "path": path,
                "row_no": row_no,
                "name": _clean(cells.get(names["name"])),
                "county": _clean(cells.get(names["county"])),
                "error": None,
            }
        )
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                out.extend(_parse(path, bytes(content)))
            except Exception as exc:
                out.append({"path": path, "row_no": None, "name": None, "county": None, "error": f"{type(exc).__name__}: {exc}"})
        yield pd.DataFrame(out, columns=["path", "row_no", "name", "county", "error"]).astype({"row_no": "Int32"})


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """First-sheet rows of every workbook (path, row_no, name, county, error); a workbook
    that cannot be read gives one row with its ``error``."""
    # Ship the parser with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return workbooks.select("path", "content").mapInPandas(_parse_batches, ROW_SCHEMA)


def split_workbook_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    corrections = parsed.where("error IS NULL").drop("error")
    quarantine = parsed.where("error IS NOT NULL").select("path", "error")
    return corrections, quarantine


def read_correction_workbooks(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the first sheet of every workbook, and the workbooks that could not be read.

    ``workbooks``: path, content (bytes). Returns ``(corrections, quarantine)`` where
    corrections are path, row_no, name, county (trimmed; blank is null; repeats kept)."""
    return split_workbook_rows(parse_workbooks(workbooks))


def append_new_corrections(corrections: DataFrame, table_path: str) -> None:
    """Append corrections to the alias table at ``table_path``, skipping (path, row_no)
    keys the table already holds."""
    spark = corrections.sparkSession
    try:
        existing = spark.read.schema(corrections.schema).parquet(table_path).select("path", "row_no")
        corrections = corrections.join(existing, ["path", "row_no"], "left_anti")
    except AnalysisException:
        pass
    # Materialised first, so the table is not read while it is appended to.
    checkpointed(corrections).write.mode("append").parquet(table_path)
