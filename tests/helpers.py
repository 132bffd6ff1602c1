"""Shared helpers: writing small tables and comparing results as multisets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from fiscalink.sources.tables import Tables

LEDGER_SCHEMA = (
    "file_id bigint, line_no bigint, year int, province string, city string, name string, "
    "county_type string, revenue double, expenditure double, source_id bigint, remark string"
)
FILES_SCHEMA = (
    "file_id bigint, year int, layout string, file_name string, encoding string, title_line string, "
    "received_at timestamp, supersedes bigint, row_count bigint"
)
CODES_SCHEMA = "code bigint, year int, province string, prov_code int, city string, county string"
ALIASES_SCHEMA = "name string, county string, sheet string, entered_at timestamp"
CODED_SCHEMA = "file_id bigint, line_no bigint, year int, name3 string, code bigint, revenue double, expenditure double"


def write_tables(spark, folder: str, **frames) -> Tables:
    """Write each (rows, schema) pair as ``<folder>/<name>.parquet`` and return the Tables."""
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        # Both engines run in UTC; compare wall-clock values.
        return v.tz_convert("UTC").tz_localize(None)
    return v


def rows_of(pdf: pd.DataFrame, columns=None) -> list[tuple]:
    pdf = pdf if columns is None else pdf[list(columns)]
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None) -> list[tuple]:
    return rows_of(df.toPandas(), columns or df.columns)
