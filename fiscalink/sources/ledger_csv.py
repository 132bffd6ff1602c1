"""Ingest of delivered ledger CSV files stored as bytes, one row per file.

Decoding, line splitting and CSV cell parsing are Spark SQL expressions (``decode``,
``split``, ``posexplode``, ``from_csv``), so each file becomes rows inside the JVM and
the lines are then redistributed across the cluster; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalink.functions.names import parse_integer, trim_space
from fiscalink.session import stored
from fiscalink.sources.csv_records import CSV_RULES, allow_legacy_charsets, cell, csv_records, decoded, folder_lines, number

# Header of layout-A files (after one title line) and of layout-B/C files.
HEADER_A = "id1993,province,city,name,county_type,revenue,expenditure"
HEADER_BC = "province,city,name,county_type,revenue,expenditure"
# Encodings the reader accepts, as named in the manifest.
ENCODINGS = ["UTF-8", "GB2312"]
# A quoted CSV field, with doubled quotes inside.
QUOTED_FIELD = '"(?:[^"]|"")*"'

OUTPUT_COLUMNS = [
    "file_id",
    "line_no",
    "source_id",
    "province",
    "city",
    "name",
    "county_type",
    "revenue",
    "expenditure",
]


def parse_ledger_lines(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every data line of every file: the typed cells, or a quarantine ``reason``
    (unsupported encoding, bad header, unbalanced quotes, wrong cell count), and ``text``."""
    spark = raw.sparkSession
    allow_legacy_charsets(spark)
    files = raw.join(manifest.select("file_id", "year", "layout", "encoding"), "file_id", "left")
    layout_a = F.col("layout") == "A"
    files = files.withColumns(
        {
            "_text": decoded(F.col("content"), F.col("encoding"), ENCODINGS),
            "_skip": F.when(layout_a, F.lit(1)).otherwise(F.lit(0)),
            "_header": F.when(layout_a, F.lit(HEADER_A)).otherwise(F.lit(HEADER_BC)),
        }
    ).drop("content")
    pieces = F.split(F.col("_text"), "\r?\n")
    # The header is checked on the file's own text (byte-order mark removed), so no
    # per-file result has to be joined back to the lines.
    header = F.regexp_replace(F.element_at(pieces, (F.col("_skip") + 1).cast("int")), "^\ufeff", "")
    lines = files.select(
        "file_id",
        "year",
        "layout",
        "encoding",
        "_skip",
        F.coalesce(header == F.col("_header"), F.lit(False)).alias("_header_ok"),
        F.posexplode(pieces).alias("_pos", "text"),
        F.size(pieces).alias("_n_lines"),
    )
    # The final newline leaves one empty piece behind.
    lines = lines.where(~((F.col("_pos") == F.col("_n_lines") - 1) & (F.col("text") == "")))
    lines = lines.where(F.col("_pos") > F.col("_skip"))
    lines = lines.withColumn("line_no", (F.col("_pos") - F.col("_skip")).cast("long"))
    return _typed(lines)


def _typed(lines: DataFrame) -> DataFrame:
    """The cells of data lines, or the reason why a line has none."""
    unquoted = F.regexp_replace(F.col("text"), QUOTED_FIELD, "")
    n_cells = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)
    balanced = (F.length(F.col("text")) - F.length(F.regexp_replace(F.col("text"), '"', ""))) % 2 == 0
    expected = F.when(F.col("layout") == "A", F.lit(7)).otherwise(F.lit(6))
    reason = (
        F.when(~F.col("encoding").isin(ENCODINGS) | F.col("encoding").isNull(), F.lit("unsupported_encoding"))
        .when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(~balanced, F.lit("unbalanced_quotes"))
        .when(n_cells != expected, F.lit("cell_count"))
    )
    lines = lines.withColumn("reason", reason)
    good = F.col("reason").isNull()
    schema_a = "id1993 string, province string, city string, name string, county_type string, revenue string, expenditure string"
    schema_bc = "province string, city string, name string, county_type string, revenue string, expenditure string"
    # Each good line is parsed once, with the header of its layout.
    is_a = F.col("layout") == "A"
    lines = lines.withColumns(
        {
            "_a": F.when(good & is_a, F.from_csv(F.col("text"), schema_a, CSV_RULES)),
            "_bc": F.when(good & ~is_a, F.from_csv(F.col("text"), schema_bc, CSV_RULES)),
        }
    )

    def named(name):
        return cell(F.when(is_a, F.col(f"_a.{name}")).otherwise(F.col(f"_bc.{name}")))

    return lines.select(
        "year",
        "file_id",
        "line_no",
        F.when(is_a, cell(F.col("_a.id1993")).try_cast("long")).alias("source_id"),
        named("province").alias("province"),
        named("city").alias("city"),
        named("name").alias("name"),
        parse_integer(named("county_type")).alias("county_type"),
        number(named("revenue")).alias("revenue"),
        number(named("expenditure")).alias("expenditure"),
        "reason",
        "text",
    )


def parse_ledger_csv(raw: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw files into typed ledger rows and quarantined lines.

    ``raw``: file_id, path, content (bytes). ``manifest``: file_id, year, layout,
    encoding. Returns ``(rows, quarantine)``; rows carry ``year`` for partitioning,
    quarantine rows carry file_id, line_no, reason and the line's text."""
    lines = parse_ledger_lines(raw, manifest)
    return split_parsed_lines(lines)


def split_parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of :func:`parse_ledger_lines` output."""
    rows = lines.where(F.col("reason").isNull()).select("year", *OUTPUT_COLUMNS)
    quarantine = lines.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "text")
    return rows, quarantine


def read_ledger_csv_files(spark, path: str, manifest: DataFrame) -> DataFrame:
    """Every data line of the ledger CSV files under ``path``, parsed as
    :func:`parse_ledger_lines` does, with file id, layout and encoding looked up in the
    manifest by file name. Files the manifest does not list are skipped.

    Large files are read in splits, whatever their encoding: in those accepted, no byte of a
    longer character is a line break. Lines are then numbered over the splits of a file."""
    allow_legacy_charsets(spark)
    known = stored(manifest.select("file_id", "file_name", "year", "layout", "encoding"), "manifest")
    lines = folder_lines(spark, path).join(known.select("file_id", "file_name", "encoding"), "file_name")
    text = F.coalesce(decoded(F.col("line"), F.col("encoding"), ENCODINGS), F.decode("line", "UTF-8"))
    records = stored(csv_records(lines.withColumn("text", text), quoted_breaks=False), "file-lines")
    layout_a = F.col("layout") == "A"
    records = records.join(known.drop("file_name"), "file_id").withColumn("_skip", F.when(layout_a, 2).otherwise(1))
    header = F.regexp_replace("text", "^\ufeff", "") == F.when(layout_a, HEADER_A).otherwise(HEADER_BC)
    headers = records.where("record_no = _skip").select("file_id", header.alias("_header_ok"))
    data = records.where("record_no > _skip").join(headers, "file_id")
    return _typed(data.withColumn("line_no", F.col("record_no") - F.col("_skip")))
