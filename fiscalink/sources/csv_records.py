"""Numbered records of delivered CSV files, with large files spread over tasks.

A quoted cell may hold line breaks, so a line starts a record only if the quotes before it in
its file are even in number. Lines come in blocks of consecutive lines: a block is windowed by
itself, and a summary with one row a block carries the number of quotes and records over
from the blocks above. Only the lines of records that span several are brought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalink.functions.names import NUMBER, trim_space
from fiscalink.session import stored

BLOCK_LINES = 1 << 16
# A stretch in quotes; doubled quotes within a cell are two stretches side by side.
QUOTED = '"[^"]*"'
# Quotes inside a quoted cell are doubled; a backslash is an ordinary character; line breaks stay as they are.
CSV_RULES = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}


def allow_legacy_charsets(spark: SparkSession) -> None:
    """Let ``decode`` read GB2312, with replacement characters for bytes it can't read."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def decoded(content: Column, encoding: Column, encodings: Sequence[str]) -> Column:
    """Text of bytes whose encoding a column names; null for an encoding not listed."""
    return F.coalesce(*[F.when(encoding == e, F.decode(content, e)) for e in encodings])


def content_lines(files: DataFrame, text: Column, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines of files held as one cell each: the files' columns, ``block``, ``row`` and ``text``."""
    lines = files.select("*", F.posexplode(F.split(text, "\n")).alias("row", "text"))
    return lines.withColumn("block", F.floor(F.col("row") / block_lines))


def folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files under ``path``, read in splits of the size that the session sets:
    ``file_name``, ``block`` (where the split starts), ``row`` (ascending within it) and the
    line's bytes as ``line``."""
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return files.select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("line"))


def csv_records(lines: DataFrame, file: str = "file_id", quoted_breaks: bool = True) -> DataFrame:
    """(file, record_no, text, closed): the records of each file, counted from 1 in file order.

    ``lines`` has the file's key, ``block``, ``row`` and ``text``. The line break that ends a
    record is not part of its text. ``closed`` is false where the last quote of a file is never
    closed: that record has only its first line as text. With ``quoted_breaks`` off, each line is
    a record. An empty line at the end of a file is none."""
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'))) if quoted_breaks else F.lit(0)
    block = Window.partitionBy(file, "block").orderBy("row")
    above = F.coalesce(F.sum("quotes").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Parity of the quotes before a line in its block. It is turned if the blocks above leave a quote open.
    lines = stored(lines.select(file, "block", "row", "text", quotes.alias("quotes")).withColumn("inside", above % 2), "csv-lines")
    blocks = lines.groupBy(file, "block").agg(
        F.sum("quotes").alias("quotes"), F.count(F.when(F.col("inside") == 0, 1)).alias("even"), F.count(F.when(F.col("inside") == 1, 1)).alias("odd"), F.max("row").alias("last"))
    order = Window.partitionBy(file).orderBy("block")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(file)
    blocks = blocks.withColumns({"opened": F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2, "unclosed": F.sum("quotes").over(whole) % 2 == 1,
                                 "end": F.max(F.struct("block", "last")).over(whole)["last"]})
    blocks = blocks.withColumn("starts", F.when(F.col("opened") == 0, F.col("even")).otherwise(F.col("odd")))
    blocks = stored(blocks.select(file, "block", "opened", "unclosed", "end", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("earlier"), F.sum("starts").over(whole).alias("records")), "csv-blocks")

    starts = F.col("inside") == F.col("opened")
    lines = lines.join(blocks, [file, "block"]).withColumn("starts", starts)
    lines = lines.withColumn("record_no", F.col("earlier") + F.count(F.when(F.col("starts"), 1)).over(block))
    lines = lines.where(~(F.col("starts") & (F.col("text") == "") & (F.col("row") == F.col("end")) & ~F.col("unclosed")))
    open_end = F.col("unclosed") & (F.col("record_no") == F.col("records"))
    alone = F.col("starts") & ((F.col("quotes") % 2 == 0) | open_end)
    text = lambda joined: F.regexp_replace(joined, "\r\\z", "")
    single = lines.where(alone).select(file, "record_no", text("text").alias("text"), (~open_end).alias("closed"))
    parts = lines.where(~alone & ~open_end).groupBy(file, "record_no").agg(F.sort_array(F.collect_list(F.struct("block", "row", "text"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    return single.unionByName(parts.select(file, "record_no", text(joined).alias("text"), F.lit(True).alias("closed")))


def cell_count(text: Column) -> Column:
    """Cells of a record: its commas outside quotes, and one."""
    plain = F.regexp_replace(text, QUOTED, "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(","))) + 1


def cell(value: Column) -> Column:
    """A cell without ASCII white space at its ends; an empty one or NA is missing."""
    text = trim_space(value)
    return F.when((text != "") & (text != "NA"), text)


def number(value: Column) -> Column:
    """The double a cell states; null unless it is a plain decimal number."""
    return F.when(value.rlike(NUMBER), value.try_cast("double"))
