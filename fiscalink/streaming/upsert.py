"""Keep a year-partitioned table of current ledger rows up to date as files arrive.

The table is keyed by (file_id, line_no) and only grows: each load appends the lines that are
not there yet, and nothing is rewritten. Which files a correction supersedes is decided by the
manifest when the table is read, so a correction takes effect at once, whenever it arrives.

A log has the files of every load, with the number and a checksum of their lines. A file
delivered again is known by these and skipped; of one that arrived in part before, only the
missing lines are added. A load counts once its name is in the list of finished loads, which is
written last, in one file. Readers therefore see all of a load or none of it, and what a stopped
load left behind is never read. One load runs at a time.

To free the space of superseded rows, merge what :func:`read_current` returns into a new table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalink.operators.manifest import CURRENT_COLUMNS
from fiscalink.operators.relational import join_keys
from fiscalink.session import stored
from fiscalink.sources.tables import current_rows

KEY = ["file_id", "line_no"]
ROWS = (
    "file_id bigint, line_no bigint, year int, province string, city string, name string, county_type string, "
    "revenue double, expenditure double, source_id bigint, remark string, received_at timestamp, load string"
)


def with_file_metadata(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger rows with the year and arrival time of their file; those of files that are not
    in the manifest go."""
    meta = files.select("file_id", F.col("year").alias("_file_year"), "received_at")
    out = join_keys(rows.drop("received_at"), meta, ["file_id"], "inner", null_safe=False)
    return out.withColumn("year", F.col("_file_year")).select(*CURRENT_COLUMNS)


def finished_loads(spark: SparkSession, table_path: str) -> list[str]:
    """The names of the table's finished loads, as many as it has folders for each year."""
    try:
        return [r.load for r in spark.read.parquet(f"{table_path}/loads").select("load").collect()]
    except AnalysisException:  # no table there yet
        return []


def loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The log of a table that has a finished load: file_id, lines, lines_sum (of their numbers'
    hashes) and load, a row for each load that brought lines of the file."""
    return spark.read.parquet(f"{table_path}/files").where(F.col("load").isin(finished_loads(spark, table_path)))


def _rows_of(spark: SparkSession, table_path: str, loads: list[str]) -> DataFrame:
    return spark.read.schema(ROWS).parquet(f"{table_path}/rows").where(F.col("load").isin(loads))


def read_current(spark: SparkSession, files: DataFrame, table_path: str) -> DataFrame:
    """The table's rows of files that no file in the manifest supersedes."""
    return current_rows(_rows_of(spark, table_path, finished_loads(spark, table_path)), files).select(*CURRENT_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, files: DataFrame, table_path: str) -> None:
    """Add the lines of a batch of raw ledger rows that the table doesn't have."""
    rows = with_file_metadata(batch, files)
    delivered = stored(
        rows.select(*KEY).distinct().groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.xxhash64("line_no").cast("decimal(38,0)")).alias("lines_sum")),
        "delivered-files",
    )
    if finished_loads(spark, table_path):
        log = loaded_files(spark, table_path)
        delivered = stored(delivered.join(log, ["file_id", "lines", "lines_sum"], "left_anti"), "new-files")
        if delivered.isEmpty():
            return
        rows = rows.join(delivered, "file_id", "left_semi")
        # Files that arrived in part: only the loads that hold them are read.
        begun = log.join(delivered, "file_id", "left_semi").select("load").distinct()
        if loads := [r.load for r in begun.collect()]:
            rows = rows.join(_rows_of(spark, table_path, loads).select(*KEY), KEY, "left_anti")
    load = F.lit(f"load-{uuid.uuid4().hex}").alias("load")
    (rows.dropDuplicates(KEY).select("*", load).to(T.StructType.fromDDL(ROWS))
     .write.mode("append").partitionBy("year", "load").parquet(f"{table_path}/rows"))
    delivered.select("*", load).write.mode("append").parquet(f"{table_path}/files")
    spark.range(1).select(load, F.current_timestamp().alias("loaded_at")).coalesce(1).write.mode("append").parquet(f"{table_path}/loads")


def upsert_current(spark: SparkSession, ledger: DataFrame, files: DataFrame, table_path: str) -> DataFrame:
    """Batch form: merge ``ledger`` rows into the table and return its current rows."""
    merge_batch(spark, ledger, files, table_path)
    return read_current(spark, files, table_path)


def land_by_arrival(
    spark: SparkSession, ledger: DataFrame, files: DataFrame, landing: str, table_path: str, checkpoint_location: str
) -> DataFrame:
    """Feed stored ledger rows to the stream in order of arrival and return the current rows.

    Rows land in a folder for each year of arrival, and the stream takes one after the other,
    so a later year's files find the table as the earlier ones left it."""
    when = files.select("file_id", F.coalesce(F.year("received_at"), F.lit(0)).alias("arrival"))
    # Few files for each year, and several tasks for a large one.
    landed = ledger.join(when, "file_id").select(*ledger.columns, "arrival").hint("rebalance", "arrival")
    landed.write.mode("append").partitionBy("arrival").parquet(landing)
    years = spark.read.schema("arrival int").parquet(landing).distinct().collect()
    for year in sorted(r.arrival for r in years):
        arrivals = spark.readStream.schema(ledger.schema).parquet(f"{landing}/arrival={year}")
        stream_upsert(spark, arrivals, files, table_path, f"{checkpoint_location}/{year}")
    if not years:
        merge_batch(spark, ledger, files, table_path)
    return read_current(spark, files, table_path)


def stream_upsert(
    spark: SparkSession,
    arrivals: DataFrame,
    files: DataFrame,
    table_path: str,
    checkpoint_location: str,
) -> None:
    """Stream form: ``arrivals`` is a streaming DataFrame of raw ledger rows; every
    micro-batch is merged into the table. Runs until the available input is processed.
    A micro-batch that a restart repeats adds nothing, as its files are in the log."""
    files = files.select("file_id", "year", "received_at", "supersedes")

    def merge(df: DataFrame, batch_id: int) -> None:
        merge_batch(spark, df, files, table_path)

    query = (
        arrivals.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
