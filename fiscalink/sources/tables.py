"""Access to the delivered tables and the manifest of ledger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "fiscal_ledger",
    "ledger_files",
    "coded_ledger",
    "ledger_csv",
    "admin_codes",
    "name_aliases",
    "alias_workbooks",
    "settled_ledger",
    "coded_ledger_csv",
)


class Tables:
    """The project's tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """The table as a DataFrame; its files are listed and its schema read once per
        ``Tables`` (the data itself is read by each job that uses it)."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)


def layout_years(files: DataFrame, layout: str) -> list[int]:
    """Years whose ledger files have ``layout``, read from the manifest.

    The result has one value per year, so collecting it is bounded."""
    rows = files.where(F.col("layout") == layout).select("year").distinct().collect()
    return sorted(int(r.year) for r in rows)


def superseded_file_ids(files: DataFrame) -> DataFrame:
    """file_id of every file that some manifest file supersedes."""
    return (
        files.where(F.col("supersedes").isNotNull())
        .select(F.col("supersedes").alias("file_id"))
        .distinct()
    )


def current_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of files that no manifest file supersedes."""
    return rows.join(superseded_file_ids(files), "file_id", "left_anti")
