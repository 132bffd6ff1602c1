"""Helpers the corpus operators share: stored intermediates and connected classes."""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalink.session import stored

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Texts differ in length, so batches of rows for Python are bounded
    by their bytes, unless the session has a bound of its own."""
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, a local path or a URI, and the path inside it."""
    if "://" not in path and not path.startswith("file:"):
        path = f"file://{path}"
    scheme, colon, rest = path.partition(":")
    # Hadoop has other names for S3 than Arrow.
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def word_bytes(digits: bool) -> bytes:
    """A table for ``bytes.translate``: ASCII letters in lower case, digits if wanted, and all
    bytes of other characters stay; the rest become spaces."""
    kept = (string.ascii_letters + string.digits * digits).encode()
    return bytes(ord(chr(b).lower()) if b in kept else b if b > 127 else 32 for b in range(256))


def word_runs(text: str | None, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, in UTF-8, as lists from about ``size`` bytes each."""
    data = (text or "").encode().translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def numbered(df: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """``df`` with each row's place in the order, from 1, as column ``name``.

    Rows are sorted in ranges; only one count for each range is summed in one place. Store
    what is costly to make first, as finding the ranges reads ``df`` once more."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Spark's increasing ids hold the partition above 33 bits for the row.
    rows = stored(rows.withColumn("_id", F.monotonically_increasing_id()), "ordered-rows")
    rows = rows.withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    place = F.col("_base") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(bases), "_range").withColumn(name, place).drop("_id", "_range", "_base")


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class) for every node of ``links`` (columns a, b): class is the smallest node
    that a chain of links reaches.

    Alternates two contractions until the links form stars: each node first passes its
    smallest neighbour to its larger neighbours, then to its smaller ones. Both only
    aggregate and join, so a node with very many links costs one row for each of them. The
    number of passes grows with the logarithm of the longest chain."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                       .select("a", F.least("a", "m").alias("m")), "least")
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), "links")
        # Exact decimal sums: the same links again mean that nothing changed.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = links.select(F.col("b").alias("node")).distinct()
    return stored(links.select(F.col("a").alias("node"), F.col("b").alias("class"))
                  .unionByName(tops.select("node", F.col("node").alias("class"))), "classes")
