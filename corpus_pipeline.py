"""Turn a table of documents into packed training sequences.

Each stage takes (spark, docs, folder) and works on what the one before it kept; its result
is written as Parquet and read again. All but the last keep the columns of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalink.llm import byte_bpe, line_alignment, order_minhash, packing, private_spans, quality_trees
from fiscalink.llm.queries import tokenizer_file
from fiscalink.llm.shared import stored, table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules and the trees keep."""
    trees = quality_trees.fit_quality(docs, table(spark, folder, "labels"))
    return quality_trees.keep_good(docs, trees)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages they repeat from earlier documents; a document of which no
    word is left goes."""
    count = max(docs.columns, key=len) + "_removed"  # a name that no column has
    cut = line_alignment.without_repeated_lines(docs, count_col=count)
    return _with_length(cut.where((F.col(f"`{count}`") == 0) | F.col("text").rlike(r"[^ \t-\r]")), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return order_minhash.without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with personal data masked."""
    return _with_length(private_spans.mask_private_spans(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return packing.pack(docs, byte_bpe.tokenizer_from_file(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near dedup", near_duplicates),
    ("personal data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
