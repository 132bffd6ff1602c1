"""Corpus jobs over a folder of tables: each applies one operator to a whole table and adds
digests of what it made, so two runs can be compared row by row."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalink.llm import (
    byte_bpe,
    chat_format,
    cover_search,
    importance_resampling,
    line_alignment,
    order_minhash,
    packing,
    private_spans,
    quality_trees,
    source_divergence,
    token_shards,
    url_rules,
    warc,
)
from fiscalink.llm.shared import table

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, class_id: the smallest id among each document's near copies."""
    return order_minhash.near_duplicate_classes(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, removed_lines, text_sha256: each document without the passages that it repeats
    from earlier ones."""
    docs = line_alignment.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "removed_lines", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text counts, base_failed, kept and the trees' score."""
    docs = table(spark, folder, "documents")
    return quality_trees.judge_quality(docs, quality_trees.fit_quality(docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of each document in sequences of 2048 tokens, with a checksum of their ids."""
    tokenizer = byte_bpe.tokenizer_from_file(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the bytes they decode to."""
    tokenizer = byte_bpe.tokenizer_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = table(spark, folder, "documents").select("doc_id", byte_bpe.encode("text", tokenizer).alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decode("ids", tokenizer)).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, the number of fixed-pattern spans of each kind, their digest, and all spans."""
    found = private_spans.find_private_spans(table(spark, folder, "documents"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_spans.KINDS), F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars: what can be read
    back from the formatted conversations."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def read_back(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(formatted, loss):
            turns = chat_format.read_turns(text)
            trained = "".join(chat_format.unescaped(text[s["start"] : s["end"]]) for s in spans)
            out.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chat_format.format_conversations(conversations).select("conv_id", read_back("formatted", "loss").alias("x")).select("conv_id", "x.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, rank, vec_id, score: the 20 rows of highest inner product for every twentieth
    vector, all taken in steps of 1/64."""
    v = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(64 * x).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table(spark, folder, "embeddings").where(finite).select("vec_id", v.alias("embedding"))
    found = cover_search.top_inner_products(rows, rows.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, host, path, rule, verdict for every page."""
    return url_rules.judge_urls(table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, url_rules.RULES_SCHEMA))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, read back from archives."""
    pages = table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages))
    number = lambda c: F.col(c).cast(pages.schema["page_id"].dataType)
    held = F.col("payload").isNotNull()
    return records.select(
        F.when(F.col("record_id") != "none", number("record_id")).alias("page_id"),
        F.when(held, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """lang, source, part, item, value, rank: distances between the sources of each language, and
    the terms that mark each source."""
    return source_divergence.audit_sources(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_features, weight, score, rank: a twentieth of the longer documents, drawn for
    their likeness to the benchmark's texts."""
    scored = importance_resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def sharded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32, read back from token shards."""
    tokenizer = byte_bpe.tokenizer_from_file(tokenizer_file("word_bpe_49k.json"))
    docs = token_shards.read_token_shards(token_shards.write_token_shards(table(spark, folder, "documents"), tokenizer))
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
