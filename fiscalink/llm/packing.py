"""Pack tokenised documents into training sequences: concatenate them and cut.

The first pass tokenises each partition, notes where every document starts within it and
stores both. Prefix sums over the partitions' totals then give each document its place in
one long run of tokens, and the second pass cuts the run into windows of fixed length. Only
the last window can have padding. A document that crosses a boundary gives one piece for
each window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalink.llm.byte_bpe import encoder, token_bytes
from fiscalink.llm.shared import stored


def tokenised_partitions(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids and its first place in its partition, stored. Ids take two bytes
    if the vocabulary allows."""
    width = "<u2" if max(len(token_bytes(tokenizer)), end_id + 1) <= 1 << 16 else "<u4"
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("part INT, first BIGINT, n BIGINT, ids BINARY")])

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text, part, first = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.append(np.frombuffer(encode_text(t), "<u4"), end_id).astype(width) for t in batch["text"]]
            n = np.array([len(x) for x in ids], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": np.int32(part), "first": first + np.cumsum(n) - n,
                                "n": n, "ids": [x.tobytes() for x in ids]})
            first += int(n.sum())

    return stored(rows.mapInPandas(tokenise, schema), "token-runs")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Each document is its ids and then ``end_id``; a null text is an empty one. Columns:
    doc_id, start (the document's tokens before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence), ids (little-endian unsigned 32-bit integers).
    Every row gives at least one piece, also if its id is null or repeats; an empty table
    gives none. Other columns of ``docs`` are not read."""
    runs = tokenised_partitions(docs, tokenizer, end_id, id_col, text_col)
    # One row for each task of the first pass, so one task can sum them and every other hold them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (runs.groupBy("part").agg(F.sum("n").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    placed = runs.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("first")).alias("first"), "n", "ids")
    schema = T.StructType([placed.schema["doc_id"], *T.StructType.fromDDL(
        "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY")])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, n = batch["first"].to_numpy(), batch["n"].to_numpy()
            window = first // length
            pieces = (first + n - 1) // length - window + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            window = window[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(window * length, first[row])
            end = np.minimum((window + 1) * length, (first + n)[row])
            ids = [np.frombuffer(x, f"<u{len(x) // k}").astype("<u4") for x, k in zip(batch["ids"], n)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].take(row).to_numpy(), "start": start - first[row], "length": end - start,
                "doc_tokens": n[row], "sequence_id": window, "offset": start - window * length,
                "ids": [ids[r][a:b].tobytes() for r, a, b in zip(row, start - first[row], end - first[row])]})

    return placed.mapInPandas(cut, schema)
