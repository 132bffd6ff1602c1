"""Draw documents that look like a target text collection, by importance weights.

Texts are compared by their runs of one to three words, hashed with CRC-32 into buckets. A
document's weight sums, over its runs, how much more frequent each bucket is in the target
than in the documents; random noise from the document's id turns the highest weights into
draws without replacement.

A task goes through the words of its texts once, each with one space in front, and keeps the
running CRC after every word. As CRCs are linear, the CRC of any run of words is that of the
text up to its end, less that of the text up to its start moved on by the run's length; the
move is a multiplication over GF(2), done from tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalink.llm.shared import numbered, stored, word_bytes, word_runs

BUCKETS = 10_000
LONGEST_RUN = 3
WORDS = word_bytes(digits=True)
CHUNK_WORDS = 1 << 16
POLYNOMIAL = 0xEDB88320
SHORT = 64  # lengths that have a table of their own


@lru_cache
def move_tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(step, short, doubled). ``step`` moves a CRC's low byte by one zero byte. ``short[n]`` and
    ``doubled[k]`` hold, for each of a CRC's four bytes, its part of the CRC after n and
    2 ** k zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(POLYNOMIAL), step >> 1)
    short = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHORT):
        short.append(step[short[-1] & 255] ^ (short[-1] >> 8))
    doubled = [short[1]]
    for _ in range(40):
        doubled.append(_looked_up(doubled[-1], doubled[-1]))
    return step, np.stack(short[:SHORT]), doubled


def _looked_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def moved(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC multiplied by what ``length`` more bytes would multiply it by."""
    _, short, doubled = move_tables()
    flat, row = short.reshape(-1), (length % SHORT) * 1024
    out = flat[row + (crc & 255)]
    for i in (1, 2, 3):
        out ^= flat[row + 256 * i + (crc >> np.uint32(8 * i) & 255)]
    for k in range(SHORT.bit_length() - 1, int(length.max(initial=0)).bit_length()):
        far = np.flatnonzero(length >> k & 1)
        out[far] = _looked_up(doubled[k], out[far])
    return out


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The words of many texts in lists, with the number of the text that each word is from."""
    words, texts_of, counts = [], [], []
    for i, text in enumerate(texts):
        for run in word_runs(text, WORDS):
            words += run
            texts_of.append(i)
            counts.append(len(run))
            if len(words) >= CHUNK_WORDS:
                yield np.repeat(texts_of, counts), words
                words, texts_of, counts = [], [], []
    if words:
        yield np.repeat(texts_of, counts), words


def run_crcs(texts: Iterable[str | None], longest: int = LONGEST_RUN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words in the run, number of the text, CRC-32) of every run of up to ``longest`` words joined by one space."""
    step = move_tables()[0]
    crc, place = 0, 0
    # Of the words before a chunk that its first runs start with: CRC and place at their start, and text.
    opened, starts, source = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for text, words in _chunks(texts):
        first = crc
        closed = np.array([crc := crc32(b" " + w, crc) for w in words], np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = place + np.cumsum(size + 1)
        state = ~np.append(np.uint32(first), closed[:-1])
        kept = len(source)
        opened = np.append(opened, ~(step[(state ^ 32) & 255] ^ (state >> 8)))
        starts, source = np.append(starts, end - size), np.append(source, text)
        for n in range(1, longest + 1):
            last = np.arange(max(0, n - 1 - kept), len(words))
            start = last + kept - n + 1
            same = source[start] == text[last]
            last, start = last[same], start[same]
            yield n, text[last], closed[last] ^ moved(opened[start], end[last] - starts[start])
        keep = max(0, len(source) - longest + 1)
        opened, starts, source, place = opened[keep:], starts[keep:], source[keep:], int(end[-1])


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. The driver gets one number a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, crcs in run_crcs(batch["text"]):
                total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down;
    every bucket counts once more than it was seen."""
    s, t, n = docs.astype(float), target.astype(float), len(docs)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Scores all documents and draws ``percent`` of those with ``min_words`` or more words.

    Columns: doc_id, n_words, n_features, weight, score, and rank, the place among the drawn
    ones from 1 (equal scores: the smaller id first), null for the others. Words are runs of
    ASCII letters in any case, digits and all characters beyond ASCII. A null or empty text
    has no words and weight 0. Each row is a document, also if its id is null (which counts
    as the smallest) or repeats; empty tables give none. Other columns are not read."""
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("n_words BIGINT, n_features BIGINT, weight BIGINT")])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = len(batch)
            words, runs, weight = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            for length, text, crcs in run_crcs(batch["text"]):
                found = np.bincount(text, minlength=n)
                runs += found
                words += found if length == 1 else 0
                weight += np.bincount(text, gains[crcs % len(gains)], n)  # whole numbers far below 2 ** 53
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_features": runs, "weight": weight.astype(np.int64)})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(rows.mapInPandas(weigh, schema).withColumn("score", F.col("weight") + noise), "scored-documents")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    placed = numbered(scored, eligible.desc(), F.desc("score"), F.asc("doc_id"), name="_place")
    return placed.withColumn("rank", F.when(eligible & (F.col("_place") <= drawn), F.col("_place"))).drop("_place")
