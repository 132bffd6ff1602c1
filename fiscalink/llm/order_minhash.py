"""Near-duplicate documents by Order MinHash.

A text's shingles (five words each) are labelled with their occurrence, so repeats count.
Each of several hash functions picks the few labelled shingles with the smallest values and
keeps them in text order; two texts agree in such a sketch only if they share shingles in
the same order, which follows edit similarity rather than set overlap. Texts that agree in a
sketch are candidates, and a banded alignment of their shingles decides.

With five shingles in each of 32 sketches, two long texts at the similarity of 0.8 agree in
none with a probability of about 3 in a million (3 in 10,000 for texts of nine or ten
shingles), while texts that share a passage making up a fifth of each agree in one with about
1 in 100. Shorter texts can only be similar if one is the other with a shingle more, so they
have keys for all their shingles and for all but each one, and no such pair is missed."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.llm.shared import connected_classes, stored

WORDS = 5
SKETCHES = 32
PICKED = 5
SHORT = 9  # shingles; below, similar texts differ by one shingle at most
SIMILARITY = 0.8
CHUNK = 1 << 16
BLOCK = 1 << 21  # characters of text on each side of a block of comparisons

_random = np.random.default_rng(20)
_WORD = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_SEED = _random.integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
_ODD = _random.integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """A hash for each run of five words; a shorter text with words has one for all of it."""
    words = np.array([crc32(w) for w in (text or "").encode().split()], np.uint64)
    n = max(len(words) - WORDS + 1, min(len(words), 1))
    out = np.zeros(n, np.uint64)
    for j in range(min(WORDS, len(words))):
        out += words[j : j + n] * _WORD[j]
    return out ^ (out >> np.uint64(29))


def labelled(values: np.ndarray) -> np.ndarray:
    """The shingles' hashes with the number of their occurrence mixed in."""
    order = np.argsort(values, kind="stable")
    same = np.concatenate([[False], values[order][1:] == values[order][:-1]])
    if not same.any():
        return values
    at = np.arange(len(values))
    times = np.empty(len(values), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return values ^ (times * _MIX)


def _keys(seeds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row of ``chosen``, which depends on the order within the row."""
    key = seeds.copy()
    for j in range(chosen.shape[1]):
        key = (key ^ chosen[:, j]) * _MIX
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def short_keys(values: np.ndarray) -> np.ndarray:
    """Keys of a short text: all its shingles in text order, and all but each one."""
    n = len(values)
    if not PICKED - 1 <= n <= SHORT:
        return np.zeros(0, np.int64)
    rest = np.array([np.delete(values, i) for i in range(n)])
    return np.concatenate([_keys(np.full(1, _MIX), values[None]), _keys(np.full(n, _MIX), rest)])


def sketches(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each hash function: the labelled shingles it picks, in text order."""
    if not len(values):
        return np.zeros(0, np.int64)
    marks = labelled(values)
    best = np.zeros((SKETCHES, 0), np.uint64)
    where = np.zeros((SKETCHES, 0), np.int64)
    for i in range(0, len(marks), CHUNK):
        part = (marks[None, i : i + CHUNK] ^ _SEED[:, None]) * _ODD[:, None]
        part ^= part >> np.uint64(32)
        if part.shape[1] > PICKED:
            at = np.argpartition(part, PICKED - 1, axis=1)[:, :PICKED]
            part = np.take_along_axis(part, at, 1)
        else:
            at = np.broadcast_to(np.arange(part.shape[1]), part.shape)
        best, where = np.concatenate([best, part], 1), np.concatenate([where, at + i], 1)
    least = np.argsort(best, axis=1, kind="stable")[:, :PICKED]
    chosen = marks[np.sort(np.take_along_axis(where, least, 1), axis=1)]
    return _keys(_SEED, chosen)


def aligned(a: list[int], b: list[int], least: int) -> int:
    """The length of the longest common subsequence of ``a`` and ``b`` within the band that
    any alignment of ``least`` or more pairs keeps to, else a smaller number.

    Bit t of ``flat`` says that the best alignment up to the current row doesn't grow at
    the band's column t; one addition then moves a whole row."""
    left, right = len(b) - least, len(a) - least
    if left < 0 or right < 0:
        return 0
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    masks: dict[int, tuple[int, int]] = {}  # of frequent shingles: as whole numbers, built once
    for x, at in places.items():
        if len(at) > 64:
            bits = np.zeros(at[-1] + 1, np.uint8)
            bits[at] = 1
            masks[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    width = left + right + 1
    full = (1 << width) - 1
    flat, grown = full, 0
    for j, x in enumerate(b):
        first = j - left  # the band's first column
        if x in masks:
            hits = masks[x] >> first if first >= 0 else masks[x] << -first
            hits &= full
        else:
            hits = 0
            for i in places.get(x, ()):
                if 0 <= i - first < width:
                    hits |= 1 << (i - first)
        if hits:
            met = flat & hits
            flat = ((flat + met) | (flat - met)) & full
        grown += not flat & 1
        flat = (flat >> 1) | (1 << (width - 1))
    return grown + width - flat.bit_count()


def similar(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the shingles aligned in order make up ``similarity`` of all in either text."""
    both = len(a) + len(b)
    least = int(np.ceil(similarity * both / (1 + similarity) - 1e-9))
    if min(len(a), len(b)) < least:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    rest = least - head - tail
    return rest <= 0 or aligned(a.tolist(), b.tolist(), rest) >= rest


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "text_hash": batch["text_hash"],
                            "keys": [np.concatenate([sketches(v), short_keys(v)]) for v in values]})


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        good = [similar(shingles(x), shingles(y)) for x, y in zip(batch["text_a"], batch["text_b"])]
        yield batch.loc[good, ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) whose texts are similar."""
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(_verified, pairs.schema))


def links_between_classes(texts: list[str], ids: np.ndarray, classes: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar texts (places in ``texts``), one of ``left`` and one of ``right``, that
    connect all classes which any such pair connects.

    The shingles that two texts share, in any order, bound their alignment from above; only
    pairs which that bound or an earlier link settles are not aligned."""
    values = [shingles(t) for t in texts]
    sizes = np.array([len(v) for v in values])
    starts = np.cumsum(sizes) - sizes
    marks = np.unique(np.concatenate([labelled(v) for v in values]), return_inverse=True)[1]
    group = np.unique(classes, return_inverse=True)[1]
    held = np.zeros(len(marks), np.int32)
    out = []
    for x in np.flatnonzero(left):
        own = marks[starts[x] : starts[x] + sizes[x]]
        held[own] = 1
        common = np.add.reduceat(held[marks], starts)
        held[own] = 0
        least = np.ceil(SIMILARITY * (sizes + sizes[x]) / (1 + SIMILARITY) - 1e-9)
        for y in np.flatnonzero(right & (common >= least) & (group != group[x])):
            if group[x] != group[y] and similar(values[x], values[y]):
                out.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    return out


def _links_between(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the classes that meet in a key. ``placed`` has each key's texts
    with their class and the class that heads the key.

    Texts outside the head's class meet all others, in blocks of bounded size that hold one
    part of the former and one of the latter. Keys with the same texts count once."""
    sized = placed.join(texts.select("id", F.length("text").alias("size")), "id")
    outside = F.when(F.col("class") != F.col("head"), F.col("size"))
    keys = (sized.groupBy("key").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"),
        F.ceil(F.sum(outside) / BLOCK).alias("rows"), F.ceil(F.sum("size") / BLOCK).alias("columns"))
        .where("low < high").groupBy("n", "ids").agg(F.min(F.struct("key", "rows", "columns")).alias("k")).select("k.*"))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    cells = (placed.join(stored(keys, "open-keys"), "key")
             .withColumns({"outside": F.col("class") != F.col("head"), "row": part("rows"), "column": part("columns")})
             .withColumn("cell", F.explode(F.array_distinct(F.concat(
                 F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j"))),
                 F.when(F.col("outside"), F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j"))))
                 .otherwise(F.array().cast("array<struct<i:bigint,j:bigint>>"))))))
             .select("key", "cell.i", "cell.j", "id", "class", (F.col("outside") & (F.col("row") == F.col("cell.i"))).alias("left"),
                     (F.col("column") == F.col("cell.j")).alias("right")))
    kind = placed.schema["id"].dataType.simpleString()

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = links_between_classes(block["text"].tolist(), block["id"].to_numpy(), block["class"].to_numpy(),
                                      block["left"].to_numpy(), block["right"].to_numpy())
        return pd.DataFrame(found, columns=["a", "b"])

    return stored(cells, "cells").join(texts, "id").groupBy("key", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")


def shared_keys(texts: DataFrame) -> DataFrame:
    """(id, key, n) for each of the ``keys`` of a text that others have too; n texts have it.

    Most keys belong to one text. They cross the network once, to be counted where they lie.
    A text has each key once, among dozens, so that even a key of very many texts holds a
    small part of all rows."""
    entries = texts.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    return entries.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id) for every row: class_id is the smallest id of the documents that a
    chain of similar texts connects, the row's own id if there is no other.

    Equal texts are one text from the start. Of the texts that share a sketch, the one that
    shares most sketches with others is aligned with the rest, which settles most of a large
    group. Those that still lie in different classes are then compared with each other, so
    no link between texts that share a sketch is lost. A null text is an empty one. Texts
    without words are alike only if they are equal. Rows that repeat an id count as one
    document; a row without an id has no class (null) and joins none. Other columns of
    ``docs`` are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.md5("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text_hash string, keys array<bigint>"
    sketched = stored(rows.mapInPandas(_sketched, schema), "sketches")
    firsts = stored(sketched.where("id is not null").groupBy("text_hash")
                    .agg(F.min("id").alias("first"), F.first("keys").alias("keys")), "first-texts")
    shared = stored(shared_keys(firsts.select(F.col("first").alias("id"), "keys")), "shared-entries")
    weight = stored(shared.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    # The text that shares most with others leads each of its keys.
    ranked = stored(shared.join(weight, "id").select("key", "id", F.struct(-F.col("weight"), "id").alias("rank")), "ranked-keys")
    leaders = stored(ranked.groupBy("key").agg(F.min("rank").alias("lead")).select("key", F.col("lead.id").alias("lead")), "leaders")
    ordered = [F.least("lead", "id").alias("a"), F.greatest("lead", "id").alias("b")]
    stars = stored(ranked.join(leaders, "key").where("id <> lead").select(*ordered).distinct(), "pairs")
    wanted = stored(shared.select("id").distinct(), "candidate-ids")
    texts = stored(rows.where("id is not null").select("id", "text")
                   .join(wanted, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    links = stored(_links(stars, texts), "links")
    classes = connected_classes(links)

    # Each leader has met all texts of its keys. The others meet where they lie in different classes.
    own = classes.withColumnRenamed("node", "id")
    placed = stored(ranked.join(leaders, "key").where("id <> lead").select("key", "id", "lead").join(own, "id", "left")
                    .join(own.select(F.col("id").alias("lead"), F.col("class").alias("head")), "lead", "left")
                    .select("key", "id", F.coalesce("class", "id").alias("class"), F.coalesce("head", "lead").alias("head")), "placed-keys")
    more = stored(_links_between(placed, texts), "links")
    classes = connected_classes(own.select(F.col("class").alias("a"), F.col("id").alias("b")).union(more))

    named = firsts.join(classes, firsts["first"] == classes["node"], "left").select(
        "text_hash", F.coalesce("class", "first").alias("class_id"))
    return sketched.select("id", "text_hash").join(stored(named, "text-classes"), "text_hash", "left").select(
        F.col("id").alias("doc_id"), F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that of smallest id. Rows without an id stay."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    gone = stored(classes.where("doc_id <> class_id").select(F.col("doc_id").alias(id_col)).distinct(), "near-copies")
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
