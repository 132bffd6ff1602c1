"""Judge document quality by fixed rules and gradient-boosted trees over text statistics.

The trees are fitted in numpy to labelled documents and flattened into arrays of nodes, so
a batch of documents walks all trees at once. Monotonic constraints keep more symbols or
more repetition from ever raising a score."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Per word: symbols, repeated words, capitals, digits, exclamation marks, distinct words;
# then repeated lines per line, characters per word, words per line, the length's logarithm.
# -1: the score may only fall as the feature grows.
MONOTONE = np.array([-1, -1, -1, 0, -1, 0, -1, 0, 0, 0])
TRAINING_ROWS = 20_000


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the features of the trees. A null text has no words."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    without = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    dup_lines = len(lines) - len(set(lines))
    repeat = 0
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, x in enumerate(windows):
            if times[x] > 1:
                repeat += i + 5 - max(i, end)
                end = i + 5
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = without(SYMBOLS)
    of = 1 / max(n, 1)
    return [n, chars, symbols, dup_lines, repeat], [
        symbols * of, repeat * of, without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") * of, without(b"0123456789") * of,
        without(b"!") * of, len(set(words)) * of, dup_lines / max(len(lines), 1), chars * of, n / max(len(lines), 1),
        float(np.log1p(n))]


@dataclass
class Trees:
    """All trees' nodes in one set of arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    most: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[row, self.feature[at]] <= self.most[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray = MONOTONE, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, penalty: float = 1.0) -> Trees:
    """Trees for the log-odds of ``y`` (0 or 1), grown on binned features by second-order
    gains. A split against a feature's constraint is not taken, and the middle between its
    sides bounds all values below them. Without rows, or with one class, the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []  # feature, most, left, right, value
    roots = []
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(len(monotone))]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
    total = np.full(len(y), base)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, left: int) -> int:
        at = len(nodes)
        value = float(np.clip(g[rows].sum() / (h[rows].sum() + penalty), low, high))
        nodes.append([0, 0.0, at, at, value * rate])
        best = (1e-6, 0, 0, 0.0)
        for f, e in enumerate(edges if left and len(rows) > 20 else []):
            sums = np.cumsum([np.bincount(binned[rows, f], w[rows], len(e) + 1) for w in (g, h)], axis=1)
            (gl, hl), (gt, ht) = sums[:, :-1], sums[:, -1]
            vl, vr = gl / (hl + penalty), (gt - gl) / (ht - hl + penalty)
            gain = gl * vl + (gt - gl) * vr - gt * gt / (ht + penalty)
            gain[((vr - vl) * monotone[f] < 0) | (np.minimum(hl, ht - hl) < 1)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(np.clip((vl[k] + vr[k]) / 2, low, high)))
        gain, f, k, middle = best
        if gain > 1e-6:
            under = binned[rows, f] <= k
            sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(int(monotone[f]), ((low, high),) * 2)
            nodes[at][:4] = [f, float(edges[f][k]), grow(rows[under], g, h, *sides[0], left - 1), grow(rows[~under], g, h, *sides[1], left - 1)]
        return at

    def made() -> Trees:
        feature, most, left, right, value = (np.array([n[i] for n in nodes]) for i in range(5)) if nodes else (np.zeros(0, int),) * 5
        return Trees(np.array(roots, int), feature, most, left, right, value, depth, base)

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), -np.inf, np.inf, depth))
        one = made()
        one.roots, one.base = np.array([first]), 0.0
        odds = one.score(x)
        total += np.log(odds / (1 - odds))
    return made()


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees fitted to at most ``rows`` labelled documents, those with the smallest hashes of
    their ids. Only their statistics reach the driver. Rows with a null id or label are left
    out; without any, every document gets the same score."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"].astype(float),
                                "x": [text_statistics(t)[1] for t in batch["text"]]})

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInPandas(features, f"id {id_type}, label double, x array<double>").limit(2 * rows).toPandas()
    found = found.sort_values("id", kind="stable")
    x = np.array(found["x"].tolist(), float).reshape(len(found), len(MONOTONE))
    return fit_trees(x, found["label"].to_numpy(float))


def judged(texts: pd.Series, trees: Trees, least_score: float, min_words: int, max_repeat_percent: int) -> pd.DataFrame:
    """Counts, base_failed, score and kept for each text."""
    found = [text_statistics(t) for t in texts]
    out = pd.DataFrame(np.array([c for c, _ in found], np.int64).reshape(len(found), len(COUNTS)), columns=COUNTS)
    out["base_failed"] = (out["n_words"] < min_words) | (100 * out["n_repeat_words"] > max_repeat_percent * out["n_words"])
    out["score"] = trees.score(np.array([x for _, x in found]).reshape(len(found), len(MONOTONE)))
    out["kept"] = ~out["base_failed"] & (out["score"] >= least_score)
    return out


def judge_quality(docs: DataFrame, trees: Trees, least_score: float = 0.5, min_words: int = 10,
                  max_repeat_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, the counts, base_failed, kept, score) for every row.

    A text fails the base rules with fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them lie in five-word windows that occur twice; it is kept
    if it passes them and the trees' score is at least ``least_score``. A null text has no
    words and fails. Other columns of ``docs`` are not read."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in COUNTS],
                           *T.StructType.fromDDL("base_failed boolean, kept boolean, score double")])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = judged(batch["text"], trees, least_score, min_words, max_repeat_percent)
            out["doc_id"] = batch["doc_id"].array
            yield out[schema.names]

    return rows.mapInPandas(judge, schema)


def keep_good(docs: DataFrame, trees: Trees, least_score: float = 0.5, min_words: int = 10,
              max_repeat_percent: int = 20, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` would keep, with all their columns."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return judged(texts, trees, least_score, min_words, max_repeat_percent)["kept"]

    return docs.where(good(F.col(text_col)))
