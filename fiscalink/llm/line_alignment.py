"""Remove passages that documents repeat from earlier ones, by aligning their lines.

Only hashes of lines travel. Each shortest run of lines with enough words links later
documents with the first one that holds it. Such runs cover every passage long enough to be
removed, and a run with very many holders costs one candidate for each. Each pair is aligned
by patience diff, and blocks of aligned lines go from the later document, as do passages that
both hold in another order."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalink.llm.shared import stored

MIN_BLOCK_WORDS = 12
_ODD = 0x9E3779B97F4A7C15


def shortest_runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of the runs of lines that reach ``min_words`` words and would not
    without their last line, or not without their first. Together they cover each line of
    any longer run."""
    n = len(lines)
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    least = max(min_words, 1)
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    at = np.arange(n)
    runs = np.concatenate([np.stack([at, ends], 1)[ends <= n], np.stack([starts, at + 1], 1)[starts >= 0]])
    start, end = np.unique(runs, axis=0).T
    key = np.zeros(len(start), np.uint64)
    for k in range(int((end - start).max(initial=0))):
        more = start + k < end
        key[more] = (key[more] ^ lines[start[more] + k].view(np.uint64)) * np.uint64(_ODD)
        key[more] ^= key[more] >> np.uint64(31)
    return start, end, key.view(np.int64)


def _anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """Lines that both ranges hold exactly once, in an order that both keep. Where there are
    none, the first of each repeated line counts as single."""
    seen_a: dict[int, list[int]] = {}
    for i in range(a0, a1):
        seen_a.setdefault(a[i], []).append(i)
    seen_b: dict[int, list[int]] = {}
    for j in range(b0, b1):
        if b[j] in seen_a:
            seen_b.setdefault(b[j], []).append(j)
    pairs = [(j[0], seen_a[x][0]) for x, j in seen_b.items() if len(j) == 1 == len(seen_a[x])]
    pairs = pairs or [(j[0], seen_a[x][0]) for x, j in seen_b.items()]
    tops: list[int] = []  # patience sorting: the smallest line of a that ends a run of each length
    piles: list[int] = []
    back: list[int] = []
    for k, (_, i) in enumerate(pairs):
        at = bisect_left(tops, i)
        back.append(piles[at - 1] if at else -1)
        tops[at:at + 1] = [i]
        piles[at:at + 1] = [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append((pairs[k][1], pairs[k][0]))
        k = back[k]
    return out[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned equal lines of ``a`` and ``b`` as (line of a, line of b), in order."""
    matches, work = [], [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        anchors = _anchors(a, b, a0, a1, b0, b1)
        for i, j in anchors:
            work.append((a0, i, b0, j))
            matches.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            work.append((a0, a1, b0, b1))
    return sorted(matches)


def repeated_blocks(earlier: np.ndarray, later: np.ndarray, words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """(start, end) of the passages of ``later``, of at least ``min_words`` words, that
    ``earlier`` holds too.

    Blocks of aligned lines (lines that follow each other in both) come first. Passages that
    stand in another order than in ``earlier`` can't align with the rest; they are found by
    their shortest runs. A run counts as often as ``earlier`` holds it, so a further copy
    within ``later`` stays."""
    out, block, last = [], [], None
    for i, j in [*patience_matches(earlier.tolist(), later.tolist()), (-9, -9)]:
        if last != (i - 1, j - 1):
            if block and words[block].sum() >= min_words:
                out.append((block[0], block[-1] + 1))
            block = []
        block.append(j)
        last = (i, j)
    # Equal lines have as many words; a line that only the earlier document holds ends a run.
    known = dict(zip(later.tolist(), words.tolist()))
    counts = np.array([known.get(x, min_words) for x in earlier.tolist()], np.int64)
    left = Counter(shortest_runs(earlier, counts, min_words)[2].tolist())
    block_of = np.full(len(later), -1)
    for k, (start, end) in enumerate(out):
        block_of[start:end] = k
    rest = []
    for start, end, run in zip(*(x.tolist() for x in shortest_runs(later, words, min_words))):
        if block_of[start] >= 0 and block_of[start] == block_of[end - 1]:
            left[run] -= 1
        else:
            rest.append((start, end, run))
    for start, end, run in rest:
        if left[run] > 0:
            left[run] -= 1
            out.append((start, end))
    # Runs that follow each other in both documents are one passage, with what lies between.
    gone = np.zeros(len(later) + 1, bool)
    for start, end in out:
        gone[start:end] = True
    follow = set(zip(earlier[:-1].tolist(), earlier[1:].tolist()))
    return out + [(k, k + 2) for k in np.flatnonzero(gone[:-1] & gone[1:]).tolist() if (later[k], later[k + 1]) in follow]


def repeated_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, lines): the numbers, from 0, of the lines that each document
    repeats from earlier ones. Documents that repeat nothing have no row.

    The earlier document is that of smaller id (then of smaller text hash, if an id
    repeats). Rows with the same id and text count as one. Lines without words
    don't part a passage and go with the one they lie in. Rows without an id or text take no
    part."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"))
    lines = F.split(F.col(text_col), "\n")
    n_words = lambda x: F.size(F.array_remove(F.split(x, "[ \\t\\x0B\\f\\r]+"), ""))
    # Lines without words are left out; "at" has the places of the others.
    arrays = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
              .select(key.alias("doc"), F.transform(lines, n_words).alias("words"), lines.alias("line"))
              .withColumn("at", F.filter(F.transform("words", lambda n, i: F.when(n > 0, i)), lambda i: i.isNotNull()))
              .select("doc", "at", F.filter("words", lambda n: n > 0).alias("words"),
                      F.transform("at", lambda i: F.xxhash64(F.col("line")[i])).alias("lines")))
    arrays = stored(arrays, "document-lines")

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(shortest_runs(x, w, min_block_words)[2]) for x, w in zip(batch["lines"], batch["words"])]
            yield batch[["id", "h"]].assign(runs=found)

    kind = arrays.schema["doc"].dataType["id"].dataType.simpleString()
    held = stored(arrays.select("doc.id", "doc.h", "lines", "words").mapInPandas(runs, f"id {kind}, h bigint, runs array<bigint>")
                  .select(F.struct("id", "h").alias("doc"), F.explode("runs").alias("run")), "runs")
    first = stored(held.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                   .where("first <> last").select("run", "first"), "repeated-runs")
    pairs = stored(held.join(first, "run").where("doc <> first").select("doc", "first").distinct(), "overlapping")
    one = arrays.dropDuplicates(["doc"])
    one = stored(one, "line-arrays")
    both = (pairs.join(one, "doc")
            .join(one.select(F.col("doc").alias("first"), F.col("lines").alias("earlier")), "first")
            .select(F.col("doc.id").alias("doc_id"), F.col("doc.h").alias("text_hash"), "earlier", "lines", "words", "at"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [repeated_blocks(a, b, w, min_block_words) for a, b, w in zip(batch["earlier"], batch["lines"], batch["words"])]
            out = batch[["doc_id", "text_hash"]].assign(
                lines=[np.array(sorted({x for start, end in blocks for x in range(at[start], at[end - 1] + 1)}), np.int32)
                       for blocks, at in zip(found, batch["at"])])
            yield out[[len(x) > 0 for x in found]]

    schema = f"doc_id {both.schema['doc_id'].dataType.simpleString()}, text_hash bigint, lines array<int>"
    aligned = stored(both.mapInPandas(align, schema), "aligned-blocks")
    return (aligned.select("doc_id", "text_hash", F.explode("lines").alias("line"))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def without_repeated_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS,
                           id_col: str = "doc_id", text_col: str = "text", count_col: str = "removed_lines") -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` finds taken out of the texts, and
    ``count_col`` (long), their number, as a further column, which replaces one of that name. No
    row goes; a text may be left empty."""
    found = stored(repeated_lines(docs, min_block_words, id_col, text_col), "removed-lines")
    found = found.select(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("h")).alias("_key"), F.col("lines").alias("_lines"))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, lines: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, lines):
            if gone is not None:
                gone = set(gone.tolist())
                text = "\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone])
            out.append(text)
        return pd.Series(out, dtype=object)

    # Else a filter on the new texts would cut them a second time, in a second Python process.
    kept = kept.asNondeterministic()
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")).alias("_key"))
    # The list grows with the documents, so both sides meet by key at every size.
    joined = rows.join(found.hint("merge"), "_key", "left")
    columns = [kept(f"_row.`{c}`", "_lines").alias(c) if c == text_col else F.col(f"_row.`{c}`")
               for c in docs.columns if c != count_col]
    return joined.select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias(count_col))
