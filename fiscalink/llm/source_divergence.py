"""Find out how the sources of each language differ in their words.

Every source gets smoothed shares of the terms that its language keeps. Two sources are as far
apart as the squared differences of their shares, over the shares' sum, add up to.

All pairs of sources need all terms, so the work is cut like a cube: two axes for blocks of
sources, one for blocks of terms. A task owns one cell. It gets the counts that its two blocks of
sources have in its block of terms, so each count goes to as many cells as there are blocks of
sources, compares every pair, and the parts are summed along the axis of terms. Counts stay
whole numbers throughout, so results don't depend on how rows were dealt."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.llm.shared import stored, word_bytes, word_runs

TERMS = word_bytes(digits=False)
SCALE = 1_000_000_000
PRIOR = 2  # added to every count
HELD_COUNTS = 500_000  # counts that a task holds before it passes them on
SOURCE_BLOCK, TERM_BLOCK = 64, 1 << 14


def term_counts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """(lang, source, term, n, docs): uses of each term and documents that hold it. Each source
    also has a row without a term."""
    filled = lambda column, name: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, holders = {}, {}

        def passed_on() -> Iterator[pd.DataFrame]:
            for (lang, source), found in uses.items():
                terms = list(found)
                yield pd.DataFrame({"lang": lang, "source": source, "term": [None, *(t.decode() for t in terms)],
                                    "n": [0, *found.values()], "docs": [0, *(holders[lang, source][t] for t in terms)]})
            uses.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found = uses.setdefault((lang, source), Counter())
                distinct = set()
                for run in word_runs(text, TERMS):
                    found.update(run)
                    distinct.update(run)
                holders.setdefault((lang, source), Counter()).update(distinct)
            if sum(map(len, uses.values())) > HELD_COUNTS:
                yield from passed_on()
        yield from passed_on()

    rows = docs.select(filled(lang_col, "lang"), filled(source_col, "source"), filled(text_col, "text"))
    found = rows.mapInPandas(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a count among the uses of all kept terms, in parts of SCALE and
    rounded down. The product needs a decimal; without terms, the divisor is 1."""
    return F.expr(f"1 + cast(cast({n} + {PRIOR} as decimal(20, 0)) * {SCALE} div greatest({total} + {PRIOR} * {terms}, 1) as bigint)")


def apart(p: str, q: str) -> Column:
    """How far two shares of one term are apart, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def compare_sources(cell: pd.DataFrame) -> pd.DataFrame:
    """One cell of the cube: every pair of its sources over its terms. Rows without a term name
    the sources and their share of a term that they don't use."""
    sources = cell[cell["term"].isna()].drop_duplicates("source").reset_index(drop=True)
    found = cell[cell["term"].notna()]
    column, terms = pd.factorize(found["term"])
    shares = np.repeat(sources["share"].to_numpy()[:, None], len(terms), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(found["source"]), column] = found["share"]
    names, block = sources["source"].to_numpy(object), sources["block"].to_numpy()
    same_block = cell["i"].iat[0] == cell["j"].iat[0]
    parts = []
    for a in np.flatnonzero(block == cell["i"].iat[0]):
        others = np.arange(a + 1, len(names)) if same_block else np.flatnonzero(block == cell["j"].iat[0])
        p, q = shares[a], shares[others]
        value = ((p - q) ** 2 // (p + q)).sum(axis=1)
        parts.append(pd.DataFrame({"lang": cell["lang"].iat[0], "a": names[a], "b": names[others], "value": value, "terms": len(terms),
                                   "unused_a": sources["share"].iat[a], "unused_b": sources["share"].to_numpy()[others]}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["lang", "a", "b", "value", "terms", "unused_a", "unused_b"])


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, source_block: int = SOURCE_BLOCK,
                  term_block: int = TERM_BLOCK, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark them.

    Columns: lang, source, part, item, value, rank. Part ``pair`` lists for each source every
    other one of its language, farthest first; part ``term`` the ``top_terms`` terms that it
    uses more than its language does, most telling first. Equal values go by item.

    Terms are runs of ASCII letters in any case and of all characters beyond ASCII; a language
    keeps those that ``min_docs`` of its documents hold. Null languages, sources and texts are
    empty ones. Repeated rows count each time. A source without terms is compared too; a
    language without terms has distances of 0. An empty table gives no rows."""
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs, lang_col, source_col, text_col).withColumns({
        "lang_docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term),
        "one": F.when(F.col("term").isNotNull() & (F.col("source") == F.min("source").over(of_term)), 1).otherwise(0)})
    counts = stored(counts.where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)).drop("docs", "lang_docs"), "term-counts")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("uses"))
    langs = stored(counts.groupBy("lang").agg(F.sum("one").alias("lang_terms"), F.sum("n").alias("lang_uses"), F.count(F.when(F.col("term").isNull(), 1)).alias("lang_sources")), "langs")
    sources = stored(sources.join(langs, "lang"), "sources")
    rows = stored(counts.join(sources, ["lang", "source"]).withColumn("share", share("n", "uses", "lang_terms")), "term-shares")

    more = rows.where("term is not null").withColumn("usual", share("lang_n", "lang_uses", "lang_terms")).where("share > usual")
    telling = more.select("lang", "source", F.col("term").alias("item"), apart("share", "usual").alias("value"))

    # Each row goes to the cells of its own block of sources with every block.
    blocks = F.ceil(F.col("lang_sources") / source_block)
    slices = F.greatest(F.ceil(F.col("lang_terms") / term_block), F.lit(1))
    every = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
    own = F.when(F.col("term").isNull(), every(slices)).otherwise(F.array(F.pmod(F.xxhash64("term"), slices)))
    cells = (rows.where("lang_sources > 1").withColumn("block", F.pmod(F.xxhash64("source"), blocks))
             .select("lang", "source", "term", "share", "block", F.explode(own).alias("slice"), blocks.alias("blocks"))
             .select("*", F.explode(every(F.col("blocks"))).alias("other"))
             .select("lang", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "slice", "source", "term", "share", "block"))
    parts = cells.groupBy("lang", "i", "j", "slice").applyInPandas(
        compare_sources, "lang string, a string, b string, value bigint, terms bigint, unused_a bigint, unused_b bigint")
    sums = parts.groupBy("lang", "a", "b", "unused_a", "unused_b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    # Terms that neither block uses are in no cell. They are all equally far apart.
    pairs = stored(sums.join(langs, "lang").withColumn("value", F.col("value") + (F.col("lang_terms") - F.col("terms")) * apart("unused_a", "unused_b")), "source-pairs")
    pairs = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(
        pairs.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(telling, "term").where(F.col("rank") <= top_terms))
