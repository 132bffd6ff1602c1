import random
import re

import numpy as np

from fiscalink.llm import quality_trees as Q


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for x in lines:
        if re.search("[^\x20\x09-\x0d]", x):
            dup += x in seen
            seen.add(x)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(inside)]


def test_counts_equal_a_plain_reading():
    pick = random.Random(2)
    for text in [None, "", " \n\t", "é\x85 x\x1cy", *("".join(pick.choices("ab #\n\té", k=pick.randrange(60))) for _ in range(3000))]:
        assert Q.text_statistics(text)[0] == plain_counts(text)


def test_trees_learn_and_keep_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 10))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 3]) < 0.6).astype(float)
    trees = Q.fit_trees(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    for f in np.flatnonzero(Q.MONOTONE):
        grid = np.repeat(x[:100, None], 20, axis=1)
        grid[:, :, f] = np.linspace(0, 1, 20)
        assert (np.diff(trees.score(grid.reshape(-1, 10)).reshape(100, 20), axis=1) <= 1e-12).all()
    assert Q.fit_trees(np.zeros((0, 10)), np.zeros(0)).score(np.zeros((2, 10))).tolist() == [0.5, 0.5]


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    trees = Q.fit_quality(docs, labels.where("doc_id % 4 > 0"))
    held = Q.judge_quality(docs, trees).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert ((held["score"] >= 0.5) == (held["quality"] == 1)).mean() > 0.95
    assert held.loc[held["quality"] == 1, "kept"].mean() > 0.97
    odd = spark.createDataFrame([(None, None, True), (1, "", True), (1, "", True), (2, "word " * 50, True)], "doc_id bigint, text string, kept boolean")
    assert [r["kept"] for r in Q.judge_quality(odd, trees).collect()] == [False] * 4
    assert Q.keep_good(odd, trees).count() == 0
    assert Q.keep_good(docs, trees).columns == docs.columns
    assert Q.judge_quality(odd.limit(0), Q.fit_quality(docs.limit(0), labels)).count() == 0
