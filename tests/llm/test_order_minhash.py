import random

import numpy as np

from fiscalink.llm import order_minhash as M


def brute_common(a, b):
    rows = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, rows[j + 1] = rows[j + 1], last + 1 if x == y else max(rows[j], rows[j + 1])
    return rows[-1]


def test_banded_alignment_equals_the_full_table():
    pick = random.Random(4)
    for _ in range(3000):
        a = [pick.randrange(6) for _ in range(pick.randrange(1, 30))]
        b = [x if pick.random() < 0.8 else pick.randrange(6) for x in a][: pick.randrange(1, 30)]
        n = brute_common(a, b)
        for least in range(1, max(len(a), len(b)) + 2):
            assert (M.aligned(a, b, least) >= least) == (n >= least)
        one, two = np.array(a, np.uint64), np.array(b, np.uint64)
        assert M.similar(one, two) == (n / (len(a) + len(b) - n) >= 0.8)


def words(pick, n):
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(n)]


def test_classes_of_copies_near_copies_and_odd_rows(spark):
    pick = random.Random(7)
    base, other, passage = words(pick, 300), words(pick, 300), words(pick, 60)
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join(other)), (13, None), (14, ""), (15, "two words"),
            (16, "two  words"), (17, "two words more"), (None, " ".join(base)), (12, " ".join(other))]
    for i in range(20, 50):  # near copies, each with two words changed
        near = list(base)
        for at in pick.sample(range(300), 2):
            near[at] = "changed"
        rows.append((i, " ".join(near)))
    chain = list(other)  # each link of the chain is similar, its ends are not
    for i in range(50, 54):
        chain[(i - 49) * 40 : (i - 49) * 40 + 14] = words(pick, 14)
        rows.append((i, " ".join(chain)))
    rows += [(i, " ".join(words(pick, 150) + passage)) for i in range(60, 90)]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id bigint, text string, class_id string")
    found = [tuple(r) for r in M.near_duplicate_classes(docs).collect()]
    assert len(found) == len(rows)
    got = dict(found)
    assert {i: got[i] for i in [10, 11, *range(20, 50)]} == dict.fromkeys([10, 11, *range(20, 50)], 10)
    assert [got[i] for i in (12, 50, 51, 52, 53)] == [12] * 5
    assert (got[13], got[14], got[15], got[16], got[17], got[None]) == (13, 13, 15, 15, 17, None)
    assert all(got[i] == i for i in range(60, 90))
    kept = M.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert M.near_duplicate_classes(docs.limit(0)).count() == 0


def test_similar_texts_are_linked_where_others_lead_all_their_sketches(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK", 50_000)  # several blocks for each sketch
    pick = random.Random(5)
    one = words(pick, 20_000)
    two = one[:18_500] + words(pick, 1_500)
    keys = [M.sketches(M.shingles(" ".join(x))) for x in (one, two)]
    shared = np.flatnonzero(keys[0] == keys[1])
    marks = M.labelled(M.shingles(" ".join(one)))
    mixed = (marks ^ M._SEED[shared, None]) * M._ODD[shared, None]
    places = np.unique(np.argsort(mixed ^ (mixed >> np.uint64(32)), axis=1)[:, : M.PICKED])
    extracts = []  # short texts that quote what the two long ones share in their sketches
    while len(extracts) < 4:
        text = " ".join(w for i in places for w in one[i : i + M.WORDS] + words(pick, 1))
        if (M.sketches(M.shingles(text))[shared] == keys[0][shared]).all():
            extracts.append(text)
    rows = [*enumerate(extracts), (8, " ".join(one)), (9, " ".join(two))]
    found = M.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert dict(tuple(r) for r in found) == {0: 0, 1: 1, 2: 2, 3: 3, 8: 8, 9: 8}


def test_short_texts_with_one_word_more_are_linked(spark):
    pick = random.Random(6)
    rows, want = [], {}
    for i in range(0, 400, 4):
        text = words(pick, 8 + i % 5)  # four to eight shingles
        rows += [(i, " ".join(text)), (i + 1, " ".join(words(pick, 1) + text)), (i + 2, " ".join(text + words(pick, 1))),
                 (i + 3, " ".join(words(pick, 1) + text[1:-1] + words(pick, 1)))]
        want |= {i: i, i + 1: i, i + 2: i, i + 3: i + 3}
    again = ["same"] * 9  # the repeated shingle counts each time
    rows += [(500, " ".join(again)), (501, " ".join([*again, "same"]))]
    found = M.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert dict(tuple(r) for r in found) == want | {500: 500, 501: 500}


def test_keys_are_shuffled_once_to_find_the_shared_ones(spark):
    texts = spark.createDataFrame([(1, [5, 6, 6]), (2, [6, 7]), (3, [7, 6]), (4, [8, 8]), (5, []), (6, None)], "id bigint, keys array<bigint>")
    found = M.shared_keys(texts)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, found.select("id", "key", "n").collect())) == [(1, 6, 3), (2, 6, 3), (2, 7, 2), (3, 6, 3), (3, 7, 2)]


def test_an_id_with_two_texts_is_one_document(spark):
    pick = random.Random(8)
    text, other = words(pick, 100), words(pick, 100)
    rows = [(1, " ".join(text)), (1, " ".join(text[:-1])), (1, None), (2, " ".join(other)), (2, " ".join(other)), (3, " ".join(other[1:])), (None, " ".join(other)), (None, None)]
    found = M.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1)] * 3 + [(2, 2)] * 2 + [(3, 2)] + [(None, None)] * 2
