import difflib
import random

import numpy as np

from fiscalink.llm import line_alignment as L


def test_matches_are_equal_lines_in_order_and_as_many_as_a_diff_finds_for_unique_lines():
    pick = random.Random(3)
    for _ in range(2000):
        a = [pick.randrange(12) for _ in range(pick.randrange(12))]
        b = [pick.randrange(12) for _ in range(pick.randrange(12))]
        m = L.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in m)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(m, m[1:]))
        assert bool(m) == bool(set(a) & set(b))
    a, b = pick.sample(range(1000), 200), list(range(2000, 2030))
    later = b[:10] + a[50:150] + b[10:]
    assert len(L.patience_matches(a, later)) == 100 == sum(x.size for x in difflib.SequenceMatcher(None, a, later).get_matching_blocks())


def test_later_documents_lose_shared_blocks(spark):
    line = lambda i: f"line {i} with seven words in all"
    block = [line(i) for i in range(3)]
    rows = [(1, "\n".join([line(90), *block, line(91)])), (2, "\n".join([line(92), *block, line(93)])), (3, line(90)), (4, None), (5, ""),
            (6, "\n".join([*block, *block])), (None, "\n".join(block)), (2, "\n".join([line(92), *block, line(93)])), (7, "\n\n\n"), (8, "\n\n")]
    docs = spark.createDataFrame([(a, b, 5, "k") for a, b in rows], "doc_id bigint, text string, lines int, _key string")
    out = L.without_repeated_lines(docs)
    assert out.columns == [*docs.columns, "removed_lines"]
    found = sorted(((r["doc_id"], r["text"], r["removed_lines"]) for r in out.collect()), key=str)
    cut = "\n".join([line(92), line(93)])
    want = [(1, rows[0][1], 0), (2, cut, 3), (2, cut, 3), (3, line(90), 0), (4, None, 0), (5, "", 0), (6, "\n".join(block), 3),
            (None, "\n".join(block), 0), (7, "\n\n\n", 0), (8, "\n\n", 0)]
    assert found == sorted(want, key=str)
    assert L.without_repeated_lines(docs.limit(0)).count() == 0


def removed(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc_id"]: r["lines"] for r in L.repeated_lines(docs, **options).collect()}


def test_shortest_runs_cover_each_line_of_any_longer_run():
    pick = random.Random(8)
    for _ in range(300):
        words = np.array([pick.randrange(15) for _ in range(pick.randrange(1, 12))])
        start, end, _ = L.shortest_runs(np.arange(len(words)), words, 12)
        assert all(words[a:b].sum() >= 12 for a, b in zip(start, end))
        for a in range(len(words)):
            for b in range(a + 1, len(words) + 1):
                if words[a:b].sum() >= 12 and words[a] and words[b - 1]:
                    inside = (start >= a) & (end <= b)
                    assert {x for s, e in zip(start[inside], end[inside]) for x in range(s, e)} == set(range(a, b))


def test_a_passage_goes_though_other_documents_held_its_lines_first(spark):
    one, two = "the first line has seven words here", "and the second one has as many"
    texts = [f"{one}\nsomething else", f"another thing\n{two}", f"title\n{one}\n{two}", f"{one}\n{two}\nend"]
    assert removed(spark, texts) == {3: [0, 1]}


def test_passages_in_another_order_go_too(spark):
    long = [f"passage {i} fills one line with more than twelve words so it counts alone" for i in range(4)]
    short = ["two words", "three more words"]
    texts = ["\n".join([*long, *short]), "\n".join([*long[2:], *long[:2]]), "\n".join([*short, "new", long[3]]),
             "\n".join(reversed(long))]
    assert removed(spark, texts) == {1: [0, 1, 2, 3], 2: [3], 3: [0, 1, 2, 3]}


def test_lines_without_words_do_not_part_a_passage(spark):
    verse = [f"verse {i} has five words" for i in range(4)]
    long = [f"passage {i} fills one line with more than twelve words so it counts alone" for i in range(4)]
    texts = ["\n\n".join(verse), "\n".join(["title", "", verse[0], " ", "", *verse[1:], "", "end"]), "\n".join(long),
             "\n\n".join([*long[2:], *long[:2]])]
    assert removed(spark, texts) == {1: [2, 3, 4, 5, 6, 7], 3: [0, 1, 2, 4, 5, 6]}
