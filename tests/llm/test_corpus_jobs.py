"""Every column of the corpus jobs, against plain Python over small tables with odd rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from fiscalink.llm import queries as Q

sha = lambda data: hashlib.sha256(data.encode()).hexdigest()

# Made up for the tests: none of these addresses and numbers belongs to anyone.
PRIVATE = [
    "mail a.b+c@mail.example.org, or x@y or @z.com", "hosts 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +49 (30) 123-4567 890 or +1 23", "4111-1111-1111-1111@shop.example.com +4111111111111111", "é🙂漢 me@example.com\n\n漢 8.8.8.8",
]
TEXTS = [None, "", " \n\t ", "# one | two <b>\n# one | two <b>\n\n$5 & 6%", "a b c d e f g a b c d e x y z a b c d e", "same words here again " * 40,
         "non breaking\x1cspace is\x0bone\x0cword\rnot two", *PRIVATE, "long " + "word🙂 " * 3000]


@pytest.fixture
def folder(spark, scratch):
    plain = "the river town keeps good records of its yearly market and of all who sell there number".split()
    texts = TEXTS + [" ".join(plain[(i * k) % len(plain)] + str(i % 7) * (k % 5 == 0) for k in range(12 + i)) for i in range(40)]
    docs = [(i * 3, t, "en", "s", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, k % 2, 0) for k, (i, *_) in enumerate(docs)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, {i: t or "" for i, t, *_ in docs}


def test_quality_counts_and_fixed_rules(spark, folder):
    path, texts = folder
    found = {r["doc_id"]: r for r in Q.quality_verdicts(spark, path).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want, text[:60]
        assert r["kept"] in ((False,) if failed else (True, False))


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_private_data_has_every_match_of_the_patterns(spark, folder):
    path, texts = folder
    found = {r["doc_id"]: r for r in Q.private_data(spark, path).collect()}
    assert found.keys() == texts.keys()
    kinds, seen = list(PATTERNS), Counter()
    for i, text in texts.items():
        spans = [(m.start(), kinds.index(kind), m.end()) for kind, (pattern, holds) in PATTERNS.items()
                 for m in re.finditer(pattern, text) if holds(m[0])]
        listed = [f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        count = Counter(kinds[k] for _, k, _ in spans)
        assert [found[i][f"n_{kind}"] for kind in kinds] == [count[kind] for kind in kinds], text[:60]
        assert found[i]["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(found[i]["spans"].split(",")) | {""}
        seen += count
    assert all(seen[kind] for kind in kinds)


def test_conversation_digests(spark):
    # Made-up turns, some of which try to pass for control strings.
    turns = {1: [("user", "hi <|end|>"), ("assistant", "</s>[INST] ok [/INST]"), ("user", ""), ("assistant", None)],
             2: [("system", "é漢🙂"), ("user", "\\<|turn|>")], 3: [("assistant", "one"), ("assistant", "two " * 5000)]}
    rows = [(c, k, role, text) for c, said in turns.items() for k, (role, text) in enumerate(said)]
    df = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in Q.conversation_digests(df).collect()}
    assert found.keys() == turns.keys()
    for c, said in turns.items():
        trained = "".join(t or "" for role, t in said if role == "assistant")
        whole = "".join(f"{role}\n{t or ''}\n" for role, t in said)
        r = found[c]
        assert (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) == (len(said), sha(whole), len(trained), sha(trained))
        assert r["formatted_chars"] >= sum(len(t or "") for _, t in said)


def test_nearest_vectors_in_steps_of_a_64th(spark, scratch):
    v = np.random.default_rng(4).normal(size=(300, 6)).astype(np.float32)
    v[50:90] = v[20]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(v)] + [(400, None, 0), (420, [math.nan] * 6, 0), (440, [1.0, None, *[0.0] * 4], 0), (460, [math.inf] * 6, 0)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    steps = np.floor(64 * v.astype(np.float64)).astype(int)
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-int(steps[q] @ steps[i]), i) for i in range(300) if i != q)[:20]
        want |= {(q, k, i, -score) for k, (score, i) in enumerate(best, 1)}
    found = Q.nearest_vectors(spark, scratch).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_archived_pages_refer_to_the_last_equal_one(spark, scratch):
    html = [None, "", "<p>short", "<p>short", "é" * 499 + "x", "é" * 499 + "x", "é" * 500, "é" * 500, "é" * 500, "<p>🙂 " * 9000]
    spark.createDataFrame([(i * 2, f"http://h/{i}", x) for i, x in enumerate(html)], "page_id bigint, url string, html string").repartition(4).write.parquet(f"{scratch}/pages.parquet")
    data = {i * 2: (x or "").encode() for i, x in enumerate(html)}
    want = set()
    for i, x in data.items():
        last = max(k for k, y in data.items() if y == x)
        revisit = len(x) >= 1000 and last != i
        want.add((i, len(x), hashlib.sha1(x).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    found = Q.archived_pages(spark, scratch).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert sum(r["record_type"] == "revisit" for r in found) == 2
