import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from fiscalink.llm import importance_resampling as R


def plain_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) for r in runs)


# Invented text: characters of several lengths in UTF-8, words longer than the short tables, empty texts.
PICK = random.Random(2)
TEXTS = [None, "", " ", "a", "A b  c", "ß-x_y1 Ü漢字 " * 3, "x" * 5000 + " yy " + "漢" * 3000 + " z w"] + [
    "".join(PICK.choices("ab Z9-.é漢\n", k=PICK.randrange(90))) for _ in range(300)]


def test_hashes_from_running_sums_equal_those_of_the_joined_words(monkeypatch):
    for chunk in (5, R.CHUNK_WORDS):
        monkeypatch.setattr(R, "CHUNK_WORDS", chunk)
        found = [Counter() for _ in TEXTS]
        for _, texts, crcs in R.run_crcs(TEXTS):
            for i, crc in zip(texts.tolist(), crcs.tolist()):
                found[i][crc] += 1
        assert found == [plain_buckets(t)[1] for t in TEXTS]


def test_draw_equals_a_plain_computation(spark):
    rows = [(i // 2 if i < 6 else i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, weight int").repartition(5)
    target = spark.createDataFrame([("ab z9 é",), (None,), ("b a 漢",)], "text string")
    found = R.resample(docs, target, percent=20, min_words=8)

    pool = lambda texts: Counter(c % 10000 for t in texts for c in plain_buckets(t)[1].elements())
    s, t = pool(x for _, x, _ in rows), pool(["ab z9 é", "b a 漢"])
    total = lambda c: sum(c.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    want = []
    for doc_id, text, _ in rows:
        n, runs = plain_buckets(text)
        weight = sum(gain(c % 10000) * k for c, k in runs.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, n, runs.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((x for x in want if x[1] >= 8), key=lambda x: (-x[4], x[0]))
    for place, x in enumerate(able[: 20 * len(able) // 100], 1):
        x[5] = place
    order = lambda x: tuple((v is None, v or 0) for v in x)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(map(tuple, want), key=order)
    assert R.resample(docs.limit(0), target).count() == 0
    assert R.resample(docs, target.limit(0)).count() == len(rows)
