import random
import re
from collections import Counter, defaultdict

from fiscalink.llm.source_divergence import audit_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, share int"


def plain_audit(rows, min_docs, top):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        groups = {s: c for (x, s), c in uses.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        usual, of = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups:
            pairs = [(o, sum(apart(of[s][t], of[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, apart(of[s][t], usual[t])) for t in kept if groups[s][t] and of[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return sorted(out)


def test_audit_equals_a_plain_count_for_any_blocks(spark):
    pick = random.Random(4)
    words = [f"w{c}é" for c in "abcdefgh"] + ["Über", "ÜBER", "漢", "x1y", "don't", "\x7fq"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randrange(12))), pick.choice(["en", "de", None]), pick.choice([*"abcde", None]), "t", 1) for i in range(300)]
    # Null and empty texts, a repeated row, a source without terms, a language without kept terms and one with one source.
    rows += [(1, None, "en", "empty", "t", 1), (2, "", "en", None, "t", 1), rows[0], rows[0], (3, "once", "fr", "a", "t", 1), (4, "", "fr", "b", "t", 1), (5, "one two", "xx", "a", "t", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = plain_audit(rows, 5, 3)
    for blocks in ({}, {"source_block": 2, "term_block": 3}):
        found = audit_sources(docs, min_docs=5, top_terms=3, **blocks)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == want
    assert audit_sources(docs.limit(0)).count() == 0
