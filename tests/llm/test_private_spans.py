import random
import re
import time

from fiscalink.llm import private_spans as P

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def right_digits(kind, found):
    """The digit rules of each kind, stated apart from the library's."""
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "card":
        doubled = [d * 2 if i % 2 else d for i, d in enumerate(reversed(digits))]
        return len(digits) in range(14, 20) and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    if kind == "phone":
        return len(digits) in range(10, 16)
    return kind == "email" or all(int(part) < 256 for part in found.split("."))


def test_patterns_equal_plain_searches():
    pick = random.Random(6)
    for i in range(20000):
        text = "".join(pick.choices("a1@@.. -+(25" if i % 2 else "0123456789 -.", k=pick.randrange(32)))
        want = [(*m.span(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if right_digits(k, m.group())]
        assert P.pattern_spans(text) == sorted(want, key=lambda s: (s[0], P.KINDS.index(s[2])))


def test_tagger_on_held_out_windows():
    windows, tags = P.made_up_windows(random.Random(77), 400)
    found = P.scores_of(P.trained_tagger(), windows).argmax(2)
    assert (found == tags).mean() > 0.88


def held_out_texts(count):
    """Made-up texts, each with one made-up span that the fixed patterns miss, or with a number that is nobody's."""
    pick = random.Random(123)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    word = lambda: "".join(pick.choices("abcdefghinorstu", k=pick.randrange(2, 9)))
    out = []
    for _ in range(count):
        card = digits(15)
        card += next(d for d in "0123456789" if right_digits("card", card + d))
        kind, span = pick.choice([
            ("phone", f"({digits(3)}) {digits(3)}-{digits(4)}"), ("phone", f"{digits(3)}-{digits(3)}-{digits(4)}"), ("email", f"{word()}.{word()} @ {word()}.com"),
            ("ip", " . ".join(str(pick.randrange(256)) for _ in range(4))), ("card", ".".join(card[i : i + 4] for i in range(0, 16, 4))),
            (None, f"{digits(4)}-{digits(2)}-{digits(2)}"), (None, f"{digits(2)},{digits(3)}.{digits(2)}"), (None, digits(6)), (None, f"@{word()}")])
        before = " ".join(word() for _ in range(pick.randrange(1, 30))) + " "
        text = before + span + " " + " ".join(word() for _ in range(pick.randrange(1, 30)))
        out.append((text, [(len(before), len(before) + len(span), kind)] if kind else []))
    return out


def test_added_spans_on_held_out_texts():
    cases = held_out_texts(1500)
    found = [{s for s in spans if s not in base} for base, spans in P.spans_of(P.trained_tagger(), [t for t, _ in cases])]
    right = sum(len(f & set(want)) for f, (_, want) in zip(found, cases))
    precision, recall = right / sum(map(len, found)), right / sum(len(want) for _, want in cases)
    print("precision", precision, "recall", recall)
    assert precision > 0.9 and recall > 0.6


def test_reading_around_digits_finds_what_reading_everything_does(spark, data_dir, monkeypatch):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").limit(100).collect() if r.text]
    # Made up: a long address with white space around the @, far from other digits, and texts of odd lengths.
    address = "a" * 40 + "." + "b" * 20 + " @ mail.example.org"
    texts += ["word " * 30 + address + " word" * 30, "1", "9" * 33, "x" * 64 + "7", " ".join(t for t, _ in held_out_texts(200))]
    model = P.trained_tagger()
    found = list(P.spans_of(model, texts))
    assert (150, 150 + len(address), "email") in found[-5][1]
    monkeypatch.setattr(P, "stretches", lambda codes: [(0, (len(codes) - 1) // P.STEP)])
    assert list(P.spans_of(model, texts)) == found
    for part in (7, 10**9):
        monkeypatch.setattr(P, "PART", part)
        assert list(P.spans_of(model, texts[-5:])) == found[-5:]


def test_a_long_text_of_numbers_takes_seconds():
    text = "".join(random.Random(1).choices("0123456789 ", k=1_000_000))
    start = time.perf_counter()
    assert len(list(P.spans_of(P.trained_tagger(), [text]))) == 1
    assert time.perf_counter() - start < 60


def test_spans_beyond_the_patterns_and_odd_rows(spark):
    # Personal data in these texts is made up.
    rows = [(1, "call (652) 555-4544 now"), (2, "ann@mail.example.com, 10.0.0.1"), (3, None), (None, ""), (3, "plain words " * 9000), (4, "9" * 50000)]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id bigint, text string, spans int")
    out = P.find_private_spans(docs).collect()
    assert [len(r["base_spans"]) for r in out] == [0, 2, 0, 0, 0, 0]
    assert [tuple(s) for s in out[0]["spans"]] == [(5, 19, "phone")]
    masked = [r["text"] for r in P.mask_private_spans(docs).collect()]
    assert masked[:4] == ["call <phone> now", "<email>, <ip>", None, ""] and masked[4:] == [rows[4][1], rows[5][1]]
    assert P.find_private_spans(docs.limit(0)).count() == 0
