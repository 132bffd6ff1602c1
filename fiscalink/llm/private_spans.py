"""Find personal data: fixed patterns, and a tagger for the forms they miss.

The tagger is a character-level bidirectional LSTM whose scores a conditional random field
decodes. It is trained here, in numpy, on made-up spans in made-up text. All kinds hold a
digit or an @, so it reads the stretches of a text around those characters, and reads on where
a span reaches a stretch's end. It reads in overlapping windows that start at fixed places of
the text. Where windows overlap, their scores are averaged by the distance to each window's
edge, and one decoding of the whole stretch then fixes its spans."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone"]
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")

WINDOW, STEP = 64, 32
TOGETHER = 1 << 19
PART = 1024  # characters that are decoded one after the other; longer stretches go in parts side by side
HIDDEN = 16
TAGS = len(KINDS) + 1

# Character classes: 0 padding, 1 lower case, 2 capital, 3 digit, 4 beyond ASCII, 5 control,
# then each ASCII punctuation mark and the space.
CLASS = np.full(129, 4, np.uint8)
CLASS[:32] = CLASS[127] = 5
CLASS[[ord(c) for c in string.ascii_lowercase]] = 1
CLASS[[ord(c) for c in string.ascii_uppercase]] = 2
CLASS[[ord(c) for c in string.digits]] = 3
CLASS[[ord(c) for c in " " + string.punctuation]] = np.arange(6, 39)
CLASSES = 39


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plausible(kind: str, found: str) -> bool:
    """Whether a span's digits suit its kind: 14 to 19 that pass Luhn's check for a card, 10
    to 15 for a phone, four parts of at most 255 for an address."""
    digits = NO_DIGITS.sub("", found)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    return "@" in found.strip("@ ")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' matches, leftmost and apart for each kind."""
    out, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            out.append((start, match.end(), "email"))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        out += [(*m.span(), kind) for m in pattern.finditer(text) if plausible(kind, m.group())]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the tagger -------------------------------------------------------------------------

def made_up_windows(rng: random.Random, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes and tags (time, window) of made-up text. All personal data in it is invented."""
    pick = rng.choice
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    word = lambda most=9: "".join(rng.choices("abcdefghinorstué", k=rng.randrange(1, most)))
    text, tags = [], []
    while len(tags) < windows * WINDOW:
        kind, draw = 0, rng.random()
        if draw < 0.08:
            kind, piece = 1, word() + pick(["", ".", "_", digits(2)]) + pick(["@", " @ ", "@ "]) + word() + "." + word(4)
        elif draw < 0.14:
            kind, piece = 2, pick([".", ".", " . "]).join(str(rng.randrange(256)) for _ in range(4))
        elif draw < 0.22:
            kind, piece = 3, pick(["", " ", "-", "."]).join(digits(4) for _ in range(4))
        elif draw < 0.32:
            a, b, c = digits(3), digits(3), digits(4)
            kind, piece = 4, pick([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+1 ({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}"])
        elif draw < 0.46:  # numbers that are nobody's
            piece = pick([digits(rng.randrange(1, 14)), f"{digits(1)}.{digits(1)}", f"{digits(4)}-{digits(2)}-{digits(2)}",
                          f"{digits(2)},{digits(3)}.{digits(2)}", "".join(rng.choices("0123456789abcdef", k=24)), f"@{word()}"])
        else:
            piece = pick([word().upper(), word().capitalize(), word(), word(), word()]) + pick(["", "", "", ",", ".", "!!", "***", "&&&", "###"])
        text.append(piece + " ")
        tags += [kind] * len(piece) + [0]
    shape = (windows, WINDOW)
    return classes("".join(text))[: windows * WINDOW].reshape(shape).T, np.array(tags[: windows * WINDOW]).reshape(shape).T


def classes(text: str) -> np.ndarray:
    return CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(x, -80)))


def _tanh(x: np.ndarray) -> np.ndarray:
    """By the exponential, which numpy computes faster."""
    return 2 * _sigmoid(2 * x) - 1


def _lstm(x: np.ndarray, inner: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States for inputs of (time, window, 4 * HIDDEN): gates in, forget, out, then the candidate."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = x[t] + h @ inner
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), _tanh(z[:, 3 * HIDDEN :])
        before, previous = c, h
        c = gates[:, HIDDEN : 2 * HIDDEN] * c + gates[:, :HIDDEN] * new
        out = _tanh(c)
        states[t] = h = gates[:, 2 * HIDDEN :] * out
        if keep:
            steps.append((gates, new, before, out, previous))
    return states, steps


def _lstm_gradient(d: np.ndarray, steps: list, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dx, d_inner = np.empty((*d.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(inner)
    dh = dc = np.zeros(d.shape[1:], np.float32)
    for t in range(len(d) - 1, -1, -1):
        gates, new, before, out, previous = steps[t]
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        dh = dh + d[t]
        dc = dc + dh * o * (1 - out * out)
        dx[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new * new)], 1)
        d_inner += previous.T @ dx[t]
        dh, dc = dx[t] @ inner.T, dc * f
    return dx, d_inner


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _field_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the negative log-likelihood of ``tags`` (time, window), by scores and by moves."""
    n, size = tags.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, n):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        behind[n - 1 - t] = _log_sum(moves + (scores[n - t] + behind[n - t])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[None, :, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[None, :, None, None])
    d_moves = pairs.sum((0, 1))
    np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
    d_scores[np.arange(n)[:, None], np.arange(size), tags] -= 1
    return d_scores, d_moves


def scores_of(model: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Each character's score for each tag, for windows of classes (time, window)."""
    forth, _ = _lstm(model["in_f"][windows], model["re_f"])
    back, _ = _lstm(model["in_b"][windows[::-1]], model["re_b"])
    return np.concatenate([forth, back[::-1]], 2) @ model["out"] + model["bias"]


@lru_cache(2)
def trained_tagger(steps: int = 250, batch: int = 64, seed: int = 5) -> dict[str, np.ndarray]:
    """The tagger's weights after ``steps`` batches of made-up windows (Adam)."""
    rng = np.random.default_rng(seed)
    shape = {"in_f": (CLASSES, 4 * HIDDEN), "in_b": (CLASSES, 4 * HIDDEN), "re_f": (HIDDEN, 4 * HIDDEN), "re_b": (HIDDEN, 4 * HIDDEN),
             "out": (2 * HIDDEN, TAGS), "bias": (TAGS,), "moves": (TAGS, TAGS)}
    model = {k: (rng.normal(size=s) * 0.2).astype(np.float32) for k, s in shape.items()}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    inputs, labels = made_up_windows(random.Random(seed), 8000)
    one_hot = np.eye(CLASSES, dtype=np.float32)
    for step in range(1, steps + 1):
        chosen = rng.integers(0, inputs.shape[1], batch)
        x, y = inputs[:, chosen], labels[:, chosen]
        forth, kept_f = _lstm(model["in_f"][x], model["re_f"], True)
        back, kept_b = _lstm(model["in_b"][x[::-1]], model["re_b"], True)
        both = np.concatenate([forth, back[::-1]], 2)
        d, d_moves = _field_gradient(both @ model["out"] + model["bias"], model["moves"], y)
        d_both = d @ model["out"].T
        dx_f, re_f = _lstm_gradient(d_both[:, :, :HIDDEN], kept_f, model["re_f"])
        dx_b, re_b = _lstm_gradient(d_both[::-1, :, HIDDEN:], kept_b, model["re_b"])
        flat = lambda v: v.reshape(-1, v.shape[-1])
        grads = {"in_f": flat(one_hot[x]).T @ flat(dx_f), "in_b": flat(one_hot[x[::-1]]).T @ flat(dx_b), "re_f": re_f, "re_b": re_b,
                 "out": flat(both).T @ flat(d), "bias": d.sum((0, 1)), "moves": d_moves}
        for k, g in grads.items():
            g = g / batch
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            model[k] = (model[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-6)).astype(np.float32)
    return model


def stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """First and last of the steps of a text that lie next to one with a digit or an @."""
    held = np.unique(np.flatnonzero((codes == CLASS[ord("0")]) | (codes == CLASS[ord("@")])) // STEP)
    return merged([(b - 1, b + 1) for b in held.tolist()], len(codes))


def merged(parts: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Parts in order, inside the text, joined where they touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(parts):
        a, b = max(a, 0), min(b, (length - 1) // STEP)
        if out and a <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(out[-1][1], b)
        else:
            out.append((a, b))
    return out


def step_scores(model: dict[str, np.ndarray], texts: list[np.ndarray], parts: list[tuple[int, int, int]]) -> np.ndarray:
    """Scores of every character in the parts (text, first step, last step), by (step, place, tag).

    A step lies in the window that starts with it and in the one before, also at the ends of a
    part, so its scores are those that reading the whole text gives."""
    bases = np.cumsum([0, *(len(t) + WINDOW for t in texts)])
    codes = np.concatenate([c for t in texts for c in (t, np.zeros(WINDOW, np.uint8))])
    starts, places, first = [], [], 0
    for i, a, b in parts:
        windows = np.arange(max(0, a - 1), min(b, max(0, (len(texts[i]) - 1) // STEP - 1)) + 1)
        starts.append(bases[i] + windows * STEP)
        places.append(np.stack([np.where(windows >= a, windows - a + first, -1), np.where(windows < b, windows + 1 - a + first, -1)]))
        first += b - a + 1
    starts, places = np.concatenate(starts), np.concatenate(places, 1)
    weight = np.arange(1, STEP + 1, dtype=np.float32)[:, None]
    scores, weights = np.zeros((first, STEP, TAGS), np.float32), np.zeros((first, STEP, 1), np.float32)
    for i in range(0, len(starts), 1024):
        found = scores_of(model, codes[starts[None, i : i + 1024] + np.arange(WINDOW)[:, None]]).transpose(1, 0, 2)
        for at, half, near in ((places[0, i : i + 1024], found[:, :STEP], weight), (places[1, i : i + 1024], found[:, STEP:], weight[::-1])):
            scores[at[at >= 0]] += half[at >= 0] * near
            weights[at[at >= 0]] += near
    return scores / weights


def best_tags(moves: np.ndarray, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best tags of stretches that follow each other in ``scores``.

    Stretches are cut into parts. For each tag before a part, the best scores of its last tags
    are found for all parts side by side; going through the parts of a stretch in order then
    gives the tags between them, and with these fixed, each part is decoded by itself."""
    sizes = [min(PART, n - at) for n in lengths for at in range(0, n, PART)]
    sizes, counts = np.array(sizes), -(-lengths // PART)
    bases = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    lasting = np.searchsorted(-sizes[order], -np.arange(sizes[order[0]]), side="left")  # parts longer than t
    opens = np.zeros(len(sizes), bool)
    opens[np.cumsum(counts) - counts] = True
    before, last = np.full(len(sizes), -1), np.full(len(sizes), -1)

    if len(sizes) > len(lengths):  # some stretch has several parts
        best = (moves[None] + scores[bases[order]][:, None]).astype(np.float64)  # (part, tag before, tag)
        for t in range(1, len(lasting)):
            n = lasting[t]
            reach = best[:n, :, :1] + moves[0]
            for tag in range(1, TAGS):  # one tag before at a time: quicker than a maximum over a short axis
                np.maximum(reach, best[:n, :, tag : tag + 1] + moves[tag], out=reach)
            best[:n] = reach + scores[bases[order[:n]] + t][:, None]
        across = np.empty_like(best)
        across[order] = best
        for first, count in zip(np.cumsum(counts) - counts, counts):
            if count == 1:
                continue
            # No tag comes before the first part: its start is free of moves.
            reach, came = _free_start(moves, scores[bases[first] : bases[first] + sizes[first]]), []
            for k in range(first + 1, first + count):
                paths = reach[:, None] + across[k]
                came.append(paths.argmax(0))
                reach = paths.max(0)
            tag = int(reach.argmax())
            for k in range(first + count - 1, first, -1):
                last[k], tag = tag, int(came[k - first - 1][tag])
                before[k] = tag
            last[first] = tag

    start = np.where((before >= 0)[:, None], moves[before], 0)
    best = scores[bases[order]] + start[order]
    came = np.zeros((len(scores), TAGS), np.int8)
    for t in range(1, len(lasting)):
        n = lasting[t]
        reach = best[:n, :, None] + moves
        came[bases[order[:n]] + t] = reach.argmax(1)
        best[:n] = reach.max(1) + scores[bases[order[:n]] + t]
    tags = np.zeros(len(scores), np.int8)
    now = np.where(last[order] >= 0, last[order], best.argmax(1))
    for t in range(len(lasting) - 1, -1, -1):
        n = lasting[t]
        at = bases[order[:n]] + t
        tags[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return tags


def _free_start(moves: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The best score of each last tag of one part that nothing comes before."""
    best = scores[0].astype(np.float64)
    for score in scores[1:]:
        best = (best[:, None] + moves).max(0) + score
    return best


def tagged_stretches(model: dict[str, np.ndarray], texts: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(text, first character, tags) of every stretch that is read. One with a tag at its end is
    read again with as much more on that side, so no span is cut."""
    waiting = {i: stretches(t) for i, t in enumerate(texts) if len(t)}
    while waiting := {i: parts for i, parts in waiting.items() if parts}:
        parts = [(i, a, b) for i, own in waiting.items() for a, b in own]
        scores = step_scores(model, texts, parts)
        sizes = np.array([b - a + 1 for _, a, b in parts]) * STEP
        lengths = np.array([min((b + 1) * STEP, len(texts[i])) - a * STEP for i, a, b in parts])
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(lengths, sizes)
        tags = np.split(best_tags(model["moves"], scores.reshape(-1, TAGS)[inside], lengths), np.cumsum(lengths)[:-1])
        done: dict[int, list] = {i: [] for i in waiting}
        longer: dict[int, list] = {}
        for (i, a, b), found in zip(parts, tags):
            more = b - a + 1
            left, right = more * bool(found[0] and a > 0), more * bool(found[-1] and (b + 1) * STEP < len(texts[i]))
            if left or right:
                longer.setdefault(i, []).append((a - left, b + right))
            done[i].append((a, b, found))
        for i, found in done.items():
            if i not in longer:
                yield from ((i, a * STEP, t) for a, _, t in found)
        waiting = {i: merged([*parts, *((a, b) for a, b, _ in done[i])], len(texts[i])) for i, parts in longer.items()}


def _tagged_spans(text: str, start: int, tags: np.ndarray) -> Iterator[tuple[int, int, str]]:
    cuts = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for a, b in zip(cuts, cuts[1:]):
        if tags[a]:
            part = text[start + a : start + b]
            a += len(part) - len(part.lstrip(" .,"))
            b -= len(part) - len(part.rstrip(" .,!"))
            kind = KINDS[tags[a] - 1] if a < b else ""
            if kind and plausible(kind, text[start + a : start + b]):
                yield int(start + a), int(start + b), kind


def spans_of(model: dict[str, np.ndarray], texts: list[str]) -> Iterator[tuple[list, list]]:
    """For each text its pattern spans and all spans: the tagger's join where they touch none of
    the patterns'. Texts are read together up to TOGETHER characters."""
    first, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held > TOGETHER or i == len(texts):
            yield from _spans_together(model, texts[first:i])
            first, held = i, 0


def _spans_together(model: dict[str, np.ndarray], texts: list[str]) -> Iterator[tuple[list, list]]:
    tagged: dict[int, list] = {}
    for i, start, tags in tagged_stretches(model, [classes(text) for text in texts]):
        if tags.any():
            tagged.setdefault(i, []).extend(_tagged_spans(texts[i], start, tags))
    for i, text in enumerate(texts):
        base = pattern_spans(text)
        more = []
        reach = np.maximum.accumulate([0, *(b for _, b, _ in base)])
        for a, b, kind in tagged.get(i, ()):
            if reach[np.searchsorted([x for x, _, _ in base], b)] <= a:
                more.append((a, b, kind))
        yield base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<start: int, end: int, kind: string>>"


def find_private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base_spans, spans) for every row, in code points, ends exclusive.

    base_spans are the fixed patterns' matches; spans are those and the tagger's. A null text
    is an empty one. Other columns of ``docs`` are not read."""
    model = trained_tagger()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(f"base_spans {SPANS}, spans {SPANS}")])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        for batch in batches:
            found = list(spans_of(model, list(batch["text"])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base_spans": [named(b) for b, _ in found], "spans": [named(s) for _, s in found]})

    return rows.mapInPandas(find, schema)


def mask_private_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span in ``text_col`` replaced by its kind in angle brackets. Where
    spans overlap, the first is named. Null texts stay null."""
    model = trained_tagger()

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text, (_, spans) in zip(texts, spans_of(model, [t or "" for t in texts])):
            parts, at = [], 0
            for a, b, kind in spans:
                if a >= at:
                    parts += [text[at:a], f"<{kind}>"]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))
