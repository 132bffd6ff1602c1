"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A byte-level vocabulary writes every byte as one printable character, so any text can be
encoded. The tokenizers library does the merging. Words recur, so a task merges each match of
the split pattern once and joins the stored ids. The store has a bound in bytes; words in use
outlast the others, and long ones are not kept."""

from __future__ import annotations

import base64
import codecs
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# How byte-level vocabularies of this family cut text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode's White_Space characters. Python's \s has four control characters more.
WHITE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Bytes of words and ids after which a task starts a new store beside the old one; an entry costs
# about 170 beside its text.
STORE_BYTES, ENTRY_BYTES = 56 << 20, 170
LONGEST_KEPT = 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 prints it,
    else the next free one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printed else next(spare)) for b in range(256)]


def tokenizer_from_ranks(path: str) -> str:
    """A rank file (base64 token, rank) as a serialised tokenizer.

    Every way to join two tokens into a third is a merge with the third's rank, as rank
    files define it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    shown = byte_characters()
    text = {t: "".join(shown[b] for b in t) for t in ranks}
    merges = [(text[t[:i]], text[t[i:]]) for t in sorted(ranks, key=ranks.get)
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def tokenizer_from_file(path: str) -> str:
    """A tokenizers JSON file as a serialised tokenizer."""
    return Tokenizer.from_file(path).to_str()


BASIC_PLANE = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))


def library_matches(pattern: str) -> Callable[[str], list[str]]:
    """Finds matches as the tokenizers library does, whose letters can be those of another
    version of Unicode."""
    split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    return lambda text: [match for match, _ in split(text)]


def word_splitter(pattern: str, matches: Callable = lambda pattern: regex.compile(pattern).findall) -> Callable[[str], list[str]]:
    """Finds the matches of a split pattern as ``matches(pattern)`` does, but faster.

    The standard library's expressions are quick but know no classes of letters and numbers,
    so they get these spelled out for the basic plane. Texts with characters beyond it go to
    ``matches``."""
    ranges = lambda name: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in matches(name + "+")(BASIC_PLANE))
    spelled = {r"\p{L}": ranges(r"\p{L}"), r"\p{N}": ranges(r"\p{N}"), r"\s": re.escape(WHITE)}
    name = re.compile(r"\\p\{\w\}|\\s")
    parts = re.split(r"(\[[^\]]*\])", pattern.replace(r"\S", r"[^\s]"))
    fast = "".join(name.sub(lambda n: spelled[n[0]] if part[:1] == "[" else f"[{spelled[n[0]]}]", part) for part in parts)
    find, beyond, find_any = re.compile(fast).findall, re.compile("[\U00010000-\U0010ffff]").search, matches(pattern)
    return lambda text: find_any(text) if not text.isascii() and beyond(text) else find(text)


class WordStore(dict):
    """The ids of words, made when first asked for, beside those of an older store."""

    def __init__(self, make: Callable[[str], bytes], older: dict[str, bytes]):
        self.make, self.older, self.held = make, older, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.make(word)
        if len(word) <= LONGEST_KEPT and self.held < 2 * STORE_BYTES:
            self[word] = ids
            self.held += ENTRY_BYTES + len(word) + len(ids)
        return ids


class Encoder:
    """Encodes whole texts as the tokenizer does, for byte-level tokenizers that merge each
    match of one split pattern. Special tokens' strings are ordinary text."""

    def __init__(self, tokenizer: str):
        loaded = Tokenizer.from_str(tokenizer)
        spec = json.loads(loaded.pre_tokenizer.__getstate__())
        steps = spec.get("pretokenizers", [spec])
        own = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), None)
        self.split = word_splitter(own, library_matches) if own else word_splitter(SPLIT_PATTERN)
        self.model, self.normalizer = loaded.model, loaded.normalizer
        # Python composes and lowers most characters as the library does; the others are listed.
        # The sigma's lower form depends on its place.
        spec = json.loads(self.normalizer.__getstate__()) if self.normalizer else {}
        steps = [s["type"] for s in spec.get("normalizers", [])]
        self.differs = None
        if steps == ["NFC", "Replace", "Lowercase"]:
            other = [c for c in BASIC_PLANE if not c.isspace() and self.normalizer.normalize_str(c) != unicodedata.normalize("NFC", c).lower()]
            self.differs = re.compile(f"[\u03a3\U00010000-\U0010ffff{re.escape(''.join(other))}]").search
        self.shown = dict(enumerate(byte_characters()))
        self.four = [i.to_bytes(4, "little") for i in range(loaded.get_vocab_size())]
        self.words = WordStore(self.merged, {})

    def merged(self, word: str) -> bytes:
        """The ids of one match of the split pattern, through the byte-to-character table."""
        shown = word.encode().decode("latin-1").translate(self.shown)
        return b"".join([self.four[t.id] for t in self.model.tokenize(shown)])

    def normalised(self, text: str) -> str:
        """The text as the tokenizer's own steps leave it, but for the white space between words."""
        if self.normalizer is None:
            return text
        if self.differs and (text.isascii() or unicodedata.is_normalized("NFC", text) and not self.differs(text)):
            return text.lower()
        return self.normalizer.normalize_str(text)

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.words.held > STORE_BYTES:  # what is not asked for again goes with the next turn
            self.words.older = {}
            self.words = WordStore(self.merged, self.words)
        return b"".join(map(self.words.__getitem__, self.split(self.normalised(text or ""))))


@lru_cache(2)
def encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


@lru_cache(2)
def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of each id: its characters through the byte table in reverse."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    spec = json.loads(tokenizer)
    known = {i: bytes(byte[c] for c in t) for t, i in spec["model"]["vocab"].items() if set(t) <= byte.keys()}
    known |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return [known.get(i, b"") for i in range(max(known, default=-1) + 1)]


def encode(text: Column, tokenizer: str) -> Column:
    """The token ids of each whole text, as little-endian unsigned 32-bit integers. A null
    text is an empty one and has no ids."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_text = encoder(tokenizer)
        for texts in batches:
            yield pd.Series([encode_text(t) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The bytes that the ids (as ``encode`` gives them) stand for. A character split over
    several tokens comes back whole, as bytes are joined before anything reads characters.
    Null ids give no bytes."""

    token = token_bytes(tokenizer)  # tasks get the table alone, not the vocabulary's merges

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([b"".join([token[i] for i in np.frombuffer(x or b"", "<u4").tolist()])
                             for x in column], dtype=object)

    return data(ids)


def token_spans(text: str, ids: bytes, tokenizer: str) -> np.ndarray:
    """First character and end of each token in ``text``; tokens that share a split
    character all cover it."""
    token = token_bytes(tokenizer)
    ends = np.cumsum([len(token[i]) for i in np.frombuffer(ids, "<u4").tolist()], dtype=np.int64)
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    return np.stack([character[starts], character[ends - 1] + 1], axis=1) if len(ends) else np.zeros((0, 2), np.int64)


def token_texts(ids: bytes, tokenizer: str) -> list[str]:
    """The text each token adds. A character split over tokens appears with the last of
    them; bytes that are no UTF-8 become replacement characters."""
    token = token_bytes(tokenizer)
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [reader.decode(token[i]) for i in np.frombuffer(ids, "<u4").tolist()]
    return [*parts[:-1], parts[-1] + reader.decode(b"", final=True)] if parts else []
