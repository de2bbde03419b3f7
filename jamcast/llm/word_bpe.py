"""Byte-pair encoding with word ends, and decoding.

A word starts as single symbols.  Again and again the adjacent pair with the
lowest merge rank, the leftmost of equals, becomes one symbol.  A segment tree
over the pairs' ranks has that pair at its root; a merge changes three leaves
and, for each, one path to the root, so a word of n symbols takes n log n steps
even if it is very long.

The vocabulary is a ``tokenizer.json`` whose texts are put into composed form
(NFC) and lower case, cut into words, and written in the byte alphabet.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jamcast.llm.texts import map_texts

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters at which ``str.split`` cuts although they are not white space in Unicode.
NOT_SPACE = regex.compile("[\x1c-\x1f]")
UNICODE_SPACE = regex.compile(r"\p{White_Space}+")
REMEMBERED = 1 << 18
NEVER = 1 << 62


def byte_alphabet() -> list[str]:
    """A visible character for each byte: itself if it prints, else the next free one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def merged(symbols: list[int], pairs: dict[int, tuple[int, int]]) -> list[int]:
    """The symbols after all merges.  ``pairs`` maps left << 32 | right to the rank
    and the resulting symbol."""
    n = len(symbols)
    find = pairs.get
    size = 1 << (n - 1).bit_length()
    tree = [NEVER] * (2 * size)  # a leaf: the pair's rank, then its place, so that the least is also leftmost
    for i in range(n - 1):
        if found := find(symbols[i] << 32 | symbols[i + 1]):
            tree[size + i] = found[0] << 32 | i
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    while tree[1] != NEVER:
        i = tree[1] & 0xFFFFFFFF
        j = after[i]
        symbols[i] = pairs[symbols[i] << 32 | symbols[j]][1]
        symbols[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        for place in (j, i, before[i]):  # the pairs that the merge ended or changed
            if place < 0:
                continue
            value, k = NEVER, after[place]
            if place != j and k < n and (found := find(symbols[place] << 32 | symbols[k])):
                value = found[0] << 32 | place
            k = size + place
            if tree[k] == value:
                continue
            tree[k] = value
            while k > 1:
                other = tree[k ^ 1]
                k >>= 1
                value = value if value < other else other
                if tree[k] == value:
                    break
                tree[k] = value
    return [s for s in symbols if s >= 0]


class Memory(dict):
    """Results by text.  What was not asked for while ``REMEMBERED`` new texts came is forgotten."""

    def __init__(self, compute: Callable[[str], tuple[str, str]]) -> None:
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, text: str) -> tuple[str, str]:
        found = self.older.get(text) or self.compute(text)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(text) < 100:
            self[text] = found
        return found


class WordBpe:
    """Encoder and decoder for one vocabulary, given as the file's bytes."""

    def __init__(self, vocabulary: bytes) -> None:
        told = json.loads(vocabulary)
        ids: dict[str, int] = told["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        end = told["model"]["end_of_word_suffix"] or ""
        letters = byte_alphabet()
        self.inner, self.last = [ids[c] for c in letters], [ids[c + end] for c in letters]
        self.pairs: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(told["model"]["merges"]):
            self.pairs[ids[a] << 32 | ids[b]] = rank, ids[a.removesuffix(end) + b if end else a + b]
        self.words, self.pieces = Memory(self.described_word), Memory(self.described_piece)

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word in composed form and lower case."""
        data = word.encode()
        return merged([*(self.inner[b] for b in data[:-1]), self.last[data[-1]]], self.pairs)

    def described_word(self, word: str) -> tuple[str, str]:
        ids = self.encode_word(word)
        return " ".join(map(str, ids)), self.decode(ids)

    def described_piece(self, piece: str) -> tuple[str, str]:
        """Ids and decoded text of a text without white space."""
        # One capital has two small forms; it always becomes the one used within words.
        small = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        found = [self.words[word] for word in WORD.findall(small)]
        return found[0] if len(found) == 1 else tuple(" ".join(part) for part in zip(*found, strict=True))

    def decode(self, ids: list[int]) -> str:
        """The ids' tokens with a space between them, special tokens included."""
        return " ".join([self.tokens[i] for i in ids])

    def described(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, their ids with a space between them, and the decoded text."""
        found: list[tuple[str, str]] = []
        for k, part in enumerate(self.cut.split(text) if "<|" in text else [text]):
            if k % 2:
                found.append((str(self.special[part]), part))
            else:
                pieces = filter(None, UNICODE_SPACE.split(part)) if NOT_SPACE.search(part) else part.split()
                found += [self.pieces[piece] for piece in pieces]
        if not found:
            return 0, "", ""
        ids, tokens = map(" ".join, zip(*found, strict=True))
        return ids.count(" ") + 1, ids, tokens


@functools.lru_cache(maxsize=2)
def coder(vocabulary: bytes) -> WordBpe:
    return WordBpe(vocabulary)


def encode_and_decode(
    documents: DataFrame, text: str = "text", vocabulary_path: str | None = None, keep_text: bool = False
) -> DataFrame:
    """The documents with ``n_tokens``, ``ids`` (decimal, one space between them) and
    ``decoded``, the text that the ids stand for.

    By default the vocabulary is ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  It is read here and travels with
    the tasks.  A null or empty text has no tokens.  Columns with these names
    are replaced.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        vocabulary = file.read()

    def start() -> Callable[[bytes], tuple[int, str, str]]:
        known = coder(vocabulary)
        return lambda data: known.described(data.decode("utf-8", "replace"))

    added = {"n_tokens": pa.int64(), "ids": pa.string(), "decoded": pa.string()}
    return map_texts(documents, text, added, start, keep_text)
