"""Encode texts into the tokens of a byte-level BPE vocabulary, and decode them.

A byte pair encoding applies merges in the order of their ranks.  The encoder
finds the same tokens in one pass over a word: it takes the longest token that
Aho-Corasick finds at each place, keeps it only if it can stand behind the
token before it, and goes back where no token fits.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Words of a text as byte-level vocabularies cut them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word crosses the place before a space that something visible follows.
_PARTS = re.compile(r"(?= \S)")
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it can be printed, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(printed))
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}


class OffsetTable:
    """Bytes of all tokens in one array, and where those of each token start."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens one after the other."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[where].tobytes()


class Vocabulary:
    """Tokens and merges of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} holds no plain byte-level BPE vocabulary")
        self.path = path
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {token: k for token, k in model["vocab"].items() if token not in self.special}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, k in ids.items():
            self.tokens[k] = bytes(letters[c] for c in token)
        for token, k in self.special.items():
            self.tokens[k] = token.encode()
        self.ids = {self.tokens[k]: k for k in ids.values()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parents = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(pairs)}
        self.table = OffsetTable(self.tokens)
        self.sizes = self.table.sizes.tolist()
        self.words = Remembered(lambda w: array("i", self.encode_word(w.encode().decode("latin-1"))).tobytes())
        self.parts = Remembered(self.encode_part)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for token, k in self.ids.items():
            found.add_word(token.decode("latin-1"), (k, len(token)))
        found.make_automaton()
        return found

    @cached_property
    def newer_letters(self) -> dict[int, str]:
        """Letters and digits that the ``tokenizers`` library does not know yet, so that it takes them for signs."""
        from tokenizers import Tokenizer

        split = Tokenizer.from_file(self.path).pre_tokenizer.pre_tokenize_str
        unknown = {}
        for known, kind in (("a", r"\p{L}"), ("1", r"\p{N}")):
            signs = regex.findall(kind, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
            text = "".join(known + s for s in signs)
            for _, (start, end) in split(text):
                if text[start] != known:
                    unknown.update(dict.fromkeys(map(ord, text[start:end]), "#"))
        return unknown

    @cache
    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one end of ``token`` while it is merged, each with the rank of the merge that ends it."""
        edge, ends = [(token, NEVER)], token
        while parents := self.parents.get(ends):
            ends = parents[side]
            edge.append((ends, self.ranks[parents]))
        return edge[::-1]

    @lru_cache(maxsize=1 << 18)
    def can_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' ends before both tokens are complete.

        Of equal merges the one further left comes first.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            joined = self.ranks.get((a, b), NEVER)
            if joined < a_ends and joined <= b_ends and joined != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    @cache
    def shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` starts with."""
        whole = self.tokens[token]
        return next((self.ids[whole[:k]] for k in range(len(whole) - 1, 0, -1) if whole[:k] in self.ids), None)

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, whose letters are its bytes, as its merges give them."""
        longest = [0] * (len(word) + 1)
        for end, (token, size) in self.automaton.iter(word):
            longest[end - size + 1] = token
        sizes, can_follow = self.sizes, self.can_follow
        found: list[int] = []
        closed, at, token, last = set(), 0, longest[0], -1
        while at < len(word):
            end = at + sizes[token]
            if end not in closed and (last < 0 or can_follow(last, token)):
                found.append(token)
                at, last, token = end, token, longest[end]
            elif (shorter := self.shorter(token)) is not None:
                token = shorter
            else:  # nothing fits here, so the token before is wrong
                closed.add(at)
                token = found.pop()
                at -= sizes[token]
                last = found[-1] if found else -1
        return found

    def encode_part(self, part: str) -> bytes:
        """Tokens of a part of a text as 32-bit numbers."""
        if part.isascii():
            return b"".join(map(self.words.__getitem__, WORDS.findall(part)))
        shown = part if self.newer_letters.keys().isdisjoint(map(ord, part)) else part.translate(self.newer_letters)
        return b"".join(self.words[part[slice(*word.span())]] for word in WORDS.finditer(shown))

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Tokens of ``text``; strings of special tokens inside it are those tokens, or plain text."""
        pieces = self._special_strings.split(text) if special and self.special else [text]
        found = []
        for k, piece in enumerate(pieces):
            if k % 2:
                found.append(np.int32(self.special[piece]).tobytes())
            elif piece:
                found.extend(map(self.parts.__getitem__, _PARTS.split(piece)))
        return np.frombuffer(b"".join(found), np.int32)

    @cached_property
    def _special_strings(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")


class Remembered(dict):
    """Results of ``find`` for the strings met so far; starts anew when full, and does not keep long ones."""

    def __init__(self, find: Callable[[str], bytes], most: int = 300_000, longest: int = 40):
        super().__init__()
        self.find, self.most, self.longest = find, most, longest

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = found
        return found


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """A Python worker reads a vocabulary once."""
    return Vocabulary(path)


def lists(rows: Iterable[np.ndarray]) -> pa.ListArray:
    """An Arrow column of number lists."""
    rows = list(rows)
    starts = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(starts, np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int32))


def encode_texts(docs: DataFrame, tokenizer_file: str, special: bool = True) -> DataFrame:
    """All columns of ``docs`` but ``text``, and token_ids with the tokens of the text.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file with a
    byte-level BPE model, present on every executor.  The tokens are those of
    that library without added begin or end tokens.  A null or empty text has
    none.  A column of ``docs`` named token_ids is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(tokenizer_file).encode
        for batch in batches:
            ids = lists(encode(text.as_py() or "", special) for text in batch.column("text"))
            yield pa.record_batch([*(batch.column(c) for c in rest), ids], [*rest, "token_ids"])

    schema = docs.selectExpr(*[f"`{c}`" for c in rest], "cast(null as array<int>) as token_ids").schema
    return docs.select(*[f"`{c}`" for c in rest], "text").mapInArrow(run, schema)


def decode_tokens(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``tokens``, and decoded with the text of token_ids.

    Bytes that are no UTF-8 become U+FFFD.  Null token_ids give an empty text;
    an id that the vocabulary lacks fails the job.  A column named decoded is
    replaced.
    """
    own = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(tokenizer_file).table
        for batch in batches:
            ids = batch.column("token_ids")
            texts = [table.join(ids[k].values.to_numpy() if ids[k].is_valid else np.empty(0, np.int32))
                     .decode("utf-8", "replace") for k in range(len(ids))]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return own.mapInArrow(run, own.selectExpr("*", "cast(null as string) as decoded").schema)
