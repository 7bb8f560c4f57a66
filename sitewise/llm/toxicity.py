"""Toxicity scores of texts, with obfuscated words restored first."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = 28  # 0: no letter, 1-26: a-z, 27: part of a letter beyond ASCII
_CLASS = np.array([c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 27 if c >= 128 else 0 for c in range(256)])

#: What a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l"}
_SEPARATORS = " .-_*"
#: Joins characters set apart and gives all that may stand for one another the same letter.
_ALIKE = str.maketrans({sign: letters[0] for sign, letters in STANDS_FOR.items()} | {"|": "i", "l": "i"} | dict.fromkeys(_SEPARATORS))
_CACHED = 60  # longer tokens are mostly keys and digests, which seldom come again
_CUE = re.compile(
    r"(?P<apart>(?<![^\W_])[a-z0-9@$!](?:[ .\-_*][a-z0-9@$!]){3,}(?![^\W_]))"  # single characters set apart
    r"|[a-z][013457@$!|8]+(?=[a-z])|(?<![^\W_])[013457@$!8](?=[a-z])"  # signs before or between letters
    r"|[a-z][@$]+(?![\w@$|!])"  # signs that end a word
    r"|([a-z])\2\2", re.IGNORECASE)  # a letter three times
_TWICE = re.compile(r"([0-9@$!|])\1(?!\1)")
_RIGHT = re.compile(r"(?:[\w@$|]|!+(?=[\w@$|]))*")
_WORD = re.compile(r"[^\W_]+")
_REPEATED = re.compile(r"([^\W\d_])\1+")


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow one another in all texts of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                c = _CLASS[np.frombuffer(b"  " + (text.as_py() or b"") + b" ", np.uint8)]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
        found = np.nonzero(total)[0]
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(total[found])], ["letters", "n"])

    counts = np.zeros(LETTERS ** 3)
    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "letters int, n long")
    for letters, n in parts.groupBy("letters").agg(F.sum("n")).collect():
        counts[letters] = n
    return counts.reshape(LETTERS, LETTERS, LETTERS)


class Restorer:
    """Finds the likeliest plain word behind a disguised one under a model of letter sequences."""

    def __init__(self, counts: np.ndarray):
        self.cost = -np.log((counts + 0.1) / (counts + 0.1).sum(axis=2, keepdims=True))
        self.known: dict[str, str] = {}

    def weigh(self, text: str) -> float:
        """Negated log-likelihood of ``text`` in plain letters, with a gap on both sides."""
        c = _CLASS[np.frombuffer(f"  {text} ".encode(), np.uint8)]
        return float(self.cost[c[:-2], c[1:-1], c[2:]].sum())

    def decode(self, token: str, as_written: bool = False) -> str:
        """Viterbi over the readings of each run of equal characters: each may be one or two letters.

        With ``as_written`` every run keeps its length.
        """
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for char, run in groupby(token.lower()):
            if char in _SEPARATORS:
                continue
            readings = STANDS_FOR.get(char, char)
            if (length := len(list(run))) > 1:
                readings = [length * r for r in readings] if as_written else [*readings, *(2 * r for r in readings)]
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, before) in paths.items():
                for reading in readings:
                    state, total = (a, b), cost
                    for letter in reading:
                        c = ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0
                        total += self.cost[state[0], state[1], c]
                        state = state[1], c
                    if state not in following or total < following[state][0]:
                        following[state] = total, (before, reading)
            paths = following
        last = min(paths, key=lambda state: paths[state][0] + self.cost[*state, 0])
        chain, letters = paths[last][1], []
        while chain:
            chain, reading = chain
            letters.append(reading)
        return "".join(reversed(letters))

    def read(self, token: str) -> str:
        """The word behind ``token``, then those between each ``_`` and ``!`` in it, which may also end a word.

        Two equal signs may stand for a double letter, so such parts are read in both ways.
        """
        parts = [part for part in dict.fromkeys([token, *token.split("_"), *re.split("[_!]", token)]) if part]
        return " ".join([*map(self.decode, parts), *(self.decode(part, True) for part in parts if _TWICE.search(part))])

    def restore(self, text: str) -> tuple[str, list[str]]:
        """``text`` with the words around each cue of a disguise in plain letters, and its rows of characters set apart.

        Such a row becomes one word, but may hold several.
        """
        parts, rows, end = [], [], 0
        for cue in _CUE.finditer(text):
            if cue.start() < end:
                continue
            start = cue.start()
            while start > end and (text[start - 1].isalnum() or text[start - 1] in "@$!|_"):
                start -= 1
            stop = _RIGHT.match(text, cue.end()).end()
            token = text[start:stop]
            if cue["apart"]:
                rows.append(token)
            word = self.known.get(token)
            if word is None:
                word = self.decode(token) if cue["apart"] else self.read(token)
                if len(self.known) > 100_000:
                    self.known.clear()
                if len(token) <= _CACHED:
                    self.known[token] = word
            parts += text[end:start], word
            end = stop
        return "".join([*parts, text[end:]]), rows


def terms_of(word: str) -> set[str]:
    """The word, and the word without a final s, so that a plural counts with its singular.

    The same for the word with each repeated letter once, which all spellings
    with letters doubled or left single share.
    """
    forms = {word, word[:-1]} if len(word) > 4 and word[-1] == "s" else {word}
    return forms | {_REPEATED.sub(r"\1", w) for w in forms}


def learn_terms(docs: DataFrame, labels: DataFrame, restorer: Restorer, most_labelled: int = 8000,
                doubt: float = 9.0, least: float = 0.2) -> dict[str, float]:
    """Terms and a cautious share of toxic texts among those that hold them.

    Learns from about ``most_labelled`` rows of ``labels`` (doc_id, toxic),
    picked by a hash of doc_id, with their whole texts; this bounds the size of
    the result.  Equal texts count once.  A term counts once a text, and toxic texts
    with the same words around it count as one, so near copies of a text do not
    make its words toxic.  ``doubt`` is the squared number of deviations taken off a share.
    """
    rows = max(1, labels.count())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * most_labelled / rows))
    picked = labels.where(share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean: Counter[str] = Counter()
            toxic: set[tuple[str, str]] = set()
            for text, label in zip(batch.column("text"), batch.column("toxic")):
                words = _WORD.findall(restorer.restore(text.as_py() or "")[0].lower())
                if label.as_py():
                    around = dict(zip(words, zip(["", *words], [*words[1:], ""])))
                    toxic |= {term: " ".join(near) for w, near in around.items() for term in terms_of(w)}.items()
                else:
                    clean.update({term for w in set(words) for term in terms_of(w)})
            yield pa.record_batch([pa.array([*clean, *(t for t, _ in toxic)], pa.string()),
                                   pa.array([*(None for _ in clean), *(a for _, a in toxic)], pa.string()),
                                   pa.array([*clean.values(), *(0 for _ in toxic)], pa.int64())], ["term", "around", "clean"])

    found = (texts.mapInArrow(run, "term string, around string, clean long")
             .groupBy("term").agg(F.countDistinct("around").alias("toxic"), F.sum("clean").alias("clean")))
    n = F.col("toxic") + F.col("clean")
    p, z = F.col("toxic") / n, F.lit(doubt)
    lower = (p + z / (2 * n) - F.sqrt(z * (p * (1 - p) / n + z / (4 * n * n)))) / (1 + z / n)
    return dict(found.where("toxic > 2").select("term", lower.alias("share")).where(F.col("share") >= least).collect())


def whole_words(shares: dict[str, float]) -> ahocorasick.Automaton:
    """Finds the words among the terms of ``shares`` in a row of characters, with their length and share."""
    words = ahocorasick.Automaton()
    for term, share in sorted(shares.items(), key=lambda item: item[1]):
        if alike := term.translate(_ALIKE):
            words.add_word(alike, (len(alike), share))
    words.make_automaton()
    return words


def share_inside(row: str, words: ahocorasick.Automaton) -> float:
    """Greatest share of a word inside ``row``, characters set apart that don't show where words end.

    Words of up to three letters stand by chance in many others, so they count
    only with at most one more character on each side.
    """
    joined = row.lower().translate(_ALIKE)
    return max((share for text in {joined, _REPEATED.sub(r"\1", joined)} if len(words)
                for last, (n, share) in words.iter(text) if n > 3 or last <= n and last >= len(text) - 2), default=0.0)


def split_words(shares: dict[str, float], restorer: Restorer) -> dict[tuple[str, str], float]:
    """Each way to part a word of ``shares`` in two that the letter model finds less likely than the whole word."""
    return {(word[:k], word[k:]): share for word, share in shares.items() for k in range(1, len(word))
            if len(word) > 3 and restorer.weigh(word) < restorer.weigh(f"{word[:k]} {word[k:]}")}


def share_of_halves(text: str, words: list[str], halves: dict[tuple[str, str], float]) -> float:
    """Greatest share of a word that one separator parts in lower-cased ``text``, whose ``words`` are given in order.

    Letters behind an apostrophe belong to the word before it and are no half.
    """
    found = halves.keys() & set(zip(words, words[1:]))
    return max((halves[a, b] for a, b in found
                if re.search(rf"(?<![\w'’]){a}[ .\-_*]{b}(?![^\W_])", text)), default=0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 8000) -> DataFrame:
    """doc_id and toxicity_score (0 to 1) of every row of ``docs``.

    The letter model counts all texts.  Each text is restored whole, and its
    most telling term gives the score; a text without such terms, or a null
    one, scores 0.
    """
    restorer = Restorer(count_letters(docs))
    shares = learn_terms(docs, labels, restorer, most_labelled)
    model = docs.sparkSession.sparkContext.broadcast((restorer, shares, whole_words(shares), split_words(shares, restorer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, shares, inner, halves = model.value
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                plain, rows = restorer.restore(text.as_py() or "")
                plain = plain.lower()
                in_order = _WORD.findall(plain)
                words = set(in_order)
                for word in (w for w in words if w not in known):
                    known[word] = max(shares.get(term, 0.0) for term in terms_of(word))
                scores.append(max([0.0, *map(known.__getitem__, words), *(share_inside(row, inner) for row in rows),
                                   share_of_halves(plain, in_order, halves)]))
            if len(known) > 200_000:
                known.clear()
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "toxicity_score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, toxicity_score double")


def held_out(doc_id: Column) -> Column:
    """Every fourth document by checksum, set aside from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
