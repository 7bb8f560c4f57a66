"""Align the tokens of two tokenizers over the same texts.

A byte-level BPE vocabulary (side A) and a SentencePiece model (side B) cut
the same bytes in different places.  Places where a token of both starts with
a space cut a document into short windows; most windows occur again and
again, so each is aligned once and remembered by its token ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewise.llm.byte_pairs import WORDS, OffsetTable, Remembered, vocabulary
from sitewise.llm.shared import written

ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
           "links": "array<struct<a_id: int, b_id: int, n: long>>"}
NOTHING = np.empty(0, np.int32)
# White space that overflows the stack of the faster encoder; the other one gives the same tokens.
_LONG_GAP = re.compile(r"\s{5000}")


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece of a SentencePiece model stands for, with its space mark as a space."""
    return [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
            else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]


class Aligner:
    """Aligns texts; a Python worker makes one and keeps the windows it has met."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.vocabulary = vocabulary(byte_file)
        # This library ranks merges by the ids of their tokens, which byte-level vocabularies number in that order.
        self.encoding = Encoding(byte_file, pat_str=WORDS.pattern, mergeable_ranks=self.vocabulary.ids, special_tokens={})
        self.model = SentencePieceProcessor(model_file=piece_file)
        pieces = piece_bytes(self.model)
        self.tables = self.vocabulary.table, OffsetTable(pieces)
        self.spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in (self.vocabulary.tokens, pieces)]
        self.sizes = [table.sizes.tolist() for table in self.tables]
        self.names = list(map(str, range(max(map(len, self.sizes)))))
        self.windows = Remembered(self.align_window, most=450_000, longest=128)

    def align_window(self, window: bytes) -> tuple[str, bytes]:
        """Groups and links of the A tokens before the -1 in ``window`` and the B tokens behind it.

        Groups end where tokens of both sides end.  A link is a 64-bit number
        with the A id in its upper half.
        """
        ids = memoryview(window).cast("i").tolist()
        middle = ids.index(-1)
        a, b = ids[:middle], ids[middle + 1:]
        (a_size, b_size), names = self.sizes, self.names
        groups, links = [], []
        i = j = first_a = first_b = 0
        ahead = a_size[a[0]] - b_size[b[0]]  # bytes by which A's token ends behind B's
        while True:
            links.append(a[i] << 32 | b[j])
            if ahead < 0:
                i += 1
                ahead += a_size[a[i]]
            elif ahead:
                j += 1
                ahead -= b_size[b[j]]
            else:
                if i == first_a and j == first_b:
                    groups.append(names[a[i]] + "|" + names[b[j]])
                else:
                    groups.append(",".join([names[k] for k in a[first_a:i + 1]]) + "|"
                                  + ",".join([names[k] for k in b[first_b:j + 1]]))
                i, j = first_a, first_b = i + 1, j + 1
                if i == middle:
                    return ";".join(groups), array("q", links).tobytes()
                ahead = a_size[a[i]] - b_size[b[j]]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of both sides; none if B's do not give back the text behind a space, as A's always do."""
        if not text:
            return NOTHING, NOTHING
        a = (self.vocabulary.encode(" " + text, special=False) if _LONG_GAP.search(text)
             else np.array(self.encoding.encode_ordinary(" " + text), np.int32))
        b = np.array(self.model.encode(text), np.int32)
        return (a, b) if self.tables[1].join(b) == b" " + text.encode() else (NOTHING, NOTHING)

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """Tokens of A and B, groups and links of a text."""
        a, b = self.tokens(text)
        if not len(a):
            return 0, 0, "", np.empty(0, np.int64)
        starts = []
        for ids, table, spaced in zip((a, b), self.tables, self.spaced):
            sizes = table.sizes[ids]
            at = np.flatnonzero(spaced[ids])
            starts.append(((np.cumsum(sizes) - sizes)[at], at))
        _, in_a, in_b = np.intersect1d(starts[0][0], starts[1][0], assume_unique=True, return_indices=True)
        # Both sides start with the space before the text, so the first window starts at 0.
        cuts_a = [*(4 * starts[0][1][in_a]).tolist(), 4 * len(a)]
        cuts_b = [*(4 * starts[1][1][in_b]).tolist(), 4 * len(b)]
        a_windows = map(a.tobytes().__getitem__, map(slice, cuts_a, cuts_a[1:]))
        b_windows = map(b.tobytes().__getitem__, map(slice, cuts_b, cuts_b[1:]))
        windows = map(np.int32(-1).tobytes().join, zip(a_windows, b_windows))
        groups, links = zip(*map(self.windows.__getitem__, windows))
        return len(a), len(b), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, rows_at_once: int = 500) -> DataFrame:
    """All columns of ``docs`` but ``text``, and how its tokens under two tokenizers lie over one another.

    ``byte_file`` is a ``tokenizers`` JSON file with a byte-level BPE model
    (side A), ``piece_file`` a SentencePiece model (side B); both are present
    on every executor.  The text is read behind one space, without special
    tokens.  n_a and n_b count tokens; groups lists runs of tokens that cover
    the same bytes and can't be cut further, as ``a1,a2|b1;a3|b2``; links
    counts the pairs of ids whose tokens share a byte; n_groups and n_links
    count both.  A null or empty text, and one that side B can't give back,
    has no tokens.  Columns of ``docs`` with these names are replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", *ALIGNED)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(byte_file, piece_file).align
        for whole in batches:
            for batch in (whole.slice(k, rows_at_once) for k in range(0, len(whole), rows_at_once)):
                counts, texts, codes, times = [], [], [], []
                for text in batch.column("text"):
                    n_a, n_b, groups, links = align(text.as_py() or "")
                    counts.append((n_a, n_b, groups.count(";") + 1 if groups else 0, len(links)))
                    texts.append(groups)
                    code, n = np.unique(links, return_counts=True)
                    codes.append(code)
                    times.append(n)
                ends = np.cumsum([0, *map(len, codes)]).astype(np.int32)
                code = np.concatenate(codes)
                pairs = pa.StructArray.from_arrays(
                    [(code >> 32).astype(np.int32), (code & 0xFFFFFFFF).astype(np.int32), np.concatenate(times)],
                    ["a_id", "b_id", "n"])
                yield pa.record_batch(
                    [*(batch.column(c) for c in rest), *map(pa.array, np.array(counts, np.int64).T), pa.array(texts),
                     pa.ListArray.from_arrays(ends, pairs)], [*rest, *ALIGNED])

    schema = docs.selectExpr(*[f"`{c}`" for c in rest],
                             *[f"cast(null as {kind}) as {name}" for name, kind in ALIGNED.items()]).schema
    return docs.select(*[f"`{c}`" for c in rest], "text").mapInArrow(run, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common the document's links are in all documents.

    A pair of ids counts as often as any document links it.  count_sum adds
    these counts over the links of a document, n_best counts its links to the
    A token that is linked most with their B token, ties included.

    The table is written once, as its links are read twice.  The counted pairs
    are bounded by the two vocabularies; Spark broadcasts them if their file is
    small enough and joins them by key if not.
    """
    row = "aligned_row"
    fixed = written(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-tokens")
    links = fixed.select(row, F.inline("links"))
    counts = links.groupBy("a_id", "b_id").agg(F.sum("n").alias("in_all"))
    best = F.col("in_all") == F.max("in_all").over(Window.partitionBy("b_id"))
    counts = written(counts.withColumn("is_best", best), "linked-pairs")
    rated = links.join(counts, ["a_id", "b_id"]).groupBy(row).agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("in_all")).alias("count_sum"))
    return fixed.drop("links").join(rated, row, "left").drop(row).fillna(0, ["n_best", "count_sum"])
