"""Find passages of benchmark items in documents with a Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A-Z becomes a-z; any other ASCII character but a digit or letter separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class WindowSearch:
    """Occurrences of word windows of one length.

    ``shift`` tells for the last two words under the search position how far the
    next window end can be; unknown pairs skip almost a whole window.  A shift
    of 0 leads to the windows that end in this pair, which are then compared
    word by word.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(length - end, self.shift.get(pair, length))
            self.ending[window[length - self.block:]][window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of each occurrence, in order."""
        end, far = self.length, self.length - self.block + 1
        while end <= len(words):
            pair = tuple(words[end - self.block:end])
            skip = self.shift.get(pair, far)
            if not skip:
                if items := self.ending[pair].get(tuple(words[end - self.length:end])):
                    yield end - self.length, end, items
                skip = 1
            end += skip


def build_searches(items: Iterable[tuple[str, bytes | None]], window: int) -> list[WindowSearch]:
    """One search per window length: ``window``, and the lengths of items that are shorter."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[first:first + length])].add(item)
    return [WindowSearch(found, length) for length, found in sorted(by_length.items())]


@lru_cache(maxsize=1)
def _searches(block: Broadcast, window: int) -> list[WindowSearch]:
    """A Python worker builds the tables of a block once."""
    return build_searches(block.value, window)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlap that cover the same words."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((first, end))
    return merged


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the items in blocks of about ``block_bytes`` of text, one at a time on the driver."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")
                             ).where("item_id is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(r.item_id, bytes(r.text or b"")) for r in block])


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """All columns of ``docs`` with benchmark_words, benchmark_spans and benchmark_items.

    benchmark_words counts the document's words, benchmark_spans lists the word
    ranges (first, end) inside any occurrence of ``window`` consecutive item
    words, benchmark_items the items found.  An item with fewer words is one
    window; items without words or id match nothing, and a null text has no
    words.  A benchmark larger than ``block_bytes`` is searched block by block
    while the documents pass once, so no worker holds it whole.
    """
    own = {"benchmark_words": "long", "benchmark_spans": "array<struct<first: long, end: long>>",
           "benchmark_items": "array<string>"}
    found = docs.drop(*own).select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in own.items()])
    schema, types = found.schema, pa.struct([("first", pa.int64()), ("end", pa.int64())])

    def scan(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, items = [], [], []
                for text, old_spans, old_items in zip(batch.column("text"), *(batch.column(c) for c in list(own)[1:])):
                    text = text.as_py()
                    words = words_of(text.encode() if text else None)
                    hits = [hit for search in _searches(block, window) for hit in search.find(words)]
                    earlier = [(s["first"], s["end"]) for s in old_spans.as_py() or []]
                    counts.append(len(words))
                    spans.append([{"first": a, "end": b} for a, b in merge_spans(earlier + [h[:2] for h in hits])])
                    items.append(sorted({i for h in hits for i in h[2]} | set(old_items.as_py() or [])))
                columns = [batch.column(c) for c in batch.schema.names[:-3]]
                yield pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(spans, pa.list_(types)),
                                       pa.array(items, pa.list_(pa.string()))], batch.schema.names)
        return run

    for block in benchmark_blocks(benchmark, block_bytes):
        found = found.mapInArrow(scan(block), schema)
    return found
