"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewise.llm.shared import written

SEED = 42
AT_ONCE = 50_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A bit is 1 if more than half of the hashed shingles have it.  Words are
    split at ASCII white space with A-Z in lower case; fewer words than a
    shingle make one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, AT_ONCE):
        part = words[first:min(n, first + AT_ONCE) + shingle - 1]
        shingles = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def block_masks(distance: int, spare: int = 3) -> list[int]:
    """Masks of ``spare`` blocks out of ``distance + spare`` that cut 64 bits.

    At most ``distance`` blocks hold a differing bit, so two close fingerprints
    agree on all bits of at least one mask.  Three spare blocks give masks of
    about 32 bits at distance 3, which few unrelated fingerprints share.
    """
    blocks = distance + spare
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(c)) for c in combinations(parts, spare)]


def close_pairs(classes: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b) of ``member`` whose distinct fingerprints differ in at most ``distance`` bits.

    A pair is reported under the first mask it agrees on, so once.
    """
    masks = block_masks(distance)
    keyed = classes.select("member", "fingerprint", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
    keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(m)) for m in masks])
    return a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(differing) <= distance) & (first == F.col("a.mask"))
                  ).select(F.col("a.member").alias("a"), F.col("b.member").alias("b"))


def components(pairs: DataFrame) -> DataFrame:
    """member and component (its smallest reachable member) for all members of ``pairs``.

    Alternates two steps that hang the neighbours of each member on the
    smallest of them: first those above the member, then those below.  The
    links end as stars around the smallest members after a few passes, about
    the logarithm of the longest chain.  No neighbourhood is ever gathered.
    """
    def hang(links: DataFrame, name: str) -> DataFrame:
        """Of links (u, v) that include both directions or v < u: v and u go below the least v of u."""
        return links.groupBy("u").agg(F.min("v").alias("least")).withColumnRenamed("u", name)

    links = written(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = hang(both, "centre").withColumn("least", F.least("centre", "least"))
        above = (both.where("v > u").join(least, F.col("u") == F.col("centre"))
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        above = written(above, "links")
        least = hang(above, "centre")
        below = (above.join(least, F.col("u") == F.col("centre")).where("v <> least")
                 .select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.select(F.col("centre").alias("u"), F.col("least").alias("v"))).distinct())
        links = written(below, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("member"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("member"), F.col("v").alias("component")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that links reach.  Equal
    fingerprints form one class first, so a group of copies is one row in all
    later steps.  Documents without words have fingerprint 0 and are linked
    like others.  A null doc_id is never a component's name; a class that has
    only such rows stays apart, with a null component_id.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member"))
    linked = components(close_pairs(classes.where("member is not null"), distance))
    named = classes.join(linked, "member", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "member").alias("component_id"))
    return (prints.join(named, F.col("fingerprint") == F.col("print"), "left")
            .select("doc_id", "fingerprint", "component_id"))


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))
