"""Token counts of texts under a public tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space separates tokens in vocabularies that drop it, so a text may be cut there.
_CUT = re.compile(r"[ \n]")


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def pieces(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` at spaces and line ends into parts of at least ``size`` characters, where it has them."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def batches_by_size(texts: list[str], size: int) -> Iterator[list[tuple[int, str]]]:
    """Parts of the texts with the index of their text, grouped to about ``size`` characters."""
    group, held = [], 0
    for k, text in enumerate(texts):
        for part in pieces(text, size):
            group.append((k, part))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, tokenizer_file: str, batch_chars: int = 200_000) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row; a null text is empty.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file, present on
    every executor, whose vocabulary drops white space.  Only lengths leave the
    Python workers.  They encode parts of about ``batch_chars`` characters, so
    neither many texts nor a very long one raises their memory.  Begin and end
    tokens are not added; the strings of special tokens inside a text are read
    as the library does by default.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_file).encode_batch_fast
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            counts = [0] * len(texts)
            for group in batches_by_size(texts, batch_chars):
                for (k, _), found in zip(group, encode([part for _, part in group], add_special_tokens=False)):
                    counts[k] += len(found)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    narrow = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return narrow.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
