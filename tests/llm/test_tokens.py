"""Byte-pair tokens against the tokenizers library, and token alignments against a byte-by-byte version."""

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitewise.llm.byte_pairs import Vocabulary, decode_tokens, encode_texts
from sitewise.llm.token_alignment import Aligner, align_tokens, rate_links

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ALPHABETS = ["ab", "a \n", " \t\n\r\x0b\x0c\x1c\x85\xa0　 x'", "'stvermld SA1", "<|endoftext|> ", "日本語一二三½²٣ é́",
             "\U0001F600\U00010940౜a1 ", "eeeerrrthan in", "0123456789.,", "=-_*#", "▁ a", "</s><unk>\0"]
LONG = ["ab" * 30_000, " " * 30_000, "\U0001F600" * 9_000, "The end of the line.\n\n" * 900]


def random_texts(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
            for alphabet in ALPHABETS for _ in range(count)] + ["a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_FILE)


def test_tokens_equal_the_library(library):
    vocabulary = Vocabulary(BYTE_FILE)
    for text in random_texts(1, 400) + LONG:
        want = library.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text).tolist() == want, text[:60]
        assert vocabulary.table.join(vocabulary.encode(text)).decode() == text


def test_characters_between_others_equal_the_library(library):
    vocabulary = Vocabulary(BYTE_FILE)
    # All blocks of mixed characters; the large blocks of ideographs, Hangul and unassigned ones are alike within.
    for low in [*range(0, 0x3500, 256), *range(0xA000, 0xAD00, 256), *range(0xF900, 0x12000, 256), *range(0x1CC00, 0x20100, 256)]:
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}." for c in range(low, low + 256))
        assert vocabulary.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, hex(low)


def test_encode_and_decode_a_table(spark, library):
    rows = [(k, t, "x", [k]) for k, t in enumerate([None, "", "same", "same", *random_texts(2, 10), *LONG])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids array<int>")
    tokens = encode_texts(docs, BYTE_FILE)
    assert tokens.columns == ["doc_id", "decoded", "token_ids"]
    found = {r.doc_id: r for r in decode_tokens(tokens, BYTE_FILE).collect()}
    for k, text, *_ in rows:
        assert found[k].decoded == (text or "")
        assert found[k].token_ids == library.encode(text or "", add_special_tokens=False).ids
    assert decode_tokens(encode_texts(docs.limit(0), BYTE_FILE), BYTE_FILE).count() == 0


def test_decode_broken_bytes_and_nulls(spark, library):
    part = library.encode("é€", add_special_tokens=False).ids[:1] + [0xE2 % 94 + 94]
    tokens = spark.createDataFrame([(1, part), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    found = {r.doc_id: r.decoded for r in decode_tokens(tokens, BYTE_FILE).collect()}
    assert found == {1: library.decode(part, skip_special_tokens=False), 2: "", 3: ""}


def plain_alignment(text, library, model):
    """Groups and links by marking the token that owns each byte."""
    if not text:
        return [], []
    alphabet = Vocabulary(BYTE_FILE).tokens if not hasattr(plain_alignment, "tokens") else plain_alignment.tokens
    plain_alignment.tokens = alphabet
    a = [(k, alphabet[k]) for k in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode())
         for k, p in ((k, model.id_to_piece(k)) for k in model.encode(text))]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return [], []
    own_a = [k for k, (_, t) in enumerate(a) for _ in t]
    own_b = [k for k, (_, t) in enumerate(b) for _ in t]
    links = sorted(set(zip(own_a, own_b)))
    ends = [k + 1 for k in range(len(own_a)) if k + 1 == len(own_a) or own_a[k] != own_a[k + 1] and own_b[k] != own_b[k + 1]]
    groups = [(sorted(set(own_a[s:e])), sorted(set(own_b[s:e]))) for s, e in zip([0, *ends], ends)]
    return ([(",".join(str(a[k][0]) for k in g), ",".join(str(b[k][0]) for k in h)) for g, h in groups],
            [(a[i][0], b[j][0]) for i, j in links])


def test_alignment_equals_plain_version(spark, library):
    library.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=PIECE_FILE)
    texts = [None, "", " ", "twice the same", "twice the same", *random_texts(3, 12), "The end of the line.\n\n" * 90]
    docs = spark.createDataFrame([(k // 2, t, k, 0) for k, t in enumerate(texts)], "doc_id long, text string, k long, links int")
    found = {r.k: r for r in rate_links(align_tokens(docs, BYTE_FILE, PIECE_FILE, rows_at_once=7)).collect()}
    want = {k: plain_alignment(t, library, model) for k, t in enumerate(texts)}
    times = Counter(link for _, links in want.values() for link in links)
    most = defaultdict(int)
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    assert len(found) == len(texts) and any(not links for _, links in want.values())
    for k, (groups, links) in want.items():
        row = found[k]
        assert row.groups == ";".join(f"{a}|{b}" for a, b in groups), texts[k]
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.count_sum == sum(times[link] for link in links)
        assert row.n_best == sum(times[link] == most[link[1]] for link in links)
    assert rate_links(align_tokens(docs.limit(0), BYTE_FILE, PIECE_FILE)).count() == 0


def test_windows_are_remembered():
    aligner = Aligner(BYTE_FILE, PIECE_FILE)
    aligner.align("the house and the garden and the house")
    assert len(aligner.windows) == 4  # the, house, and, garden


def test_align_texts_without_words():
    aligner = Aligner(BYTE_FILE, PIECE_FILE)
    for text in (" " * 500_000, " \n" * 100_000, "a" * 300_000, "é漢" * 50_000):
        n_a, n_b, groups, links = aligner.align(text)
        assert n_a and n_b and groups and len(links) >= max(n_a, n_b)
