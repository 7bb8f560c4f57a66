"""Corpus operators against brute-force versions on small built rows; all texts are made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewise.llm import decontamination, line_dedup, mixing, personal_data, quality_rules, simhash, token_counts
from sitewise.llm import quality_classifier, toxicity, url_filter

SCHEMA = "doc_id long, text string, source string, size string, line string"
WORDS = "the of red blue tree stone river cloud light sound".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, null and empty texts, one long text, ties, and columns named like inner ones."""
    rng = random.Random(7)
    shared = "this line stands in many documents"
    texts = [None, "", " \n ", "one", "a b", " ".join(rng.choices(WORDS, k=30_000))]
    texts += ["\n".join([shared.upper() if k % 2 else f"  {shared}\t", " ".join(rng.choices(WORDS, k=rng.randint(3, 90))), shared])
              for k in range(30)]
    texts += [texts[-1]] * 5
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "text without an id", "s1", None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_each_target(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source, group in itertools.groupby(sorted(rows, key=lambda r: str(r.source)), key=lambda r: r.source):
        group = list(group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.5
        assert all(r.taken <= 2 * r["size"] for r in group) and group[0].target <= 2 * group[0].source_size
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, rows))
    assert mixing.mix_sources(empty).count() == 0


def test_shared_lines_stay_in_the_last_document(docs, empty):
    rows = docs.where("doc_id is not null").collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = {}
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders.setdefault(key(line), set()).add(r.doc_id)
    want = {r.doc_id: "\n".join(x for x in (r.text or "").split("\n") if not (
        len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != r.doc_id)) for r in rows}
    got = line_dedup.dedup_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: r.text for r in got.where("doc_id is not null").collect()} == want
    assert line_dedup.dedup_lines(empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    base = random.Random(1).choices(WORDS, k=400)
    near = [(100 + k, " ".join(base[:k] + ["new"] + base[k + 1:])) for k in range(0, 40)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = simhash.near_duplicates(both).where("doc_id is not null").collect()
    prints = {r.doc_id: r.fingerprint % 2 ** 64 for r in rows}
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    assert {r.doc_id: r.component_id for r in rows} == component
    assert prints[0] == prints[1] == prints[2] == 0 and component[2] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprint_hashes_like_spark(spark):
    text = "Ein GROSSES Wort"
    assert simhash.fingerprint(text.encode()) == spark.range(1).select(F.xxhash64(F.lit(text.lower()))).first()[0]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_windows_match_brute_force(spark, docs, empty, block_bytes):
    long_text = decontamination.words_of(docs.where("doc_id = 5").first().text.encode())
    items = [("long", b" ".join(long_text[50:75]).decode()), ("short", "Red, blue; TREE"), ("none", "?!"), ("null", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = decontamination.words_of((text or "").encode())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    for r in decontamination.find_benchmarks(docs, benchmark, block_bytes=block_bytes).collect():
        words, hit, items = decontamination.words_of((r.text or "").encode()), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= names
        assert {k for s in r.benchmark_spans for k in range(s["first"], s["end"])} == hit
        assert set(r.benchmark_items) == items and r.benchmark_words == len(words)
    assert decontamination.find_benchmarks(empty, benchmark).count() == 0


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def test_anchored_spans_equal_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789.@+- a(", k=rng.randint(0, 50)))
        want = []
        for kind, pattern in BASE.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                        "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                        "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((kind, *m.span()))
        assert [s for s in personal_data.find_spans(text) if s[0] in BASE] == want


def test_other_personal_data():
    text = "IBAN DE89 3704 0044 0532 0130 00, https://ann:secret@host.org/x, password=hunter2hunter2"
    assert {kind: text[a:b] for kind, a, b in personal_data.find_spans(text)} == {
        "email": "secret@host.org", "iban": "DE89 3704 0044 0532 0130 00", "login_url": "https://ann:secret@host.org", "secret": "hunter2hunter2"}


def test_credentials_follow_cues_in_any_case():
    """The credentials are made up for the test."""
    for cue in ("token = ", "TOKEN=", "PASSWORD=", "Api_Key: ", "İ secret="):
        text = f"{cue}0123abcd4567 end"
        assert [text[a:b] for kind, a, b in personal_data.find_spans(text) if kind == "secret"] == ["0123abcd4567"]


def test_token_counts_of_parts_equal_whole_texts(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, path, batch_chars=500).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False)))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_repeated_words_match_brute_force(docs, empty):
    for r in quality_rules.judge_quality(docs).join(docs, "doc_id").collect():
        words = (r.text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set(windows)
        covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        if len(words) < 1000:
            assert r.n_repeat_words == len(covered)
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
    assert quality_rules.judge_quality(empty).count() == 0


def test_quality_learns_from_good_documents_only(spark, docs):
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=80)) for _ in range(300)]
    bad = [" | ".join(rng.choices(WORDS, k=40)) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(100)], "doc_id long")
    score = {r.doc_id: r.quality_score for r in quality_classifier.score_quality(rows, trusted).collect()}
    assert sum(score[k] > 0.7 for k in range(100, 300)) >= 0.95 * 200
    assert max(score[k] for k in range(300, 400)) < 0.5
    untaught = quality_classifier.score_quality(docs, trusted.limit(0)).collect()
    assert len(untaught) == docs.count() and {r.quality_score for r in untaught} == {0.5}


def test_disguised_toxic_words_are_found(spark, docs):
    rng = random.Random(9)
    texts = [rng.choices(WORDS, k=40) for _ in range(400)]
    for k in range(0, 400, 4):
        texts[k].insert(rng.randrange(40), "nasty")
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)], "doc_id long, toxic int")
    hidden = spark.createDataFrame([(1000, "red n4sty tree"), (1001, "blue n a s t y"), (1002, "naaaasty"), (1003, "light stone"),
                                    (1004, None), (1005, "")], rows.schema)
    score = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(rows.union(hidden), labels).collect()}
    assert all((score[k] >= 0.3) == (k % 4 == 0) for k in range(300, 400))
    assert [score[k] >= 0.3 for k in range(1000, 1006)] == [True, True, True, False, False, False]
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == docs.count()


def test_respelled_toxic_words_are_found(spark):
    """The disguised words are made up for the test."""
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS, k=40) + ["idiot moron"] * (k % 4 == 0) + rng.choices(WORDS, k=3)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    hidden = ["red morron tree", "blue iddiot", f"id{'i' * 90}ot", f"m0r{'o' * 90}n", "a !d!ot river", "m0ron!the", "the!!m0ron!!!"]
    clean = ["red tree", "wood!tree!river", "7f3a" * 30]
    rows = spark.createDataFrame(list(enumerate(texts + hidden + clean)), "doc_id long, text string")
    score = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(rows, labels).collect()}
    assert [t for k, t in enumerate(hidden, 400) if score[k] < 0.3] == []
    assert [t for k, t in enumerate(clean, 400 + len(hidden)) if score[k] >= 0.3] == []


def test_toxic_words_are_found_beside_others_without_a_gap(spark):
    """The disguised words are made up for the test."""
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS, k=40) + [rng.choice(["idiot", "worthless", "fag"])] * (k % 4 == 0) + rng.choices(WORDS, k=3))
             for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    hidden = ["red a i d i o t tree", "y o u i d i o t", "y.o.u.1.d.1.0.t", "t h e w o r t h l e s s o n e", "i d i i o t",
              "a f a g", "the_1diot_of", "the_!d!ot", "the_i_d_i_o_t"]
    clean = ["t h e r e d t r e e", "1 2 3 4 5 6 7 8 9 0", "s o f a g r e e n"]
    rows = spark.createDataFrame(list(enumerate(texts + hidden + clean)), "doc_id long, text string")
    score = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(rows, labels).collect()}
    assert [t for k, t in enumerate(hidden, 400) if score[k] < 0.3] == []
    assert [t for k, t in enumerate(clean, 400 + len(hidden)) if score[k] >= 0.3] == []


def test_urls_meet_the_list_of_their_day(spark):
    entries = spark.createDataFrame([
        ("bad.org", "2024-01-10", True), ("bad.org", "2024-01-20", True), ("bad.org", "2024-02-01", False),
        ("x.bad.org", "2024-03-01", True), (None, "2024-01-01", True)], "domain string, day string, listed boolean")
    captures = spark.createDataFrame([
        (1, "http://bad.org/a", "2024-01-09"), (2, "https://u@WWW.bad.org:80/", "2024-01-10"), (3, "http://bad.org", "2024-02-01"),
        (4, "http://x.bad.org?q", "2024-04-01"), (5, "http://notbad.org", "2024-01-15"), (6, None, "2024-01-15"), (7, "http://bad.org", None),
    ], "page_id int, url string, fetched string")
    got = {r.page_id: r.listed_domain for r in url_filter.filter_urls(captures, entries).collect()}
    assert got == {1: None, 2: "bad.org", 3: None, 4: "x.bad.org", 5: None, 6: None, 7: None}


def test_disguised_hosts_are_blocked(spark):
    """The URLs are made up for the test."""
    entries = spark.createDataFrame([("Bad.org.", "2024-01-01", True)], "domain string, day string, listed boolean")
    hidden = ["http://bad.org./x", "http://a@b@bad.org/", "bad.org/x", "//bad.org/x", "http:\\\\bad.org\\x", " https:/BAD.org", "bad.org:80"]
    clean = ["http://good.org/@bad.org", "http://good.org?u=@bad.org", "/bad.org", "", "http://", "http://[::1]/bad.org", "http://bad.org.uk"]
    captures = spark.createDataFrame([(k, u, "2024-01-02") for k, u in enumerate(hidden + clean + hidden[:1])],
                                     "page_id int, url string, fetched string")
    got = sorted((r.page_id, r.blocked) for r in url_filter.filter_urls(captures, entries).collect())
    assert got == [(k, k < len(hidden) or k == len(hidden + clean)) for k in range(len(hidden + clean) + 1)]
    assert url_filter.filter_urls(captures.limit(0), entries).count() == 0


def test_urls_match_brute_force(spark):
    rng = random.Random(3)
    domains = ["a.org", "x.a.org", "y.x.a.org", "b.net", "ab.net"]
    entries = [(rng.choice(domains), f"2024-01-{rng.randint(1, 28):02}", rng.random() < 0.5) for _ in range(60)]
    captures = [(k, rng.choice(domains), f"2024-01-{rng.randint(1, 28):02}") for k in range(200)]

    def covers(domain, day):
        past = [(d, listed) for name, d, listed in entries if name == domain and d <= day]
        return bool(past) and max(past)[1]

    expected = {k: max((d for d in domains if (host == d or host.endswith(f".{d}")) and covers(d, day)), key=len, default=None)
                for k, host, day in captures}
    rows = spark.createDataFrame([(k, f"http://{host}/", day) for k, host, day in captures], "page_id int, url string, fetched string")
    got = url_filter.filter_urls(rows, spark.createDataFrame(entries, "domain string, day string, listed boolean"))
    assert {r.page_id: r.listed_domain for r in got.collect()} == expected


def test_no_text_is_dropped_for_its_language(spark):
    """The texts are made up for the test: running words of three languages, and a bare list of search words."""
    texts = {
        "ru": "мы шли по дороге и говорили о том что было в городе и на реке а потом сели у огня и ели хлеб ",
        "sw": "watoto wa kijiji walikwenda shule na walimu wa shule wakawapa vitabu vya hadithi na kalamu za rangi kwa furaha ",
        "fi": "talo on vanha ja piha on suuri ja lapset leikkivat siellä kun aurinko paistaa ja tuuli on heikko "}
    tails = {k: " ".join(f"{t.split()[n % 9]}{chr(97 + n)}" for n in range(26)) for k, t in texts.items()}
    rows = [(k, f"{t}{tails[k]} {t.split()[0]} {' '.join(reversed(t.split()))}") for k, t in texts.items()]
    rows.append(("list", " ".join(f"keyword{n}" for n in range(80))))
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in got} == {
        "ru": (False, True), "sw": (False, True), "fi": (False, True), "list": (False, False)}


def test_innocent_words_share_beginnings_with_toxic_ones(spark):
    """The disguised words are made up for the test."""
    rng = random.Random(9)
    insults = ["idiot", "pathetic", "worthless", "ass", "trash"]
    texts = [" ".join(rng.choices([*WORDS, "as"], k=40) + [rng.choice(insults)] * (k % 3 == 0) + rng.choices(WORDS, k=3)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int")
    hidden = ["you a$$", "an idi-ot", "an id iot", "two idiots", "w0rth less tree", "path.etic"]
    clean = ["a new pathway opened", "a worthwhile river", "we can't rash stone", "as soon", "US$ and the sound", "id of iot"]
    rows = spark.createDataFrame(list(enumerate(texts + hidden + clean)), "doc_id long, text string")
    score = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(rows, labels).collect()}
    assert [t for k, t in enumerate(hidden, 600) if score[k] < 0.3] == []
    assert [t for k, t in enumerate(clean, 600 + len(hidden)) if score[k] >= 0.3] == []


def test_decoder_finds_the_likeliest_of_all_readings():
    """Every reading of short disguised words is weighed by hand; the words are made up for the test."""
    rng = np.random.default_rng(4)
    restorer = toxicity.Restorer(rng.integers(0, 50, (toxicity.LETTERS,) * 3).astype(float))
    for token in ("1d10t", "a$$", "n4-s7y", "m00r0n", "!!1"):
        runs = [(c, len(list(run))) for c, run in itertools.groupby(token) if c not in " .-_*"]
        choices = [[r * n for r in toxicity.STANDS_FOR.get(c, c) for n in ((1, 2) if length > 1 else (1,))] for c, length in runs]
        best = min(restorer.weigh("".join(word)) for word in itertools.product(*choices))
        assert restorer.weigh(restorer.decode(token)) == pytest.approx(best)
