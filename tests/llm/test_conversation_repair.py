"""Conversation repair against a plain right-to-left search, and on small conversations with odd turns."""

import hashlib
import random
from functools import cache

from sitewise.llm.conversation_repair import (ENDS, INITIALS, START, conversation_digests, extended, find_faults,
                                              flat, most_common_pairs, rate, repair_turns)

SCHEMA = "conv_id long, turn long, role string, text string, source string"


def plain_repair(letters):
    """Least (cost, edits) by trying every edit of every turn from the end on."""
    wanted = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, last, inserted):
        ways = []
        if at == len(letters):
            ways += [(0, "")] if last in ("", "a") else []
        else:
            letter = letters[at]
            ways.append((3, "D", best(at + 1, last, 0)))
            if letter not in "0123":
                extra, role = int(letter.isupper()), letter.lower()
                ways.append((2 + extra, "R", best(at + 1, wanted[last], 0)))
                if role == wanted[last] or role == "s" and last == "":
                    ways.append((extra, "K", best(at + 1, role, 0)))
        if inserted < 3:
            ways.append((2, "I", best(at, wanted[last], inserted + 1)))
        return min(((w[0] + w[2][0], w[1] + w[2][1]) if len(w) == 3 else w for w in ways), default=(10 ** 9, ""))

    return best(0, "", 0)


def repaired_by_blocks(blocks):
    rated, state = rate(blocks), {START: (0, 0, "")}
    for block in blocks:
        state = extended(state, [{"start": a, "end": b, "cost": cost, "edits": flat(edits)}
                                 for (a, b), (cost, edits) in rated[block].items()])
    cost, _, edits = extended(state, ENDS)[START]
    return cost, flat(edits)


def test_repairs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        letters = "".join(rng.choice("suauaSUAX0123x") for _ in range(rng.randrange(1, 14)))
        cut = rng.randrange(len(letters))
        want = plain_repair(letters)
        assert repaired_by_blocks([letters]) == want, letters
        assert repaired_by_blocks([b for b in (letters[:cut], letters[cut:]) if b]) == want, letters


def test_common_pairs_give_back_the_sequences():
    rng = random.Random(6)
    sequences = ["".join(rng.choice("uas") for _ in range(rng.randrange(1, 60))) for _ in range(80)] + ["u" * 31, "ua" * 40]
    rules, short = most_common_pairs(sequences)
    spelled = {}
    for k, pair in enumerate(rules):
        spelled[256 + k] = "".join(spelled.get(s) or chr(s) for s in pair)
    assert ["".join(spelled.get(s) or chr(s) for s in found) for found in short] == sequences
    pairs = [p for found in short for p in zip(found, found[1:])]
    assert sum(map(len, short)) < sum(map(len, sequences)) / 3
    assert all(pairs.count(p) == 1 or p[0] == p[1] for p in pairs)


def check(spark, turns, block_bits=12):
    df = spark.createDataFrame(turns, SCHEMA)
    faults = find_faults(df, block_bits)
    repaired = repair_turns(df, faults)
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role or ''}:{r.text or ''}")
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    return {r.conv_id: r for r in faults.collect()}, texts


def test_faults_and_repairs_of_small_conversations(spark):
    # The turns are made up for this test.
    turns = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Hello.", "x"),
             (2, 1, "user", "One.", "x"), (2, 4, "user", "Two", "x"), (2, 4, "user", "Two", "x"), (2, 5, "user", " \n", "x"),
             (3, None, None, None, None), (3, 7, "tool", "Done.", None),
             (None, 1, "assistant", "Lost.", "x"), (None, 2, "assistant", "Lost.", "x"),
             (5, 1, "system", "Only this! ", "x")]
    found, texts = check(spark, turns)
    row = lambda c: tuple(found[c][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert row(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert row(2) == (2, 1, 1, 1, 3, 9, "KRDD")
    assert row(3) == (0, 1, 0, 0, 1, 6, "DD")
    assert row(None) == (0, 0, 1, 0, 1, 5, "IKD")
    assert row(5) == (0, 0, 0, 0, 0, 3, "D")
    assert texts[1] == ["system:Be brief.", "user:Hi.", "assistant:Hello."]
    assert texts[2] == ["user:One.", "assistant:Two"]
    assert set(texts) == {1, 2, None}


def test_long_conversation_in_blocks(spark):
    # Made-up turns: one conversation holds most rows, and its blocks are small.
    rng = random.Random(7)
    turns = [(k % 7 and 9, k, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", f"{k}?", ""]), "")
             for k in range(700)]
    found, texts = check(spark, turns, block_bits=3)
    again, same = check(spark, turns)
    assert texts == same and {c: r.audit for c, r in found.items()} == {c: r.audit for c, r in again.items()}
    for conv, row in found.items():
        seen, letters = set(), ""
        for c, _, role, text, _ in turns:
            if c == conv:
                gone = not text or (role, text) in seen
                seen.add((role, text))
                letters += "0123"["sua".index(role[0])] if gone else role[0].upper() if text == "No" else role[0]
        assert (row.cost, row.audit) == plain_repair(letters)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in
                                  zip(letters.translate(INITIALS), letters.translate(INITIALS)[1:]))


def test_no_conversations(spark):
    found, texts = check(spark, [])
    assert found == {} and texts == {}
