"""Find faults in the turns of conversations and repair them with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn.  Each turn is one letter: its role, and whether it
has to go or ends too early.  What a row of letters costs from each state of
that pattern to each other is a small min-plus matrix.  Matrices of neighbours
multiply, so pairs of letters that occur often get one matrix for all
conversations, and a long conversation is cut into blocks that many tasks rate.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewise.llm.shared import WHITE_SPACE, written

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state that the next wanted turn leads to; it is a user turn but after a user.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
LEGAL = {"su", "ua", "au"}
# Letters of sound turns, of those that end too early, and of those that have to go, by role.
SOUND, SHORT, GONE = "suax", "SUAX", "0123"
INITIALS = str.maketrans(SHORT + GONE, SOUND + SOUND)

Rope = str | tuple  # edits: a string, or two ropes one after the other
Matrix = dict[tuple[int, int], tuple[int, Rope]]  # (from state, to state): cost and edits


def flat(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += part[::-1]
    return "".join(parts)


def cheapest(ways: Iterable[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    """The cheapest edits from state to state; of equal ones those that sort first.

    Equally dear edits of the same turns never start with one another, so what
    follows them can't change which sorts first.
    """
    best: Matrix = {}
    for move, cost, edits in ways:
        old = best.get(move)
        if old is None or cost < old[0] or cost == old[0] and flat(edits) < flat(old[1]):
            best[move] = cost, edits
    return best


def joined(left: Matrix, right: Matrix) -> Matrix:
    return cheapest(((a, d), cost + more, (edits, rest)) for (a, b), (cost, edits) in left.items()
                    for (c, d), (more, rest) in right.items() if b == c)


def inserts() -> Matrix:
    """No, one or two new turns; more only lead back to where fewer do."""
    one = {(a, b): (INSERT, "I") for a, b in NEXT.items()}
    none = {(a, a): (0, "") for a in STATES}
    return cheapest((move, *way) for m in (none, one, joined(one, one)) for move, way in m.items())


def letter_matrix(letter: str) -> Matrix:
    """New turns and then the edit of one turn."""
    ways = [((a, a), DELETE, "D") for a in STATES]
    if letter not in GONE:
        extra, role = TRUNCATED * (letter in SHORT), letter.lower()
        ways += [((a, b), REROLE + extra, "R") for a, b in NEXT.items()]
        ways += [((a, b), extra, "K") for a, b in [*NEXT.items(), (START, SYSTEM)]
                 if role == {SYSTEM: "s", USER: "u", ASSISTANT: "a"}[b]]
    return joined(inserts(), cheapest(ways))


def most_common_pairs(sequences: list[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: give the pair of neighbours that occurs most a symbol of its own, until none occurs twice.

    Returns the rules, where rule k stands for the symbol 256 + k and its pair may
    hold earlier symbols, and the sequences in these symbols.
    """
    end, gap = -1, -2
    symbols = [end, *(s for q in sequences for s in (*map(ord, q), end))]
    before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for k, pair in enumerate(pairwise(symbols)):
        if end not in pair:
            places[pair].add(k)
    queue = [(-len(found), pair) for pair, found in places.items()]
    heapq.heapify(queue)
    rules = []
    while queue:
        count, pair = heapq.heappop(queue)
        found = len(places[pair])
        if found < 2:
            continue
        if found != -count:
            heapq.heappush(queue, (-found, pair))
            continue
        new, changed = 256 + len(rules), set()
        rules.append(pair)
        for k in sorted(places.pop(pair)):
            j = after[k]
            if symbols[k] != pair[0] or symbols[j] != pair[1]:
                continue  # a place before it took one of the two
            left, right = before[k], after[j]
            places[symbols[left], pair[0]].discard(left)
            places[pair[1], symbols[right]].discard(j)
            symbols[k], symbols[j] = new, gap
            after[k], before[right] = right, k
            for at, other in ((left, (symbols[left], new)), (k, (new, symbols[right]))):
                if end not in other:
                    places[other].add(at)
                    changed.add(other)
        for other in changed:
            heapq.heappush(queue, (-len(places[other]), other))
    short: list[list[int]] = []
    for symbol in symbols[:-1]:
        if symbol == end:
            short.append([])
        elif symbol != gap:
            short[-1].append(symbol)
    return rules, short


def rate(sequences: list[str]) -> dict[str, Matrix]:
    """The matrix of each sequence; what sequences share is multiplied once."""
    different = sorted(set(sequences))
    rules, short = most_common_pairs(different)
    matrices = {ord(letter): letter_matrix(letter) for letter in set("".join(different))}
    for k, (left, right) in enumerate(rules):
        matrices[256 + k] = joined(matrices[left], matrices[right])
    rated = {}
    for sequence, symbols in zip(different, short):
        matrix = matrices[symbols[0]]
        for symbol in symbols[1:]:
            matrix = joined(matrix, matrices[symbol])
        rated[sequence] = matrix
    return rated


def illegal_pairs(letters: str) -> int:
    """Neighbours whose roles do not follow one another."""
    return sum(a + b not in LEGAL for a, b in pairwise(letters.translate(INITIALS)))


def turn_letters(turns: DataFrame) -> DataFrame:
    """conv_id, turn, turn_row, fault and letter of every turn; turn_row numbers all turns in order.

    The order is by conversation, turn (null first), role and a hash of the
    text.  A turn is ``blank`` without visible characters, else ``duplicate`` if its
    conversation has the same role and text before, else ``truncated`` if its last
    visible character ends no sentence.  Texts are read but not shuffled.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    order = ["conv_id", "turn", "role", "text_key"]
    narrow = turns.select(
        "conv_id", "turn", "role", F.md5("text").alias("text_key"), F.monotonically_increasing_id().alias("copy"),
        F.when(F.coalesce(last, F.lit("")) == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(narrow.repartitionByRange(parts, *order, "copy").sortWithinPartitions(*order, "copy")
                       .withColumn("turn_row", F.monotonically_increasing_id()), "conversation-turns")
    first = numbered.groupBy("conv_id", "role", "text_key").agg(F.min("turn_row").alias("turn_row"))
    fault = (F.when(F.col("fault") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate")
             .otherwise(F.col("fault")))
    letter = (F.when(F.col("fault").isNull(), F.col("initial"))
              .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.translate("initial", SOUND, GONE)))
    return (numbered.join(first.select("turn_row", F.lit(True).alias("is_first")), "turn_row", "left")
            .withColumn("fault", fault)
            .select("conv_id", "turn", "turn_row", "fault", letter.alias("letter")))


def _rate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = batch.column("letters").to_pylist()
        rated = {s: [{"start": a, "end": b, "cost": cost, "edits": flat(edits)} for (a, b), (cost, edits) in m.items()]
                 for s, m in rate(letters).items()}
        ways = pa.array([rated[s] for s in letters], _WAYS)
        yield pa.record_batch([*batch.columns, ways], [*batch.schema.names, "ways"])


_WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def extended(so_far: dict[int, tuple[int, int, Rope]], ways: Iterable[dict]) -> dict[int, tuple[int, int, Rope]]:
    """Continue the edits that lead to each state by those of the next block.

    A state holds cost, place among the states by edits, and edits.  Edits up to the
    same turn never start with one another, so those before a block sort the whole,
    and the long strings need no comparison.
    """
    best: dict[int, tuple[tuple, Rope]] = {}
    for way in ways:
        if way["start"] in so_far:
            cost, place, edits = so_far[way["start"]]
            key = cost + way["cost"], place, way["edits"]
            if way["end"] not in best or key < best[way["end"]][0]:
                best[way["end"]] = key, (edits, way["edits"])
    order = sorted(best, key=lambda state: best[state][0][1:])
    return {state: (best[state][0][0], k, best[state][1]) for k, state in enumerate(order)}


#: New turns that complete a conversation, all led to the state START.
ENDS = [{"start": a, "end": START, "cost": INSERT * len(edits), "edits": edits}
        for a, edits in ((START, ""), (ASSISTANT, ""), (USER, "I"), (SYSTEM, "II"))]


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, audit and illegal neighbours of each conversation from its blocks in order."""
    rows: list[dict] = []
    so_far, schema = {}, None

    def close() -> None:
        rows[-1]["cost"], _, edits = extended(so_far, ENDS)[START]
        rows[-1]["audit"] = flat(edits)

    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), ("cost", pa.int64()), ("audit", pa.string()),
                                      ("illegal", pa.int64())])
        for row in batch.to_pylist():
            if not rows or row["conv_id"] != rows[-1]["conv_id"]:
                if rows:
                    close()
                rows.append({"conv_id": row["conv_id"], "illegal": 0})
                so_far, last = {START: (0, 0, "")}, ""
            so_far = extended(so_far, row["ways"])
            rows[-1]["illegal"] += illegal_pairs(last + row["letters"])
            last = row["letters"][-1]
        if rows[:-1]:
            yield pa.RecordBatch.from_pylist(rows[:-1], schema)
            del rows[:-1]
    if rows:
        close()
        yield pa.RecordBatch.from_pylist(rows, schema)


def find_faults(turns: DataFrame, block_bits: int = 12) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest repair.

    * gaps: turn numbers missing between the least and the greatest; null ones are ignored
    * blank, duplicate, truncated: turns by their first fault (see ``turn_letters``)
    * illegal: neighbours other than system-user, user-assistant and assistant-user
    * cost and audit: the cheapest edits, one letter each in order: K keeps a turn,
      R gives it the wanted role (2), D deletes it (3; blank and duplicate turns must
      go), I adds an empty turn of the wanted role (2); each truncated turn that stays costs 1

    A null text is blank, and a null or unknown role fits nowhere as it is.  A null
    conv_id is a conversation of its own.  A conversation is rated in blocks of at most
    2 ** ``block_bits`` turns, so one with many turns is the work of many tasks.
    """
    letters = written(turn_letters(turns), "turn-letters")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    kinds = ["blank", "duplicate", "truncated"]
    by_turn = letters.groupBy("conv_id", "turn").agg(*map(count, kinds))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    faults = by_turn.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                                            *[F.sum(k).alias(k) for k in kinds])
    blocks = (letters.groupBy("conv_id", F.shiftright("turn_row", block_bits).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("turn_row", "letter"))).alias("found"))
              .select("conv_id", "block", F.array_join("found.letter", "").alias("letters")))
    conv_type = dict(turns.dtypes)["conv_id"]
    rated = blocks.mapInArrow(_rate_blocks, f"conv_id {conv_type}, block long, letters string, "
                              "ways array<struct<start: int, end: int, cost: long, edits: string>>")
    repairs = (rated.repartition("conv_id").sortWithinPartitions("conv_id", "block")
               .mapInArrow(_join_blocks, f"conv_id {conv_type}, cost long, audit string, illegal long"))
    return by_conversation(faults, repairs)


def by_conversation(*parts: DataFrame) -> DataFrame:
    """Put the columns of several tables with one row per conversation side by side, null ids included."""
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in whole.columns if c != "conv_id"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit that stands before the turns of each conversation."""
    audit, at, state = "", 0, START
    for batch in batches:
        kept: list[tuple] = []

        def add(conv: object, role: str | None, text: str | None, to: int) -> None:
            nonlocal state
            kept.append((conv, role, text))
            state = to

        def insert(conv: object) -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                at += 1
                add(conv, "assistant" if state == USER else "user", "", NEXT[state])

        for row in batch.to_pylist():
            conv = row["conv_id"]
            if row["audit"] is not None:
                audit, at, state = row["audit"], 0, START
            else:
                edit, at = audit[at], at + 1
                if edit == "R":
                    add(conv, "assistant" if state == USER else "user", row["text"], NEXT[state])
                elif edit == "K":
                    add(conv, row["role"], row["text"], SYSTEM if row["role"].startswith("s") else NEXT[state])
            insert(conv)
        columns = list(zip(*kept)) or [[]] * 3
        yield pa.record_batch([pa.array(c, batch.schema.field(n).type) for c, n in zip(columns, _REPAIRED)], _REPAIRED)


_REPAIRED = ["conv_id", "role", "text"]


def repair_turns(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """conv_id, role and text of the repaired conversations, given the result of ``find_faults``.

    The turns of a conversation lie in one partition, in their new order.  They
    stream through its task, so memory does not grow with their number.
    """
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    audits = faults.select("conv_id", "audit").where("audit is not null")
    mixed = rows.unionByName(audits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    types = dict(turns.dtypes)
    return (mixed.repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", "turn", "role", F.md5("text"))
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_edit, ", ".join(f"{c} {types[c]}" for c in _REPAIRED)))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of the ``role:text`` lines of each conversation that ``repair_turns`` left turns in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_runs: list[tuple] = []  # (conv_id, digest); the last one may go on
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role or ''}:{text or ''}".encode()
                if open_runs and open_runs[-1][0] == conv:
                    open_runs[-1][1].update(b"\n" + line)
                else:
                    open_runs.append((conv, hashlib.sha256(line)))
            if open_runs[:-1]:
                yield pa.RecordBatch.from_pylist([{"conv_id": c, "repaired_sha256": d.hexdigest()}
                                                  for c, d in open_runs[:-1]], schema)
                del open_runs[:-1]
        if open_runs:
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "repaired_sha256": d.hexdigest()} for c, d in open_runs], schema)

    return repaired.mapInArrow(run, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")
