"""Table operators checked against brute-force versions on small built rows."""

import decimal
import random

import pandas as pd
from pyspark.sql import Window, functions as F

from sitewise.operators.anonymous import cap_anonymous_share
from sitewise.operators.dedup import drop_marked_duplicates, keep_first
from sitewise.operators.fill import fill_from_neighbours, fill_from_predecessor, fill_running_mean
from sitewise.operators.membership import mark_members
from sitewise.operators.ranking import exact_ntiles, global_row_number
from sitewise.operators.shares import value_shares
from sitewise.sources.realign import (COMPETITOR_STORE_FILE_COLUMNS, COMPETITOR_STORE_LOAD_COLUMNS,
                                      POS_FILE_COLUMNS, POS_LOAD_COLUMNS, realign_columns)

D = decimal.Decimal


def test_exact_ntiles_match_single_partition_ntile(spark):
    rnd = random.Random(7)
    for n in (1, 4, 7, 23, 501):
        # Heavy ties: a third of the rows share one value.
        data = [(f"c{i:05d}", rnd.choice([1, 1, 1, 2, 3, rnd.randint(0, 50)]), rnd.choice([None, 0.25, D("1.5"), i])) for i in range(n)]
        df = spark.createDataFrame([(i, v, w if w is None else D(w)) for i, v, w in data], "id string, v int, w decimal(20,2)")
        for last_first, key in ((False, F.col("id").asc()), (True, F.col("id").desc())):
            found = exact_ntiles(df, 5, {"down": -F.col("v"), "up": F.col("w")}, "id", last_first, partitions=3)
            tile = lambda *order: F.ntile(5).over(Window.orderBy(*order))
            want = df.select("*", tile(F.col("v").desc(), key).alias("down"), tile(F.col("w").asc(), key).alias("up"))
            assert sorted(found.select("id", "down", "up").collect()) == sorted(want.select("id", "down", "up").collect()), n


def test_ntile_seven_rows_gives_one_one_two_two_three_four_five(spark):
    df = spark.createDataFrame([(f"c{i}", i) for i in range(7)], "id string, v int")
    got = [r.tile for r in exact_ntiles(df, 5, {"tile": F.col("v")}, "id").orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    assert exact_ntiles(df.limit(0), 5, {"tile": F.col("v")}, "id").collect() == []


def test_global_row_number_survives_repartition(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(13)
    ranked = global_row_number(df, [F.col("k").asc()], "pos", partitions=5)
    got = sorted((r.k, r.pos) for r in ranked.collect())
    assert got == [(k, k + 1) for k in range(1000)]
    assert ranked.select(F.max("_rows")).first()[0] == 1000


def test_drop_marked_duplicates_modes(spark):
    df = spark.createDataFrame([("A-DUP",), ("DUP-A",), (None,), ("B",), ("c-dup",)], "k string")
    suffix = sorted(r.k for r in drop_marked_duplicates(df, "k", "suffix").collect())
    contains = sorted(r.k for r in drop_marked_duplicates(df, "k", "contains").collect())
    assert suffix == ["B", "DUP-A"]
    assert contains == ["B"]


def test_keep_first_is_deterministic(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "z"), ("k", 1, "a"), ("j", None, "x")],
                               "k string, d int, x string")
    got = sorted(tuple(r) for r in keep_first(
        df.repartition(3), ["k"], [F.col("d").asc_nulls_first(), F.col("x").asc()]).collect())
    assert got == [("j", None, "x"), ("k", 1, "a")]


def test_neighbour_fill_is_one_step(spark):
    df = spark.createDataFrame([("t", "1", "C1"), ("t", "2", None), ("t", "3", None), ("t", "4", None),
                                ("u", "1", None), ("u", "2", "C9")], "t string, line string, c string")
    got = sorted(tuple(r) for r in fill_from_neighbours(df, "c", "t", "line").collect())
    assert got == [("t", "1", "C1"), ("t", "2", "C1"), ("t", "3", None), ("t", "4", None),
                   ("u", "1", "C9"), ("u", "2", "C9")]


def test_predecessor_coordinates_do_not_chain(spark):
    rows = [("LOC-A-1", "Nyamira", None, None), ("LOC-A-2", "nyamira ", "1", "36"),
            ("LOC-A-3", "NYAMIRA", None, None), ("LOC-A-4", "Nyamira", "x", "37"),
            ("LOC-B-1", "Other", "5", "40")]
    df = spark.createDataFrame(rows, "id string, county string, lat string, lon string")
    df = df.withColumn("la", F.col("lat").try_cast("decimal(10,6)")) \
           .withColumn("lo", F.col("lon").try_cast("decimal(10,6)"))
    out = fill_from_predecessor(df, F.lower(F.trim("county")), "id",
                                F.col("la").isNotNull() & F.col("lo").isNotNull(), ["la", "lo"])
    got = {r.id: (r._prev_la, r._prev_lo) for r in out.collect()}
    assert got["LOC-A-1"] == (None, None)
    assert got["LOC-A-3"] == (D("1.000000"), D("36.000000"))
    assert got["LOC-A-4"] == (D("1.000000"), D("36.000000"))
    assert got["LOC-B-1"] == (None, None)


def test_running_mean_uses_known_values_up_to_the_month(spark):
    df = spark.createDataFrame([("A", 2023, 1, D("4.00")), ("A", 2023, 2, None), ("A", 2023, 3, D("8.00")),
                                ("B", 2023, 1, None)], "c string, y int, m int, v decimal(5,2)")
    out = fill_running_mean(df, ["v"], F.col("c"), [F.col("y"), F.col("m")])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("A", 2023, 1, D("4.00")), ("A", 2023, 2, D("4.00")), ("A", 2023, 3, D("8.00")),
                   ("B", 2023, 1, D("0.00"))]


def test_value_shares_sum_to_100_with_null_value(spark):
    df = spark.createDataFrame([("Cash",), ("Cash",), (None,), ("Card",)], "p string")
    got = {r.value: (r.row_count, r.percentage) for r in value_shares(df, "p").collect()}
    assert got == {"Cash": (2, 50.0), None: (1, 25.0), "Card": (1, 25.0)}


def _brute_cap(lines: pd.DataFrame, hashes: dict, share: float) -> set:
    anon = lines[lines.customer_id == "ANONYMOUS"]
    cap = int(share * len(lines) // 1)
    excess = len(anon) - cap
    counts = anon.groupby("transaction_id").size()
    order = sorted(counts.index, key=lambda t: (hashes[t], t))
    taken, running = set(), 0
    for t in order:
        if running >= excess:
            break
        taken.add(t)
        running += counts[t]
    return taken


def test_cap_anonymous_share_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for t in range(400):
        for line in range(rnd.randint(1, 4)):
            cid = "ANONYMOUS" if rnd.random() < (0.5 if t % 3 == 0 else 0.02) else f"CUST-{t:04d}"
            rows.append((f"TXN-{t:05d}", f"TXN-{t:05d}-{line:03d}", cid))
    df = spark.createDataFrame(rows, "transaction_id string, line_item_id string, customer_id string")
    out = cap_anonymous_share(df, share=0.05, seed=11)
    assert out.count() == df.count()
    hashes = dict(df.select("transaction_id", F.xxhash64(F.lit(11), "transaction_id"))
                  .distinct().collect())
    want = _brute_cap(pd.DataFrame(rows, columns=["transaction_id", "line_item_id", "customer_id"]),
                      hashes, 0.05)
    got = {r.transaction_id for r in out.filter(F.col("customer_id").startswith("GEN-"))
           .select("transaction_id").distinct().collect()}
    assert got == want
    remaining = out.filter(F.col("customer_id") == "ANONYMOUS").count()
    assert remaining <= int(0.05 * len(rows))
    # Same seed, same result; other columns untouched.
    again = {tuple(r) for r in cap_anonymous_share(df, share=0.05, seed=11).collect()}
    assert again == {tuple(r) for r in out.collect()}


def test_cap_leaves_data_alone_under_the_share(spark):
    df = spark.createDataFrame([("T1", "T1-001", "C1"), ("T2", "T2-001", "ANONYMOUS")] +
                               [(f"T{i}", f"T{i}-001", "C") for i in range(3, 40)],
                               "transaction_id string, line_item_id string, customer_id string")
    assert sorted(map(tuple, cap_anonymous_share(df).collect())) == sorted(map(tuple, df.collect()))


def _shift(df, file_cols, load_cols):
    n = len(load_cols)
    cols = [F.col(file_cols[i]).alias(load_cols[i]) for i in range(n - 1)]
    tail = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in file_cols[n - 1:]])
    return df.select(*cols, tail.alias(load_cols[-1]))


def test_realign_round_trip_with_nulls(spark):
    rows = [tuple(f"{c}-{i}" if (i + j) % 5 else None for j, c in enumerate(POS_FILE_COLUMNS))
            for i in range(6)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in POS_FILE_COLUMNS))
    back = realign_columns(_shift(df, POS_FILE_COLUMNS, POS_LOAD_COLUMNS), POS_FILE_COLUMNS,
                           POS_LOAD_COLUMNS)
    assert back.columns == POS_FILE_COLUMNS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    rows2 = [tuple(f"{c}{i}" for c in COMPETITOR_STORE_FILE_COLUMNS) for i in range(3)]
    df2 = spark.createDataFrame(rows2, ", ".join(f"{c} string" for c in COMPETITOR_STORE_FILE_COLUMNS))
    back2 = realign_columns(_shift(df2, COMPETITOR_STORE_FILE_COLUMNS, COMPETITOR_STORE_LOAD_COLUMNS),
                            COMPETITOR_STORE_FILE_COLUMNS, COMPETITOR_STORE_LOAD_COLUMNS)
    assert sorted(map(tuple, back2.collect())) == sorted(rows2)


def test_predecessor_lookup_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c"])      # two thirds in one group
        oid = f"{rnd.randint(0, 400):04d}"                         # repeated order values
        val = rnd.randint(0, 99) if rnd.random() < 0.7 else None
        rows.append((i, g, oid, val))
    df = spark.createDataFrame(rows, "i int, g string, o string, v int")
    out = fill_from_predecessor(df, F.col("g"), "o", F.col("v").isNotNull(), ["v"], partitions=7)
    got = {r.i: r._prev_v for r in out.collect()}
    for i, g, oid, _ in rows:
        earlier = [(o2, v2) for _, g2, o2, v2 in rows if g2 == g and o2 < oid and v2 is not None]
        if not earlier:
            assert got[i] is None
        else:
            best = max(o2 for o2, _ in earlier)
            assert got[i] in {v2 for o2, v2 in earlier if o2 == best}


def test_mark_members_finds_every_member_and_few_others(spark):
    keys = spark.range(40000).select(F.when(F.col("id") > 0, F.concat(F.lit("K"), "id")).alias("key"), "id")
    members = keys.where("id % 4 = 0").select(F.col("key").alias("member"))
    found = mark_members(keys, F.col("key"), members, F.col("member"), "found")
    assert found.columns == ["key", "id", "found"] and found.count() == 40000
    assert found.where("id % 4 = 0 and not found").isEmpty()
    assert found.where("id % 4 != 0 and found").count() < 300
    assert mark_members(keys, F.col("key"), members.limit(0), F.col("member"), "found").where("found").isEmpty()
