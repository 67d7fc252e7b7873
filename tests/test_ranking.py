"""Distributed ranks against brute force, with ties, nulls and uneven partitions."""

import random

from pyspark.sql import functions as F

from doctally.operators.ranking import global_rank, rank_by_count


def brute_rank(keys):
    def lt(a, b):
        # Ascending with nulls first, compared part by part.
        for x, y in zip(a, b):
            if x == y:
                continue
            if x is None:
                return True
            if y is None:
                return False
            return x < y
        return False

    return [1 + sum(1 for other in keys if lt(other, k)) for k in keys]


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, "a", "b", "ｂ", "c"]), rnd.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, s string, n int").repartition(5)
    got = {r.id: r.rk for r in global_rank(df, [F.col("s"), F.col("n")], "rk", partitions=6).collect()}
    expected = dict(zip([r[0] for r in rows], brute_rank([(r[1], r[2]) for r in rows])))
    assert got == expected


def test_positions_are_consecutive_for_unique_keys(spark):
    names = [f"n{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "s string")
    got = sorted((r.pos, r.s) for r in global_rank(df, [F.col("s")], "pos", ties=False, partitions=3).collect())
    assert got == list(enumerate(names, 1))


def test_rank_by_count_shares_ranks(spark):
    counts = [("a", 5), ("b", 7), ("c", 5), ("d", 1), ("e", 7)]
    df = spark.createDataFrame(counts, "k string, c bigint")
    got = {r.k: r.rank for r in rank_by_count(df, "c").collect()}
    assert got == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5}


def test_ledger_sort_order(spark):
    import datetime as dt

    from doctally.plans.stats import ledger_sort_keys

    long = "9" * 40
    day = dt.date(2024, 2, 29)
    ids = ["T-1", "31", long, "-" + long, None, "4", "-12", "0", "-7", "1" + "0" * 40, "A"]
    rows = [(day, None, "眼科", i) for i in ids] + [(dt.date(2024, 2, 1), None, "整形外科", "9"), (None, "不明", "眼科", "5")]
    df = spark.createDataFrame(rows, "received_date date, received_raw string, department string, patient_id string")
    ranked = global_rank(df, ledger_sort_keys(df), "rk", partitions=3).collect()
    got = sorted(((r.rk, r.patient_id) for r in ranked), key=lambda t: (t[0], t[1] or ""))
    # A null date comes first, a null ID ties with 0, and text IDs follow all numbers.
    assert got == [
        (1, "5"), (2, "9"), (3, "-" + long), (4, "-12"), (5, "-7"), (6, None), (6, "0"), (8, "4"), (9, "31"),
        (10, long), (11, "1" + "0" * 40), (12, "A"), (13, "T-1"),
    ]
