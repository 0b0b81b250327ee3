"""Which of several overlapping intervals is in force, against a check of every instant."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.timeline import best_in_force

SCHEMA = "entity string, kind string, since timestamp, until timestamp, name string, score double"


def day(n):
    return n and dt.datetime(2024, 1, 1) + dt.timedelta(days=n - 1)


def spans(spark, rows):
    df = spark.createDataFrame([(e, k, day(a), day(b), name, score) for e, k, a, b, name, score in rows], SCHEMA).repartition(3)
    found = best_in_force(df, ["entity", "kind"], "since", "until", "name", "score").collect()
    number = {day(n): n for n in range(1, 99)} | {None: None}
    return sorted(((r[0], r[1], number[r[2]], number[r[3]], r[4], r[5]) for r in found), key=repr)


def test_a_better_record_interrupts_and_then_gives_way(spark):
    assert spans(spark, [("e", None, 1, None, "X", 0.7), ("e", None, 3, 5, "Y", 0.9)]) == sorted(
        [("e", None, 1, 3, "X", 0.7), ("e", None, 3, 5, "Y", 0.9), ("e", None, 5, None, "X", 0.7)], key=repr)


def test_gaps_ties_repeats_and_empty_intervals(spark):
    rows = [("e", "k", 1, 3, "A", 0.5), ("e", "k", 1, 3, "A", 0.5), ("e", "k", 3, 4, "A", 0.5), ("e", "k", 6, 8, "C", 0.5),
            ("e", "k", 6, 8, "B", 0.5), ("e", "k", 7, 7, "D", 0.9), ("e", "k", 9, 8, "D", 0.9), ("e", "k", None, 8, "D", 0.9)]
    assert spans(spark, rows) == [("e", "k", 1, 4, "A", 0.5), ("e", "k", 6, 8, "B", 0.5)]
    assert spans(spark, []) == []


def test_spans_equal_a_check_of_every_day(spark):
    rng = random.Random(8)
    rows = [(rng.choice("ab"), rng.choice([None, "k"]), start := rng.randint(1, 40), rng.choice([None, start + rng.randint(1, 15), start + 3]),
             f"r{rng.randint(0, 12)}", rng.choice([0.3, 0.5, 0.9])) for _ in range(120)]
    rows = [r for r in rows if r[3] or r[2] > 30]
    expected = []
    for key in {r[:2] for r in rows}:
        last = None
        for n in range(1, 70):
            valid = [r for r in rows if r[:2] == key and r[2] <= n and (r[3] is None or r[3] > n)]
            best = min(valid, key=lambda r: (-r[5], -r[2], r[4]))[4:] if valid else None
            if last and best != last[1]:
                expected.append((*key, last[0], n, *last[1]))
                last = None
            last = last or (best and (n, best))
        if last:
            expected.append((*key, last[0], None, *last[1]))
    assert spans(spark, rows) == sorted(expected, key=repr)
