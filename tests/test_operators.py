"""Generic operators checked against brute-force Python versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.change_feed import change_feed
from strata.operators.dedup import latest_per_key, mark_latest
from strata.operators.distribution import approx_quantiles, exact_quantiles, iqr_outliers, window_drift
from strata.operators.graph import connected_components, reachable_within, with_component_size
from strata.operators.history import active_at, join_as_of, scd2
from strata.operators.rules import FAIL, Rule, RuleViolation, expect_or_fail, rule_report
from strata.operators.sequence import with_neighbours
from strata.operators.similarity import edit_distance_pairs


# --------------------------------------------------------------------------------------------- graphs

def components_bruteforce(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    ids = [f"N{i:03d}" for i in range(60)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(45)]
    edges += [(f"C{i}", f"C{i + 1}") for i in range(12)] + [("C12", "C0")]  # a long cycle
    edges += [("S1", "S1"), ("D1", None)]  # self link and dangling link
    nodes = sorted({x for e in edges for x in e if x is not None})
    df = spark.createDataFrame(edges, "src string, dst string")
    got = with_component_size(connected_components(df, df.select(F.col("src").alias("id"))
                                                   .unionByName(df.select(F.col("dst").alias("id")))))
    result = {r["id"]: (r["component"], r["component_size"]) for r in got.collect()}
    assert result == components_bruteforce(edges, nodes)


def reach_bruteforce(edges, hops):
    adj = {}
    for a, b in set(edges):
        if a is not None and b is not None and a != b:
            adj.setdefault(a, set()).add(b)
    out = {}
    for s in adj:
        frontier, seen = {s}, {s}
        for h in range(1, hops + 1):
            nxt = {t for f in frontier for t in adj.get(f, ())} - seen
            for t in nxt:
                out[(s, t)] = h
            seen |= nxt
            frontier = nxt
    return out


def test_reachability_matches_bfs(spark):
    rnd = random.Random(7)
    ids = [f"R{i}" for i in range(25)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(40)] + [("R1", None), ("R2", "R2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r["source"], r["target"]): r["min_hops"] for r in reachable_within(df, 3).collect()}
    assert got == reach_bruteforce(edges, 3)


# --------------------------------------------------------------------------------------------- similarity

def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_pairs_match_bruteforce(spark):
    rnd = random.Random(11)
    base = ["maria lopez", "mária lópez", "jon smith", "john smith", "jonh smit", "ann lee", "an lee", "al", "a",
            "", "bo", "zoë kraus", "zoe kraus", "li", "wei zhang"]
    rows = []
    for i in range(120):
        name = rnd.choice(base)
        if name and rnd.random() < 0.3:
            k = rnd.randrange(len(name))
            name = name[:k] + rnd.choice("abcé ") + name[k + 1:]
        rows.append((f"P{i:03d}", rnd.choice(["d1", "d2", "d3"]), name))
    df = spark.createDataFrame(rows, "id string, block string, text string")
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in edit_distance_pairs(df, "id", "block", "text", 2).collect()}
    want = {}
    for i, (a, ba, ta) in enumerate(rows):
        for b, bb, tb in rows[i + 1:]:
            if ba == bb and a != b:
                d = levenshtein(ta, tb)
                if d <= 2:
                    want[(min(a, b), max(a, b))] = d
    assert got == want


# --------------------------------------------------------------------------------------------- sequences

def test_neighbours_match_plain_windows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        key = "HOT" if rnd.random() < 0.4 else f"K{rnd.randrange(20)}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(15))
        rows.append((key, day, f"E{i:04d}", rnd.randrange(100)))
    df = spark.createDataFrame(rows, "k string, d date, e string, v int")
    got = with_neighbours(df, "k", "d", "e", ["v", "e"], lags=2, leads=1)
    w = Window.partitionBy("k").orderBy("d", "e")
    want = df.select("e", F.lag("v", 1).over(w).alias("v_lag1"), F.lag("v", 2).over(w).alias("v_lag2"),
                     F.lead("e", 1).over(w).alias("e_lead1"), F.lag("e", 2).over(w).alias("e_lag2"))
    cols = ["e", "v_lag1", "v_lag2", "e_lead1", "e_lag2"]
    assert sorted(got.select(*cols).collect(), key=repr) == sorted(want.select(*cols).collect(), key=repr)


# --------------------------------------------------------------------------------------------- history

def test_scd2_collapses_unchanged_versions(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
    df = spark.createDataFrame([("p", "A", t[0]), ("p", "A", t[1]), ("p", "B", t[2]), ("p", "A", t[3]),
                                ("q", None, t[0]), ("q", "X", t[0]), ("q", None, t[1])],
                               "k string, v string, ts timestamp")
    hist = scd2(df, "k", "ts", ["v"])
    got = {(r["k"], r["v"], r["effective_from"].day, r["effective_to"].day if r["effective_to"] else None,
            r["is_current"]) for r in hist.collect()}
    assert got == {("p", "A", 1, 3, False), ("p", "A", 4, None, True), ("p", "B", 3, 4, False),
                   ("q", None, 2, None, True), ("q", "X", 1, 2, False)}
    at = F.lit(dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc)).cast("timestamp")
    assert {(r["k"], r["v"]) for r in active_at(hist, at).collect()} == {("p", "B"), ("q", None)}
    facts = spark.createDataFrame([("f1", "p", dt.date(2024, 1, 3)), ("f2", "p", dt.date(2023, 12, 1)),
                                   ("f3", "z", dt.date(2024, 1, 3))], "id string, k string, d date")
    joined = join_as_of(facts, hist, "k", F.to_timestamp("d"))
    got = {r["id"]: r["__h_v"] for r in joined.collect()}
    assert got == {"f1": "B", "f2": None, "f3": None} and joined.count() == 3


def test_change_feed(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, None)], "k string, n int, s string")
    new = spark.createDataFrame([("a", 1, "x"), ("b", 5, "z"), ("d", 4, "w"), ("c", 3, None)], "k string, n int, s string")
    got = {r["k"]: (r["_change_type"], list(r["changed_columns"])) for r in change_feed(old, new, ["k"], ["s", "n"]).collect()}
    assert got == {"b": ("update", ["n", "s"]), "d": ("insert", [])}


# --------------------------------------------------------------------------------------------- rules

def test_rule_report_and_fail_rules(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    rules = [Rule("positive", F.col("x") > 0), Rule("small", F.col("x") < 2, "warn")]
    got = {r["rule"]: (r["action"], r["passed"], r["failed"]) for r in rule_report(df, rules).collect()}
    assert got == {"positive": ("drop", 2, 1), "small": ("warn", 1, 2)}
    with pytest.raises(RuleViolation):
        expect_or_fail(df, [Rule("present", F.col("x").isNotNull(), FAIL)])


# --------------------------------------------------------------------------------------------- distributions

def test_iqr_outliers_use_linear_quartiles(spark):
    rnd = random.Random(3)
    rows = [(f"c{i}", rnd.choice(["a", "b", None]), float(rnd.randrange(1, 500))) for i in range(200)]
    rows += [("big", "a", 100000.0), ("solo", "z", 7.0)]
    df = spark.createDataFrame(rows, "id string, g string, v double")
    got = {r["id"]: r for r in iqr_outliers(df, "v", ["g"]).collect()}
    for g in ("a", "b", None, "z"):
        vals = np.array([v for _, gg, v in rows if gg == g])
        q1, q3 = np.percentile(vals, [25, 75])
        for i, gg, v in rows:
            if gg == g:
                r = got[i]
                assert r["q1"] == pytest.approx(q1) and r["q3"] == pytest.approx(q3)
                assert r["is_outlier"] == bool(v < q1 - 1.5 * (q3 - q1) or v > q3 + 1.5 * (q3 - q1))
    assert got["big"]["is_outlier"] and not got["solo"]["is_outlier"]


def test_approx_quantiles_rank_bound(spark):
    rnd = random.Random(9)
    vals = [float(rnd.randrange(10000)) for _ in range(3000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    row = approx_quantiles(df, "v", ["g"], [0.25, 0.5, 0.95], ["p25", "p50", "p95"]).first()
    s = sorted(vals)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.95, "p95")):
        target = int(np.ceil(q * len(s)))
        ranks = [i + 1 for i, x in enumerate(s) if x == row[name]]
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(s))


def test_window_drift_tvd(spark):
    d = dt.date(2024, 1, 10)
    df = spark.createDataFrame([(d, "x"), (d, "x"), (d, "y"), (dt.date(2024, 1, 20), "y"), (dt.date(2023, 1, 1), "z")],
                               "d date, b string")
    got = {r["bucket"]: r for r in window_drift(df, F.col("d"), F.col("b"), old=(dt.date(2024, 1, 1), dt.date(2024, 1, 15)),
                                                new=(dt.date(2024, 1, 15), dt.date(2024, 2, 1))).collect()}
    assert set(got) == {"x", "y"}
    assert got["x"]["old_share"] == pytest.approx(2 / 3) and got["y"]["new_share"] == pytest.approx(1.0)
    assert got["x"]["tvd"] == pytest.approx(2 / 3)


def test_exact_quantiles_equal_percentile(spark):
    # One group holds most rows and one has a NULL key; values repeat, and some are NULL.
    df = spark.range(5000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('g', id % 40) END AS g",
        "CASE WHEN id % 11 > 0 THEN round(pow(pmod(xxhash64(id), 1000) / 100, 3), 2) END AS v").union(spark.sql("SELECT 'none', CAST(NULL AS double)"))
    want = {r.g: r.q for r in df.groupBy("g").agg(F.expr("percentile(v, array(0.0, 0.25, 0.5, 0.75, 0.9, 1.0)) AS q")).collect() if r.q}
    got = {r.g: r.quantiles for r in exact_quantiles(df, "v", ["g"], [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]).collect()}
    assert got.keys() == want.keys() and None in got and "hot" in got
    assert all(got[g] == pytest.approx(want[g], rel=1e-12) for g in want)


def test_mark_latest_marks_the_row_that_latest_per_key_keeps(spark):
    df = spark.range(0, 3000, numPartitions=6).selectExpr("CASE WHEN id % 2 = 0 THEN 'hot' ELSE concat('k', id % 90) END AS k", "pmod(xxhash64(id), 500) AS v")
    marked = mark_latest(df, ["k"], [F.col("v").desc()], "latest")
    assert marked.count() == 3000
    kept = [sorted(map(tuple, d.collect())) for d in (marked.filter("latest").drop("latest"), latest_per_key(df, ["k"], [F.col("v").desc()]))]
    assert kept[0] == kept[1]
