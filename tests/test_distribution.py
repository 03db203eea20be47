"""Quantiles and distinct counts against brute force on made-up groups."""

from __future__ import annotations

import math
import random

from tarmac.operators.distribution import approx_distinct_pairs, approx_quantiles, exact_quantiles


def _nearest_rank(values, p):
    s = sorted(values)
    k = math.ceil(p * len(s))
    return s[max(k, 1) - 1]


def test_exact_quantiles_nearest_rank(spark):
    rnd = random.Random(5)
    rows = [("g%d" % (i % 4), float(rnd.randint(-30, 120))) for i in range(997)]
    rows += [("ten", float(v)) for v in range(1, 11)]  # n = 10: 0.9 * n lands exactly on 9
    df = spark.createDataFrame(rows, "g string, v float")
    got = {r.g: (r.Flights, r.P50, r.P90) for r in exact_quantiles(df, "g", "v", {"P50": 0.5, "P90": 0.9}).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert got[g] == (len(vals), _nearest_rank(vals, 0.5), _nearest_rank(vals, 0.9))
    assert got["ten"][1:] == (5.0, 9.0)


def test_approx_quantiles_are_values_within_rank_error(spark):
    rnd = random.Random(6)
    rows = [("a", float(rnd.gauss(0, 30))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = approx_quantiles(df, "g", "v", {"P50": 0.5}).collect()[0]
    vals = sorted(v for _, v in rows)
    assert r.P50 in set(vals)
    rank = sum(x <= r.P50 for x in vals)
    assert abs(rank / len(vals) - 0.5) <= 0.01


def test_approx_distinct_pairs_exact_when_small(spark):
    rows = [("small", f"A{i % 7}", f"B{i % 5}") for i in range(200)]
    rows += [("big", f"A{i % 50}", f"B{i % 45}") for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, a string, b string")
    got = {r.g: r.Routes for r in approx_distinct_pairs(df, "g", "a", "b").collect()}
    exact_small = len({(a, b) for g, a, b in rows if g == "small"})
    exact_big = len({(a, b) for g, a, b in rows if g == "big"})
    assert got["small"] == exact_small
    assert abs(got["big"] - exact_big) <= 0.1 * exact_big
