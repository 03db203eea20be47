"""Exact and binned ranking metrics against brute-force counts."""

from __future__ import annotations

import random

import pytest

from tarmac.operators import ranking


def _brute_auroc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    p_total = sum(1 for _, y in rows if y == 1.0)
    if p_total == 0:
        return None
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for s, _ in rows}, reverse=True):
        sel = [y for s, y in rows if s >= t]
        tp = sum(1 for y in sel if y == 1.0)
        recall = tp / p_total
        ap += (recall - prev_recall) * (tp / len(sel))
        prev_recall = recall
    return ap


def _frame(spark, rows):
    return spark.createDataFrame(rows, "score double, label double")


def test_auroc_with_a_tie(spark):
    rows = [(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)]
    got = ranking.exact_auroc(_frame(spark, rows), "score").collect()[0]
    assert (got["Positives"], got["Negatives"], got["auroc"]) == (2, 2, 0.875)


def test_auroc_degenerate_inputs(spark):
    one_class = ranking.exact_auroc(_frame(spark, [(0.3, 1.0), (0.5, 1.0)]), "score").collect()[0]
    assert one_class["auroc"] is None and one_class["Negatives"] == 0
    empty = ranking.exact_auroc(spark.createDataFrame([], "score double, label double"), "score").collect()
    assert len(empty) == 1 and empty[0]["auroc"] is None and empty[0]["Positives"] == 0
    const = ranking.exact_auroc(_frame(spark, [(1.0, 0.0), (1.0, 1.0)]), "score").collect()[0]
    assert const["auroc"] == 0.5


@pytest.mark.parametrize("seed", [1, 2])
def test_auroc_and_ap_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(float(rnd.randint(0, 30)), float(rnd.random() < 0.3)) for _ in range(400)]
    df = _frame(spark, rows)
    assert ranking.exact_auroc(df, "score").collect()[0]["auroc"] == pytest.approx(_brute_auroc(rows), abs=1e-12)
    assert ranking.average_precision(df, "score").collect()[0]["AveragePrecision"] == pytest.approx(
        _brute_ap(rows), abs=1e-12)


def test_range_split_prefix_sum_is_exact(spark, monkeypatch):
    """Force the multi-range path that large score tables take."""
    monkeypatch.setattr(ranking, "SCORES_PER_RANGE", 50)
    rnd = random.Random(7)
    rows = [(rnd.random(), float(rnd.random() < 0.4)) for _ in range(600)]
    rows += [(0.5, 1.0), (0.5, 0.0)]
    df = _frame(spark, rows)
    assert ranking.exact_auroc(df, "score").collect()[0]["auroc"] == pytest.approx(_brute_auroc(rows), abs=1e-12)
    assert ranking.average_precision(df, "score").collect()[0]["AveragePrecision"] == pytest.approx(
        _brute_ap(rows), abs=1e-12)


def test_grouped_auroc(spark):
    rows = [("a", 0.1, 0.0), ("a", 0.9, 1.0), ("b", 0.9, 0.0), ("b", 0.1, 1.0), ("c", 0.5, 1.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r["g"]: r["auroc"] for r in ranking.exact_auroc(df, "score", by=["g"]).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": None}


def test_segments_split_over_tasks_match_brute_force(spark, monkeypatch):
    """One value holds most rows, and its scores are spread over several ranges."""
    monkeypatch.setattr(ranking, "SCORES_PER_RANGE", 60)
    rnd = random.Random(5)
    rows = [(rnd.choice(["a"] * 8 + ["b", None]), rnd.choice("xy"), round(rnd.random(), 2 + i % 2), float(rnd.random() < 0.4)) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, h string, probability double, label double")
    got = {(r.Segment, r.Value): r for r in ranking.quality_by_segment(df, {"first": "g", "second": "h"}).collect()}
    assert set(got) == {("first", "a"), ("first", "b"), ("first", None), ("second", "x"), ("second", "y")}
    for (segment, value), r in got.items():
        own = [x[2:] for x in rows if x[segment == "second"] == value]
        assert (r.Rows, r.LateRows) == (len(own), sum(y for _, y in own))
        assert r.auroc == pytest.approx(_brute_auroc(own), abs=1e-12)
        assert r.MeanProbability == pytest.approx(sum(p for p, _ in own) / len(own), abs=1e-12)


def test_binned_auroc_close_to_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.gauss(y, 1.0), y) for y in (float(rnd.random() < 0.5) for _ in range(3000))]
    df = _frame(spark, rows)
    exact = ranking.exact_auroc(df, "score").collect()[0]["auroc"]
    binned = ranking.binned_auroc(df, "score").collect()[0]["auroc"]
    assert abs(exact - binned) < 0.005


def test_confusion_counts(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 0.0), (0, 1.0), (0, 0.0)], "p int, label double")
    r = ranking.confusion(df, "p").collect()[0]
    assert (r.TP, r.FP, r.TN, r.FN) == (1, 1, 2, 1)
    assert r.Accuracy == 0.6 and r.Precision == 0.5 and r.Recall == 0.5
