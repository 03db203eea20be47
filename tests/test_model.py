"""The delay model: encoder widths, unseen values, persistence, and the fit
compared with an independent NumPy solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.model import pipeline
from tarmac.operators.ranking import exact_auroc
from tarmac.plans import jobs
from tarmac.session import fresh_dir

SCHEMA = ("Month int, DayofMonth int, Distance float, CRSDepTime float, CarrierCode string, "
          "Origin string, ArrDelay float, label double")


def _made_up_flights(n=800, seed=11):
    """Made-up labelled flights with a planted signal in hour and carrier."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        month, day = int(rng.integers(1, 13)), int(rng.integers(1, 29))
        dist = float(rng.integers(100, 2500))
        dep = float(rng.integers(5, 23) * 100 + rng.integers(0, 4) * 15)
        carrier = str(rng.choice(["AA", "BB", "CC"]))
        origin = str(rng.choice(["SFO", "LAX", "JFK", "ORD"]))
        z = -2.0 + 0.12 * (dep / 100) + {"AA": 0.0, "BB": 0.6, "CC": -0.4}[carrier] + 0.02 * month
        y = float(rng.random() < 1 / (1 + np.exp(-z)))
        rows.append((month, day, dist, dep, carrier, origin, 20.0 if y else 0.0, y))
    return rows


def test_vocabulary_order_and_widths(spark):
    rows = [(1, 1, 100.0, 900.0, c, "X", 0.0, float(i % 2)) for i, c in enumerate(["b", "b", "c", "a", None])]
    model = pipeline.fit(spark.createDataFrame(rows, SCHEMA), max_iter=5)
    assert pipeline.vocabularies(model)["CarrierCode"] == ["b", "a", "c"]
    assert pipeline.num_features(model) == 4 + (3 + 1) + (1 + 1)
    scored = model.transform(spark.createDataFrame(
        [(1, 1, 100.0, 900.0, "zz", "Q", 0.0, 0.0), (1, 1, 100.0, 900.0, None, "X", 0.0, 0.0)], SCHEMA))
    idx = [(r["CarrierIndex"], r["CarrierVec"].size) for r in scored.collect()]
    assert idx == [(3.0, 4), (3.0, 4)]


def _numpy_logistic(x, y, iters=100):
    xs = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    a = np.column_stack([np.ones(len(xs)), xs])
    w = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (y - p)
        hess = a.T @ (a * (p * (1 - p))[:, None])
        w += np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-a @ w))


def test_fit_matches_numpy_newton(spark):
    rows = _made_up_flights()
    df = spark.createDataFrame(rows, SCHEMA)
    model = pipeline.delay_pipeline(max_iter=200)
    model.getStages()[-1].setTol(1e-12)
    fitted = model.fit(df)
    got = np.array([r["probability"] for r in pipeline.score(fitted, df).collect()])
    carriers, origins = ["BB", "CC"], ["LAX", "JFK", "ORD"]
    x = np.array([[r[0], r[1], r[2], r[3]] + [r[4] == c for c in carriers] + [r[5] == o for o in origins]
                  for r in rows], dtype=float)
    want = _numpy_logistic(x, np.array([r[7] for r in rows]))
    assert np.max(np.abs(got - want)) < 1e-4


def test_saved_model_scores_identically(spark):
    df = spark.createDataFrame(_made_up_flights(300, seed=5), SCHEMA)
    fitted = pipeline.fit(df)
    path = pipeline.save(fitted, fresh_dir(spark, "test_model"))
    again = pipeline.load(path)
    a = [r["probability"] for r in pipeline.score(fitted, df).collect()]
    b = [r["probability"] for r in pipeline.score(again, df).collect()]
    assert a == b


def test_planted_signal_is_learned(spark):
    df = spark.createDataFrame(_made_up_flights(1500, seed=2), SCHEMA)
    train, test = df.randomSplit([0.8, 0.2], seed=42)
    auroc = exact_auroc(pipeline.score(pipeline.fit(train), test), "margin").collect()[0]["auroc"]
    assert auroc > 0.6


def test_gate_writes_record_then_fails(spark):
    path = fresh_dir(spark, "test_gate")
    bad = spark.createDataFrame([(0.4,)], "auroc double")
    with pytest.raises(jobs.QualityGateFailed):
        jobs.enforce_gate(path, jobs.gate_record(bad))
    assert spark.read.json(path).collect()[0]["status"] == "failed"
    edge = jobs.gate_record(spark.createDataFrame([(0.5,)], "auroc double")).collect()[0]
    assert edge["status"] == "passed"
    missing = jobs.gate_record(spark.createDataFrame([(None,)], "auroc double")).collect()[0]
    assert missing["status"] == "failed"


def test_skipped_rows_with_incomplete_features(spark):
    rows = _made_up_flights(200, seed=9) + [(1, 1, float("nan"), 900.0, "AA", "SFO", 0.0, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    scored = pipeline.score(pipeline.fit(df), df)
    assert scored.count() == 200
    assert scored.where(F.col("probability").isNull()).count() == 0


def test_features_equal_those_of_the_stages(spark):
    rows = [(1, 2, 0.0, 900.0, "AA", "SFO", 0.0, 0.0), (3, 4, 250.5, 5.0, "zz", None, 0.0, 1.0), (5, 6, 7.0, 8.0, None, "Q", 0.0, 1.0),
            (None, 1, 1.0, 1.0, "AA", "SFO", 0.0, 0.0), (1, 1, float("nan"), 1.0, "AA", "SFO", 0.0, 0.0)]
    model = pipeline.fit(spark.createDataFrame(_made_up_flights(200), SCHEMA))
    df = spark.createDataFrame(rows, SCHEMA)
    vectors = lambda out: [r["features"].toArray().tolist() for r in out.orderBy("Month").collect()]
    got = vectors(pipeline.with_features(model.stages[0], df))
    assert len(got) == 3 and got == vectors(model.transform(df))
    assert pipeline.with_features(model.stages[0], df.limit(0)).count() == 0
