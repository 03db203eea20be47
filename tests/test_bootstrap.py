"""Intervals of the AUROC: against plain computation, and against records really drawn with replacement."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.operators import bootstrap
from tarmac.plans import jobs, promotion
from tarmac.session import fresh_dir

SCHEMA = "record_id long, margin double, label double"


def scores(n: int, seed: int = 1) -> list[tuple]:
    """Made-up scores with ties; every fifth record has two rows."""
    draw, rows = np.random.default_rng(seed), []
    for i in range(n):
        label = float(draw.random() < 0.3)
        rows += [(i, round(float(draw.normal() + label), 1), label)] * (2 if i % 5 == 0 else 1)
    return rows


def auroc(rows: np.ndarray, weights: np.ndarray) -> float:
    late, other = rows[:, 2] == 1, rows[:, 2] == 0
    order = np.sign(rows[late, 1][:, None] - rows[other, 1][None]) / 2 + 0.5
    return weights[late] @ order @ weights[other] / weights[late].sum() / weights[other].sum()


def test_replicates_equal_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "CHUNK", 7)
    rows = scores(150)
    plain = np.array(rows)
    weights = bootstrap.record_weights(plain[:, 0].astype(int), 20)
    got = dict(map(tuple, bootstrap.auroc_replicates(spark.createDataFrame(rows, SCHEMA).repartition(5), "margin", replicates=20).collect()))
    assert [got[b] for b in range(20)] == pytest.approx([auroc(plain, weights[:, b]) for b in range(20)])


def test_interval_is_that_of_records_drawn_with_replacement(spark):
    rows, draw = scores(300), np.random.default_rng(5)
    plain = np.array(rows)
    records = plain[:, 0].astype(int)
    drawn = [auroc(plain, np.bincount(draw.integers(0, 300, 300), minlength=300)[records]) for _ in range(4000)]
    low, high = np.quantile(drawn, [0.025, 0.975])
    first = bootstrap.auroc_interval(spark.createDataFrame(rows, SCHEMA), "margin").first()
    assert abs(first["Lower"] - low) < 0.2 * (high - low) and abs(first["Upper"] - high) < 0.2 * (high - low)
    again = bootstrap.auroc_interval(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7), "margin").first()
    assert tuple(again) == pytest.approx(tuple(first), abs=1e-12)


def test_gate_fails_after_the_record_is_written(spark):
    bad = spark.createDataFrame([(i, -m, y) for i, m, y in scores(200)], SCHEMA)
    path = fresh_dir(spark, "gate")
    with pytest.raises(jobs.QualityGateFailed):
        promotion.interval_gate(bad, path)
    assert spark.read.json(path).first()["status"] == "failed"
    good = promotion.interval_gate(spark.createDataFrame(scores(200), SCHEMA), fresh_dir(spark, "gate")).first()
    assert good["status"] == "passed" and good["TestRecords"] == 200 and good["TestRows"] == 240 and good["Lower"] < good["auroc"] < good["Upper"]


def test_one_class_gives_no_figures(spark):
    rows = spark.createDataFrame([(i, 1.0, 0.0) for i in range(5)], SCHEMA)
    got = promotion.interval_gate(rows, fresh_dir(spark, "gate"), raise_on_fail=False).first()
    assert tuple(got) == (5, 5, None, None, None, "failed")
