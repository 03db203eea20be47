"""Model and estimate queries whose output has no fixed value: bounds and laws."""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pytest
from flight_helpers import data_dir, duck
from pyspark.sql import functions as F

from tarmac.plans import analysis, modelling
from tarmac.plans.reporting import CLEAN_FLIGHTS_SQL

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


@pytest.fixture(scope="module")
def clean_rows(folder):
    return duck(CLEAN_FLIGHTS_SQL + "SELECT count(*) FROM clean_flights", folder)[0][0]


def _within(count, n, p):
    return abs(count - p * n) <= 4 * math.sqrt(p * (1 - p) * n)


def test_prepare_sample_size_and_label_law(spark, folder, clean_rows):
    df = modelling.prepare_labelled_flights(spark, folder)
    assert _within(df.count(), clean_rows, 0.1)
    assert df.where((F.col("label") == 1.0) != (F.col("ArrDelay") > 15)).count() == 0


def test_train_summary_laws(spark, folder):
    labelled = modelling.prepare_labelled_flights(spark, folder).count()
    s = modelling.train_delay_model(spark, folder).collect()[0]
    assert s.train_rows + s.test_rows == labelled
    assert s.num_features == 4 + s.carrier_levels + 1 + s.origin_levels + 1


def test_evaluation_record(spark, folder):
    r = modelling.evaluate_delay_model(spark, folder).collect()[0]
    assert r.status == "passed" and 0.5 <= r.auroc <= 1.0


def test_batch_score_calibration_and_confusion(spark, folder):
    scored = modelling.batch_score(spark, folder)
    n = scored.count()
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
    cal = modelling.calibration_report(spark, folder).collect()
    assert sum(r.Rows for r in cal) == n
    assert all(r.Bin / 10 <= r.MeanProbability <= (r.Bin + 1) / 10 for r in cal)
    c = modelling.confusion_at_threshold(spark, folder).collect()[0]
    assert c.TP + c.FP + c.TN + c.FN == n


def test_coefficients_and_roundtrip(spark, folder):
    coef = modelling.model_coefficients_export(spark, folder).collect()
    s = modelling.train_delay_model(spark, folder).collect()[0]
    assert len(coef) == s.num_features + 1 and coef[0].Feature == "intercept"
    others = [r for r in coef if r.Feature.endswith("=<other>")]
    assert len(others) == 2 and all(r.Coefficient == 0.0 for r in others)
    rt = modelling.model_roundtrip_check(spark, folder).collect()[0]
    assert rt.Mismatches == 0 and rt.ScoredRows > 0


def test_score_all_flights_covers_clean_table(spark, folder, clean_rows):
    assert modelling.score_all_flights(spark, folder).count() == clean_rows


def test_one_shot_bounds(spark, folder, clean_rows):
    r = modelling.one_shot_delay_run(spark, folder).collect()[0]
    assert r.clean_rows == clean_rows and _within(r.sample_rows, clean_rows, 0.1)
    assert _within(r.test_rows, r.sample_rows, 0.2) and r.auroc > 0.5


def test_seeded_and_stratified_samples(spark, folder, clean_rows):
    assert _within(modelling.seeded_sample(spark, folder).count(), clean_rows, 0.1)
    split = modelling.seeded_split(spark, folder)
    n = split.count()
    assert _within(split.where(F.col("side") == "test").count(), n, 0.2)
    per = {r[0]: r[1] for r in modelling.stratified_carrier_sample(spark, folder).groupBy("CarrierCode").count().collect()}
    full = dict(duck(CLEAN_FLIGHTS_SQL + "SELECT CarrierCode, count(*) FROM clean_flights GROUP BY 1", folder))
    for code, n in full.items():
        assert abs(per.get(code, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_feature_lists(spark, folder):
    feats = modelling.feature_assemble(spark, folder)
    widths = modelling.one_hot_encode(spark, folder).first()
    width = 4 + widths.CarrierWidth + widths.OriginWidth
    rows = feats.select(F.size("features").alias("n"),
                        F.expr("size(filter(slice(features, 5, 100000), x -> x = 1.0))").alias("ones")).collect()
    assert all(r.n == width and r.ones == 2 for r in rows)


def test_keyed_and_tuned_models(spark, folder):
    k = modelling.keyed_train_delay_model(spark, folder).collect()[0]
    sides = dict((r.side, r.Rows) for r in modelling.label_balance_report(spark, folder).collect())
    assert (k.TrainRows, k.TestRows) == (sides["train"], sides["test"])
    idx = modelling.category_index(spark, folder).where(F.col("Value").isNull()).collect()
    assert k.NumFeatures == 4 + sum(int(r.Index) + 1 for r in idx)
    assert k.TestAuroc > 0.5
    tuned = modelling.tuned_delay_model(spark, folder).collect()
    assert sum(r.Chosen for r in tuned) == 1
    chosen = [r for r in tuned if r.Chosen][0]
    assert chosen.MeanCvAuroc == max(r.MeanCvAuroc for r in tuned) and chosen.TestAuroc is not None


def _values(folder):
    return duck(CLEAN_FLIGHTS_SQL + "SELECT CarrierCode, ArrDelay FROM clean_flights", folder)


def test_approx_quantiles_rank_error(spark, folder):
    by = {}
    for code, v in _values(folder):
        by.setdefault(code, []).append(v)
    for r in analysis.delay_quantiles_approx(spark, folder).collect():
        vals = by[r.CarrierCode]
        n = len(vals)
        assert r.Flights == n
        for p, v in ((0.5, r.P50), (0.9, r.P90)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (p - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - p - 0.01) * n


def test_approx_distinct_routes(spark, folder):
    exact = dict(duck(CLEAN_FLIGHTS_SQL + "SELECT CarrierCode, count(DISTINCT (Origin, Dest)) FROM clean_flights "
                      "WHERE Dest IS NOT NULL GROUP BY 1", folder))
    for r in analysis.distinct_routes_approx(spark, folder).collect():
        e = exact[r.CarrierCode]
        assert r.Routes == e if e < 100 else abs(r.Routes - e) <= 0.1 * e


def _edges(folder):
    return duck(CLEAN_FLIGHTS_SQL + "SELECT Origin, Dest, count(*) FROM clean_flights WHERE Dest IS NOT NULL "
                "GROUP BY 1, 2", folder)


def test_hub_rank_matches_numpy(spark, folder):
    edges = _edges(folder)
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    got = {x.Airport: x.Rank for x in analysis.hub_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - r[ix[a]]) / r[ix[a]] for a in nodes) < 1e-4


def test_route_hops_match_breadth_first(spark, folder):
    edges = _edges(folder)
    counts = dict(duck(CLEAN_FLIGHTS_SQL + "SELECT Origin, count(*) FROM clean_flights WHERE Dest IS NOT NULL GROUP BY 1", folder))
    hub = sorted(counts, key=lambda k: (-counts[k], k))[0]
    adj = {}
    for a, b, _ in edges:
        adj.setdefault(a, set()).add(b)
    want, todo = {hub: 0}, deque([hub])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in want:
                want[v] = want[u] + 1
                todo.append(v)
    got = {x.Airport: x.Hops for x in analysis.route_network_hops(spark, folder).collect()}
    assert got == want
