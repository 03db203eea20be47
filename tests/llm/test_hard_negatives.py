"""Hard negatives against a comparison of all pairs, on vectors made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def vectors(n: int, width: int, seed: int = 1) -> list[tuple]:
    """Rows around one centre for each label, with copies and one very common vector."""
    draw = random.Random(seed)
    centres = [[draw.randint(-40, 90) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = draw.randrange(4)
        vector = [c + draw.randint(-60, 60) for c in centres[draw.choice([label, 0])]]
        rows.append((i, label, rows[-1][2] if i % 9 == 8 else [7] * width if i % 5 == 4 else vector, "own column"))
    return rows


def all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    rows = [(i, label, np.array(v)) for i, label, v, _ in rows]
    out = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-int(v @ w), i, own) for i, own, w in rows if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -m) for m, i, own in scored if own != label and -50 * minus <= -100 * m <= -95 * minus][:3]
            out |= {(a, p, k + 1, i, -minus, s) for k, (i, s) in enumerate(fit)}
    return out


@pytest.mark.parametrize("tile_rows, tile_anchors", [(1 << 18, 1 << 15), (150, 20)])
def test_equals_all_pairs(spark, monkeypatch, tile_rows, tile_anchors):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile_anchors)
    rows = vectors(700, 19)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == all_pairs(rows, 10)


def test_tiles_meet_in_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 20)
    rows, merging = vectors(700, 19), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(map(tuple, got)) == sorted(all_pairs(rows, 10))


def test_odd_vectors(spark):
    rows = [(0, 1, [10, 10], None), (1, 1, [10, 10], None), (2, 2, [9, 9], None), (3, 2, [10], None), (4, 2, [], None), (None, 2, [9, 9], None),
            (5, None, [9, 9], None), (6, 2, None, None), (7, 2, [9, None], None), (2, 2, [9, 9], None), (2, 1, [9, 9], None)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    # A shorter vector ends with zeros: 10 * 10 is half of the positive's score.
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 200, 180), (0, 1, 2, 3, 200, 100)]
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows[:2], SCHEMA), F.lit(True)).collect() == []


def test_index_leaves_out_weak_ends():
    """Rows whose norms cannot reach the threshold are never candidates, and no pair above it is missed."""
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(3000, 40)) * np.linspace(60, 1, 40)).astype(np.int64)
    tile = hard_negatives.Tile(np.arange(len(x)), np.zeros(len(x), np.int64), x)
    q = tile.x[:50]
    scores = q @ tile.x.T
    least = np.quantile(scores, 0.999, axis=1)
    found = {(int(a), int(r)) for anchor, row in tile.candidates(q, hard_negatives._rest_norms(q), least) for a, r in zip(anchor, row)}
    wanted = {(int(a), int(r)) for a, r in zip(*np.nonzero(scores >= least[:, None]))}
    assert wanted <= found and len(found) < 0.2 * scores.size
