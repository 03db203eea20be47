"""The champion model: replaced as a whole by a better one, untouched by a worse one."""

from __future__ import annotations

import datetime
import random

import pytest
from flight_helpers import data_dir

from tarmac.model import champion, pipeline
from tarmac.plans import promotion
from tarmac.session import fresh_dir

COLUMNS = "FlightDate date, Month int, DayofMonth int, Distance float, CRSDepTime float, CarrierCode string, Origin string, label double"


def flights(spark, month: int, late, n: int, seed: int):
    """Made-up flights of one quarter; ``late`` decides from distance and departure time."""
    draw, rows = random.Random(seed), []
    for _ in range(n):
        distance, hour = draw.uniform(100, 900), draw.uniform(0, 2300)
        rows.append((datetime.date(2020, month, 5), month, 5, distance, hour, "AA", "SFO", float(late(distance, hour, draw))))
    return spark.createDataFrame(rows, COLUMNS)


def history(spark):
    """Distance decides at first; later departure time does, and then the other way round."""
    return (flights(spark, 1, lambda d, h, r: d + r.uniform(-50, 50) > 500, 200, 1)
            .union(flights(spark, 4, lambda d, h, r: h + d / 10 > 1200, 600, 2))
            .union(flights(spark, 7, lambda d, h, r: d - h / 3 > 100, 200, 3)))


def test_a_worse_challenger_leaves_the_champion_alone(spark):
    rows, store = history(spark), fresh_dir(spark, "champion")
    first = champion.review_quarters(rows.where("FlightDate < '2020-07-01'"), store).collect()
    assert [(r["TrainRows"], r["TestRows"], r["ChampionAuroc"], r["Promoted"]) for r in first] == [(200, 600, None, True)]
    path = champion.champion_path(spark, store)
    files = sorted(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{store}/{path}").select("path", "modificationTime").collect())
    both = {r["QuarterStart"].month: r for r in champion.review_quarters(rows, store).collect()}
    assert both[7]["ChallengerAuroc"] < both[7]["ChampionAuroc"] and not both[7]["Promoted"]
    assert both[4] == first[0]
    assert champion.champion_path(spark, store) == path
    assert files == sorted(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{store}/{path}").select("path", "modificationTime").collect())


def test_a_run_that_breaks_off_keeps_the_old_champion(spark, monkeypatch):
    rows, store = history(spark).where("FlightDate < '2020-07-01'"), fresh_dir(spark, "champion")

    def fail(model, path):
        raise RuntimeError("made-up failure while the model is saved")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "save", fail)
        with pytest.raises(RuntimeError):
            champion.review_quarters(rows, store)
    assert champion.champion_path(spark, store) is None and champion.results(spark, store).isEmpty()
    assert [r["Promoted"] for r in champion.review_quarters(rows, store).collect()] == [True]


def test_one_class_gives_no_figure(spark):
    rows = flights(spark, 1, lambda *_: 0, 20, 1).union(flights(spark, 4, lambda d, h, r: d > 400, 20, 2)).union(flights(spark, 7, lambda *_: 1, 20, 3))
    got = champion.review_quarters(rows, fresh_dir(spark, "champion")).orderBy("QuarterStart").collect()
    assert [tuple(r)[1:] for r in got] == [(20, 20, got[0]["LateRows"], None, None, False), (40, 20, 20, None, None, False)]


def test_quarters_of_the_feed(spark):
    got = promotion.quarterly_model_promotion(spark, data_dir("sf0.001")).orderBy("QuarterStart").collect()
    assert len(got) == 7 and got[0]["QuarterStart"] == datetime.date(2020, 4, 1)
    for before, after in zip(got, got[1:]):
        assert after["TrainRows"] == before["TrainRows"] + before["TestRows"]
    best = None
    for r in got:
        assert (r["ChampionAuroc"] is None) == (best is None)
        assert r["Promoted"] == (r["ChallengerAuroc"] >= 0.5 and (best is None or r["ChampionAuroc"] < r["ChallengerAuroc"]))
        best = r if r["Promoted"] else best
