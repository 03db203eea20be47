"""The model in use, replaced only by a better one.

A promoted model is saved in a folder of its own; one record in
``<store>/promotions`` then makes it the champion. Spark publishes that record
as a whole or not at all, so readers find the old champion or the new one, and
a run that breaks off leaves the old one in use. Earlier champions stay where
they are, for comparison or a way back.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model import pipeline
from tarmac.operators.ranking import exact_auroc
from tarmac.session import read_if_present
from tarmac.sources.sinks import write_parquet

PROMOTIONS = "QuarterStart date, model string"
RESULTS = ("QuarterStart date, TrainRows bigint, TestRows bigint, LateRows bigint, "
           "ChampionAuroc double, ChallengerAuroc double, Promoted boolean")


def champion_path(spark: SparkSession, store: str, before: datetime.date | None = None) -> str | None:
    """Where the model promoted last is saved, or the last one promoted for a quarter ``before`` a date."""
    records = read_if_present(spark, f"{store}/promotions", PROMOTIONS)
    if before:
        records = records.where(F.col("QuarterStart") < before)
    return records.agg(F.max_by("model", "QuarterStart")).first()[0]


def promote(model: PipelineModel, store: str, quarter: datetime.date) -> str:
    """Save ``model`` with its encoders and make it the champion."""
    spark = SparkSession.active()
    name = f"models/{quarter}-{uuid.uuid4().hex}"
    pipeline.save(model, f"{store}/{name}")
    spark.createDataFrame([(quarter, name)], PROMOTIONS).coalesce(1).write.mode("append").parquet(f"{store}/promotions")
    return f"{store}/{name}"


def _auroc(model: PipelineModel, test: DataFrame) -> float | None:
    return exact_auroc(pipeline.score(model, test), "margin").first()["auroc"]


def review(store: str, quarter: datetime.date, train: DataFrame, test: DataFrame, least: float = 0.5) -> dict:
    """Fit a challenger on ``train``, compare it with the champion on ``test``, and promote it if it is better.

    Both need at least one late and one punctual flight; otherwise there is no
    challenger, or no figure. The result is stored before it is returned.
    """
    spark = train.sparkSession
    rows = lambda df: df.agg(F.count("*"), F.count_if(F.col("label") == 1.0)).first()
    (train_rows, train_late), (test_rows, late) = rows(train), rows(test)
    current = champion_path(spark, store, before=quarter)
    measurable = 0 < late < test_rows
    champion = _auroc(pipeline.load(f"{store}/{current}"), test) if current and measurable else None
    challenger = None
    if measurable and 0 < train_late < train_rows:
        model = pipeline.fit(train)
        challenger = _auroc(model, test)
    better = challenger is not None and challenger >= least and (champion is None or champion < challenger)
    if better:
        promote(model, store, quarter)
    result = dict(zip([c.split()[0] for c in RESULTS.split(", ")], (quarter, train_rows, test_rows, late, champion, challenger, better)))
    spark.createDataFrame([tuple(result.values())], RESULTS).coalesce(1).write.mode("append").parquet(f"{store}/results")
    return result


def results(spark: SparkSession, store: str) -> DataFrame:
    """Every quarter's stored result; of a quarter that was run again after a failure, one."""
    return read_if_present(spark, f"{store}/results", RESULTS).dropDuplicates(["QuarterStart"])


def review_quarters(labelled: DataFrame, store: str) -> DataFrame:
    """Review each calendar quarter of ``labelled`` (with FlightDate) against a model of all earlier flights.

    The first quarter only serves for training. Quarters that already have a
    stored result are left alone, so a broken run goes on where it stopped and
    new quarters can be added later.
    """
    spark = labelled.sparkSession
    quarter = F.trunc("FlightDate", "quarter").alias("Quarter")
    # By quarter, so that a review reads no later flights.
    rows = f"{store}/flights"
    write_parquet(labelled.where(F.col("FlightDate").isNotNull()).select("*", quarter).drop("FlightDate"), rows, ["Quarter"])
    flights = spark.read.parquet(rows)
    quarters = [r[0] for r in flights.select("Quarter").distinct().orderBy("Quarter").collect()]
    done = {r[0] for r in results(spark, store).select("QuarterStart").collect()}
    for start in quarters[1:]:
        if start not in done:
            # Not cached: the regression keeps what it reads again and again, and needs the memory.
            review(store, start, flights.where(F.col("Quarter") < start).drop("Quarter"), flights.where(F.col("Quarter") == start).drop("Quarter"))
    return results(spark, store)
