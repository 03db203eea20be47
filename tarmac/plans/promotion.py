"""Queries that decide whether a delay model may be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.labels import late_label
from tarmac.model import champion, pipeline
from tarmac.operators.bootstrap import auroc_interval
from tarmac.operators.ranking import exact_auroc, quality_by_segment
from tarmac.operators.sampling import LABELLED_COLUMNS, delay_label, in_keyed_sample, keyed_side
from tarmac.plans import jobs
from tarmac.plans.common import clean
from tarmac.plans.modelling import keyed_labelled
from tarmac.session import checkpointed, fresh_dir
from tarmac.sources.sinks import write_json_record


def quarterly_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain each quarter on all earlier flights, and promote the model if it beats the one in use."""
    flights = clean(spark, data_dir).select("FlightDate", *LABELLED_COLUMNS, late_label("ArrDelay").alias("label"))
    return champion.review_quarters(flights, fresh_dir(spark, "champion"))


def interval_gate(scored: DataFrame, record_path: str, threshold: float = jobs.GATE_THRESHOLD, raise_on_fail: bool = True) -> DataFrame:
    """Record the AUROC of ``scored`` (record_id, margin, label) with its 95 % interval; it passes if the lower end does.

    With ``raise_on_fail``, a failed status fails the run once the record is
    written. Without both classes there is no figure, and the gate fails.
    """
    scored = checkpointed(scored.select("record_id", "margin", "label"))
    measured = exact_auroc(scored, "margin").crossJoin(auroc_interval(scored, "margin")).crossJoin(
        scored.agg(F.count_distinct("record_id").alias("TestRecords"), F.count("*").alias("TestRows")))
    known = lambda c: F.when(F.col("auroc").isNotNull(), F.col(c)).alias(c)
    status = F.when(F.col("auroc").isNotNull() & (F.col("Lower") >= threshold), "passed").otherwise("failed")
    record = measured.select("TestRecords", "TestRows", "auroc", known("Lower"), known("Upper"), status.alias("status"))
    if raise_on_fail:
        return jobs.enforce_gate(record_path, record)
    write_json_record(record, record_path)
    return record.sparkSession.read.schema(record.schema).json(record_path)


def auroc_interval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the delay model is reliably no worse than chance on flights it has not seen."""
    rows = checkpointed(keyed_labelled(spark, data_dir))
    model = pipeline.fit(rows.where("side = 'train'"))
    return interval_gate(pipeline.score(model, rows.where("side = 'test'")), fresh_dir(spark, "interval_gate"), raise_on_fail=False)


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which carriers and origin airports the delay model works, on all flights that it did not learn from."""
    flights = delay_label(clean(spark, data_dir), keep_id=True)
    learned = keyed_side() == "train"
    sample = checkpointed(flights.where(in_keyed_sample() & learned))
    model = pipeline.fit(sample)
    unseen = flights.where(~(in_keyed_sample() & learned))
    return quality_by_segment(pipeline.score(model, unseen), {"carrier": "CarrierCode", "origin": "Origin"})
