"""The three stages of the delay model, and the one-session run of all of them.

* :func:`prepare` - feed and carrier lookup to a stored, labelled 10% sample.
* :func:`train` - split the stored sample 80/20, store the test part, fit
  the pipeline on the training part only and save it.
* :func:`evaluate` - load the saved model and test part, score, compute the
  AUROC, record it with a pass/fail status, and fail below the threshold.
* :func:`one_shot` - clean once, compute the three reports, sample, split,
  fit, save and score in one session, with no Parquet hand-off and no gate.

Stages hand over through stored Parquet and a saved model, so each can run
as its own application and a lost executor never forces a recompute of the
previous stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model import pipeline
from tarmac.operators import reports
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.ranking import exact_auroc
from tarmac.operators.sampling import delay_label, seeded_sample
from tarmac.session import checkpointed
from tarmac.sources.sinks import write_json_record, write_parquet

GATE_THRESHOLD = 0.5


class QualityGateFailed(RuntimeError):
    """Raised after the metrics record is written when a model fails its gate."""


@dataclass
class TrainSummary:
    train_rows: int
    test_rows: int
    carrier_levels: int
    origin_levels: int
    num_features: int


def prepare(feed: DataFrame, carriers: DataFrame, out_path: str,
            fraction: float = 0.1, seed: int = 42) -> str:
    """Stage one: clean, sample, label, store as Parquet (overwriting).

    The lookup join is a size-checked broadcast and the sample is a
    per-partition Bernoulli filter, so this stage runs without a shuffle.
    """
    labelled = delay_label(seeded_sample(clean_flights(feed, carriers), fraction, seed))
    return write_parquet(labelled, out_path)


def train(spark: SparkSession, labelled_path: str, test_path: str, model_path: str,
          seed: int = 42, reg_param: float = 0.0, max_iter: int = 10) -> TrainSummary:
    """Stage two: split before fitting, store the test part, fit and save."""
    labelled = spark.read.parquet(labelled_path)
    train_part, test_part = labelled.randomSplit([0.8, 0.2], seed=seed)
    write_parquet(test_part, test_path)
    # The training part is read by the indexers and by every solver pass.
    train_part = train_part.persist()
    try:
        model = pipeline.fit(train_part, reg_param, max_iter)
        pipeline.save(model, model_path)
        train_rows = train_part.count()
    finally:
        train_part.unpersist()
    test_rows = spark.read.parquet(test_path).count()
    vocab = pipeline.vocabularies(model)
    return TrainSummary(
        train_rows=train_rows,
        test_rows=test_rows,
        carrier_levels=len(vocab["CarrierCode"]),
        origin_levels=len(vocab["Origin"]),
        num_features=pipeline.num_features(model),
    )


def gate_record(auroc_df: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """``auroc`` with ``status``: 'passed' when auroc >= threshold, else 'failed'."""
    status = F.when(F.col("auroc") >= threshold, F.lit("passed")).otherwise(F.lit("failed"))
    return auroc_df.select("auroc", status.alias("status"))


def enforce_gate(record_path: str, record: DataFrame) -> DataFrame:
    """Write the record, then raise if its status is 'failed'."""
    write_json_record(record, record_path)
    stored = record.sparkSession.read.schema(record.schema).json(record_path)
    row = stored.first()
    if row is None or row["status"] != "passed":
        raise QualityGateFailed(f"quality gate failed: {row.asDict() if row else None}")
    return stored


def evaluate(spark: SparkSession, model_path: str, test_path: str, metrics_path: str,
             threshold: float = GATE_THRESHOLD, raise_on_fail: bool = True) -> DataFrame:
    """Stage three: score the test part, record AUROC and status, gate."""
    model = pipeline.load(model_path)
    scored = pipeline.score(model, spark.read.parquet(test_path))
    record = gate_record(exact_auroc(scored, "margin"), threshold)
    if raise_on_fail:
        return enforce_gate(metrics_path, record)
    write_json_record(record, metrics_path)
    return spark.read.schema(record.schema).json(metrics_path)


def one_shot(spark: SparkSession, feed: DataFrame, carriers: DataFrame, root: str,
             fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """All stages in one session; returns clean, sample and test row counts and AUROC.

    No stage hands over through Parquet here. The clean table is built once
    and checkpointed (a reliable checkpoint survives a lost executor, unlike
    a cache), then feeds the three reports and the sample. The labelled
    sample is checkpointed too, so the split, the fit and the counts all
    see the same rows.
    """
    clean = checkpointed(clean_flights(feed, carriers))
    clean_rows = clean.count()
    built = reports.delay_reports(clean, stored=checkpointed)
    for name in ("daily", "carrier", "airport"):
        write_parquet(built[name], f"{root}/reports/{name}")
    sample = checkpointed(delay_label(seeded_sample(clean, fraction, seed)))
    sample_rows = sample.count()
    train_part, test_part = sample.randomSplit([0.8, 0.2], seed=seed)
    model = pipeline.fit(train_part)
    pipeline.save(model, f"{root}/model")
    scored = pipeline.score(model, test_part)
    test_rows = test_part.count()
    auroc = exact_auroc(scored, "margin").first()["auroc"]
    result = spark.createDataFrame(
        [(clean_rows, sample_rows, test_rows, auroc)],
        "clean_rows bigint, sample_rows bigint, test_rows bigint, auroc double",
    )
    write_json_record(result.select("auroc"), f"{root}/metrics")
    return result
