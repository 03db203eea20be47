"""The late-arrival model as a Spark ML pipeline.

Stages: one multi-column StringIndexer (carrier code and origin, most
frequent first, ties alphabetical, unseen and null values kept in one extra
last index), a OneHotEncoder that keeps that extra slot, a VectorAssembler
over Month, DayofMonth, Distance, CRSDepTime and the two one-hot blocks
(rows with a null or NaN feature are skipped), and a binary logistic
regression with intercept and, by default, no regularisation.

Indexing both columns in one StringIndexer fits both vocabularies in a
single aggregation pass. Gradients of the regression are summed across
executors by tree aggregation; only the coefficients reach the driver.

Training and scoring build the vectors of the first three stages in one step
(:func:`with_features`), since vectors passed from stage to stage take longer
than the regression. A saved model holds all stages and works without it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["Month", "DayofMonth", "Distance", "CRSDepTime"]
CATEGORICAL = ["CarrierCode", "Origin"]
INDEX_COLUMNS = ["CarrierIndex", "OriginIndex"]
VECTOR_COLUMNS = ["CarrierVec", "OriginVec"]


def delay_pipeline(reg_param: float = 0.0, max_iter: int = 10) -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=INDEX_COLUMNS,
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=INDEX_COLUMNS, outputCols=VECTOR_COLUMNS, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + VECTOR_COLUMNS, outputCol="features", handleInvalid="skip"
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param
    )
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def with_features(indexer: StringIndexerModel, df: DataFrame) -> DataFrame:
    """``df`` with the ``features`` that indexer, encoder and assembler give; incomplete rows are skipped."""
    labels = [list(v) for v in indexer.labelsArray]
    numbers = len(NUMERIC_FEATURES)
    # Each block has one slot more, for unseen and null values.
    starts = np.cumsum([numbers, *[len(v) + 1 for v in labels]])

    def assemble(*columns: pa.Array) -> pa.Array:
        rows, width = len(columns[0]), len(columns)
        at, values = np.empty((rows, width), np.int32), np.ones((rows, width))
        for k, column in enumerate(columns[:numbers]):
            at[:, k], values[:, k] = k, column.to_numpy(zero_copy_only=False)
        for k, (column, known) in enumerate(zip(columns[numbers:], labels)):
            index = pc.fill_null(pc.index_in(column, pa.array(known, column.type)), len(known))
            at[:, numbers + k] = starts[k] + index.to_numpy(zero_copy_only=False)
        cuts = pa.array(np.arange(rows + 1, dtype=np.int32) * width)
        lists = [pa.ListArray.from_arrays(cuts, pa.array(a.ravel())) for a in (at, values)]
        # A sparse vector has type 0.
        return pa.StructArray.from_arrays([pa.array(np.zeros(rows, np.int8)), pa.array(np.full(rows, starts[-1], np.int32)), *lists],
                                          names=["type", "size", "indices", "values"])

    inputs = [F.col(c).cast("double") for c in NUMERIC_FEATURES] + [F.col(c) for c in CATEGORICAL]
    return df.na.drop("any", subset=NUMERIC_FEATURES).withColumn("features", F.arrow_udf(assemble, VectorUDT()).asNondeterministic()(*inputs))


def fit(train: DataFrame, reg_param: float = 0.0, max_iter: int = 10) -> PipelineModel:
    indexer, encoder, assembler, regression = delay_pipeline(reg_param, max_iter).getStages()
    indexer = indexer.fit(train)
    encoder = encoder.fit(indexer.transform(train))
    return PipelineModel([indexer, encoder, assembler, regression.fit(with_features(indexer, train).select("features", "label"))])


def vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    """The fitted category values per column, in index order."""
    labels = model.stages[0].labelsArray
    return {c: list(v) for c, v in zip(CATEGORICAL, labels)}


def num_features(model: PipelineModel) -> int:
    return int(model.stages[-1].numFeatures)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``probability`` (of label 1), ``margin`` and ``prediction``.

    ``margin`` is the raw score for label 1, the quantity AUROC ranks.
    Rows with an incomplete feature vector are skipped, as in training.
    """
    cols = df.columns
    out = model.stages[-1].transform(with_features(model.stages[0], df))
    return out.select(
        *cols,
        vector_to_array("probability")[1].alias("probability"),
        vector_to_array("rawPrediction")[1].alias("margin"),
        F.col("prediction"),
    )


def feature_names(model: PipelineModel) -> list[str]:
    """One name per feature slot: numbers, then 'Column=value' per category."""
    names = list(NUMERIC_FEATURES)
    for col, values in vocabularies(model).items():
        names += [f"{col}={v}" for v in values] + [f"{col}=<other>"]
    return names


def save(model: PipelineModel, path: str) -> str:
    """Save encoders and classifier together, replacing earlier output."""
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
