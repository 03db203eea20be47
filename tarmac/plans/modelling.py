"""Model queries: sampling, splitting, encoding, training, scoring, evaluation.

The staged queries share one run of the three stages per (application,
table folder): the labelled sample, test part and model are stored once
under the work folder and reused, as separate applications would reuse the
stored outputs of the previous stage.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model import pipeline
from tarmac.operators import ranking
from tarmac.operators.sampling import (
    delay_label,
    keyed_sample as keyed_sample_rows,
    keyed_split as keyed_split_rows,
    seeded_sample as seeded_sample_rows,
    seeded_split as seeded_split_rows,
)
from tarmac.plans import jobs
from tarmac.plans.common import clean
from tarmac.plans.reporting import CLEAN_FLIGHTS_SQL
from tarmac.session import checkpointed, fresh_dir
from tarmac.sources.feed import read_carriers, read_flights

_STAGES: dict[tuple, dict] = {}

_KEYED_SQL = CLEAN_FLIGHTS_SQL + """
, labelled AS (
  SELECT record_id, Month, DayofMonth, Distance, CRSDepTime, CarrierCode, Origin, ArrDelay,
         CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END AS label
  FROM clean_flights
),
keyed AS (
  SELECT *, CASE WHEN CAST(concat('0x', substr(md5(concat('42:split:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT)
                      >= 3435973837 THEN 'test' ELSE 'train' END AS side
  FROM labelled
  WHERE CAST(concat('0x', substr(md5(concat('42:sample:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT) < 429496730
)
"""

LABELLED_CLEAN_FLIGHTS_SQL = CLEAN_FLIGHTS_SQL + """
SELECT Month, DayofMonth, Distance, CRSDepTime, CarrierCode, Origin, ArrDelay,
       CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END AS label
FROM clean_flights
"""

KEYED_SAMPLE_SQL = _KEYED_SQL + """
SELECT record_id, Month, DayofMonth, Distance, CRSDepTime, CarrierCode, Origin, ArrDelay, label FROM keyed
"""

KEYED_SPLIT_SQL = _KEYED_SQL + "SELECT record_id, side, label FROM keyed"

LABEL_BALANCE_REPORT_SQL = _KEYED_SQL + """
SELECT side, count(*) AS Rows, count(*) FILTER (WHERE label = 1.0) AS Positives,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS PositiveShare
FROM keyed GROUP BY side
"""

CATEGORY_INDEX_SQL = _KEYED_SQL + """
, vals AS (
  SELECT 'CarrierCode' AS ColumnName, CarrierCode AS Value FROM keyed WHERE side = 'train'
  UNION ALL
  SELECT 'Origin', Origin FROM keyed WHERE side = 'train'
),
counted AS (
  SELECT ColumnName, Value, count(*) AS Rows FROM vals WHERE Value IS NOT NULL GROUP BY ALL
)
SELECT ColumnName, Value,
       CAST(row_number() OVER (PARTITION BY ColumnName ORDER BY Rows DESC, Value) - 1 AS DOUBLE) AS "Index",
       Rows
FROM counted
UNION ALL
SELECT ColumnName, NULL, CAST((SELECT count(*) FROM counted c WHERE c.ColumnName = v.ColumnName) AS DOUBLE),
       count(*) FILTER (WHERE Value IS NULL)
FROM vals v GROUP BY ColumnName
"""

SPLIT_LEAKAGE_CHECK_SQL = _KEYED_SQL + """
, tr AS (SELECT * FROM keyed WHERE side = 'train'), te AS (SELECT * FROM keyed WHERE side = 'test')
SELECT 'CarrierCode' AS ColumnName,
  (SELECT count(DISTINCT CarrierCode) FROM tr) AS TrainLevels,
  (SELECT count(*) FROM te) AS TestRows,
  (SELECT count(*) FROM te WHERE CarrierCode IS NULL OR CarrierCode NOT IN (SELECT CarrierCode FROM tr WHERE CarrierCode IS NOT NULL)) AS TestUnseenRows,
  (SELECT count(DISTINCT record_id) FROM te WHERE record_id IN (SELECT record_id FROM tr)) AS SharedRecords
UNION ALL
SELECT 'Origin',
  (SELECT count(DISTINCT Origin) FROM tr),
  (SELECT count(*) FROM te),
  (SELECT count(*) FROM te WHERE Origin IS NULL OR Origin NOT IN (SELECT Origin FROM tr WHERE Origin IS NOT NULL)),
  (SELECT count(DISTINCT record_id) FROM te WHERE record_id IN (SELECT record_id FROM tr))
"""

ONE_HOT_ENCODE_SQL = _KEYED_SQL + """
, vals AS (
  SELECT 'CarrierCode' AS ColumnName, CarrierCode AS Value FROM keyed WHERE side = 'train'
  UNION ALL SELECT 'Origin', Origin FROM keyed WHERE side = 'train'
),
vocab AS (
  SELECT ColumnName, Value, row_number() OVER (PARTITION BY ColumnName ORDER BY count(*) DESC, Value) - 1 AS idx
  FROM vals WHERE Value IS NOT NULL GROUP BY ColumnName, Value
),
sizes AS (SELECT ColumnName, count(*) AS k FROM vocab GROUP BY ColumnName)
SELECT s.record_id,
  CAST(coalesce(c.idx, (SELECT k FROM sizes WHERE ColumnName = 'CarrierCode')) AS DOUBLE) AS CarrierIndex,
  CAST(coalesce(o.idx, (SELECT k FROM sizes WHERE ColumnName = 'Origin')) AS DOUBLE) AS OriginIndex,
  CAST((SELECT k FROM sizes WHERE ColumnName = 'CarrierCode') + 1 AS INTEGER) AS CarrierWidth,
  CAST((SELECT k FROM sizes WHERE ColumnName = 'Origin') + 1 AS INTEGER) AS OriginWidth
FROM keyed s
LEFT JOIN vocab c ON c.ColumnName = 'CarrierCode' AND c.Value = s.CarrierCode
LEFT JOIN vocab o ON o.ColumnName = 'Origin' AND o.Value = s.Origin
"""

DEPARTURE_DELAY_AUROC_SQL = CLEAN_FLIGHTS_SQL + """
, s AS (
  SELECT DepDelay AS score, CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END AS y
  FROM clean_flights WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)
),
r AS (SELECT y, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS ties FROM s),
agg AS (
  SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N,
         sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs
  FROM r
)
SELECT P AS Positives, N AS Negatives,
       CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS auroc
FROM agg
"""

PER_CARRIER_AUROC_SQL = CLEAN_FLIGHTS_SQL + """
, s AS (
  SELECT CarrierName, DepDelay AS score, CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END AS y
  FROM clean_flights WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)
),
r AS (
  SELECT CarrierName, y, rank() OVER (PARTITION BY CarrierName ORDER BY score) AS lo,
         count(*) OVER (PARTITION BY CarrierName, score) AS ties
  FROM s
),
agg AS (
  SELECT CarrierName, count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N,
         sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs
  FROM r GROUP BY CarrierName
)
SELECT CarrierName, P AS Positives, N AS Negatives,
       CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS auroc
FROM agg
"""

PRECISION_RECALL_SUMMARY_SQL = CLEAN_FLIGHTS_SQL + """
, s AS (
  SELECT DepDelay AS score, CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END AS y
  FROM clean_flights WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)
),
h AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS n FROM s GROUP BY score),
c AS (
  SELECT pos, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS k FROM h
),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM s)
SELECT P AS Positives, N AS Negatives,
       CASE WHEN P > 0 THEN (SELECT sum(pos * 1.0 / P * tp / k) FROM c) END AS AveragePrecision
FROM t
"""

DEPARTURE_RULE_CONFUSION_SQL = CLEAN_FLIGHTS_SQL + """
, s AS (
  SELECT CASE WHEN DepDelay > 15 THEN 1 ELSE 0 END AS p, CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END AS y
  FROM clean_flights WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)
),
c AS (
  SELECT count(*) FILTER (WHERE p = 1 AND y = 1) AS TP, count(*) FILTER (WHERE p = 1 AND y = 0) AS FP,
         count(*) FILTER (WHERE p = 0 AND y = 0) AS TN, count(*) FILTER (WHERE p = 0 AND y = 1) AS FN
  FROM s
)
SELECT TP, FP, TN, FN, (TP + TN) / (TP + FP + TN + FN) AS Accuracy,
       CASE WHEN TP + FP > 0 THEN TP / (TP + FP) END AS Precision,
       CASE WHEN TP + FN > 0 THEN TP / (TP + FN) END AS Recall
FROM c
"""

QUALITY_GATE_SQL = DEPARTURE_DELAY_AUROC_SQL.replace(
    "SELECT P AS Positives, N AS Negatives,\n       CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS auroc\nFROM agg",
    "SELECT a AS auroc, 0.5 AS Threshold, CASE WHEN a >= 0.5 THEN 'passed' ELSE 'failed' END AS status\n"
    "FROM (SELECT CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS a FROM agg)",
)


# ---------------------------------------------------------------- stages


def _versions(*tables: DataFrame) -> tuple:
    """The files behind some tables with their change times."""
    spark = tables[0].sparkSession
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    files = sorted(f for t in tables for f in t.inputFiles())
    return tuple((f, hadoop(f).getFileSystem(conf).getFileStatus(hadoop(f)).getModificationTime()) for f in files)


def prepared(spark: SparkSession, data_dir: str) -> dict:
    """Run the prepare stage, once per application and version of the tables.

    Returns the paths of the stages: labelled sample, test part, model, metrics.
    """
    flights, carriers = read_flights(spark, data_dir), read_carriers(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, _versions(flights, carriers))
    if key not in _STAGES:
        root = fresh_dir(spark, "delay_model")
        paths = {part: f"{root}/{part}" for part in ("labelled", "test", "model", "metrics")}
        jobs.prepare(flights, carriers, paths["labelled"])
        _STAGES[key] = paths
    return _STAGES[key]


def staged(spark: SparkSession, data_dir: str) -> dict:
    """The prepared paths, with the model trained and the training ``summary``."""
    paths = prepared(spark, data_dir)
    if "summary" not in paths:
        paths["summary"] = jobs.train(spark, paths["labelled"], paths["test"], paths["model"])
    return paths


def prepare_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one: the stored, labelled 10% sample (read back)."""
    return spark.read.parquet(prepared(spark, data_dir)["labelled"])


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two: side sizes, vocabulary sizes and feature count of the fit."""
    s = staged(spark, data_dir)["summary"]
    return spark.createDataFrame(
        [(s.train_rows, s.test_rows, s.carrier_levels, s.origin_levels, s.num_features)],
        "train_rows bigint, test_rows bigint, carrier_levels int, origin_levels int, num_features int",
    )


def evaluate_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three: AUROC of the saved model on the test part, gated at 0.5."""
    p = staged(spark, data_dir)
    return jobs.evaluate(spark, p["model"], p["test"], p["metrics"])


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored test part scored by the saved model."""
    p = staged(spark, data_dir)
    scored = pipeline.score(pipeline.load(p["model"]), spark.read.parquet(p["test"]))
    return scored.drop("margin")


def score_all_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight scored by the saved model, for delay-risk lists."""
    p = staged(spark, data_dir)
    rows = delay_label(clean(spark, data_dir), keep_id=True)
    scored = pipeline.score(pipeline.load(p["model"]), rows)
    return scored.select("record_id", "CarrierCode", "Origin", "probability", "prediction")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probabilities against observed late shares in ten bins."""
    return ranking.calibration(batch_score(spark, data_dir))


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of the model's predictions."""
    scored = batch_score(spark, data_dir)
    return ranking.confusion(scored, (F.col("probability") > 0.5).cast("int"))


def model_coefficients_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one coefficient per feature slot, named by field and value.

    Coefficients are model parameters (one per slot), read from the saved
    model; Spark reports them on the original feature scale.
    """
    model = pipeline.load(staged(spark, data_dir)["model"])
    lr = model.stages[-1]
    names = pipeline.feature_names(model)
    coef = lr.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(lr.intercept))] + [
        (i, n, float(c)) for i, (n, c) in enumerate(zip(names, coef))
    ]
    return spark.createDataFrame(rows, "Slot int, Feature string, Coefficient double")


def model_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload; count test rows whose scores differ between the two."""
    p = staged(spark, data_dir)
    labelled = spark.read.parquet(p["labelled"])
    train_part, _ = labelled.randomSplit([0.8, 0.2], seed=42)
    fitted = pipeline.fit(train_part)
    path = fresh_dir(spark, "roundtrip_model")
    pipeline.save(fitted, path)
    reloaded = _load_in_own_scope(path)
    test = spark.read.parquet(p["test"])
    first = pipeline.score(fitted, test).select(
        *test.columns, F.col("probability").alias("_p1"), F.col("prediction").alias("_y1")
    )
    both = pipeline.score(reloaded, first)
    return both.agg(
        F.count(F.lit(1)).alias("ScoredRows"),
        F.count_if(
            (F.abs(F.col("probability") - F.col("_p1")) > 1e-12) | (F.col("prediction") != F.col("_y1"))
        ).alias("Mismatches"),
    )


def _load_in_own_scope(path: str):
    """Load the saved model afresh, sharing no object with the fitted one."""
    return pipeline.load(path)


def one_shot_delay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, report, sample, split, fit, save and score in one session."""
    return jobs.one_shot(
        spark, read_flights(spark, data_dir), read_carriers(spark, data_dir),
        fresh_dir(spark, "one_shot"),
    )


# ---------------------------------------------------------------- sampling


def labelled_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights projected to the model's columns with the late label."""
    return delay_label(clean(spark, data_dir))


def keyed_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled clean rows with record_id, key-hash sampled and split."""
    return keyed_split_rows(keyed_sample_rows(delay_label(clean(spark, data_dir), keep_id=True)))


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of labelled clean flights by record-id hash."""
    return keyed_sample_rows(delay_label(clean(spark, data_dir), keep_id=True))


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sides of the keyed sample by a second record-id hash."""
    return keyed_labelled(spark, data_dir).select("record_id", "side", "label")


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% Bernoulli sample of labelled clean flights, seed 42."""
    return seeded_sample_rows(delay_label(clean(spark, data_dir)))


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded sample split 80/20 into train and test sides, seed 42."""
    return seeded_split_rows(seeded_sample(spark, data_dir))


def stratified_carrier_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """10% sample drawn separately within each carrier code of the lookup.

    Every stratum has the same share and rows are drawn one by one, so one
    seeded filter over the flights draws all strata.
    """
    return delay_label(clean(spark, data_dir)).where(F.rand(42) < 0.1)


def label_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and late labels on each side of the keyed split."""
    return keyed_labelled(spark, data_dir).groupBy("side").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("label") == 1.0).alias("Positives"),
        (F.count_if(F.col("label") == 1.0) / F.count(F.lit(1))).alias("PositiveShare"),
    )


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category column: train levels, test rows, unseen test rows, shared ids.

    Both columns are stacked into (ColumnName, Value) rows and counted per
    value and side in one aggregation; a value is unseen when it has no
    training rows. Shared records are ids holding rows on both sides.
    """
    rows = checkpointed(keyed_labelled(spark, data_dir))
    stacked = rows.select(
        "record_id", "side",
        F.explode(F.array(
            F.struct(F.lit("CarrierCode").alias("ColumnName"), F.col("CarrierCode").alias("Value")),
            F.struct(F.lit("Origin").alias("ColumnName"), F.col("Origin").alias("Value")),
        )).alias("cv"),
    ).select("record_id", "side", "cv.ColumnName", "cv.Value")
    per_value = stacked.groupBy("ColumnName", "Value").agg(
        F.count_if(F.col("side") == "train").alias("_tr"),
        F.count_if(F.col("side") == "test").alias("_te"),
    )
    levels = per_value.groupBy("ColumnName").agg(
        F.count_if(F.col("Value").isNotNull() & (F.col("_tr") > 0)).alias("TrainLevels"),
        F.sum("_te").cast("bigint").alias("TestRows"),
        F.coalesce(
            F.sum(F.when(F.col("Value").isNull() | (F.col("_tr") == 0), F.col("_te"))), F.lit(0)
        ).cast("bigint").alias("TestUnseenRows"),
    )
    shared = (
        stacked.groupBy("ColumnName", "record_id")
        .agg(F.count_distinct("side").alias("_sides"))
        .groupBy("ColumnName")
        .agg(F.count_if(F.col("_sides") > 1).alias("SharedRecords"))
    )
    return levels.join(shared, "ColumnName", "inner")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies fitted on the keyed training side, plus the extra slot.

    Counting happens per distinct value (a few hundred at most); the ranking
    window runs over those counts, not over flights.
    """
    from pyspark.sql import Window

    train_rows = keyed_labelled(spark, data_dir).where(F.col("side") == "train")
    vals = train_rows.select(F.inline(F.array(
        F.struct(F.lit("CarrierCode").alias("ColumnName"), F.col("CarrierCode").alias("Value")),
        F.struct(F.lit("Origin").alias("ColumnName"), F.col("Origin").alias("Value")),
    )))
    # One row per (column, value), null included: materialised once.
    counted = checkpointed(vals.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("Rows")))
    known = counted.where(F.col("Value").isNotNull())
    w = Window.partitionBy("ColumnName").orderBy(F.col("Rows").desc(), F.col("Value").asc())
    ranked = known.select(
        "ColumnName", "Value", (F.row_number().over(w) - 1).cast("double").alias("Index"), "Rows"
    )
    sizes = known.groupBy("ColumnName").agg(F.count(F.lit(1)).cast("double").alias("Index"))
    nulls = (
        counted.groupBy("ColumnName")
        .agg(F.coalesce(F.sum(F.when(F.col("Value").isNull(), F.col("Rows"))), F.lit(0)).alias("Rows"))
        .join(sizes, "ColumnName", "left")
        .select("ColumnName", F.lit(None).cast("string").alias("Value"),
                F.coalesce(F.col("Index"), F.lit(0.0)).alias("Index"), "Rows")
    )
    return ranked.unionByName(nulls)


def _keyed_model_inputs(spark: SparkSession, data_dir: str):
    rows = checkpointed(keyed_labelled(spark, data_dir))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test"), rows


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary index and one-hot width per sampled row, from the fitted encoders."""
    train_rows, _, rows = _keyed_model_inputs(spark, data_dir)
    stages = pipeline.delay_pipeline().getStages()
    indexer = stages[0].fit(train_rows)
    vocab = indexer.labelsArray
    return indexer.transform(rows).select(
        "record_id",
        F.col("CarrierIndex"),
        F.col("OriginIndex"),
        F.lit(len(vocab[0]) + 1).cast("int").alias("CarrierWidth"),
        F.lit(len(vocab[1]) + 1).cast("int").alias("OriginWidth"),
    )


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's dense feature list per sampled row (skipping incomplete rows)."""
    from pyspark.ml import Pipeline

    train_rows, _, rows = _keyed_model_inputs(spark, data_dir)
    stages = pipeline.delay_pipeline().getStages()[:3]
    encoders = Pipeline(stages=stages).fit(train_rows)
    return encoders.transform(rows).select(
        "record_id", "label", vector_to_array("features").alias("features")
    )


def keyed_train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the keyed training side, save, and report the exact test AUROC."""
    train_rows, test_rows, _ = _keyed_model_inputs(spark, data_dir)
    model = pipeline.fit(train_rows)
    pipeline.save(model, fresh_dir(spark, "keyed_model"))
    auroc = ranking.exact_auroc(pipeline.score(model, test_rows), "margin")
    n_train, n_test = train_rows.count(), test_rows.count()
    return auroc.select(
        F.lit(n_train).cast("bigint").alias("TrainRows"),
        F.lit(n_test).cast("bigint").alias("TestRows"),
        F.lit(pipeline.num_features(model)).cast("int").alias("NumFeatures"),
        F.col("auroc").alias("TestAuroc"),
    )


def tuned_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the L2 strength by 3-fold cross-validated AUROC, refit, test.

    Folds come from the training side only; the test side is scored once,
    by the chosen model refitted on the whole training side.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    train_rows, test_rows, _ = _keyed_model_inputs(spark, data_dir)
    est = pipeline.delay_pipeline()
    lr = est.getStages()[-1]
    candidates = [0.0, 0.01, 0.1]
    grid = ParamGridBuilder().addGrid(lr.regParam, candidates).build()
    cv = CrossValidator(
        estimator=est,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
        numFolds=3,
        seed=42,
    )
    fitted = cv.fit(train_rows)
    metrics = list(fitted.avgMetrics)
    best = max(range(len(candidates)), key=lambda i: (metrics[i], -candidates[i]))
    pipeline.save(fitted.bestModel, fresh_dir(spark, "tuned_model"))
    test_auroc = ranking.exact_auroc(pipeline.score(fitted.bestModel, test_rows), "margin").first()["auroc"]
    rows = [
        (c, float(m), i == best, test_auroc if i == best else None)
        for i, (c, m) in enumerate(zip(candidates, metrics))
    ]
    return spark.createDataFrame(rows, "RegParam double, MeanCvAuroc double, Chosen boolean, TestAuroc double")


# ---------------------------------------------------------------- score metrics


def _departure_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    return c.where(F.col("DepDelay").isNotNull() & ~F.isnan("DepDelay")).select(
        "CarrierName", F.col("DepDelay").cast("double").alias("score"),
        F.when(F.col("ArrDelay") > 15, 1.0).otherwise(0.0).alias("label"),
    )


def departure_delay_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of departure delay as a late-arrival score."""
    return ranking.exact_auroc(_departure_scored(spark, data_dir), "score")


def per_carrier_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of departure delay as a late-arrival score, per carrier name."""
    return ranking.exact_auroc(_departure_scored(spark, data_dir), "score", by=["CarrierName"])


def precision_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact average precision of departure delay as a late-arrival score."""
    return ranking.average_precision(_departure_scored(spark, data_dir), "score")


def binned_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC of departure delay from at most 1,000 score thresholds."""
    return ranking.binned_auroc(_departure_scored(spark, data_dir), "score")


def departure_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule 'departed more than 15 minutes late'."""
    return ranking.confusion(
        _departure_scored(spark, data_dir), (F.col("score") > 15).cast("int")
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate departure-delay AUROC at 0.5: write the record, fail if it fails."""
    auroc = ranking.exact_auroc(_departure_scored(spark, data_dir), "score")
    record = jobs.gate_record(auroc).select("auroc", F.lit(0.5).alias("Threshold"), "status")
    return jobs.enforce_gate(fresh_dir(spark, "quality_gate"), record)

