"""Quality classifier: random Fourier features, ridge regression and isotonic calibration.

A document is described by some twenty statistics of its characters, words and
repetitions. Random Fourier features turn these into an approximation of a
Gaussian kernel, so a linear fit can follow curved boundaries. The fit itself
is a ridge regression: each task sums its part of the normal equations, and
only that small matrix reaches the driver. The raw scores are then calibrated
to probabilities by isotonic regression over a histogram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.text import Slice, distinct_per_text, ngram_hashes, slices, word_hashes

_BYTES = np.arange(256)
# Characters that are counted: digits, upper case, punctuation of prose, other
# ASCII signs, line ends, and bytes outside ASCII.
_CLASSES = [
    (_BYTES >= 48) & (_BYTES <= 57),
    (_BYTES >= 65) & (_BYTES <= 90),
    np.isin(_BYTES, [ord(c) for c in ".,;:'\"-()?"]),
    np.isin(_BYTES, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]),
    _BYTES == 10,
    _BYTES >= 128,
]
FREQUENCIES = 192
RIDGE = 1e-3
BINS = 2000


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_statistics(part: Slice) -> np.ndarray:
    """One row of statistics per text; all defined for empty texts too."""
    size = np.maximum(np.diff(part.bounds), 1)
    shares = [_sums(c[part.data], part.bounds) / size for c in _CLASSES]
    text, word = word_hashes(part)
    count = np.bincount(text, minlength=part.n)
    words = np.maximum(count, 1)
    again = np.bincount(text[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])], minlength=part.n)
    kinds = np.bincount(distinct_per_text(text, word)[0], minlength=part.n)
    grams = np.bincount(distinct_per_text(*ngram_hashes(text, word, 4))[0], minlength=part.n)
    columns = [np.log1p(count), size / words, *shares, *[np.sqrt(s) for s in shares[:5]], again / words,
               kinds / words, np.log(np.maximum(kinds, 1)) / np.log(words + 1), grams / np.maximum(words - 3, 1)]
    return np.column_stack(columns)


def statistics_of(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(part) for part in slices(texts)]
    values = np.concatenate(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -4, 4)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(x)), waves])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.raw, self.calibrated)

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with the probability of good quality; a column of that name is replaced."""
        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([self.probabilities(text_statistics(part)) for part in slices(texts)]))

        return docs.withColumn(column, probability("text"))


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to positives / counts, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for n, p in zip(counts, positives):
        blocks.append([n, p, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, p, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + p, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), p / n) for n, p, k in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Learn good (1) against poor (0) quality from ``labels`` (doc_id, label).

    All labelled rows count. Rows with a null label or an unknown doc_id are
    left out; repeated ones count each time. Without any label every document
    scores 0.5. Statistics come from the text alone.
    """
    labels = labels.toDF("label_id", "label").where("label is not null")
    describe = F.arrow_udf(statistics_of, "array<double>")
    sample = stored(docs.select("doc_id", describe("text").alias("statistics"))
                    .join(labels, F.expr("doc_id = label_id")).select("statistics", F.col("label").cast("double")), "quality")
    width = len(text_statistics(Slice(0, np.empty(0, np.uint8), np.zeros(2, np.int64)))[0])
    moments = sample.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    mean = np.array([r[1] for r in moments] or [0.0] * width)
    scale = np.array([r[2] for r in moments] or [1.0] * width) + 1e-6
    rng = np.random.default_rng(seed)
    # A kernel as wide as the typical distance between two standardised rows.
    directions = rng.normal(size=(width, FREQUENCIES)) / np.sqrt(width)
    model = QualityModel(mean, scale, directions, rng.uniform(0, 2 * np.pi, FREQUENCIES), np.zeros(FREQUENCIES + 1),
                         np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    if not moments:
        return model

    def equations(batches):
        total = np.zeros((FREQUENCIES + 1, FREQUENCIES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.record_batch([np.arange(total.size), total.ravel()], names=["cell", "value"])

    cells = (sample.mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").toPandas())
    total = cells.iloc[:, 1].to_numpy().reshape(FREQUENCIES + 1, FREQUENCIES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[0, 0] / FREQUENCIES * np.eye(FREQUENCIES + 1), total[:, -1])

    def histogram(batches):
        for batch in batches:
            raw = np.clip(model.raw_scores(_matrix(batch.column(0))), -0.5, 1.5)
            yield pa.record_batch([np.round((raw + 0.5) / 2 * BINS).astype(np.int64), batch.column(1)], names=["bin", "label"])

    bins = (sample.mapInArrow(histogram, "bin long, label double").groupBy("bin")
            .agg(F.count("*"), F.sum("label")).orderBy("bin").toPandas().to_numpy(float))
    model.raw = bins[:, 0] / BINS * 2 - 0.5
    model.calibrated = isotonic(bins[:, 1], bins[:, 2])
    return model
