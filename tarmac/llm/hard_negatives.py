"""Hard negatives for contrastive training: high inner products with another label.

Threshold joins of a set of anchors with all rows, in tiles of bounded size. In
a tile, dimensions are ordered by their weight, and an inverted index leaves out
those at a row's end that cannot lift it to the threshold, by the norm of the
rest (Cauchy-Schwarz). Scores are summed over the indexed dimensions, pairs that
the remaining norms cannot save are dropped, and only the others are computed in
full. Thresholds start high and fall until each anchor has enough rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

# Rows and anchors that meet in one task, at most (but for the unevenness of a hash).
TILE_ROWS = 1 << 18
TILE_ANCHORS = 1 << 15
# Dimensions are indexed in runs of this length.
RUN = 8
# How far the threshold stands between the least and the highest useful score, round by round.
LEVELS = (0.75, 0.5, 0.25, 0.0)


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of a matrix; shorter ones end with zeros."""
    lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _rest_norms(x: np.ndarray) -> np.ndarray:
    """Per row and run of dimensions, the norm from the start of the run on, and a last 0."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], RUN), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


class Tile:
    """All rows of one tile, ready for threshold searches."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
        self.ids, self.labels, self.exact = ids, labels, vectors[:, self.order]
        self.x = self.exact.astype(float)
        self.rest = _rest_norms(self.x)

    def candidates(self, q: np.ndarray, q_rest: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (anchor, row) that may reach the anchor's ``least`` score; misses none."""
        # The first run from which on a row's rest cannot reach any threshold: only earlier ones are indexed.
        index = (self.rest * q_rest.max(axis=0) >= least.min() * (1 - 1e-9) - 1e-6).sum(axis=1) if least.min() > 0 else np.full(len(self.x), self.rest.shape[1])
        index = np.minimum(index, self.rest.shape[1] - 1)
        by_length = np.argsort(-index, kind="stable")
        by_length = by_length[: np.count_nonzero(index)] if least.min() > 0 else by_length
        for k in range(0, len(by_length), 8192):
            rows = by_length[k : k + 8192]
            x, stop = self.x[rows], index[rows]
            sums = np.zeros((len(q), len(rows)))
            for run in range(stop.max(initial=0)):
                listed, part = np.count_nonzero(stop > run), slice(run * RUN, (run + 1) * RUN)
                sums[:, :listed] += q[:, part] @ x[:listed, part].T
            sums += q_rest[:, stop] * self.rest[rows, stop]
            anchor, at = np.nonzero(sums >= (least - 1e-9 * np.abs(least) - 1e-6)[:, None])
            for i in range(0, len(anchor), 50_000):
                yield anchor[i : i + 50_000], rows[at[i : i + 50_000]]

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple:
        """Per anchor and window ``low`` to ``high`` (anchors x windows), the ``k`` first rows of the same or of other labels.

        Returns arrays (anchor, window, row, score), with at least the first k of each window.
        """
        exact = vectors[:, self.order]
        q, found = exact.astype(float), []
        q_rest = _rest_norms(q)
        reach = np.ceil(q_rest[:, :1] * self.rest[:, 0].max() * (1 + 1e-9)) + 1
        low, high = np.maximum(low, -reach), np.minimum(high, reach)
        missing, above = np.where(low <= high, k, 0), high + 1
        for level in LEVELS:
            least = np.ceil(low + (high - low) * level)
            still = np.flatnonzero((missing > 0).any(axis=1))
            for few in np.array_split(still, math.ceil(len(still) / 256)) if len(still) else []:
                bound = np.where(missing[few] > 0, least[few], np.inf).min(axis=1)
                for anchor, row in self.candidates(q[few], q_rest[few], bound):
                    anchor = few[anchor]
                    fits = ((labels[anchor] == self.labels[row]) == same) & (ids[anchor] != self.ids[row])
                    anchor, row = anchor[fits], row[fits]
                    score = np.einsum("ij,ij->i", exact[anchor], self.exact[row])
                    for w in range(low.shape[1]):
                        inside = (missing[anchor, w] > 0) & (score >= least[anchor, w]) & (score < above[anchor, w])
                        found.append(self._first(anchor[inside], np.full(inside.sum(), w), row[inside], score[inside], k))
            if found:
                found = [self._first(*map(np.concatenate, zip(*found)), k)]
                missing = np.where(low <= high, k, 0)
                np.subtract.at(missing, found[0][:2], 1)
            above = least
        return found[0] if found else (np.empty(0, np.int64),) * 4

    def _first(self, anchor: np.ndarray, window: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple:
        order = np.lexsort((self.ids[row], -score, window, anchor))
        anchor, window, row, score = anchor[order], window[order], row[order], score[order]
        start = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(window, prepend=-1))
        rank = np.arange(len(anchor)) - np.repeat(start, np.diff(np.append(start, len(anchor))))
        return anchor[rank < k], window[rank < k], row[rank < k], score[rank < k]


def threshold_join(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and window of scores, the first ``k`` rows of ``vectors`` (vec_id, label, vector).

    ``anchors`` (vec_id, label, vector, windows: array of low and high) has the
    scores wanted, both ends included. Rows have the anchor's label, or any
    other one. Returns (anchor_id, window, vec_id, score, rank from 1); higher
    scores come first, ties by smaller vec_id.
    """
    spark = vectors.sparkSession
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_anchors, width = anchors.count(), max(width, 1)
    across = max(math.ceil(n / TILE_ROWS), min(4 * spark.sparkContext.defaultParallelism, math.ceil(n / 1000)), 1)
    down = max(math.ceil(n_anchors / TILE_ANCHORS), 1)
    # Both sides need keys of one type: Spark deals an int and an equal long to different tasks.
    tile = lambda own, others: (F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    # Renamed, as both may come from one table.
    rows = vectors.select("vec_id", "label", "vector", *tile(across, down)).toDF("vec_id", "label", "vector", "column", "line")
    asked = anchors.select("vec_id", "label", "vector", "windows", *tile(down, across)).toDF("vec_id", "label", "vector", "windows", "line", "column")

    def search(some: pa.Table, wanted: pa.Table) -> pa.Table:
        names = ("anchor_id", "window", "vec_id", "score")
        if not len(some) or not len(wanted):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        read = lambda t: (t["vec_id"].to_numpy(), t["label"].to_numpy(), _matrix(t["vector"], width))
        most = max(map(len, wanted["windows"]))
        low, high = np.full((len(wanted), most), 1.0), np.full((len(wanted), most), 0.0)
        for i, windows in enumerate(wanted["windows"].to_pylist()):
            for w, span in enumerate(windows):
                low[i, w], high[i, w] = span["low"], span["high"]
        tile = Tile(*read(some))
        ids, labels, matrix = read(wanted)
        anchor, window, row, score = tile.best(ids, labels, matrix, low, high, k, same_label)
        return pa.table(dict(zip(names, (ids[anchor], window, tile.ids[row], score))))

    found = (rows.groupBy("column", "line").cogroup(asked.groupBy("column", "line"))
             .applyInArrow(search, "anchor_id long, window long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives of each anchor and positive, from ``vectors`` (vec_id, label, vector of integers).

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products. For each, the negatives are the first rows of other
    labels that score ``least_percent`` to ``most_percent`` of the positive.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); ties go to the smaller vec_id.

    Rows with a null vec_id, label, vector or component take no part. Of rows
    that share a vec_id, the one with the largest label and vector counts.
    Shorter vectors count as if zeros followed. Other columns are not read. An
    empty table, or one label alone, gives no rows.
    """
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    rows = vectors.where(complete).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")
    rows = stored(rows, "vectors")
    anchors = rows.where(is_anchor)
    any_score = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    near = stored(threshold_join(rows, anchors.withColumn("windows", any_score), positives, same_label=True), "positives")
    # Only positives with a score of 0 or more leave room between the two shares.
    span = F.struct(F.expr(f"(score * {least_percent} + 99) div 100").cast("double").alias("low"),
                    F.expr(f"score * {most_percent} div 100").cast("double").alias("high"))
    wanted = near.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", span.alias("span"), "vec_id", "score"))).alias("near"))
    asked = anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"])
    far = threshold_join(rows, asked.select("vec_id", "label", "vector", F.col("near.span").alias("windows")), negatives, same_label=False)
    return (far.join(wanted.select("anchor_id", "near"), "anchor_id").withColumn("positive", F.col("near")[F.col("window").cast("int")])
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))
