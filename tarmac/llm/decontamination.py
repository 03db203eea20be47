"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a run of tokens are tiled: running
Karp-Rabin hashes find the longest common run that is not marked yet, it is
marked on both sides, and the search goes on with shorter runs. The share of
the item that ends up covered tells how much of it the document holds, in
whatever order its passages stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import mix, ngram_hashes, slices, word_hashes

MIN_RUN = 5
# Benchmark items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 50_000


def _windows(words: np.ndarray, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of all runs of ``n`` tokens that hold no marked one."""
    if len(words) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    base = np.uint64(0x9E3779B97F4A7C15)
    # Prefix sums of word * base^i; a run's hash is its part of the sum, moved to a common power.
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    marked = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(marked[n:] == marked[:-n])
    return at, (sums[at + n] - sums[at]) * powers[::-1][at]


def tiled_share(document: np.ndarray, item: np.ndarray, min_run: int = MIN_RUN) -> float:
    """Share of the item's tokens covered by non-overlapping common runs, longest first."""
    free_d, free_i = np.ones(len(document), bool), np.ones(len(item), bool)
    if not len(item):
        return 0.0
    # The longest common run: where n tokens match, so do n - 1.
    low, high = min_run - 1, min(len(document), len(item))
    while low < high:
        n = (low + high + 1) // 2
        low, high = (n, high) if _common_runs(document, item, free_d, free_i, n) else (low, n - 1)
    for n in range(low, min_run - 1, -1):
        while found := _common_runs(document, item, free_d, free_i, n):
            for at_d, at_i in found:
                if free_d[at_d : at_d + n].all() and free_i[at_i : at_i + n].all():
                    free_d[at_d : at_d + n] = free_i[at_i : at_i + n] = False
    return float((~free_i).mean())


def _common_runs(document, item, free_d, free_i, n):
    """Pairs of starts whose runs of ``n`` free tokens are equal."""
    both = np.concatenate([document, item])
    at, value = _windows(both, np.concatenate([free_d, free_i]), n)
    in_d, in_i = at <= len(document) - n, at >= len(document)
    _, d, i = np.intersect1d(value[in_d], value[in_i], return_indices=True)
    pairs = [(int(a), int(b) - len(document)) for a, b in zip(at[in_d][d], at[in_i][i])
             if np.array_equal(document[a : a + n], item[b - len(document) : b - len(document) + n])]
    return pairs


class BenchmarkItems:
    """Tokens of some benchmark items, and which items each seed (a run of tokens) is in."""

    def __init__(self, ids: list, texts: list):
        self.ids, self.words, seeds, owners = ids, [], [], []
        for k, text in enumerate(texts):
            parts = list(slices(pa.array([text], pa.string())))
            self.words.append(word_hashes(parts[0], ignore_signs=True)[1])
            if len(self.words[k]) >= MIN_RUN:
                grams = np.unique(ngram_hashes(np.zeros(len(self.words[k]), np.int64), self.words[k], MIN_RUN)[1])
                seeds.append(grams)
                owners.append(np.full(len(grams), k))
        self.seeds = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.owners = self.seeds[order], np.concatenate(owners or [np.empty(0, np.int64)])[order]

    def leaks(self, words: np.ndarray, at: np.ndarray, gram: np.ndarray, min_share: float) -> list[dict]:
        """Items of which a document holds ``min_share`` or more; ``at`` and ``gram`` are its seeds."""
        first, last = np.searchsorted(self.seeds, gram, "left"), np.searchsorted(self.seeds, gram, "right")
        place = np.repeat(at, last - first)
        owner = self.owners[np.concatenate([np.arange(a, b) for a, b in zip(first, last)])]
        found = []
        for item, seeds in zip(*np.unique(owner, return_counts=True)):
            if seeds * MIN_RUN < min_share * len(self.words[item]):
                continue
            # The parts of the document that hold seeds, with a token of no item between them.
            near = np.unique((place[owner == item][:, None] + np.arange(MIN_RUN)).ravel())
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            share = tiled_share(np.insert(words[near], gaps, mix(np.arange(len(gaps), dtype=np.uint64))), self.words[item])
            if share >= min_share:
                found.append({"item_id": self.ids[item], "share": share})
        return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, column: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items each text holds: an array of (item_id, share).

    Words are compared without case and punctuation. An item leaks when runs
    of five words or more that it has in common with the text cover
    ``min_share`` of it. Items shorter than five words, null texts and empty
    texts match nothing. A column named ``column`` is replaced.
    """
    spark = docs.sparkSession
    kind = f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, share: double>>"
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    found = [F.array().cast(kind)]
    for k in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).select("item_id", "text").orderBy("item_id", "text").collect()
        found.append(_leaks_udf(spark.sparkContext.broadcast(BenchmarkItems([r[0] for r in rows], [r[1] for r in rows])), kind, min_share)("text"))
    return docs.withColumn(column, F.concat(*found))


def _leaks_udf(items, kind: str, min_share: float):
    @F.arrow_udf(kind)
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(len(texts))]
        seeds = items.value.seeds
        for part in slices(texts) if len(seeds) else ():
            text, word = word_hashes(part, ignore_signs=True)
            if len(word) < MIN_RUN:
                continue
            owner, gram = ngram_hashes(text, word, MIN_RUN)
            start = np.flatnonzero(text[: 1 - MIN_RUN] == text[MIN_RUN - 1 :])
            owner, gram = owner[: len(start)], gram[: len(start)]
            hit = seeds[np.minimum(np.searchsorted(seeds, gram), len(seeds) - 1)] == gram
            owner, gram, start = owner[hit], gram[hit], start[hit]
            for doc in np.unique(owner):
                mine = owner == doc
                out[part.first + doc] = items.value.leaks(word, start[mine], gram[mine], min_share)
        return pa.array(out, pa.list_(pa.struct([("item_id", _arrow_type(items.value.ids)), ("share", pa.float64())])))

    return leaks


def _arrow_type(ids: list) -> pa.DataType:
    return pa.array([i for i in ids if i is not None] or [0]).type


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The contaminated documents only: one row (doc_id, item_id, share) per document and leaked item."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, min_share).select("doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    columns = docs.columns
    marked = with_leaks(docs, benchmark, min_share, "leaked benchmark items")
    return marked.where(F.size("leaked benchmark items") == 0).select(*columns)
