"""Passages that repeat across documents, removed by pairwise line alignment.

Documents that overlap are found through runs of lines just long enough to be a
passage: a later document is paired with the earliest one that holds the same
run, so a run in many documents gives as many pairs, not their square. Each pair
is aligned by patience diff: lines found once on both sides are anchors in
common order, and the gaps between anchors are aligned the same way. A
passage that stands in another order escapes that alignment; the stretches that
hold it are then aligned on their own. Long aligned blocks are deleted from the
later document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

MIN_WORDS = 50


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Aligned equal blocks (start in a, start in b, length), in order.

    Every round anchors the items that are unique on both sides of a gap,
    keeps the longest run of them in the same order, and goes on inside the
    gaps; equal items at the ends of a gap are always aligned.
    """
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        anchors = _common_order(_once(a, a0, a1), _once(b, b0, b1))
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if x + 1 < u and y + 1 < v]
    blocks: list[tuple[int, int, int]] = []
    for x, y in sorted(pairs):
        if blocks and (blocks[-1][0] + blocks[-1][2], blocks[-1][1] + blocks[-1][2]) == (x, y):
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((x, y, 1))
    return blocks


def _once(items: list[int], start: int, end: int) -> dict[int, int]:
    """Items found exactly once between start and end, with their position."""
    at: dict[int, int] = {}
    for i in range(start, end):
        at[items[i]] = -1 if items[i] in at else i
    return {item: i for item, i in at.items() if i >= 0}


def _common_order(a: dict[int, int], b: dict[int, int]) -> list[tuple[int, int]]:
    """The longest list of shared items whose positions rise on both sides."""
    tops: list[int] = []
    piles: list[tuple] = []
    for x, y in ((i, b[item]) for item, i in a.items() if item in b):
        k = bisect_left(tops, y)
        node = (x, y, piles[k - 1] if k else None)
        tops[k : k + 1], piles[k : k + 1] = [y], [node]
    out, node = [], piles[-1] if piles else None
    while node:
        out.append(node[:2])
        node = node[2]
    return out[::-1]


def _runs(lines: list[dict], min_words: int) -> list[dict]:
    """The shortest runs of ``min_words`` from each line on, and up to each line.

    Every longer passage is covered by the runs inside it. A run has the numbers
    of its first and last line, and a hash of its lines.
    """
    found: set[tuple[int, int]] = set()
    start = total = 0
    for end, line in enumerate(lines):
        if end and line["rank"] != lines[end - 1]["rank"] + 1:
            start, total = end, 0
        total += line["words"]
        while start < end and total - lines[start]["words"] >= min_words:
            if total - line["words"] < min_words:  # this line is the first to complete the run
                found.add((start, end))
            total -= lines[start]["words"]
            start += 1
        if total >= min_words:
            found.add((start, end))
    return [{"start": lines[i]["at"], "end": lines[k]["at"], "run": hash(tuple(line["hash"] for line in lines[i : k + 1]))} for i, k in sorted(found)]


def _repeated(a: list[dict], b: list[dict], min_words: int) -> list[int]:
    """Line numbers of ``a`` inside aligned blocks of ``min_words`` or more.

    Lines are given by rank among the lines that are not blank, line number,
    hash and words, and only those that other documents share. A block ends
    where either document has a line between; blank lines belong to it.
    """
    found: list[int] = []
    run: list[dict] = []

    def close():
        if sum(line["words"] for line in run) >= min_words:
            found.extend(range(run[0]["at"], run[-1]["at"] + 1))
        run.clear()

    for x, y, n in patience_blocks([line["hash"] for line in a], [line["hash"] for line in b]):
        for k in range(n):
            if not k or a[x + k]["rank"] != a[x + k - 1]["rank"] + 1 or b[y + k]["rank"] != b[y + k - 1]["rank"] + 1:
                close()
            run.append(a[x + k])
    close()
    return found


def _passages(a: list[dict], b: list[dict], shared: list[dict], min_words: int) -> list[int]:
    """Line numbers of ``a`` inside aligned blocks; ``shared`` tells where both hold the same run of lines."""
    found = set(_repeated(a, b, min_words))
    at = lambda line: line["at"]
    for run in shared:
        ours, theirs = (lines[bisect_left(lines, run[start], key=at) : bisect_right(lines, run[end], key=at)]
                        for lines, start, end in ((a, "start", "end"), (b, "their_start", "their_end")))
        if not found.issuperset(map(at, ours)):
            found.update(_repeated(ours, theirs, min_words))
    return sorted(found)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document that repeats earlier ones: its key and the numbers of the lines to delete.

    A document's key is (doc_id, hash of its text); earlier means a smaller key.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc")
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    lines = (docs.where("text is not null").select(key, F.posexplode(F.filter(numbered, lambda x: x.line.rlike(r"\S"))).alias("rank", "x"))
             .select("doc", "rank", "x.at", F.xxhash64("x.line").alias("hash"), F.size(F.split(F.trim("x.line"), " +")).alias("words")))
    common = lines.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last").select("hash")
    shared = stored(lines.join(common, "hash").distinct(), "line-dedup")
    pages = shared.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("rank", "at", "hash", "words"))).alias("lines"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("run", pa.int64())]))

    @F.arrow_udf("array<struct<start: int, end: int, run: long>>")
    def runs_of(lines: pa.Array) -> pa.Array:
        return pa.array([_runs(x.as_py(), min_words) for x in lines], kind)

    runs = stored(pages.select("doc", F.inline(runs_of("lines"))), "line-dedup")
    # The earliest holder of each run that more than one document has.
    holders = (runs.groupBy("run").agg(F.min(F.struct("doc", "start", "end")).alias("first"), F.max("doc").alias("last"))
               .where("first.doc != last").select("run", F.col("first.doc").alias("first"), F.col("first.start").alias("their_start"), F.col("first.end").alias("their_end")))
    pairs = (runs.join(holders, "run").where("doc != first").groupBy("doc", "first")
             .agg(F.collect_set(F.struct("start", "end", "their_start", "their_end")).alias("runs")))
    both = pairs.join(pages, "doc").join(pages.select(F.col("doc").alias("first"), F.col("lines").alias("earlier")), "first")

    @F.pandas_udf("array<int>")
    def repeated(later: pd.Series, earlier: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([_passages(a, b, common, min_words) for a, b, common in zip(later, earlier, runs)])

    return (both.select("doc", F.explode(repeated("lines", "earlier", "runs")).alias("at"))
            .groupBy("doc").agg(F.collect_set("at").alias("repeated")))


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with passages deleted that an earlier document holds too.

    A passage is a block of whole lines with ``min_words`` or more in all, next
    to each other in both documents but for blank lines, which are deleted with
    it. Earlier means a smaller doc_id. Documents of which no word is left are
    dropped; null, empty and blank texts stay as
    they are. Rows that repeat an id and its text count as one document and get
    the same result. Columns are those of ``docs``.
    """
    cuts = repeated_lines(docs, min_words).select(F.col("doc.doc_id").alias("cut id"), F.col("doc.text_key").alias("cut key"), "repeated")
    kept = F.expr("array_join(filter(split(text, '\\n'), (line, i) -> not array_contains(repeated, i)), '\\n')")
    columns = docs.columns
    return (docs.join(cuts, F.expr("doc_id <=> `cut id` and xxhash64(text) = `cut key`"), "left")
            .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept))
            .where(F.col("repeated").isNull() | F.col("text").rlike(r"\S")).select(*columns))
