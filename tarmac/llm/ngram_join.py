"""Near-duplicate documents: an exact n-gram Jaccard join by vertical partitioning.

All n-grams stand in one global order, rare ones first. That order is cut into
fragments; for each candidate pair the overlap is counted in every fragment on
its own and the counts are summed, which gives the exact intersection.

Two sets whose similarity reaches the threshold share an n-gram among the first
fifth of either set in the global order, so only those are exchanged to find
candidates. Documents with equal sets form one class and are compared once.
Candidates are formed in two passes, which keeps a large group of copies from
turning into all its pairs: every class first meets one central class per
shared n-gram; then only classes that are still in different groups are paired.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored, temporary_tables
from tarmac.llm.text import distinct_per_text, list_column, ngram_hashes, slices, word_hashes
from tarmac.session import bounded_broadcast

FRAGMENTS = 8
SKETCH_WORDS = 16
# The common n-grams that go to the end of the global order. Any order gives
# the same result; this many keep the lists of shared n-grams short.
COMMON_NGRAMS = 100_000


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams found in many documents, rarest first, from counts over all documents.

    Each task reports n-grams that it saw in four documents or more of a batch
    and in at least one of 2,500; the reports are summed.
    """
    def count(batches):
        for batch in batches:
            found = [distinct_per_text(*ngram_hashes(*word_hashes(part), n))[1] for part in slices(batch.column(0))]
            if found:
                gram, times = np.unique(np.concatenate(found), return_counts=True)
                often = times >= max(4, batch.num_rows // 2500)
                yield pa.record_batch([gram[often].view(np.int64), times[often]], names=["gram", "times"])

    top = (docs.select("text").mapInArrow(count, "gram long, times long")
           .groupBy("gram").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "gram").limit(COMMON_NGRAMS).toPandas())
    return top["gram"].to_numpy(np.int64)[::-1].view(np.uint64)


def _ordered(text: np.ndarray, gram: np.ndarray, common: np.ndarray):
    """Sort each text's n-grams by the global order; also tells which are common."""
    by_value = np.argsort(common)
    at = np.minimum(np.searchsorted(common, gram, sorter=by_value), len(common) - 1) if len(common) else None
    is_common = common[by_value[at]] == gram if at is not None else np.zeros(len(gram), bool)
    place = gram.copy()
    if is_common.any():
        place[is_common] = by_value[at[is_common]].astype(np.uint64)
    order = np.lexsort((place, is_common, text))
    return text[order], gram[order], is_common[order]


def _profile_udf(common, n: int):
    """Per text: set size, two hashes of the set, a parity sketch, and its first n-grams, rare and common ones apart."""
    fields = ", ".join(f"s{i}: long" for i in range(SKETCH_WORDS))

    @F.arrow_udf(f"struct<size: long, set_id: long, check: long, centre: long, sketch: struct<{fields}>, rare: array<long>, common: array<long>>")
    def profile(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            text, gram, is_common = _ordered(*distinct_per_text(*ngram_hashes(*word_hashes(part), n)), common.value)
            size = np.bincount(text, minlength=part.n)
            start = np.cumsum(size) - size
            filled = size > 0
            sums = np.zeros((2, part.n), np.uint64)
            if len(gram):
                sums[0, filled] = np.add.reduceat(gram, start[filled])
                sums[1, filled] = np.add.reduceat(gram * gram, start[filled])
            # Texts made mostly of common n-grams are the likely centre of their group.
            own = size - np.bincount(text[is_common], minlength=part.n)
            centre = (own * 32767 // np.maximum(size, 1)).astype(np.uint64) << np.uint64(48) | sums[0] >> np.uint64(16)
            bits = 64 * SKETCH_WORDS
            parity = np.bincount(text * bits + (gram >> np.uint64(20)).astype(np.int64) % bits, minlength=part.n * bits) % 2
            sketch = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(part.n, SKETCH_WORDS)
            head = np.arange(len(text)) - start[text] <= size[text] // 5
            heads = [list_column(text[rows], gram[rows].view(np.int64), part.n) for rows in (head & ~is_common, head & is_common)]
            out.append(pa.StructArray.from_arrays(
                [pa.array(size), pa.array(sums[0].view(np.int64), mask=~filled), pa.array(sums[1].view(np.int64)),
                 pa.array(centre.view(np.int64)),
                 pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(s)) for s in sketch.T], [f"s{i}" for i in range(SKETCH_WORDS)]),
                 *heads],
                ["size", "set_id", "check", "centre", "sketch", "rare", "common"]))
        return pa.concat_arrays(out)

    return profile


def _fragment_udf(common, n: int):
    """Per text: its n-grams cut into the fragments of the global order."""
    @F.arrow_udf("array<array<long>>")
    def fragments(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            text, gram, is_common = _ordered(*distinct_per_text(*ngram_hashes(*word_hashes(part), n)), common.value)
            cut = np.where(is_common, FRAGMENTS - 1, (gram >> np.uint64(32)).astype(np.int64) * (FRAGMENTS - 1) >> 32)
            inner = list_column(text * FRAGMENTS + cut, gram.view(np.int64), part.n * FRAGMENTS)
            out.append(pa.ListArray.from_arrays(pa.array(np.arange(part.n + 1) * FRAGMENTS, pa.int32()), inner))
        return pa.concat_arrays(out)

    return fragments


def _may_link(a: str, b: str):
    """A bound no linked pair breaks: sizes, and differences seen in the parity sketches.

    Similarity of 0.8 or more allows at most a ninth of both sizes together to
    differ; the sketches never show more differences than there are.
    """
    seen = " + ".join(f"bit_count({a}.sketch.s{i} ^ {b}.sketch.s{i})" for i in range(SKETCH_WORDS))
    return F.expr(f"5 * {a}.size >= 4 * {b}.size and 5 * {b}.size >= 4 * {a}.size and 9 * ({seen}) <= {a}.size + {b}.size")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, fragments) -> DataFrame:
    """The candidate pairs (a, b) of classes whose similarity is 0.8 or more.

    Overlaps are counted fragment by fragment and summed per pair. Only the
    texts of classes that stand in a pair are read again.
    """
    def overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
        # Each side's n-grams go to its pairs; those are few and move, the lists
        # of classes without a pair left do not. Rows that repeat an id and its
        # text count once.
        side = lambda s: pairs.join(parts.toDF(s, "fragment", f"grams_{s}"), s)
        return (side("a").join(side("b").select("a", "b", "fragment", "grams_b"), ["a", "b", "fragment"])
                .select("a", "b", "size_a", "size_b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"),
                        F.size("grams_a").alias("in_a"), F.size("grams_b").alias("in_b")).distinct())

    with temporary_tables(docs.sparkSession, "ngram-join") as keep:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        one_each = keep(classes.join(wanted, "set_id").select("set_id", "member.doc_id", "member.text_key"))
        texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        parts = keep(
            texts.join(bounded_broadcast(one_each, 2_000_000).toDF("set_id", "id", "key"), F.expr("doc_id <=> id and text_key = key"))
            .select("set_id", F.posexplode(fragments("text")).alias("fragment", "grams")).where("size(grams) > 0"))

        # Sketches say little about long texts. One fragment shows most of their
        # false pairs: even if all else were shared, the overlap would not do.
        refuted = (overlaps(pairs.where(f"size_a >= {64 * SKETCH_WORDS}"), parts.where("fragment = 0"))
                   .where("9 * (shared + least(size_a - in_a, size_b - in_b)) < 4 * (size_a + size_b)").select("a", "b"))
        left = keep(pairs.join(refuted, ["a", "b"], "left_anti"))
        return stored(overlaps(left, parts).groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
                      .where("9 * shared >= 4 * (size_a + size_b)").select("a", "b"), "ngram-join")


def _shared_heads(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """N-grams at the head of two classes or more: (gram, set_id, hub), with one class as the hub of each n-gram.

    A rare n-gram is in few texts. A common one may be in a third of all, so
    its hub is found by partial aggregation; there is a bounded number of those.
    """
    by_gram = Window.partitionBy("gram")
    rare = (profiles.select(F.explode("rare").alias("gram"), "set_id")
            .select("gram", "set_id", F.min("set_id").over(by_gram).alias("hub"), F.max("set_id").over(by_gram).alias("other"))
            .where("hub < other").drop("other"))
    in_common = profiles.select(F.explode("common").alias("gram"), "set_id", "centre")
    hubs = (in_common.groupBy("gram").agg(F.min("centre").alias("centre"), F.min("set_id").alias("a"), F.max("set_id").alias("b"))
            .where("a < b").join(classes.select("centre", F.col("set_id").alias("hub")), "centre").select("gram", "hub"))
    return rare.union(in_common.select("gram", "set_id").join(F.broadcast(hubs), "gram")).distinct()


def _grouped(docs: DataFrame, n: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, size of its set, and the first document of its group."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_ngrams(docs, n))
    with temporary_tables(spark, "ngram-join") as keep:
        profiles = keep(docs.select("doc_id", F.xxhash64("text").alias("text_key"), _profile_udf(common, n)("text").alias("p"))
                        .select("doc_id", "text_key", "p.*"))
        rows = stored(profiles.select("doc_id", "text_key", "size", "set_id"), "ngram-join")
        classes = stored(
            profiles.where("size > 0").groupBy("set_id")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("member"), F.min("size").alias("size"),
                 F.min("centre").alias("centre"), F.first("sketch").alias("sketch")), "ngram-join")
        heads = stored(_shared_heads(profiles, classes), "ngram-join")

    def candidates(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where(_may_link("x", "y")).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"),
                                                          F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b")).distinct(), "ngram-join")

    c = classes.select("set_id", "size", "sketch")
    to_hub = heads.where("set_id != hub").select("set_id", "hub").distinct()
    pairs = candidates(to_hub.join(c.alias("x"), "set_id").join(c.alias("y"), F.expr("hub = y.set_id")))
    links = _verified(pairs, classes, docs, _fragment_udf(common, n))

    # Then all pairs that share an n-gram and are not yet connected.
    groups = stored(connected_components(links), "ngram-join")
    heads = (heads.join(groups, heads.set_id == groups.node, "left")
             .select("gram", "set_id", F.coalesce("component", "set_id").alias("component")))
    open_grams = heads.groupBy("gram").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("gram")
    rest = stored(heads.join(open_grams, "gram").join(c, "set_id"), "ngram-join")
    pairs = candidates(rest.alias("x").join(rest.alias("y"), F.expr("x.gram = y.gram and x.set_id < y.set_id and x.component != y.component")
                                            & _may_link("x", "y")))
    links = links.union(_verified(pairs, classes, docs, _fragment_udf(common, n)))

    groups = connected_components(links)
    members = (classes.join(groups, classes.set_id == groups.node, "left")
               .select("set_id", "member", F.coalesce("component", "set_id").alias("component")))
    first = members.groupBy("component").agg(F.min("member").alias("first"))
    return (rows.join(members.join(first, "component").select("set_id", "first"), "set_id", "left").drop("set_id"))


def near_duplicate_groups(docs: DataFrame, n: int = 5) -> DataFrame:
    """Each document with the size of its n-gram set and its group of near-duplicates.

    Two documents link when their sets of ``n``-word n-grams have a Jaccard
    similarity of 0.8 or more; a group is what links connect. Returns one row
    per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    of the group). A text of fewer than ``n`` words is one n-gram. Null, empty
    and blank texts have no n-grams and stand alone. Repeated rows, and rows
    that share a doc_id, are compared like any others. Other columns are not
    read. 64-bit hashes stand for n-grams, so two different ones are taken for
    equal with negligible chance.
    """
    return _grouped(docs, n).select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, n: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that repeat an id and its text, one stays. Documents without words
    all stay. Columns are those of ``docs``.
    """
    kept = (_grouped(docs, n).where("size = 0 or (doc_id <=> first.doc_id and text_key = first.text_key)")
            .select(F.col("doc_id").alias("kept id"), F.col("text_key").alias("kept key")).distinct())
    return (docs.withColumn("kept text", F.xxhash64("text"))
            .join(bounded_broadcast(kept, 2_000_000), F.expr("doc_id <=> `kept id` and `kept text` = `kept key`"), "left_semi")
            .dropDuplicates(["doc_id", "kept text"]).select(*docs.columns))
