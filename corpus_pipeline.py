"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps; its result is
stored before the next one starts, so a stage can be run again on its own. All
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, line_dedup, ngram_join, packing, quality, token_counts, tokens
from tarmac.llm.storage import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels in ``folder``."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").select("doc_id", "quality"))
    return model.score(docs, "quality score").where("`quality score` >= 0.3").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete long passages that an earlier document holds, and bring the length column up to date."""
    kept = line_dedup.without_repeated_passages(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark in ``folder``."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents, each with an end token, in training sequences."""
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), tokens.standard_tokenizer())
    return packing.pack(counted, F.col("n_tokens") + 1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
