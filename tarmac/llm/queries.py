"""Named queries over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import alignment, decontamination, hard_negatives, licenses, line_dedup, ngram_join, packing, quality, secret_scan, token_counts, tokens, toxicity
from tarmac.llm.storage import read_table
from tarmac.session import fresh_dir


def _fold(folds: int):
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of 5-word shingles and its near-duplicate group."""
    return ngram_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out).select("doc_id", "toxic"))
    return (model.score(docs.select("doc_id", "text"))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = quality.fit_quality(docs, labels.where(~held_out).select("doc_id", "quality"))
    return (model.score(docs.select("doc_id", "text"))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item and the share."""
    return decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, less passages of 50 words or more that an earlier document holds."""
    return line_dedup.without_repeated_passages(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, with an end token, placed in training sequences of 2,048 to 32,768 tokens."""
    docs = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokens.standard_tokenizer())
    return packing.pack(docs, F.col("n_tokens") + 1)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return each one's position, length and checksum."""
    path = fresh_dir(spark, "tokens")
    tokens.write_tokens(read_table(spark, folder, "documents"), path, tokens.standard_tokenizer(), end_id=2)
    return tokens.token_digests(spark, path)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its license and wording differences."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts and a digest of the secrets by pattern, and all spans found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_secrets(docs)).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(joined(F.filter("secrets", lambda s: s.kind != "model")), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size in bytes and tokens, and whether it exceeds 512 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokens.standard_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its byte-level BPE tokens relate to its SentencePiece tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return alignment.aligned_documents(read_table(spark, folder, "documents"), tokens.standard_tokenizer(), pieces)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three hard negatives for each of five positives of every 50th vector.

    The label of every seventh vector is moved on by one first, which stands for wrong labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", label.alias("label"), hard_negatives.whole_numbers("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
