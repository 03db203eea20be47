"""Token-id files: each document compressed on its own with one shared dictionary.

Documents are written in ascending doc_id order as blocks of zstandard frames.
Every block carries the doc_ids, the byte offset and the token count of its
frames, so one short document can be read by opening its block's index and
decompressing a single frame. The dictionary, trained on serialized ids, makes
frames of a few hundred bytes compress well; its hash is kept in every block.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.pretokens import ByteLevelBPE, words

# Pre-tokens that a Python worker remembers, at most, besides those of its latest texts.
REMEMBERED = 500_000
# Texts encoded together: the more, the more words they share.
GROUP_BYTES = 16 << 20
JOINED_WORDS = 5000
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_DOCS = 1000
BLOCK_IDS = 1 << 20


# White space of any kind, at least what the tokenizer takes for it.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def _joined(codes: pa.Array, which: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The values ``which`` of ``codes`` in a row, joined to one value between each two of ``cuts``."""
    row = codes.take(which)
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(row).to_numpy(), dtype=np.int64)])
    return pa.Array.from_buffers(row.type, len(cuts) - 1, [None, pa.py_buffer(offsets[cuts]), row.buffers()[2] or pa.py_buffer(b"")])


class WordEncoder:
    """Byte-level BPE that cuts each distinct word of a group of texts once, and merges each distinct pre-token once.

    Gives the ids that the tokenizer's library gives for the whole text, added
    tokens included.
    """

    def __init__(self, tokenizer_json: str):
        self.bpe = ByteLevelBPE(tokenizer_json)
        self.dtype = np.dtype("<u2" if max(self.bpe.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        # Serialized ids by pre-token.
        self.known: dict[str, bytes] = {}

    def _serialized(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _pretokens(self, pretokens: list[str]) -> pa.Array:
        """The serialized ids of distinct pre-tokens."""
        codes = list(map(self.known.get, pretokens))
        for k, code in enumerate(codes):
            if code is None:
                codes[k] = self._serialized([t.id for t in self.bpe.merged(pretokens[k])])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update(zip(pretokens, codes))
        return pa.array(codes, pa.large_binary())

    def _words(self, words: pa.Array, n_regular: int) -> pa.Array:
        """The serialized ids of words, each with a space before it; those from ``n_regular`` on are cut alone."""
        lines = np.unique([*range(0, n_regular, JOINED_WORDS), *range(n_regular, len(words) + 1)])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(lines, pa.int32()), words), " ")
        coded = pa.concat_arrays([pa.array(self.bpe.cutter(line.as_py())(" " + line.as_py()), pa.string()) for line in joined]).dictionary_encode()
        ends = np.cumsum(pc.utf8_length(coded.dictionary).to_numpy()[coded.indices.to_numpy()])
        cuts = np.searchsorted(ends, np.cumsum(pc.utf8_length(words).to_numpy() + 1)) + 1
        return _joined(self._pretokens(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices, np.concatenate([[0], cuts]))

    def _texts(self, split: pa.ListArray) -> pa.Array:
        """The serialized ids of texts, given as lists of words; a first word has no space before it."""
        cuts = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        # White space at the end of a word could share a token with the space behind it.
        loose = pc.match_substring_regex(coded.dictionary, f"(^|{_SPACE})$").to_numpy(zero_copy_only=False)
        order = np.argsort(loose, kind="stable")
        which = np.argsort(order)[coded.indices.to_numpy()]
        which[cuts[:-1]] = len(order) + np.arange(len(split))
        firsts = self.bpe.tokenizer.encode_batch_fast(pc.list_element(split, 0).to_pylist(), add_special_tokens=False)
        codes = [self._words(coded.dictionary.take(order), len(order) - int(loose.sum())), pa.array([self._serialized(c.ids) for c in firsts], pa.large_binary())]
        return _joined(pa.concat_arrays(codes), pa.array(which), cuts)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The serialized ids of each text; null texts count as empty."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "").cast(pa.string())
        # Where white space comes before a space, or an added token may be, a text is not simply cut at its spaces.
        odd = pc.match_substring_regex(texts, "|".join([f"{_SPACE} ", *map(re.escape, self.bpe.added)])).to_numpy(zero_copy_only=False)
        coded = np.empty(len(texts), object)
        if not odd.all():
            coded[~odd] = self._texts(pc.split_pattern(texts.filter(pa.array(~odd)), " ")).to_pylist()
        if odd.any():
            split = [[t] if any(a in t for a in self.bpe.added) else words(t) for t in texts.filter(pa.array(odd)).to_pylist()]
            coded[odd] = self._texts(pa.array(split, pa.list_(pa.string()))).to_pylist()
        return coded.tolist()


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder for a tokenizer; its cache outlives a task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def _groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Texts of a batch in groups of about ``GROUP_BYTES``, with the position of the first."""
    group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // GROUP_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:end]


def standard_tokenizer() -> str:
    """The tokenizer of the named queries in JSON form, from $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for short id arrays; the samples themselves where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id``, and write the files under ``path``.

    Null texts count as empty; rows with equal doc_ids follow each other,
    ordered by a hash of the text; null doc_ids come first. Other columns are
    not read. The dictionary is trained on at most ``DICTIONARY_DOCS``
    documents, picked by a hash of the doc_id.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def serialize(batches):
        for batch in batches:
            for _, texts in _groups(batch.column(0)):
                yield pa.record_batch([encoder(shared.value).encode(texts)], names=["ids"])

    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(DICTIONARY_DOCS).distinct()
    samples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text").mapInArrow(serialize, "ids binary").collect()
    dictionary = train_dictionary(sorted(bytes(r[0]) for r in samples))
    digest = hashlib.sha256(dictionary).hexdigest()
    dtype = encoder(tokenizer_json).dtype
    spark.createDataFrame([(digest, bytearray(dictionary), dtype.str)], "dictionary_hash string, data binary, dtype string").write.parquet(f"{path}/dictionary")
    end = np.array([end_id], dtype).tobytes()

    def blocks(batches):
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        shard, block, held, n_ids = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            ids, frames, counts = zip(*held)
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            present = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "dictionary_hash": digest, "n_ids": int(sum(counts)),
                "least_id": min(present, default=None), "largest_id": max(present, default=None),
                "doc_ids": list(ids), "offsets": offsets.tolist(), "counts": list(counts), "frames": b"".join(frames)}], schema=BLOCKS)

        for batch in batches:
            ids = batch.column(0)
            for first, texts in _groups(batch.column(1)):
                for k, coded in enumerate(encoder(shared.value).encode(texts)):
                    coded += end
                    held.append((ids[first + k].as_py(), press.compress(coded), len(coded) // dtype.itemsize))
                    n_ids += held[-1][2]
                    if n_ids >= BLOCK_IDS:
                        yield flush()
                        block, held, n_ids = block + 1, [], 0
        if held:
            yield flush()

    # By range, so that the files follow each other in doc_id order.
    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(blocks, BLOCKS_DDL).write.parquet(f"{path}/blocks"))


BLOCKS_DDL = ("shard int, block int, dictionary_hash string, n_ids long, least_id long, largest_id long, "
              "doc_ids array<long>, offsets array<long>, counts array<long>, frames binary")
BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()), ("n_ids", pa.int64()),
                    ("least_id", pa.int64()), ("largest_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("offsets", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("frames", pa.binary())])


def _dictionary_of(spark: SparkSession, path: str) -> tuple[bytes, np.dtype]:
    digest, data, dtype = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(data).hexdigest() != digest:
        raise ValueError(f"the dictionary under {path} does not have its hash")
    return bytes(data), np.dtype(dtype)


def block_starts(blocks: DataFrame) -> DataFrame:
    """Columns (shard, block, start): the number of ids in all earlier blocks."""
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    return (blocks.select("shard", "block", before(Window.partitionBy("shard").orderBy("block")).alias("inner_start"))
            .join(F.broadcast(shards), "shard").select("shard", "block", (F.col("shard_start") + F.col("inner_start")).alias("start")))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` is the number of ids before the document; the checksum covers its
    ids as little-endian unsigned 32-bit integers.
    """
    dictionary, dtype = _dictionary_of(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")

    def digests(batches):
        expand = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                cuts, frames = row["offsets"], row["frames"]
                sums = [zlib.crc32(np.frombuffer(expand.decompress(frames[a:b]), dtype).astype("<u4").tobytes()) for a, b in zip(cuts, cuts[1:])]
                counts = np.array(row["counts"], np.int64)
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), row["start"] + np.cumsum(counts) - counts, counts,
                                       pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("shard", "block", "doc_ids", "offsets", "counts", "frames").join(F.broadcast(block_starts(blocks)), ["shard", "block"])
            .mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of the documents with this doc_id; opens only blocks that may hold it, and one frame each."""
    dictionary, dtype = _dictionary_of(spark, path)
    frames = (spark.read.parquet(f"{path}/blocks").where((F.col("least_id") <= doc_id) & (F.col("largest_id") >= doc_id))
              .select("frames", F.posexplode("doc_ids").alias("at", "id"), "offsets").where(F.col("id") == doc_id)
              .select(F.expr("substring(frames, int(offsets[at]) + 1, int(offsets[at + 1] - offsets[at]))")).collect())
    expand = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    return [np.frombuffer(expand.decompress(bytes(f[0])), dtype).tolist() for f in frames]
