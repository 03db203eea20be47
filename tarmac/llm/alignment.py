"""How two tokenizers cut the same texts: token groups, and how often two tokens meet.

Copies are frequent, so texts are first grouped by their full wording; each
distinct text is tokenised and aligned once, and counts with the number of its
copies. Corpus-wide counts of linked token pairs then go back to the texts they
came from, and from there to the documents.

Texts travel in portions of a few megabytes. A portion keeps each pair of tokens
once, so what is exchanged grows with the number of different pairs in a portion
and not with the number of tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.pretokens import ByteLevelBPE, parts, words
from tarmac.llm.storage import stored

PORTION_CHARS = 2 << 20
# Words that a Python worker remembers, at most; then it starts afresh.
REMEMBERED = 80_000


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B).

    Both see a space before the text. No token of either crosses the borders
    between words, so each distinct word is encoded and aligned once.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece

        self.a = ByteLevelBPE(tokenizer_json).tokenizer
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces of the SentencePiece model must not reach across spaces")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        vocabulary = {i: t for t, i in self.a.get_vocab().items()}
        self.a_size = max(vocabulary) + 1
        # A token of a byte-level vocabulary has one character for each byte.
        self.a_lengths = np.array([len(vocabulary.get(i, "")) for i in range(self.a_size)])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        # Ids in writing with what follows them: A ids inside and at the end of a group, then B ids.
        self.written = [f"{i}{sign}" for size, signs in ((self.a_size, ",|"), (len(pieces), ",;")) for sign in signs for i in range(size)]
        self.written_lengths = np.array([len(w) for w in self.written])
        self.known: dict[str, tuple | None] = {}

    def _b_ids(self, lines: list[str]) -> list[list[int]]:
        """B's ids of each line; a space at a line's very end, or alone, is a token too."""
        start = self.b.encode("x")
        return [self.b.encode("x ")[len(start) :] if not line else ids for line, ids in zip(lines, self.b.encode(lines, num_threads=1))]

    def _learn(self, new: list[str], together: int = 200) -> None:
        """Align each word, with a space before it; None if B changes its characters."""
        # A word that ends with white space could share a token with the space behind it.
        lines = [[w] for w in new if not w or w[-1].isspace()]
        regular = [w for w in new if w and not w[-1].isspace()]
        lines += [regular[k : k + together] for k in range(0, len(regular), together)]
        joined = [" ".join(line) for line in lines]
        a = [c.ids for c in self.a.encode_batch_fast([" " + j for j in joined], add_special_tokens=False)]
        right, others = [], []
        for line, text, a_ids, b_ids in zip(lines, joined, a, self._b_ids(joined)):
            if b"".join([self.b_bytes[i] for i in b_ids]) == (" " + text).encode():
                right.append((line, a_ids, b_ids))
            elif len(line) > 1:
                others += line
            else:
                self.known[line[0]] = None
        if right:
            self._align([w for line, _, _ in right for w in line], *(np.array([i for row in right for i in row[k]]) for k in (1, 2)))
        if others:
            self._learn(others, together=1)

    def _align(self, found: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Remember for each word: A tokens, B tokens, groups, the groups in writing, and the linked pairs as 64-bit a * size of B + b."""
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends, times = np.unique(np.concatenate([a_ends, b_ends]), return_counts=True)
        pairs = a[np.searchsorted(a_ends, ends)] * len(self.b_bytes) + b[np.searchsorted(b_ends, ends)]
        shared = ends[times == 2]
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + self.a_size * np.isin(a_ends, shared, assume_unique=True)
        codes[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * self.a_size + len(self.b_bytes) * np.isin(b_ends, shared, assume_unique=True)
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in found])
        cuts = [np.searchsorted(x, word_ends, "right") for x in (a_ends, b_ends, shared, ends)]
        signs = np.cumsum(self.written_lengths[codes])[cuts[0] + cuts[1] - 1]
        counts = [np.diff(c, prepend=0).tolist() for c in cuts[:3]]
        bounds = [[0, *c.tolist()] for c in (signs, cuts[3] * 8)]
        pairs = pairs.tobytes()
        for k, word in enumerate(found):
            self.known[word] = (counts[0][k], counts[1][k], counts[2][k], text[bounds[0][k] : bounds[0][k + 1]], pairs[bounds[1][k] : bounds[1][k + 1]])

    def learn(self, texts: list[str]) -> None:
        """Align the new words of some texts in one go, which is faster than text by text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {w for t in texts for w in _words(" " + t) if w not in self.known}
        if new:
            self._learn(list(new))

    def aligned(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray] | None:
        """Numbers of A tokens, B tokens and groups, the groups' SHA-256, the distinct linked pairs and their numbers.

        None if B's tokens do not give the text back.
        """
        digest, totals, links, before = hashlib.sha256(), np.zeros(3, np.int64), [], ""
        for part in parts(" " + text):
            found = _words(part)
            try:
                rows = [self.known[w] for w in found]
            except KeyError:
                self._learn(list({w for w in found if w not in self.known}))
                rows = [self.known[w] for w in found]
            if None in rows:
                return None
            a, b, groups, written, pairs = zip(*rows)
            totals += (sum(a), sum(b), sum(groups))
            written = before + "".join(written)
            digest.update(written[:-1].encode())
            before = written[-1]
            links.append(np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True))
        pairs, counts = links[0] if len(links) == 1 else _summed(*map(np.concatenate, zip(*links)))
        return *totals.tolist(), digest.hexdigest(), pairs, counts


def _words(part: str) -> list[str]:
    """The words of a part that starts with a space, each without the space before it."""
    first, *others = words(part)
    return [first[1:], *others] if first else others


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    distinct, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, at, values)
    return distinct, sums


def few(texts: pa.Array, max_chars: int = 1 << 18) -> Iterator[list[tuple[int, str]]]:
    """Texts of a column with their row numbers, in groups of about ``max_chars``."""
    group, chars = [], 0
    for k, text in enumerate(texts):
        group.append((k, text.as_py()))
        chars += len(group[-1][1])
        if chars >= max_chars:
            yield group
            group, chars = [], 0
    if group:
        yield group


_ALIGNERS: dict[int, Aligner] = {}

# Arrow sorts the fields of a structure by name.
_PORTION = ("portion long, pairs array<long>, pair_links array<long>, texts array<struct<digest: binary, groups_sha256: string, "
            "n_a: long, n_b: long, n_groups: long, n_pairs: long>>, links binary")
_MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _portions(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Align distinct texts (digest, text, copies); one row for every few megabytes of text."""
    task, made, chars, held = TaskContext.get().partitionId(), 0, 0, []

    def row() -> pa.RecordBatch:
        pairs, at = np.unique(np.concatenate([r[-2] for r, _, _ in held]), return_inverse=True)
        counts = np.concatenate([r[-1] for r, _, _ in held])
        weighted = np.zeros(len(pairs), np.int64)
        np.add.at(weighted, at, counts * np.repeat([copies for _, _, copies in held], [len(r[-1]) for r, _, _ in held]))
        links = zstandard.compress(np.concatenate([at, counts]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)
        texts = [dict(zip(("digest", "n_a", "n_b", "n_groups", "groups_sha256", "n_pairs"), (digest, *r[:4], len(r[-1])))) for r, digest, _ in held]
        return pa.RecordBatch.from_pydict({"portion": [task << 32 | made], "pairs": [pairs], "pair_links": [weighted], "texts": [texts], "links": [links]})

    for batch in batches:
        for texts in few(batch.column(1)):
            aligner.learn([text for _, text in texts if len(text) <= PORTION_CHARS])
            for k, text in texts:
                found = aligner.aligned(text)
                if found:
                    held.append((found, batch.column(0)[k].as_py(), batch.column(2)[k].as_py()))
                    chars += len(text)
                if chars >= PORTION_CHARS:
                    yield row()
                    made, chars, held = made + 1, 0, []
    if held:
        yield row()


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text of a portion, the sums over its links, from the corpus-wide counts of the portion's pairs."""
    for batch in batches:
        for k in range(len(batch)):
            counts, best = (batch.column(c)[k].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in ("counts", "best"))
            row = {c: batch.column(c)[k].as_py() for c in ("texts", "links")}
            links = np.frombuffer(zstandard.decompress(row["links"]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
            at, n = np.split(links, 2)
            starts = np.cumsum([0, *(t["n_pairs"] for t in row["texts"])])[:-1]
            sums = {"n_links": n, "n_best": n * best[at], "count_sum": n * counts[at]}
            columns = {k: [t[k] for t in row["texts"]] for k in ("digest", "n_a", "n_b", "n_groups", "groups_sha256")}
            columns |= {k: np.add.reduceat(v, starts) for k, v in sums.items()}
            yield pa.RecordBatch.from_pydict({k.split()[0]: columns[k.split()[0]] for k in _MEASURES.split(", ")})


def pair_counts(portions: DataFrame, b_size: int) -> DataFrame:
    """Per pair of tokens: its links in the whole corpus, and whether no other A token has more with that B token."""
    counts = portions.select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("p")).groupBy("p.pairs").agg(F.sum("p.pair_links").alias("count"))
    # A B token has at most as many pairs as A has tokens.
    same_b = Window.partitionBy(F.col("pairs") % b_size)
    return counts.select(F.col("pairs").alias("pair"), "count", (F.col("count") == F.max("count").over(same_b)).alias("best"))


def aligned_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): how its tokens by A and by B relate.

    Columns: n_a, n_b, n_groups (stretches between places where tokens of both
    end), n_links (overlapping A-B pairs), n_best (links whose pair is the most
    frequent of its B token in the corpus, ties included), count_sum (the
    corpus-wide counts of all links) and groups_sha256.

    Null and empty texts, and texts that B's tokens do not give back, have no
    tokens: zeros and an empty string, and no part in the counts. Texts of any
    length are aligned whole. Repeated rows each count. Other columns of
    ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches):
        key = hash(shared.value)
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*shared.value)
        return _portions(batches, _ALIGNERS[key])

    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    portions = stored(distinct.select(F.unhex(F.sha2("text", 256)).alias("digest"), "text", "copies").mapInArrow(align, _PORTION), "alignment")
    counts = pair_counts(portions, len(Aligner(*shared.value).b_bytes))
    found = (portions.select("portion", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
             .groupBy("portion").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("c"))
             .select("portion", F.col("c.count").alias("counts"), F.col("c.best").alias("best")))
    measures = portions.select("portion", "texts", "links").join(found, "portion").drop("portion").mapInArrow(_measured, _MEASURES)
    # Spark splits the documents of a text with very many copies among tasks.
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return (docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).join(measures, "digest", "left")
            .select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
