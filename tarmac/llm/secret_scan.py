"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find keys with a known form. The random field reads every token of
a text, and tags each as beginning a secret, inside one, or outside. It learns
from texts where the patterns mark the secrets, but sees them disguised: without
the keyword, prefix or alphabet that gives them away to a pattern. Shape,
neighbouring words and features of the file must carry the decision, so it finds
secrets that no pattern covers.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A text without any of these cannot match ASSIGN.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "model")

_DIGITS = re.compile("[0-9]+")
_RUN = re.compile(r"[A-Za-z0-9+/_=.-]*")
_PLAIN = re.compile(r".{1,200}\S*", re.S)
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
MIN_RUN = 12
AROUND = 40
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
FEATURES = 1 << 14
# Stretches of each sort that the random field learns from, at most: with secrets or without, around a number or not.
FIT_WINDOWS = 3000
# Longer windows are learned from in pieces of so many tokens.
PIECE = 48


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) that the patterns find, in order."""
    low = text.lower()
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if any(k in low for k in KEYWORDS) else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def windows(text: str) -> list[tuple[int, int]]:
    """Stretches around each run of key-like characters with a digit, where secrets are most easily mistaken."""
    found: list[tuple[int, int]] = []
    end = 0
    for digits in _DIGITS.finditer(text):
        if digits.start() < end:
            continue
        start = digits.start()
        while start > end and _RUN.fullmatch(text, start - 1, start):
            start -= 1
        end = _RUN.match(text, digits.start()).end()
        if end - start >= MIN_RUN:
            found.append((max(0, start - AROUND), end + AROUND // 2))
    return found


def _shape(token: str) -> str:
    if not token.isalnum():
        return token
    digit = not token.isalpha() and any(c.isdigit() for c in token)
    kinds = ("d" if digit else "") + ("u" if token != token.lower() else "") + ("l" if token != token.upper() else "")
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) if digit else 0
    return f"{kinds}{min(len(token) // 4, 8)}{min(turns, 3)}"


def stretches(text: str) -> Iterator[tuple[int, int, bool]]:
    """Stretches that cover the whole text, and whether each is around a run with a digit."""
    done = 0
    for start, end in [*windows(text), (len(text), None)]:
        yield from ((*m.span(), False) for m in _PLAIN.finditer(text, done, max(done, start)))
        if end:
            yield start, end, True
            done = end


class _Known(dict):
    """Results of a function of short texts, kept for those seen last."""

    def __init__(self, result: Callable[[str], bytes]):
        self.result = result

    def __missing__(self, text: str) -> bytes:
        found = self.result(text)
        if len(text) <= 64:
            if len(self) >= 200_000:
                self.clear()
            self[text] = found
        return found


def _packed(word: str) -> bytes:
    """Hashes of a word's shape, its name and its kind, 21 bits each."""
    shape = _shape(word) if word else "edge"
    parts = (shape, "word " + (word.lower() if len(word) <= 12 else "long"), "kind " + shape[:2])
    return sum(_hash(part) << 21 * k for k, part in enumerate(parts)).to_bytes(8, "little")


@functools.lru_cache(10_000)
def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=4).digest(), "little") >> 11


_WORDS = _Known(_packed)


def token_features(text: str, file: str) -> np.ndarray:
    """Six hashed features of each token: its shape alone, after and before another, the words before it, and its kind in such a file."""
    packed = np.frombuffer(b"".join([_WORDS[""] * 2, *map(_WORDS.__getitem__, _TOKEN.findall(text)), _WORDS[""]]), "<u8")
    shape, name, kind = (packed >> np.uint64(21 * k) & np.uint64((1 << 21) - 1) for k in range(3))
    here, before, none = shape[2:-1], name[1:-2], np.uint64(0)
    pairs = [(here, none), (shape[1:-2], here), (here, shape[3:]), (before, none), (name[:-3], before), (np.uint64(_hash("file " + file)), kind[2:-1])]
    found = np.empty((len(packed) - 3, len(pairs)), np.int32)
    for k, (a, b) in enumerate(pairs):
        mixed = (a + np.uint64((k + 1) << 21)) * np.uint64(0x9E3779B97F4A7C15 >> 24) + b * np.uint64(0xC2B2AE3D27D4EB4F >> 24)
        found[:, k] = (mixed ^ mixed >> np.uint64(29)) & np.uint64(FEATURES - 1)
    return found


def file_kind(text: str) -> str:
    """Features of the whole text: its length, and whether many lines set a value."""
    return f"{len(text).bit_length() // 3}{min(3, 8 * text.count('=') // (text.count(chr(10)) + 1))}"


@dataclass
class RandomField:
    """Weights of features per tag, and of each tag after another."""

    emission: np.ndarray
    transition: np.ndarray

    def tag(self, features: np.ndarray) -> np.ndarray:
        """The most likely tags, by Viterbi."""
        tags = np.full(len(features), OUTSIDE, np.int8)
        scores = np.zeros((len(features), 3))
        for column in features.T:
            scores += self.emission[column]
        doubtful = np.flatnonzero(np.diff(np.concatenate([[False], self._doubtful(scores), [False]])))
        for start, end in doubtful.reshape(-1, 2).tolist():
            # With the token behind, which is outside.
            tags[start : end + 1] = self._path(scores[start : end + 1].tolist())
        return tags

    def _doubtful(self, scores: np.ndarray) -> np.ndarray:
        """Which tokens could be in a secret at all.

        The end of a secret, from any of its tokens on, must score no less than
        the same tokens outside; where the largest gain possible is negative,
        the most likely tag is outside.
        """
        t = self.transition
        enter = (t[:, :2] - np.minimum(t[:, 2:], t[OUTSIDE, OUTSIDE])).max()
        leave = max(0.0, (t[:2, [BEGIN, OUTSIDE]] - t[OUTSIDE, [BEGIN, OUTSIDE]]).max())
        gains = np.concatenate([[0.0], np.cumsum(scores[:, :2].max(axis=1) - scores[:, OUTSIDE] + enter)])
        return np.maximum.accumulate(gains[:0:-1])[::-1] - gains[:-1] + leave >= -1e-6

    def _path(self, scores: list[list[float]]) -> list[int]:
        (bb, bi, bo), (ib, ii, io), (ob, _, oo) = self.transition.tolist()
        # Scores of the best paths that end with each tag; the token before is outside.
        b, i, o = -1e9, -1e9, 0.0
        back = bytearray()
        for to_b, to_i, to_o in scores:
            p, q, r = b + bb, i + ib, o + ob
            x, step = (p, 0) if p >= q and p >= r else (q, 9) if q >= r else (r, 18)
            p, q = b + bi, i + ii
            y, step = (p, step) if p >= q else (q, step + 3)
            p, q, r = b + bo, i + io, o + oo
            z, step = (r, step + 2) if r >= p and r >= q else (p, step) if p >= q else (q, step + 1)
            b, i, o = x + to_b, y + to_i, z + to_o
            back.append(step)
        tag, tags = max(range(3), key=(b, i, o).__getitem__), []
        for step in reversed(back):
            tags.append(tag)
            tag = (step // 9, step // 3 % 3, step % 3)[tag]
        return tags[::-1]


def fit_field(windows: list[list[list[int]]], tags: list[list[int]], rounds: int = 60) -> RandomField:
    """Maximum likelihood with a small L2 penalty, by forward-backward over all windows at once."""
    field = RandomField(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    field.transition[OUTSIDE, INSIDE] = -1e9
    if not windows:
        field.emission[:, OUTSIDE] = 1.0
        return field
    width = max(map(len, windows))
    x = np.full((len(windows), width, len(windows[0][0])), 0)
    y = np.full((len(windows), width), -1)
    for k, (f, t) in enumerate(zip(windows, tags)):
        x[k, : len(f)], y[k, : len(t)] = f, t
    real = y >= 0
    truth = np.eye(3)[np.maximum(y, 0)] * real[:, :, None]
    pairs = np.einsum("sli,slj->ij", truth[:, :-1], truth[:, 1:])
    speed_e, speed_t = np.full((FEATURES, 3), 1e-3), np.full((3, 3), 1e-3)
    for _ in range(rounds):
        scores = field.emission[x].sum(axis=2)
        step = np.exp(field.transition)
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] * [1, 0, 1]
        for k in range(1, width):
            ahead[:, k] = np.where(real[:, k, None], (ahead[:, k - 1] @ step) * scores[:, k], ahead[:, k - 1])
            ahead[:, k] /= ahead[:, k].sum(axis=1, keepdims=True)
        for k in range(width - 2, -1, -1):
            behind[:, k] = np.where(real[:, k + 1, None], (scores[:, k + 1] * behind[:, k + 1]) @ step.T, 1.0)
            behind[:, k] /= behind[:, k].sum(axis=1, keepdims=True)
        single = ahead * behind
        single /= single.sum(axis=2, keepdims=True)
        double = ahead[:, :-1, :, None] * step * (scores * behind)[:, 1:, None, :]
        double /= np.maximum(double.sum(axis=(2, 3), keepdims=True), 1e-300)
        miss = (truth - single) * real[:, :, None]
        slope = np.column_stack([np.bincount(x.ravel(), np.repeat(miss[:, :, t].ravel(), x.shape[2]), FEATURES) for t in range(3)]) - 0.1 * field.emission
        turn = pairs - (double * real[:, 1:, None, None]).sum(axis=(0, 1))
        turn[OUTSIDE, INSIDE] = 0
        speed_e += slope**2
        speed_t += turn**2
        field.emission += 0.5 * slope / np.sqrt(speed_e)
        field.transition += 0.5 * turn / np.sqrt(speed_t)
    return field


def disguised(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every letter of its secrets and their keywords changed for another, of either case."""
    out, end = [], 0
    for start, _, stop in spans:
        start = max(start, end)
        draw = random.Random(text[start:stop])
        out += [text[end:start], *(draw.choice(string.ascii_letters) if c.isalpha() else c for c in text[start:stop])]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def training_windows(text: str) -> Iterator[tuple[list[list[int]], list[int], bool]]:
    """Features of disguised stretches of a text, the tags that the patterns give the real ones, and whether they are around a run with a digit.

    Of the stretches with neither such a run nor a secret, the one with the least hash stands for all.
    """
    base = base_spans(text)
    secrets = [(ASSIGN.match(text, a).start(2) if kind == 0 else a, b) for a, kind, b in base]
    text = disguised(text, base)
    file, first, plain = file_kind(text), 0, []
    chosen = []
    for start, end, run in stretches(text):
        while first < len(secrets) and secrets[first][1] <= start:
            first += 1
        near = list(itertools.takewhile(lambda s: s[0] < end, itertools.islice(secrets, first, None)))
        if run or near:
            chosen.append((start, end, run, near))
        else:
            plain.append((zlib.crc32(text[start:end].encode()), start, end))
    if plain:
        chosen.insert(0, (*min(plain)[1:], False, []))
    for start, end, run, near in chosen:
        spans = [m.span() for m in _TOKEN.finditer(text, start, min(end, len(text)))]
        features = token_features(text[start:end], file).tolist()
        inside = [next((s for s in near if s[0] < b and a < s[1]), None) for a, b in spans]
        tags = [OUTSIDE if s is None else INSIDE if k and inside[k - 1] == s else BEGIN for k, s in enumerate(inside)]
        for k in range(0, len(tags), PIECE):
            yield features[k : k + PIECE], tags[k : k + PIECE], run


def all_spans(text: str, field: RandomField) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The pattern spans, and these with what the model adds outside them."""
    base = base_spans(text)
    tags = field.tag(token_features(text, file_kind(text)))
    if BEGIN not in tags:
        return base, base
    added, first, spans = set(), 0, [m.span() for m in _TOKEN.finditer(text)]
    for k, tag in enumerate(tags):
        if tag == BEGIN:
            last = k
            while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                last += 1
            a, b = spans[k][0], spans[last][1]
            while first < len(base) and base[first][2] <= a:
                first += 1
            if b - a >= MIN_RUN and not any(x < b and a < y for x, _, y in itertools.takewhile(lambda s: s[0] < b, itertools.islice(base, first, None))):
                added.add((a, 3, b))
    return base, sorted([*base, *added])


def fit_secrets(docs: DataFrame, max_windows: int = FIT_WINDOWS) -> RandomField:
    """Learn the random field from at most ``max_windows`` stretches of each sort: with secrets or without, around a number or not.

    Every text is read; stretches are picked by a hash of what they show.
    """
    def gather(batches):
        for batch in batches:
            every = (row for text in batch.column(0) for row in training_windows(text.as_py() or ""))
            while rows := list(itertools.islice(every, 1000)):
                yield pa.record_batch([pa.array([r[0] for r in rows], pa.list_(pa.list_(pa.int32()))), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                                       pa.array([r[2] for r in rows])], names=["features", "tags", "run"])

    windows = (docs.select("text").mapInArrow(gather, "features array<array<int>>, tags array<int>, run boolean")
               .withColumn("secret", F.array_contains("tags", BEGIN)).withColumn("key", F.xxhash64("features", "tags")))
    rank = F.row_number().over(Window.partitionBy("secret", "run").orderBy("key", "features"))
    found = windows.withColumn("rank", rank).where(F.col("rank") <= max_windows).orderBy("secret", "run", "rank").select("features", "tags").collect()
    return fit_field([r["features"] for r in found], [r["tags"] for r in found])


def find_secrets(docs: DataFrame, field: RandomField, column: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each text: an array of (kind, start, end); kind `model` marks what the patterns do not cover.

    Positions are code points, ends exclusive, in order of start, then kind.
    Null and empty texts have none. A column named ``column`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t.as_py() or "", field)[1]] for t in texts], kind)

    return docs.withColumn(column, F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")("text"))
