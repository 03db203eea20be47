"""Merkle fingerprints: a tree of hashes over sections, paragraphs and phrases.

Paragraphs are lines. Each is cut into phrases of about eight words, and
paragraphs are grouped into sections; both kinds of border depend on the text
around them alone, so an edit changes the branches above it and no others.
Equal roots mean equal texts, and walking down from two different roots leads
to the paragraphs that differ.

A fingerprint is the root (32 hexadecimal digits), then for sections, for
paragraphs and for phrases the hashes in order (8 digits each); sections and
paragraphs also give the number of their children (8 digits more).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm.text import BASE, BYTE_CODE, Slice, mix, slices

_SPACE, _LINE_END = 32, 10
PHRASE_WORDS = 8
SECTION_PARAGRAPHS = 8


def _fold(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of values; runs begin at ``starts``."""
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    return mix(np.add.reduceat(values * powers[place], starts) + lengths.astype(np.uint64))


def _tree(part: Slice) -> list[tuple[np.ndarray, np.ndarray]]:
    """For phrases, paragraphs and sections: their hashes, and where each starts among the level below."""
    codes, data = BYTE_CODE[part.data], part.data
    texts = np.unique(part.bounds[:-1][np.diff(part.bounds) > 0])
    after_space = np.flatnonzero(data == _SPACE) + 1
    lines = np.union1d(texts, np.flatnonzero(data == _LINE_END) + 1)
    lines = lines[lines < len(data)]
    # A phrase ends after a word whose last letters say so.
    last = np.zeros(len(after_space), np.uint64)
    begin = part.bounds[np.searchsorted(part.bounds, after_space - 1, "right") - 1]
    for k in range(2, 6):
        last += np.where(after_space - k >= begin, codes[after_space - k] * np.uint64(2 * k + 1), np.uint64(0))
    cuts = after_space[mix(last) % np.uint64(PHRASE_WORDS) == 0]
    phrases = np.union1d(lines, cuts[cuts < len(data)])
    phrase_hash = _fold(codes, phrases)
    paragraphs = np.searchsorted(phrases, lines)
    paragraph_hash = _fold(phrase_hash, paragraphs)
    ends = np.flatnonzero(paragraph_hash % np.uint64(SECTION_PARAGRAPHS) == 0) + 1
    sections = np.union1d(np.searchsorted(lines, texts), ends[ends < len(lines)])
    return [(phrase_hash, phrases), (paragraph_hash, paragraphs), (_fold(paragraph_hash, sections), sections)]


def _hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of every text; null counts as empty."""
    out = []
    for part in slices(texts):
        if not len(part.data):
            out += [f"{hashlib.blake2b(digest_size=16).hexdigest()}///"] * part.n
            continue
        (phrase, phrases), (paragraph, paragraphs), (section, sections) = _tree(part)
        count = lambda starts, n: np.diff(np.append(starts, n))
        wide_s = np.column_stack([section >> np.uint64(32), count(sections, len(paragraph))]).astype(np.uint32)
        wide_p = np.column_stack([paragraph >> np.uint64(32), count(paragraphs, len(phrase))]).astype(np.uint32)
        at_phrase = np.searchsorted(phrases, part.bounds)
        at_paragraph = np.searchsorted(paragraphs, at_phrase)
        at_section = np.searchsorted(sections, at_paragraph)
        for k in range(part.n):
            (p0, p1), (g0, g1), (s0, s1) = at_phrase[k : k + 2], at_paragraph[k : k + 2], at_section[k : k + 2]
            root = hashlib.blake2b(section[s0:s1].tobytes(), digest_size=16).hexdigest()
            out.append(f"{root}/{_hex(wide_s[s0:s1])}/{_hex(wide_p[g0:g1])}/{_hex(phrase[p0:p1] >> np.uint64(32))}")
    return pa.array(out, pa.string())


def _level(fingerprint: str, level: int) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint.split("/")[level]), ">u4")


def likeness(a: str, b: str) -> float:
    """Share of phrases that two texts have in common, from their fingerprints: 0 to 1."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = np.unique(_level(a, 3)), np.unique(_level(b, 3))
    return 2 * len(np.intersect1d(x, y, assume_unique=True)) / (len(x) + len(y))


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs (lines) of ``a`` that ``b`` does not have.

    Walks down from the root and opens only sections that differ.
    """
    if a[:32] == b[:32]:
        return []
    sections, paragraphs = _level(a, 1).reshape(-1, 2), _level(a, 2).reshape(-1, 2)[:, 0]
    same_section, same = set(_level(b, 1)[::2].tolist()), set(_level(b, 2)[::2].tolist())
    starts = np.cumsum(sections[:, 1]) - sections[:, 1]
    return [int(i) for (value, n), start in zip(sections, starts) if int(value) not in same_section
            for i in range(start, start + n) if int(paragraphs[i]) not in same]


def fingerprint_column(text: str):
    """Column expression: the fingerprint of a text column."""
    return F.arrow_udf(fingerprints, "string")(text)


def likeness_column(a: str, b: str):
    """Column expression: the likeness of two fingerprint columns."""
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([likeness(i.as_py(), j.as_py()) for i, j in zip(x, y)], pa.float64())

    return F.arrow_udf(compare, "double")(a, b)
