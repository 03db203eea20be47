"""Vectorised words, n-grams and hashes over Arrow string columns.

Used inside Arrow UDFs: a batch of texts is handled as one byte buffer, so the
work per word is a few NumPy operations and no Python objects. Words are the
runs between ASCII white space, with A-Z lower-cased; 64-bit hashes stand for
words and n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LETTERS = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTE >= 128)
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


class Slice(NamedTuple):
    """Some consecutive texts of a batch: their bytes, and where each starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into pieces of about ``max_bytes``; null counts as empty.

    Keeps temporary arrays small whatever the batch holds. A text longer than
    the bound is a piece of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_hashes(part: Slice, ignore_signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Per word, in order: the position of its text in the slice, and its hash.

    With ``ignore_signs``, ASCII punctuation separates words like white space.
    """
    low = _LOWER[part.data]
    inside = _LETTERS[low] if ignore_signs else ~_IS_SPACE[low]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = part.bounds[:-1][part.bounds[:-1] < len(low)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    letters = low[inside]
    at = (np.cumsum(inside) - 1)[starts]
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    return np.searchsorted(part.bounds, starts, "right") - 1, mix(np.add.reduceat(BYTE_CODE[letters] * powers[place], at))


def ngram_hashes(text: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of each text, in order; a shorter text is one n-gram of all its words."""
    if not len(word):
        return text, word
    long_text = text[: -(n - 1) or None] == text[n - 1 :] if len(word) >= n else np.empty(0, bool)
    total = np.zeros(len(long_text), np.uint64)
    for k in range(n if len(long_text) else 0):
        total += word[k : k + len(long_text)] * _STEP[k]
    owners, first, counts = np.unique(text, return_index=True, return_counts=True)
    short = counts < n
    owners, first, counts = owners[short], first[short], counts[short]
    whole = counts.astype(np.uint64)
    for k in range(n - 1):
        has = counts > k
        whole[has] += word[first[has] + k] * _STEP[k]
    return (np.concatenate([text[: len(long_text)][long_text], owners]),
            mix(np.concatenate([total[long_text], whole])))


def distinct_per_text(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by text and value, and keep each pair once."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def list_column(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """A list column of ``n`` rows from values sorted by their row number."""
    ends = np.cumsum(np.bincount(owner, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))
