"""Best-fit packing of documents into sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

CAPACITIES = (2048, 4096, 8192, 16384, 32768)
# Cost of a sequence in tokens: its length, a fixed part, and attention, which
# doubles the cost of each token at this length.
FIXED_COST = 64
ATTENTION_LENGTH = 131_072
PIECES_PER_GROUP = 20_000


def best_fit(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """Bin of each piece, and capacity of each bin; pieces come longest first.

    A piece goes to the open bin it fills best. Without one, a bin is opened of
    the size that costs least for each token it can still be filled with. In
    the end every bin shrinks to the smallest size that holds its contents.
    """
    left = sum(lengths)
    space: list[tuple[int, int]] = []
    used: list[int] = []
    bins = []
    for length in lengths:
        k = bisect_left(space, (length, -1))
        if k < len(space):
            room, number = space.pop(k)
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: ((c + FIXED_COST + c * c / ATTENTION_LENGTH) / min(c, left), c))
            number = len(used)
            used.append(0)
        used[number] += length
        bins.append(number)
        left -= length
        if room > length:
            insort(space, (room - length, number))
    return bins, [next(c for c in capacities if c >= n) for n in used]


def pack(docs: DataFrame, length: Column | None = None, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Place every document in a sequence; one row per document or piece of one.

    ``length`` is the token count of a document. It defaults to the bytes of
    ``text`` and one end token, the exact count for byte-level models. Documents
    longer than the largest capacity are cut into pieces. Returns bin_id,
    capacity, offset (in the sequence), doc_id, start (in the document) and
    length. Null and empty texts hold just the end token; a null or
    non-positive ``length`` leaves the document out. Pieces are dealt at random
    into groups of about 20,000, each packed by one task.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if length is None else length
    pieces = stored(
        docs.select("doc_id", tokens.cast("long").alias("tokens")).where("tokens > 0")
        .select("doc_id", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {largest}L)")).alias("start"))
        .select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(largest)).alias("length")), "packing")
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths, filled, offsets = group["length"].to_pylist(), defaultdict(int), []
        bins, sizes = best_fit(lengths, capacities)
        for number, length in zip(bins, lengths):
            offsets.append(filled[number])
            filled[number] += length
        first = group["part"][0].as_py() << 32
        return pa.table({"bin_id": [first + b for b in bins], "capacity": [sizes[b] for b in bins], "offset": offsets,
                         **{c: group[c] for c in ("doc_id", "start", "length")}})

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return (pieces.withColumn("part", part).groupBy("part")
            .applyInArrow(place, "bin_id long, capacity long, offset long, doc_id long, start long, length long"))
