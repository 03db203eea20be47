"""Token counts that merge only what is not a whole token.

Most pre-tokens of ordinary text are single entries of the vocabulary. Which
entries encode alone as exactly one token is proven once, before the job; the
job then counts such pre-tokens by looking them up, and runs the merges of the
tokenizer only for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import pyarrow as pa

from tarmac.llm.pretokens import ByteLevelBPE, parts, words

# Words that a Python worker remembers, at most; then it starts afresh.
REMEMBERED = 500_000


def whole_tokens(tokenizer_json: str) -> list[str]:
    """The strings of the vocabulary that the tokenizer encodes as one token when they stand alone."""
    tokenizer = ByteLevelBPE(tokenizer_json).tokenizer
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    coded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [s for s, i, c in zip(strings, ids, coded) if c.ids == [i]]


class TokenCounter:
    """Counts the tokens that the tokenizer gives for whole texts, without begin or end tokens."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        self.bpe = ByteLevelBPE(tokenizer_json)
        self.whole = frozenset(whole)
        self._start()

    def _start(self) -> None:
        # By word, without the space before it.
        self.known = {s[1:]: 1 for s in self.whole if s[0] == " "}

    def _count_pretokens(self, pretokens: list[str]) -> int:
        total = len(pretokens)
        for p in pretokens:
            if p not in self.whole:
                total += len(self.bpe.merged(p)) - 1
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(a in text for a in self.bpe.added):
            return len(self.bpe.tokenizer.encode(text, add_special_tokens=False).ids)
        total = 0
        for part in parts(text):
            cut, (first, *others) = self.bpe.cutter(part), words(part)
            counts = list(map(self.known.get, others))
            if None in counts:
                if len(self.known) > REMEMBERED:
                    self._start()
                new = {w for w, n in zip(others, counts) if n is None}
                self.known.update([(w, self._count_pretokens(cut(" " + w))) for w in new])
                counts = [self.known[w] if n is None else n for w, n in zip(others, counts)]
            total += sum(counts) + self._count_pretokens(cut(first))
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens, and over_limit: more than ``limit`` tokens.

    Counts whole texts, of any length; null and empty ones have no tokens.
    Strings of added tokens inside a text count as the tokenizer's library
    takes them by default. Columns of these three names are replaced; repeated
    rows stay as they are.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def count(texts: pa.Array) -> pa.Array:
        key = hash(shared.value[0])
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(*shared.value)
        return pa.array([_COUNTERS[key].count(t.as_py()) for t in texts], pa.int64())

    counted = docs.withColumn("n_tokens", F.arrow_udf(count, "long").asNondeterministic()("text"))
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "over_limit": F.col("n_tokens") > limit})
