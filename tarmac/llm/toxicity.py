"""Toxicity scores from a learned lexicon, matched by Levenshtein automata.

The lexicon holds words, and stems that take many endings, which labelled toxic
documents use far more often than others. It forms a trie; intersecting the
trie with the automaton of all spellings within one edit gives a matcher that
reads each word once and mostly stops after a few letters. Every match is
judged in its context window, so that quoted or reported insults count apart
from direct ones, and a logistic regression turns the counts into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

WORD = re.compile(r"\w+")
QUOTES = re.compile("[\"«»“”„]")
# Words that report what somebody else said.
REPORTED = frozenset("said says wrote called quote quoted dit écrit sagte schrieb nannte dijo escribió llamó".split())
WINDOW = 6
MIN_STEM, MAX_STEM = 4, 40
# Labelled documents that the lexicon and the weights are learned from, at most.
FIT_ROWS = 20_000
EXACT, MISSPELLED = 2, 1


class LexiconAutomaton:
    """The lexicon's trie crossed with a Levenshtein automaton of one edit.

    A state is the set of (trie node, edits so far) that the letters read so
    far can lead to; states and their transitions are built when first met.
    """

    def __init__(self, terms: dict[str, bool]):
        """``terms``: each term, and whether words may go on after it."""
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[bool, int]] = {}
        for term, is_stem in terms.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = (is_stem, len(term))
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.found: list[int] = []
        self.sure: list[bool] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set) -> int:
        places = set(places)
        for node, edits in list(places):
            if not edits:  # a letter left out
                places |= {(child, 1) for child in self.children[node].values()}
        key = frozenset(places)
        if key not in self.numbers:
            ends = [(edits, *self.ends[node]) for node, edits in key if node in self.ends]
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            self.sure.append(any(not edits and is_stem for edits, is_stem, _ in ends))
            self.found.append(EXACT if any(not e[0] for e in ends) else MISSPELLED if any(e[2] >= 5 for e in ends) else 0)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    after.add((child, edits))
                elif not edits:
                    after.add((child, 1))
            if not edits:
                after.add((node, 1))
        self.steps[state][letter] = self._state(after) if after else -1
        return self.steps[state][letter]

    def match(self, word: str) -> int:
        """EXACT, MISSPELLED or 0."""
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                return 0
            if self.sure[state]:
                return EXACT
        return self.found[state]


def context_counts(text: str, automaton: LexiconAutomaton) -> list[float]:
    """Matches by kind and context: direct and quoted, each exact and misspelled; clusters; share of words."""
    counts = [0.0] * 6
    words = WORD.findall(text.lower())
    found = {w: kind for w in set(words) if (kind := automaton.match(w))}
    if not found:
        return counts
    places = [i for i, w in enumerate(words) if w in found]
    quotes = []
    if QUOTES.search(text):
        inside = 0
        for piece in QUOTES.split(text.lower()):
            quotes += [inside] * len(WORD.findall(piece))
            inside ^= 1
    for k, i in enumerate(places):
        quoted = bool(quotes and i < len(quotes) and quotes[i]) or not REPORTED.isdisjoint(words[max(0, i - WINDOW) : i])
        counts[2 * quoted + (found[words[i]] == MISSPELLED)] += 1
        counts[4] += k > 0 and i - places[k - 1] <= WINDOW
    counts[5] = len(places) / len(words)
    return [*np.log1p(counts[:5]), counts[5]]


@dataclass
class ToxicityModel:
    terms: dict[str, bool]
    weights: np.ndarray
    _automaton: LexiconAutomaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"terms": self.terms, "weights": self.weights, "_automaton": None}

    def counts(self, texts: pa.Array) -> np.ndarray:
        if self._automaton is None:
            self._automaton = LexiconAutomaton(self.terms)
        return np.array([context_counts(t.as_py() or "", self._automaton) for t in texts]).reshape(len(texts), 6)

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with the probability of a toxic text; a column of that name is replaced."""
        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            x = self.counts(texts)
            return pa.array(1 / (1 + np.exp(-(self.weights[0] + x @ self.weights[1:]))))

        return docs.withColumn(column, probability("text"))


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Intercept and weights of an L2-regularised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn_lexicon(sample: DataFrame) -> dict[str, bool]:
    """Terms that mark toxic texts in ``sample`` (text, label), and whether each is a stem.

    A term qualifies when so one-sided a use is very unlikely by chance. A stem
    is kept when it covers more texts than any single longer form. Words shorter
    than a stem count whole; of very long ones, stems have up to 40 letters.
    """
    toxic, rows = sample.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == rows:
        return {}
    words = (sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
             .where("word != ''")
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("seen")))
    starts = F.explode(F.expr(f"transform(sequence(least({MIN_STEM}, length(word)), least({MAX_STEM}, length(word))), n -> struct(substring(word, 1, n) as start, n = length(word) as whole))"))
    share = toxic / rows
    found = (words.select("toxic", "seen", starts.alias("s")).groupBy("s.start")
             .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"), F.max(F.struct("toxic", "s.whole")).alias("top"))
             .where(f"toxic * ln(toxic / seen / {share}) >= 12 and toxic >= 0.7 * seen")
             .collect())
    terms: dict[str, bool] = {}
    support = {r["start"]: r["toxic"] for r in found}
    longer: dict[str, int] = {}
    for term, n in support.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), n)
    for term in sorted(support, key=len):
        if longer.get(term, 0) < support[term] and not any(terms.get(term[:k]) for k in range(MIN_STEM, len(term))):
            terms[term] = len(term) == MAX_STEM or len(term) >= MIN_STEM and longer.get(term, 0) > 0
    return terms


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn toxic (1) against other (0) texts from ``labels`` (doc_id, label).

    Learns from at most ``max_rows`` labelled documents, picked by a hash of
    their doc_id; equal texts count once, with the highest of their labels. Null labels and unknown ids are left
    out. With labels of one kind only, every text gets the same score.
    """
    labels = labels.toDF("label_id", "label").where("label is not null and label_id is not null")
    picked = labels.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), F.expr("doc_id = label_id"))
                    .groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("label").alias("label")), "toxicity")
    model = ToxicityModel(learn_lexicon(sample), np.zeros(7))

    @F.arrow_udf("array<double>")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(model.counts(texts).tolist(), pa.list_(pa.float64()))

    rows = sample.select(counts("text"), F.col("label").cast("double")).collect()
    if rows:
        model.weights = logistic_fit(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))
    return model
