"""What the random field, the alignment and the packer add, on rows made up here."""

from __future__ import annotations

import random
import string

from tarmac.llm import line_dedup, packing, secret_scan, toxicity

WORDS = ["river", "stone", "window", "yellow", "garden", "quiet", "market", "simple", "travel", "winter"]


def prose(draw: random.Random, n: int = 12) -> str:
    """Plain words with now and then a number, an address or a version."""
    plain = [draw.choice(WORDS) for _ in range(n)]
    odd = [f"{draw.randint(10, 250)}.{draw.randint(0, 255)}.{draw.randint(100, 255)}.{draw.randint(100, 255)}", f"mail.{draw.randint(10, 99)}@post{draw.randint(1, 9)}.example.com",
           f"call +1 (555) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}", f"release-{draw.randint(2000, 2030)}.{draw.randint(10, 99)}.1"]
    return " ".join([*plain, draw.choice(odd), *plain[:3]])


def test_the_model_finds_secrets_that_no_pattern_covers(spark):
    """Made-up keys: the patterns teach hexadecimal tokens, the unseen texts hold other names and alphabets."""
    draw = random.Random(4)
    key = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    rows = [(k, f'{prose(draw)} token = "{key("0123456789abcdef", 40)}" {prose(draw)}') for k in range(200)] + [(k, prose(draw)) for k in range(200, 500)]
    field = secret_scan.fit_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    planted = [key(string.ascii_letters + string.digits, 36) for _ in range(100)]
    texts = [f'{prose(draw)} credential = "{s}" {prose(draw)}' for s in planted]
    assert not any(secret_scan.base_spans(t) for t in texts)
    found = [[t[a:b] for a, _, b in secret_scan.all_spans(t, field)[1]] for t in texts]
    assert sum(s in spans for s, spans in zip(planted, found)) >= 80
    clean = [prose(draw) for _ in range(500)]
    assert sum(bool(secret_scan.all_spans(t, field)[1]) for t in clean) <= 5
    # Pattern spans stay as they are, whatever the model says.
    assert all(secret_scan.all_spans(t, field)[0] == secret_scan.base_spans(t) for _, t in rows[:50])


def test_the_model_reads_texts_without_numbers(spark):
    """Made-up keys of letters alone, in texts without a digit."""
    draw = random.Random(6)
    plain = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    key = lambda n: "".join(draw.choice(string.ascii_letters) for _ in range(n))
    rows = [(k, f'{plain(12)} token = "{key(36)}" {plain(12)}') for k in range(200)] + [(k, plain(25)) for k in range(200, 500)]
    field = secret_scan.fit_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    planted = [key(36) for _ in range(100)]
    texts = [f'{plain(12)} credential = "{s}" {plain(12)}' for s in planted]
    found = [[t[a:b] for a, _, b in secret_scan.all_spans(t, field)[1]] for t in texts]
    assert sum(s in spans for s, spans in zip(planted, found)) >= 80
    assert sum(bool(secret_scan.all_spans(plain(25), field)[1]) for _ in range(500)) <= 5


def test_long_texts_full_of_numbers_are_learned_from_whole():
    text = "".join(f"part {k:05}-{k * 7919:012} " for k in range(3000)) + 'token = "0123456789abcdef0123"'
    rows = list(secret_scan.training_windows(text))
    assert len(rows) > 3000 and secret_scan.BEGIN in rows[-1][1]
    assert len(secret_scan.disguised(text, secret_scan.base_spans(text))) == len(text)


def test_alignment_decides_what_is_deleted(spark, monkeypatch):
    draw = random.Random(6)
    passages = ["\n".join(" ".join(draw.choice(WORDS) + str(draw.random()) for _ in range(20)) for _ in range(3)) for _ in range(3)]
    rows = [(0, "\n".join(passages)), (1, "\n".join(["start", *passages[::-1], "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(line_dedup.without_repeated_passages(docs).collect()) == {0: rows[0][1], 1: "start\nend"}
    lines = [[{"rank": i, "at": i, "hash": hash(line), "words": 20} for i, line in enumerate(t.split("\n"))] for _, t in rows]
    shared = [{"start": 1, "end": 3, "their_start": 6, "their_end": 8}, {"start": 7, "end": 9, "their_start": 0, "their_end": 2}]
    assert set(line_dedup._passages(lines[1], lines[0], shared, 50)) >= {1, 2, 3, 7, 8, 9}
    monkeypatch.setattr(line_dedup, "patience_blocks", lambda a, b: [])
    assert line_dedup._passages(lines[1], lines[0], shared, 50) == []


def test_packing_keeps_large_ids_beside_null_ones(spark):
    ids = [None, 2**53 + 1, 2**53 + 3, 7]
    rows = packing.pack(spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] for r in rows), key=str) == sorted(ids, key=str)
    assert sorted(r["offset"] for r in rows) == [0, 10, 20, 30]


def test_short_and_very_long_terms_enter_the_lexicon(spark):
    """Made-up terms: one of three letters, one of 50; a harmless word that starts alike is no match."""
    draw = random.Random(9)
    rows = [(f"{prose(draw)} {draw.choice(['zog', 'x' * 50])} {draw.random()}", 1) for _ in range(60)] + [(f"{prose(draw)} {draw.random()}", 0) for _ in range(200)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert terms["zog"] is False and any(t.startswith("xxxx") for t in terms)
    automaton = toxicity.LexiconAutomaton(terms)
    assert automaton.match("zog") == automaton.match("x" * 50) == toxicity.EXACT and not automaton.match("zogra") and not automaton.match("fog")
