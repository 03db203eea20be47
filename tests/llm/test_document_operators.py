"""The document operators on small rows made up here: odd texts, ties, copies and empty tables."""

from __future__ import annotations

import os
import random
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import (decontamination, fingerprint, licenses, line_dedup, ngram_join, packing, quality, queries, secret_scan, text,
                        tokens, toxicity)
from tarmac.llm.components import connected_components
from tarmac.session import fresh_dir

SCHEMA = "doc_id long, text string, score string, set_id long"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeiou") for _ in range(draw.randint(2, 9))) for _ in range(n))


# Made-up texts: null, empty, blank, one word, very long, repeated and near copies.
BASE = words(1, 200)
TEXTS = [None, "", " \n\t", "word", BASE, BASE, BASE.replace(" ", "  ").upper(), BASE + " more", words(2, 30_000),
         "one two three", "One  two\nthree", words(3, 60) + "\n" + words(4, 60), words(5, 20) + "\n" + words(4, 60)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "taken", 1) for i, t in enumerate(TEXTS)]
    # A null id, a repeated row, and an id with two texts; two columns have names the operators use.
    return spark.createDataFrame([*rows, (None, "lost id", None, None), rows[4], (3, "another text", "x", 2)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_groups(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, t in rows:
        w = [x.lower() for x in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], len(s), lowest[g]) for r, s, g in zip(rows, sets, group)), key=str)


def test_near_duplicate_groups_match_brute_force(spark, odd, empty):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    edited = BASE.split()
    rows += [(100 + k, " ".join(edited[: 10 * k] + ["edit"] + edited[10 * k + 1 :])) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect()), key=str)
    assert got == brute_groups(rows)
    assert ngram_join.near_duplicate_groups(empty).count() == 0
    kept = [r.doc_id for r in ngram_join.without_near_duplicates(docs).collect()]
    assert kept.count(4) == 1 and not {5, 6, 7, *range(100, 112)} & set(kept) and {0, 1, 2, 8} <= set(kept)


def test_components_of_a_chain_and_a_star(spark, empty):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (101, 100)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_passages_are_removed_from_the_later_document(odd, empty):
    out = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(odd).collect() if r.text is not None}
    assert out[11] == TEXTS[11] and out[12] == words(5, 20)
    assert 4 in out and 5 not in out and out[1] == "" and out[9] == "one two three"
    assert line_dedup.without_repeated_passages(empty).columns == odd.columns


def test_passages_go_on_after_blank_lines(spark):
    a, b, c = (words(k, 30) for k in (20, 21, 22))
    texts = ["\n\n".join([a, b, c]), "\n".join(["start", "", a, "", " ", b, c, "", "end"]), "\n\n" + "\n\n\n".join([a, b, c]) + "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(line_dedup.without_repeated_passages(docs).collect()) == {0: texts[0], 1: "start\n\n\nend"}


def test_every_passage_of_any_earlier_document_is_removed(spark):
    lines = [words(k, 20) for k in range(30, 34)]
    texts = ["\n".join([*lines[:2], "between", *lines[2:]]), "\n".join(lines), "\n".join([*lines, "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(line_dedup.without_repeated_passages(docs).collect()) == {0: texts[0], 1: texts[1], 2: "end"}
    # Few different lines in any order, against a comparison of all runs of all documents.
    draw = random.Random(8)
    known = [words(k, k % 4 + 1) for k in range(8)]
    texts = [[draw.choice(known) for _ in range(draw.randint(1, 9))] for _ in range(60)]
    runs = lambda t: {(i, k): tuple(t[i:k]) for k in range(len(t) + 1) for i in range(k) if len(" ".join(t[i:k]).split()) >= 9}
    expected, held = {}, set()
    for n, t in enumerate(texts):
        cut = {at for (i, k), run in runs(t).items() if run in held for at in range(i, k)}
        held |= set(runs(t).values())
        if len(cut) < len(t):
            expected[n] = "\n".join(line for at, line in enumerate(t) if at not in cut)
    docs = spark.createDataFrame([(n, "\n".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    assert dict(line_dedup.without_repeated_passages(docs, 9).collect()) == expected
    assert sum(map(len, expected.values())) < sum(len("\n".join(t)) for t in texts)


def test_patience_blocks_align_equal_runs():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.randint(0, 12) for _ in range(draw.randint(0, 15))] for _ in range(2))
        blocks = line_dedup.patience_blocks(a, b)
        assert all(a[x : x + n] == b[y : y + n] for x, y, n in blocks)
        assert all(x + n <= u and y + n <= v for (x, y, n), (u, v, _) in zip(blocks, blocks[1:]))
    assert line_dedup.patience_blocks([1, 2, 3, 4], [9, 2, 3, 8]) == [(1, 1, 2)]


def test_leaks_are_found_when_reordered(spark, odd, empty):
    item = words(9, 40).split()
    moved = " ".join([*item[20:], "other", *item[:20]]).upper().replace(" ", ", ")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, words(10, 30))], "item_id long, text string")
    docs = odd.union(spark.createDataFrame([(50, words(11, 500) + " " + moved, "", 0), (51, " ".join(item[:12]), "", 0)], SCHEMA))
    assert [(r.doc_id, r.item_id, r.share) for r in decontamination.leaked_items(docs, benchmark).collect()] == [(50, 1, 1.0)]
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - 1
    assert decontamination.leaked_items(empty, benchmark).count() == 0
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_packing_places_every_byte_once(odd, empty):
    bins: dict = {}
    rows = packing.pack(odd, capacities=(64, 256, 1024)).collect()
    for r in rows:
        bins.setdefault((r.bin_id, r.capacity), []).append((r.offset, r.length))
    for (_, capacity), parts in bins.items():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
        assert capacity == min(c for c in (64, 256, 1024) if c >= ends[-1])
    assert sum(r.length for r in rows) == sum(len((r.text or "").encode()) + 1 for r in odd.collect())
    assert packing.pack(empty).count() == 0


def test_sequences_are_filled_with_tokens(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    coded = tokens.WordEncoder(tokenizer()).encode([r.text or "" for r in odd.collect()])
    expected = sorted(len(ids) // 2 + 1 for ids in coded)
    for packed in (queries.packed_sequences(spark, str(tmp_path)), corpus_pipeline.pack_sequences(spark, odd, str(tmp_path))):
        by_doc: dict = {}
        for r in packed.collect():
            by_doc.setdefault(r.doc_id, []).append(r.length)
        assert sum(map(sum, by_doc.values())) == sum(expected) and by_doc[9] == [len(coded[9]) // 2 + 1]


def test_fingerprints_show_equality_and_edits(odd):
    lines = [words(k, 25) for k in range(40)]
    a = "\n".join(lines)
    b = "\n".join([*lines[:7], "new line", *lines[8:]])
    alone = [fingerprint.fingerprints(pa.array([t], pa.string()))[0].as_py() for t in (a, b, None, "")]
    assert fingerprint.fingerprints(pa.array([b, a, "", None, a])).to_pylist() == [alone[1], alone[0], alone[2], alone[2], alone[0]]
    assert fingerprint.changed_paragraphs(alone[0], alone[1]) == [7] and alone[2] == alone[3]
    assert fingerprint.likeness(alone[0], alone[0]) == 1.0 and 0.9 < fingerprint.likeness(alone[0], alone[1]) < 1
    assert fingerprint.likeness(alone[0], alone[2]) == 0.0
    prints = odd.select("text", fingerprint.fingerprint_column("text").alias("print")).collect()
    assert len({r.print for r in prints}) == len({r.text or "" for r in prints})


def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_word_encoder_equals_the_tokenizer():
    plain = Tokenizer.from_str(tokenizer())
    draw = random.Random(3)
    parts = ["word", "it's", "'tis", "don't'", " ", "  ", "\n", "\t", " \n ", "é", "ß12", "_", "__x", "...", "\x1c", "漢字", "😀", "a b", "<|endoftext|>", "I'LL", "²", "\r\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    mine = tokens.WordEncoder(tokenizer())
    for k in range(0, len(texts), 100):
        for t, coded in zip(texts[k : k + 100], mine.encode(texts[k : k + 100])):
            assert np.frombuffer(coded, mine.dtype).tolist() == plain.encode(t, add_special_tokens=False).ids, repr(t)


def test_word_encoder_merges_each_pretoken_once(monkeypatch):
    monkeypatch.setattr(tokens, "JOINED_WORDS", 7)
    mine, plain, merged = tokens.WordEncoder(tokenizer()), Tokenizer.from_str(tokenizer()), []
    merge = mine.bpe.merged
    monkeypatch.setattr(mine.bpe, "merged", lambda p: merged.append(p) or merge(p))
    texts = [" ".join(w + end for w in words(6, 100).split()) + last for end in ("", ",", ".", "!\nso") for last in ("", "\n", "  ")]
    for some in (texts[:5], pa.array(texts[5:], pa.large_string())):
        for t, coded in zip(pa.array(some).to_pylist(), mine.encode(some)):
            assert np.frombuffer(coded, mine.dtype).tolist() == plain.encode(t, add_special_tokens=False).ids, repr(t)
    assert len(merged) == len(set(merged)) < 120
    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    assert mine.encode([texts[0], None]) == [mine.encode(texts)[0], b""]


def test_texts_are_grouped_by_size(monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_BYTES", 10)
    texts = pa.array(["x" * n if n else None for n in (0, 4, 4, 30, 0, 1, 12)], pa.string())
    groups = list(tokens._groups(texts))
    assert len(groups) == 3 and pa.concat_arrays([g for _, g in groups]).equals(texts)
    assert [start for start, _ in groups] == np.cumsum([0] + [len(g) for _, g in groups[:-1]]).tolist()
    assert list(tokens._groups(texts[:0])) == []


def test_token_files_round_trip(spark, odd, empty):
    path = fresh_dir(spark, "test_tokens")
    tokens.write_tokens(odd, path, tokenizer(), end_id=2)
    rows = tokens.token_digests(spark, path).orderBy("start").collect()
    assert len(rows) == odd.count() and [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    plain = Tokenizer.from_str(tokenizer())
    sums = {zlib.crc32(np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in odd.collect()}
    assert {r.ids_crc32 for r in rows} == sums
    coded = plain.encode(TEXTS[9], add_special_tokens=False).ids
    assert tokens.read_document(spark, path, 9) == [[*coded, 2]] and len(tokens.read_document(spark, path, 3)) == 2
    path = fresh_dir(spark, "test_tokens")
    tokens.write_tokens(empty, path, tokenizer(), end_id=2)
    assert tokens.token_digests(spark, path).count() == 0


def test_license_notices_tell_versions_apart(spark, odd, empty):
    texts = ["Some words.\nReleased under the MIT License.\nMore.", "This work is licensed under the GNU General Public License, version 2.",
             "A driving license is needed.", licenses.NOTICES["Apache-2.0"].replace(" a copy", " one copy")]
    got = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in got] == [(0, "MIT"), (1, "GPL-2.0"), (3, "Apache-2.0")]
    assert texts[0][got[0].start : got[0].end] == "Released under the MIT License."
    assert got[2].differences == ["-a", "+one"]
    assert licenses.license_notices(odd).count() == licenses.license_notices(empty).count() == 0


def test_wrapped_license_notices_are_found_whole():
    assert licenses.NOTICES.keys() == licenses.NAMES.keys()
    for name, notice in licenses.NOTICES.items():
        for prefix, width in (("", 72), ("# ", 60)):
            body = "\n".join(prefix + line for line in textwrap.wrap(notice, width))
            file = f"{prefix}Copyright 2020 the authors\n{prefix}\n{body}\n{prefix}\nimport os\nprint('some code')\n"
            assert [(n["license"], file[n["start"] : n["end"]]) for n in licenses.notices(file)] == [(name, body)]
    both = "Released under the MIT License.\n" + "\n".join(textwrap.wrap(licenses.NOTICES["AGPL-3.0"], 70))
    assert [n["license"] for n in licenses.notices(both)] == ["MIT", "AGPL-3.0"]


def test_secrets_by_pattern_and_by_model(spark, odd, empty):
    # Made-up credentials.
    draw = random.Random(8)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows = [(k, f'{words(k, 8)} token = "{key(40)}" {words(k + 1, 5)} call +1 (555) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}') for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = secret_scan.fit_secrets(docs)
    for _, t in rows:
        base, spans = secret_scan.all_spans(t, field)
        assert base == spans and [s[1] for s in base] == [0, 2]
    unseen = f'{words(1, 8)} token = "{key(6)}-{key(7).upper()}Z{key(20).upper()}" {words(2, 5)}'
    assert secret_scan.all_spans(unseen, field)[1]
    assert secret_scan.base_spans("token: short ſecret=abcdefghijkl password: token: abcdefghijkl") == []
    assert all(not r.secrets for r in secret_scan.find_secrets(odd, field).collect())
    assert secret_scan.find_secrets(empty, secret_scan.fit_secrets(empty)).count() == 0


def test_misspelled_and_quoted_terms():
    automaton = toxicity.LexiconAutomaton({"blockhead": False, "nitwit": False, "twerp": True})
    found = {w: automaton.match(w) for w in ["blockhead", "blokhead", "blockheads", "bluckhead", "blockhxxd", "nitwit", "twerpish", "twarp", "word", ""]}
    assert found == {"blockhead": 2, "blokhead": 1, "blockheads": 1, "bluckhead": 1, "blockhxxd": 0, "nitwit": 2, "twerpish": 2, "twarp": 1, "word": 0, "": 0}
    direct, quoted = (toxicity.context_counts(t, automaton) for t in ("you nitwit", 'they wrote "nitwit" there'))
    assert direct[0] > 0 == direct[2] and quoted[2] > 0 == quoted[0]


def test_classifiers_on_held_out_rows(spark, odd, empty):
    # Made-up insults and junk.
    rude = [(k, words(k, 40) + (" you blockhead " if k % 3 == 0 else " ") + words(k + 500, 20), int(k % 3 == 0)) for k in range(240)]
    junk = [(k, words(k, 60) if k % 3 else " ".join(f"{w}###" for w in words(k, 60).upper().split()), int(k % 3 > 0)) for k in range(240)]
    for rows, fit in ((rude, toxicity.fit_toxicity), (junk, quality.fit_quality)):
        docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
        model = fit(docs, docs.where("doc_id < 160").select("doc_id", "label"))
        scored = model.score(docs.where("doc_id >= 160")).collect()
        assert all((r.score >= 0.5) == bool(r.label) for r in scored)
        assert model.score(odd).where("score between 0 and 1").count() == odd.count()
        none = fit(empty, empty.select("doc_id", F.lit(None).cast("int")))
        assert {r.score for r in none.score(odd).collect()} == {0.5}


def test_isotonic_rates_rise():
    assert quality.isotonic(np.array([1.0, 1, 2]), np.array([1.0, 0, 2])).tolist() == [0.5, 0.5, 1.0]


def test_word_hashes_do_not_depend_on_neighbours():
    texts = ["Alpha beta", "", None, "beta  ALPHA\n", "é alpha"]
    together = [text.word_hashes(p) for p in text.slices(pa.array(texts), max_bytes=12)]
    flat = [h for _, hashes in together for h in hashes.tolist()]
    assert flat[0] == flat[3] == flat[5] and flat[1] == flat[2] and len(set(flat)) == 3
