"""Token counts and token alignment against the tokenizers' own libraries, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tarmac.llm import alignment, pretokens, token_counts

SCHEMA = "doc_id long, text string, n_tokens string, digest int"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_bpe() -> str:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces() -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, added tokens, spaces of all kinds, several scripts, and random mixtures."""
    draw = random.Random(5)
    signs = " \n\t's1!a<|\x1c\x85 　́中é\U0001f600  "
    return [None, "", " ", "  a", "a  b \n c\n\n d ", "x <|endoftext|> y", "it's 'tis don't", "中文 字符　x", "▁a b▁ ▁", "<s> a <0x41>", "a\x00b",
            "tail \n", "\n x", "é" * 300, *("".join(draw.choices(signs, k=draw.randint(1, 25))) for _ in range(400)),
            *[" ".join(draw.choices(["the", "of", "Hello,", "transformation", "qzxv", "1234"], k=60))] * 3]


def test_counts_equal_the_library(spark, byte_bpe):
    texts = odd_texts()
    rows = [(i, t, "taken", 1) for i, t in enumerate(texts)]
    got = token_counts.count_tokens(spark.createDataFrame([*rows, rows[4]], SCHEMA), byte_bpe, limit=50)
    library = Tokenizer.from_str(byte_bpe)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    wanted = [(i, len((t or "").encode()), count(t), count(t) > 50, 1) for i, t in enumerate(texts)]
    assert sorted(map(tuple, got.select("doc_id", "n_bytes", "n_tokens", "over_limit", "digest").collect())) == sorted([*wanted, wanted[4]])
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), byte_bpe).collect() == []


def test_long_texts_are_counted_in_parts(byte_bpe, monkeypatch):
    counter = token_counts.TokenCounter(byte_bpe, token_counts.whole_tokens(byte_bpe))
    text = " ".join(t for t in odd_texts() if t and "<|endoftext|>" not in t)
    monkeypatch.setattr(token_counts, "parts", lambda t: pretokens.parts(t, 40))
    monkeypatch.setattr(token_counts, "REMEMBERED", len(counter.known) + 20)
    assert len(list(pretokens.parts(text, 40))) > 50
    assert counter.count(text) == len(Tokenizer.from_str(byte_bpe).encode(text, add_special_tokens=False).ids)


def plain_alignment(text: str | None, library: Tokenizer, b: sentencepiece.SentencePieceProcessor):
    """Groups and links of one text from the byte ranges of its tokens, all compared with all."""
    symbols = {s: i for i, s in enumerate(pretokens.byte_symbols())}
    ids = library.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    spell = (lambda i: bytes(symbols[c] for c in library.id_to_token(i)),
             lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
    spans = []
    for own, bytes_of in zip(ids, spell):
        at, ranges = 0, []
        for i in own:
            ranges.append((at, at + len(bytes_of(i)), i))
            at = ranges[-1][1]
        spans.append(ranges)
        if not text or b"".join(map(bytes_of, own)) != (" " + text).encode():
            return [], [], [], []
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans) for start, end in zip([0, *cuts], cuts)]
    links = [(i, j) for s, e, i in spans[0] for u, v, j in spans[1] if u < e and s < v]
    return ids[0], ids[1], groups, links


def test_alignment_equals_all_token_pairs(spark, byte_bpe, pieces, monkeypatch):
    texts = odd_texts()
    rows = [(i, t, "taken", 1) for i, t in enumerate(texts)]
    library, b = Tokenizer.from_str(byte_bpe), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    library.encode_special_tokens = True
    plain = [plain_alignment(t, library, b) for t in texts]
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    wanted = [(i, len(x), len(y), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, (x, y, groups, links) in enumerate(plain)]
    got = alignment.aligned_documents(spark.createDataFrame(rows, SCHEMA), byte_bpe, pieces)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == wanted
    assert alignment.aligned_documents(spark.createDataFrame([], SCHEMA), byte_bpe, pieces).collect() == []


def test_a_long_text_is_aligned_in_parts(byte_bpe, pieces, monkeypatch):
    aligner = alignment.Aligner(byte_bpe, pieces)
    text = " ".join(t for t in odd_texts() if t and "▁" not in t and "\x00" not in t)
    whole = aligner.aligned(text)
    monkeypatch.setattr(alignment, "parts", lambda t: pretokens.parts(t, 40))
    cut = aligner.aligned(text)
    assert whole[:4] == cut[:4] and all((a == b).all() for a, b in zip(whole[4:], cut[4:]))
