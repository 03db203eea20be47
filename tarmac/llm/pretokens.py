"""Pre-tokens of byte-level BPE tokenizers, and texts cut where no token can cross.

A space that follows a character other than white space starts a new pre-token,
so the words of a text between such spaces can be encoded one by one: the ids of
a text are those of its words in order.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import regex

# How byte-level tokenizers cut a text before merging: endings after an
# apostrophe, letters, digits, signs, white space.
_PRETOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NO_BORDER = re.compile(r"\s ")
_BORDER = re.compile(r"(?<=\S)(?= )")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def parts(text: str, max_chars: int = 1 << 20) -> Iterator[str]:
    """Cut a very long text at spaces that no token crosses, so that few words are held at once."""
    start = 0
    while len(text) - start > max_chars:
        border = _BORDER.search(text, start + max_chars)
        if not border:
            break
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


def words(text: str) -> list[str]:
    """The stretches of ``text`` between the spaces that no token crosses; ``" ".join`` restores it."""
    if not _NO_BORDER.search(text):
        return text.split(" ")
    first, *others = _BORDER.split(text)
    return [first, *(w[1:] for w in others)]


class ByteLevelBPE:
    """The two halves of a byte-level BPE tokenizer: cutting texts into pre-tokens, and merging one pre-token."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # A task has one core; a pool of threads would only hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cut = json.loads(tokenizer_json)
        step = cut["pre_tokenizer"] or {}
        if cut["normalizer"] or cut["model"].get("type") != "BPE" or step.get("type") != "ByteLevel" or step["add_prefix_space"] or not step["use_regex"]:
            raise ValueError("the tokenizer must be a byte-level BPE without normalizer or added space")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t["content"] for t in cut["added_tokens"]]
        self.merge, self.cut = self.tokenizer.model.tokenize, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = {b: s for b, s in enumerate(byte_symbols())}
        self.alike = {chr(c) for c in range(128) if self._same_class(chr(c))}
        self.unlike: set[str] = set()

    def _same_class(self, char: str) -> bool:
        """Whether the tokenizer and Python take a character for the same of letter, digit, space and sign."""
        probe = f"a{char}a 1{char}1 !{char}! {char}"
        return [m.span() for m in _PRETOKEN.finditer(probe)] == [span for _, span in self.cut(probe)]

    def cutter(self, text: str) -> Callable[[str], list[str]]:
        """A function that cuts ``text``, or any part of it, into pre-tokens; added tokens count as plain text."""
        for char in set(text) - self.alike - self.unlike:
            (self.alike if self._same_class(char) else self.unlike).add(char)
        if self.unlike and not self.unlike.isdisjoint(text):
            return lambda part: [part[start:end] for _, (start, end) in self.cut(part)]
        return _PRETOKEN.findall

    def merged(self, pretoken: str) -> list:
        """The tokens of one pre-token."""
        if pretoken.isascii() and pretoken[1:].isalnum():
            return self.merge("Ġ" + pretoken[1:] if pretoken[0] == " " else pretoken)
        return self.merge(pretoken.encode().decode("latin-1").translate(self.symbols))
