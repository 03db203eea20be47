"""License notices in texts, found by conditional compression.

A block of text that repeats a license's wording shrinks far more when the
compressor already knows that wording. Each candidate block is compressed with
every license's notices as a raw zstandard dictionary; the licenses with the
largest reductions are then confirmed by comparing the exact words.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that short notices use for each license.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
# Sentences that short notices put around the name.
SENTENCES = ["Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "Licensed under {}."]
_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD = (f"{_BSD_OPENING}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} Public License as published by "
        "the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version.")
_CREATIVE = ("This work is licensed under the Creative Commons {0} 4.0 International License. To view a copy of this license, "
             "visit http://creativecommons.org/licenses/{1}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.")
# Opening words of the notices that the licenses ask for.
NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "GPL-2.0": _GNU.format("program", ";", "General", ";", "2"),
    "GPL-3.0": _GNU.format("program", ":", "General", ",", "3"),
    "LGPL-2.1": _GNU.format("library", ";", "Lesser General", ";", "2.1"),
    "LGPL-3.0": _GNU.format("library", ":", "Lesser General", ",", "3"),
    "AGPL-3.0": _GNU.format("program", ":", "Affero General", ",", "3"),
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC-BY-4.0": _CREATIVE.format("Attribution", "by"),
    "CC-BY-SA-4.0": _CREATIVE.format("Attribution-ShareAlike", "by-sa"),
    "CC-BY-NC-4.0": _CREATIVE.format("Attribution-NonCommercial", "by-nc"),
    "CC-BY-ND-4.0": _CREATIVE.format("Attribution-NoDerivatives", "by-nd"),
}
# Every notice has one of these.
MARKS = ("licen", "permission", "redistribut", "free software", "waived")
_MARK = re.compile("|".join(MARKS), re.IGNORECASE)
_WORD = re.compile(r"[\w.-]*\w")
MIN_REDUCTION = 0.3
MIN_WORDING = 0.8


def _templates() -> dict[str, list[str]]:
    short = {name: [s.format(n) for n in names for s in SENTENCES] for name, names in NAMES.items()}
    # The opening alone, without conditions, is taken for the more common BSD license.
    short["BSD-3-Clause"].append(_BSD_OPENING)
    return {name: [*forms, NOTICES[name]] for name, forms in short.items()}


@lru_cache(1)
def _compressors() -> dict[str, tuple[zstandard.ZstdCompressor, list[str]]]:
    known = lambda forms: zstandard.ZstdCompressionDict("\n".join(forms).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return {name: (zstandard.ZstdCompressor(level=9, dict_data=known(forms)), forms) for name, forms in _templates().items()}


def _differences(block: str, form: str) -> tuple[float, list[str]]:
    """Share of a form's words found in order, and what was put in (+) or left out (-) around them."""
    a, b = _WORD.findall(form.lower()), _WORD.findall(block.lower())
    steps = difflib.SequenceMatcher(None, a, b, autojunk=False).get_opcodes()
    same = [k for k, s in enumerate(steps) if s[0] == "equal"]
    kept = sum(steps[k][2] - steps[k][1] for k in same)
    inner = steps[same[0] : same[-1] + 1] if same else []
    left_out = [f"-{w}" for s in steps if s[0] != "equal" for w in a[s[1] : s[2]]]
    put_in = [f"+{w}" for s in inner if s[0] != "equal" for w in b[s[3] : s[4]]]
    return (kept - len(put_in)) / len(a), left_out + put_in


@lru_cache(20_000)
def identify(block: str) -> tuple[str, float, float, tuple[str, ...]] | None:
    """The license of a block with its size reduction, wording match and differences, or None."""
    data = block.encode()
    plain = len(zstandard.ZstdCompressor(level=9).compress(data))
    ranked = sorted(((1 - len(press.compress(data)) / plain, name) for name, (press, _) in _compressors().items()), reverse=True)
    best = None
    for reduction, name in ranked[:3]:
        for form in _compressors()[name][1] if reduction >= MIN_REDUCTION else ():
            wording, differences = _differences(block, form)
            # The form that explains most words with the fewest differences.
            fit = wording * len(_WORD.findall(form)) - len(differences)
            if wording >= MIN_WORDING and (best is None or fit > best[0]):
                best = fit, (name, reduction, wording, tuple(differences))
    return best and best[1]


@lru_cache(1)
def _forms() -> tuple[list[tuple[list[str], Counter]], int]:
    """Every form's words with their counts, and the number of words in the longest."""
    forms = [_WORD.findall(form.lower()) for forms in _templates().values() for form in forms]
    return [(form, Counter(form)) for form in forms], max(map(len, forms))


def _best_place(words: list[str]) -> tuple[int, int] | None:
    """Where the closest wording stands among ``words``: its first word and the one after its last."""
    counts, best = Counter(words), None
    for form, needed in _forms()[0]:
        if (needed & counts).total() < MIN_WORDING * len(form):
            continue
        score = top = 0
        start = end = first = last = 0
        # The stretch with the most words of the form, less what is put in between.
        for _, at, size in difflib.SequenceMatcher(None, form, words, autojunk=False).get_matching_blocks()[:-1]:
            score -= at - last
            if score <= 0:
                score, first = 0, at
            score, last = score + size, at + size
            if score > top:
                top, start, end = score, first, last
        if top >= MIN_WORDING * len(form) and (best is None or 2 * top - len(form) > best[0]):
            best = 2 * top - len(form), (start, end)
    return best and best[1]


def notices(text: str) -> list[dict]:
    """License notices of a text: code point span of whole lines, license, and how well it fits.

    Around each mark, the closest wording is looked for among all words that a
    notice could reach, on marked lines or not. The lines that hold it are then
    confirmed as a notice.
    """
    if not _MARK.search(text):
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    starts, reach = [a for a, _ in spans], _forms()[1]
    ended = text + "\n"
    found: list[dict] = []

    def add(start: int, end: int) -> bool:
        if hit := identify(text[start:end].replace("\n", " ")):
            found.append({"license": hit[0], "start": start, "end": end, "reduction": hit[1], "wording": hit[2], "differences": list(hit[3])})
        return bool(hit)

    done = 0
    for mark in _MARK.finditer(text):
        if mark.start() < done:
            continue
        at = bisect_right(starts, mark.start()) - 1
        low, high = max(bisect_left(starts, done), at - 2 * reach), at + 2 * reach
        while place := _best_place(words[low:high]):
            first, last = low + place[0], low + place[1]
            if first <= at < last:
                break
            # Another notice, which has marks of its own.
            low, high = (low, first) if first > at else (last, high)
        line = text.rfind("\n", 0, mark.start()) + 1, ended.index("\n", mark.start())
        whole = place and (max(done, text.rfind("\n", 0, starts[first]) + 1), ended.index("\n", spans[last - 1][1]))
        if whole and add(*whole):
            done = whole[1]
        elif line[0] >= done and whole != line and add(*line):
            done = line[1]
    return found


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per license notice in ``docs`` (doc_id, text).

    Returns doc_id, license, start and end (code points, end exclusive),
    reduction (share of the compressed size that the license's wording saves),
    wording (share of its words found) and differences (words left out with -,
    put in with +). Null and empty texts have no notice; repeated rows each
    give theirs. Other columns are not read.
    """
    kind = "array<struct<license: string, start: long, end: long, reduction: double, wording: double, differences: array<string>>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("reduction", pa.float64()),
                                ("wording", pa.float64()), ("differences", pa.list_(pa.string()))]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([notices(t.as_py() or "") for t in texts], arrow)

    return docs.select("doc_id", F.inline(F.arrow_udf(scan, kind)("text")))
