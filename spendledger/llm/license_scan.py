"""Finding license texts in documents by patience alignment with templates.

Patience alignment anchors on words that occur once in the text and once in
the template, takes the longest increasing subsequence of them, and aligns the
gaps between anchors the same way.  The share of the template's words that are
aligned is its coverage, so reworded, interrupted or re-wrapped copies count by
how much of the template they still hold.  Words that name a license or its
version decide which one it is, so they must stand in the text as in the template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.substring_dedup import PLAIN, sequence_names, text_words
from spendledger.llm.tables import corpus_table

MIN_COVERAGE = 0.8

# Share of a template's word pairs that a passage must hold to be aligned with it.
PAIR_SHARE = 0.2

# The GNU licenses: identifier, what tells their names apart, and version.
_GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
        ("AGPL-3.0", "Affero ", "3")]
_GNU_PROGRAM = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
                "Public License as published by the Free Software Foundation, ")

# The conditions of the BSD licenses, which add clauses to the same two.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_ADVERTISING = ("3. All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by the copyright holder.")

# What the Creative Commons licenses ask for, by the letters of their identifiers.
_CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}

# Notices by which texts state their license, by SPDX identifier.  "BSD License" alone is none: it may be any of several.
LICENSE_NOTICES = [
    *(("Apache-2.0", f"Licensed under the Apache License{version}.") for version in (", Version 2.0", ", Version 2", " 2.0", " v2.0")),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD), ("BSD-3-Clause", f"{_BSD} 3. {_BSD_NAMES}"), ("BSD-4-Clause", f"{_BSD} {_BSD_ADVERTISING} 4. {_BSD_NAMES}"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("MIT-0", "Released under the MIT No Attribution License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"{gnu}{kind}", f"This work is licensed under the GNU {name}General Public License, {word}{version}{later}.")
      for gnu, name, version in _GNU for word in ("version ", "v")
      for kind, later in (("", ""), ("-or-later", " or later"), ("-or-later", " or any later version"))),
    *((gnu, f"{_GNU_PROGRAM.format(name)}version {version} of the License.") for gnu, name, version in _GNU),
    *((f"{gnu}-or-later", f"{_GNU_PROGRAM.format(name)}either version {version} of the License, or (at your option) any later version.")
      for gnu, name, version in _GNU),
    *((f"MPL-{version}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.")
      for version in ("2.0", "1.1")),
    *((f"MPL-{version}", f"Licensed under the Mozilla Public License{word}{version}.")
      for version in ("2.0", "1.1") for word in (", version ", " ")),
    ("EPL-2.0", "Licensed under the Eclipse Public License 2.0."),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0")),
    *((f"CC-{kind}-{version}", f"Creative Commons {'-'.join(_CREATIVE_COMMONS[part] for part in kind.split('-'))} {version}")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0")),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]
# Source files name their license by its identifier alone.
LICENSE_NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in LICENSE_NOTICES)]

# What names a license or its version in a notice, or tells it from others that share most of its text.
_NAMING = re.compile(r"\bSPDX-License-Identifier: \S+|\bCreative Commons [\w-]+ \d[\d.]*|\bendorse or promote products\b|\badvertising materials\b"
                     r"|(?:\b[A-Z0-9][\w-]* )+License\b(?:,? (?:[Vv]ersion |v\. |v)?\d[\d.]*)?"
                     r"|\bCC[\w -]*\d[\d.]*|\b[Vv]ersion \d[\d.]*|\bor later\b|\bany later version\b")
_WORD = re.compile(r"[a-zA-Z0-9\x80-\U0010ffff]+")


def naming_words(notice: str) -> list[tuple[int, int]]:
    """First word and end of each part of a notice that names a license or its version."""
    parts: list[tuple[int, int]] = []
    for found in _NAMING.finditer(notice):
        begin = len(_WORD.findall(notice[: found.start()]))
        end = begin + len(_WORD.findall(found[0]))
        if parts and parts[-1][1] == begin:
            begin = parts.pop()[0]
        parts.append((begin, end))
    return parts


def patience_align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of positions at which the words of both are aligned, in order."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = {word for word, n in Counter(template[b:b_end]).items() if n == 1}
        seen = Counter(word for word in text[a:a_end] if word in once)
        place = {template[j]: j for j in range(b, b_end)}
        shared = [(i, place[text[i]]) for i in range(a, a_end) if seen.get(text[i]) == 1]
        anchors = _increasing(shared)
        for i, j in anchors:
            gaps.append((a, i, b, j))
            pairs.append((i, j))
            a, b = i + 1, j + 1
        if anchors:
            gaps.append((a, a_end, b, b_end))
    return sorted(pairs)


def align_notice(text: list, template: list, named: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As ``patience_align``, with each of the ``named`` parts of the template whole; empty if the text lacks one."""
    if not named:
        return patience_align(text, template)
    (begin, end), *others = named
    best: list[tuple[int, int]] = []
    for at in range(len(text) - (end - begin) + 1):
        if text[at : at + end - begin] == template[begin:end]:
            behind = at + end - begin
            after = align_notice(text[behind:], template[end:], [(a - end, b - end) for a, b in others])
            if after or not others:
                best = max(best, [*patience_align(text[:at], template[:begin]), *zip(range(at, behind), range(begin, end)),
                                  *((i + behind, j + end) for i, j in after)], key=len)
    return best


def _increasing(shared: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise: each pair goes on the first pile with a higher top."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for k, (_, j) in enumerate(shared):
        pile = bisect_left(tops, j)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [j], [k]
    found, k = [], piles[-1] if piles else -1
    while k >= 0:
        found.append(shared[k])
        k = before[k]
    return found[::-1]


def passages(words: np.ndarray, offsets: np.ndarray, templates: list[np.ndarray],
             named: list[list[tuple[int, int]]]) -> Iterator[tuple[int, int, int, int]]:
    """(text, template, first word, end) of the parts of texts that hold enough of a template's word pairs.

    Pairs that agree on where the template would begin belong to one passage.
    Texts without the pair of words that opens a template's first ``named`` part are passed over.
    """
    pairs = [sequence_names(t, 2) for t in templates]
    known = np.concatenate(pairs)
    template = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    place = np.concatenate([np.arange(len(p)) for p in pairs])
    order = np.argsort(known, kind="stable")
    known, template, place = known[order], template[order], place[order]
    if len(words) < 2 or not len(known):
        return
    names = sequence_names(words, 2)
    low = np.searchsorted(known, names)
    hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == names)
    n = np.searchsorted(known, names[hits], "right") - low[hits]
    which = np.repeat(low[hits] - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = np.repeat(hits, n)
    text = np.searchsorted(offsets, at, "right") - 1
    # The pair that opens the first named part; a part of one word has none.
    opening = np.array([parts[0][0] if parts and parts[0][1] - parts[0][0] > 1 else -1 for parts in named])
    both = text * len(templates) + template[which]
    wanted = opening[template[which]]
    held = (wanted < 0) | np.isin(both, both[place[which] == wanted])
    at, which, text = at[held], which[held], text[held]
    begins = at - place[which]
    order = np.lexsort((begins, text, template[which]))
    text, template, begins = text[order], template[which][order], begins[order]
    sizes = np.array([len(t) for t in templates])
    k = 0
    while k < len(text):
        size = int(sizes[template[k]])
        slack = max(2, size // 4)
        end = k + 1
        while end < len(text) and text[end] == text[k] and template[end] == template[k] and begins[end] - begins[k] <= slack:
            end += 1
        if end - k >= max(1, PAIR_SHARE * (size - 1)):
            first, last = int(begins[k]) - slack, int(begins[end - 1]) + size + slack
            yield int(text[k]), int(template[k]), max(first, int(offsets[text[k]])), min(last, int(offsets[text[k] + 1]))
        k = end


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]], min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Add ``licenses``: ``license``, ``coverage``, ``first_word`` and ``end_word`` of every notice in a text, in order.

    ``notices`` are templates of two words or more, each with a license's name.  Words are
    compared without ASCII case and punctuation.  Those that name a license or
    its version must all be there, with no others between them.  Of overlapping passages the
    one with most aligned words counts, then the better covered one.  A null or
    empty text has none.  A column of that name is replaced.
    """

    @F.arrow_udf("array<struct<license: string, coverage: double, first_word: long, end_word: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        known, starts = text_words(pa.array([t for _, t in notices], pa.string()), PLAIN)
        templates = [known[a:b] for a, b in zip(starts[:-1], starts[1:])]
        named = [naming_words(t) for _, t in notices]
        words, offsets = text_words(texts, PLAIN)
        found: list[list] = [[] for _ in range(len(texts))]
        for text, template, first, end in passages(words, offsets, templates, named):
            aligned = align_notice(words[first:end].tolist(), templates[template].tolist(), named[template])
            coverage = len(aligned) / len(templates[template])
            if aligned and coverage >= min_coverage:
                begin = first - int(offsets[text])
                found[text].append((-len(aligned), -coverage, begin + aligned[0][0], begin + aligned[-1][0] + 1, template))
        rows = []
        for candidates in found:
            taken: list[tuple] = []
            for one in sorted(candidates):
                if all(one[3] <= other[2] or one[2] >= other[3] for other in taken):
                    taken.append(one)
            rows.append([{"license": notices[t][0], "coverage": -c, "first_word": a, "end_word": b}
                         for _, c, a, b, t in sorted(taken, key=lambda one: one[2])])
        return pa.array(rows, pa.list_(pa.struct([
            ("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])))

    return docs.withColumn("licenses", scan(F.coalesce("text", F.lit(""))))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return scan_licenses(corpus_table(spark, folder, "documents").select("doc_id", "text"), LICENSE_NOTICES).drop("text")
