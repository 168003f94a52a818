"""Find licence texts in documents by aligning them with templates.

A licence is rarely quoted to the letter: lines are wrapped anew, names filled
in, words left out.  Patience alignment copes with that.  Words that occur
exactly once in both text and template are anchors; the longest run of anchors
in the same order in both is kept, and the gaps between them are aligned in the
same way.  The share of the template's words that find a partner is its coverage.

Only places that can reach the wanted coverage are aligned.  A text that covers a
template has most of its words.  The place misses few of them, so it has at least
one of any larger set; those that are rarest in the text serve to find it.

Many licences share most of their words.  The words that tell one from the others,
such as its name and version, must therefore be among those that found a partner,
and of licences found at overlapping places only the best match is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WORD = re.compile(r"\w+(?:[.'-]\w+)*")
MIN_COVERAGE = 0.8

#: Names in short notices, by SPDX identifier.  All their words must be found, but not those in ``COMMON``.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    **{f"{short}-{version}": [wording for number in (version.removesuffix(".0"), version)
                              for wording in (f"GNU {name}, version {number}", f"{short} version {number}", f"{short}v{number}")]
       for short, name, versions in [("GPL", "General Public License", ("1.0", "2.0", "3.0")),
                                     ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                     ("AGPL", "Affero General Public License", ("3.0",)),
                                     ("GFDL", "Free Documentation License", ("1.2", "1.3"))]
       for version in versions},
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {name} {version} International License"]
       for kind, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
       for version in ("3.0", "4.0")},
    "CC0-1.0": ["CC0 1.0"],
}
COMMON = {"license", "version", "general", "public", "software", "international", "gnu"}

_GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation; {version}. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the GNU {name} for more details."""
_GNU_HEADERS = {
    f"{short}-{number}-{kind}": (_GNU_HEADER.format(name=name, version=version.format(number.removesuffix(".0"))),
                                 f"{word} {number.removesuffix('.0')} {own}")
    for short, name, word, numbers in [("GPL", "General Public License", "", ("2.0", "3.0")),
                                       ("LGPL", "Lesser General Public License", "lesser", ("2.1", "3.0")),
                                       ("AGPL", "Affero General Public License", "affero", ("3.0",))]
    for number in numbers
    for kind, version, own in [("only", "version {} of the License", ""),
                               ("or-later", "either version {} of the License, or (at your option) any later version", "later")]}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""

#: Licence texts and standard headers, by SPDX identifier.  The folder ``license_texts`` has the long ones.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
        to the following restrictions: The origin of this software must not be misrepresented; you must not claim that
        you wrote the original software. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. This notice may not be removed or altered from any source
        distribution.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    "MPL-2.0-header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    **{name: text for name, (text, _) in _GNU_HEADERS.items()},
    **{file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
       for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name) if file.name.endswith(".txt")},
}
#: The AGPL is the GPL under another name but for its preamble and one section.
TEXTS["AGPL-3.0"] = re.sub("(?i)GNU General Public", "GNU Affero General Public", TEXTS["GPL-3.0"])

#: Short notices by name, each with the words that must be found.  What follows a # tells wordings of one notice apart.
NOTICES = {f"{name}-notice#{i}{start}": (f"{start} {'' if wording.startswith('CC') else 'the '}{wording}.", wording)
           for name, wordings in NAMES.items() for i, wording in enumerate(wordings)
           for start in ("Licensed under", "This work is licensed under")} | {
    "MIT-notice": ("Released under the MIT License.", "MIT"),
    "GPL-3.0-notice": ("This work is licensed under the GNU General Public License, version 3.", "3"),
}
TEMPLATES = TEXTS | {name: text for name, (text, _) in NOTICES.items()}
#: Words without which a place is not the licence, whatever its coverage.
TELLING = {name: words for name, (_, words) in (_GNU_HEADERS | NOTICES).items()} | {
    "BSD-3-Clause": "endorse promote", "MIT": "copies substantial", "MPL-2.0-header": "mozilla 2.0"}


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both texts."""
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
        anchors = _rising(_common_once(text, a, a_end, template, b, b_end))
        if anchors:
            pairs += anchors
            starts = [(a, b), *[(i + 1, j + 1) for i, j in anchors]]
            ends = [*anchors, (a_end, b_end)]
            gaps += [(i, i_end, j, j_end) for (i, j), (i_end, j_end) in zip(starts, ends, strict=True)]
    return sorted(pairs)


def _common_once(text, a, a_end, template, b, b_end) -> list[tuple[int, int]]:
    """Positions of words that occur once in each part, in the text's order."""
    if a >= a_end or b >= b_end:
        return []
    in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
    place = {w: j for j, w in enumerate(template[b:b_end], b) if in_template[w] == 1}
    return [(i, place[w]) for i, w in enumerate(text[a:a_end], a) if in_text[w] == 1 and w in place]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs that rises in the second position too."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[k] = ends[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(j)
            ends.append(k)
        else:
            tops[pile], ends[pile] = j, k
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


@dataclass(frozen=True)
class Template:
    name: str
    text: str
    #: Words that must be found, whatever the coverage.
    telling: str = ""
    words: list[str] = field(init=False)
    counts: Counter[str] = field(init=False)
    places: dict[str, list[int]] = field(init=False)
    needed: frozenset[str] = field(init=False)
    enough: int = field(init=False)

    def __post_init__(self):
        words = _words(self.text)
        places: dict[str, list[int]] = {}
        for i, w in enumerate(words):
            places.setdefault(w, []).append(i)
        for name, value in {"words": words, "counts": Counter(words), "places": places, "enough": ceil(MIN_COVERAGE * len(words)),
                            "needed": frozenset(_words(self.telling)) - COMMON}.items():
            object.__setattr__(self, name, value)

    def may_be_in(self, counts: Counter[str], size: int) -> bool:
        """Whether a text of ``size`` words with these counts has enough of the template's words."""
        return 0 < self.enough <= size and self.needed <= counts.keys() and \
            sum(min(n, counts[w]) for w, n in self.counts.items() if w in counts) >= self.enough

    def starts(self, counts: Counter[str], found: dict[str, list[int]]) -> list[tuple[int, int]]:
        """Ranges of places in the text where the template may start; ``found`` has the places of the text's words."""
        by_rarity = sorted(range(len(self.words)), key=lambda i: (counts[self.words[i]], i))
        signals = {self.words[i] for i in by_rarity[:len(self.words) - self.enough + 1]}
        ranges: list[tuple[int, int]] = []
        for start in sorted({at - i for w in signals for at in found.get(w, []) for i in self.places[w]}):
            if ranges and start - ranges[-1][0] <= len(self.words) // 16:
                ranges[-1] = ranges[-1][0], start
            else:
                ranges.append((start, start))
        return ranges

    def matches(self, words: list[str], ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
        """Sufficient alignments, from left to right and without overlaps."""
        slack = 2 + len(self.words) // 4
        done = 0

        def pairs_from(low: int, high: int) -> list[tuple[int, int]]:
            start = max(done, low - slack)
            return [(start + i, j) for i, j in align(words[start:max(start, high + len(self.words) + slack)], self.words)]

        for low, high in ranges:
            if high + len(self.words) <= done:
                continue
            pairs = pairs_from(low, high)
            if len(pairs) >= self.enough:
                middle = sorted(i - j for i, j in pairs)[len(pairs) // 2]
                pairs = max(pairs, pairs_from(middle, middle), key=len)
                if self.needed <= {self.words[j] for _, j in pairs}:
                    yield pairs
                    done = pairs[-1][0] + 1


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def scan(text: str | None, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, start, end) for each licence in a text; positions are characters.

    Where several overlap, the one with the most words found, less those missed, counts.
    """
    words = _words(text or "")
    counts = Counter(words)
    likely = [t for t in templates if t.may_be_in(counts, len(words))]
    if not likely:
        return []
    wanted = {w for t in likely for w in t.places}
    places: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        if w in wanted:
            places.setdefault(w, []).append(i)
    hits = [(len(t.words) - 2 * len(pairs), pairs[0][0], pairs[-1][0], t.name, len(pairs) / len(t.words))
            for t in likely for pairs in t.matches(words, t.starts(counts, places))]
    best: list[tuple[int, int, str, float]] = []
    for _, first, last, name, coverage in sorted(hits):
        at = bisect_left(best, (first,))
        if (at == 0 or best[at - 1][1] < first) and (at == len(best) or last < best[at][0]):
            insort(best, (first, last, name, coverage))
    spans = [m.span() for m in WORD.finditer(text)] if best else []
    return [(name.split("#")[0], coverage, spans[first][0], spans[last][1]) for first, last, name, coverage in best]


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES,
                  telling: dict[str, str] = TELLING) -> DataFrame:
    """(key, license, coverage, start_char, end_char): a row for each licence found in each row of ``docs``.

    ``templates`` are texts by name; ``telling`` has words that must be found, by the same names.
    Null and empty texts have none.  Repeated rows give repeated results.
    """
    known = [Template(name, words, telling.get(name, "")) for name, words in templates.items()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *hit) for k, t in zip(batch[key], batch["_text"], strict=True) for hit in scan(t, known)]
            yield pd.DataFrame(rows, columns=[key, "license", "coverage", "start_char", "end_char"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).alias("_text")).mapInPandas(
        run, f"`{key}` {kind}, license string, coverage double, start_char bigint, end_char bigint")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """All licences in all documents."""
    return find_licenses(read_table(spark, tables, "documents"))
