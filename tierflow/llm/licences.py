"""Find licence texts and notices in documents by word-pair similarity.

Texts are normalised (lower case, only letters and digits) and compared with
licence templates: short notices, standard file headers and full licence texts.
The measure is the Dice coefficient over word pairs.  Compared are the whole
text, its paragraphs, its lines and, wherever they stand, runs of words as long
as the template.

A part that is similar enough lacks only some of a template's word pairs.  So it
must contain some of the longest ones, which are rare in other texts; templates
without enough of them in a text are skipped.

Each part counts for the licence it matches best.  Notices of different licences
often differ in a single word.  So a part counts for a notice only if it has the
notice's version number and variant ("lesser", "sharealike"), no other variant, and
no "not" of its own.

Defined cases: a NULL or empty text has no licence; a licence that occurs several
times is reported once with its best score; repeated rows are reported alike.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files
from itertools import accumulate, chain
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

#: Least Dice coefficient of a match.
MIN_DICE = 0.8

#: Usual notices and the openings of short licence texts, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
                   "this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in "
                     "the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                     "International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-NoDerivatives 4.0 International License."),
]
#: Standard file header of the GNU licences: title and version by SPDX identifier.
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of "
              "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
              "or (at your option) any later version.")
GNU_LICENCES = [
    ("LGPL-2.0", "Library General Public License", "2"),
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3")]
#: Machine-readable line of a source file.
IDENTIFIER = "SPDX-License-Identifier: {}"
#: Words that tell variants of a licence apart, or turn a notice into its opposite.
VARIANTS = {"lesser", "affero", "noncommercial", "commercial", "nc", "sharealike", "alike", "sa",
            "noderivatives", "noderivs", "derivatives", "nd", "not"}
#: Word pairs up to which a template is a notice; the wording of longer texts tells them apart.
NOTICE_PAIRS = 80
WORD = re.compile(r"[^\W_]+")
PARAGRAPH = re.compile(r"\n\s*\n")


class Template(NamedTuple):
    name: str
    size: int  # in word pairs
    pairs: Counter[tuple[str, str]]
    #: Version numbers and variant words of a notice; None for longer texts.
    marks: Counter[str] | None


class Templates(NamedTuple):
    all: list[Template]
    #: Templates by their rare word pairs, and how many of these a match has at least.
    rare: dict[tuple[str, str], list[int]]
    needed: list[int]


def all_templates() -> list[tuple[str, str]]:
    """Name and text of the notices, file headers and full licence texts."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
             for f in (files("tierflow.llm") / "licence_texts").iterdir() if f.name.endswith(".txt")]
    return NOTICES + [(name, GNU_HEADER.format(title, version))
                      for name, title, version in GNU_LICENCES] + [
        (name, IDENTIFIER.format(name)) for name, _ in sorted(texts)] + sorted(texts)


def _pairs(text_words: list[str]) -> list[tuple[str, str]]:
    return list(zip(text_words, text_words[1:]))


def _marks(text_words: list[str]) -> Counter[str]:
    numbers = (word.removeprefix("v") for word in text_words)
    return Counter(word for word in numbers if word in VARIANTS or word.isdecimal())


def _same_licence(text_words: list[str], start: int, end: int, marks: Counter[str] | None) -> bool:
    """Whether the word pairs from ``start`` to ``end`` name the version and variant of a
    notice.  A differing version is the last word, so it may stand just behind them."""
    if marks is None:
        return True
    inside = _marks(text_words[max(start - 1, 0):end + 1])
    around = inside + _marks(text_words[end + 1:end + 3])
    return marks <= around and not any(inside[word] > marks[word] for word in VARIANTS)


def prepared(templates: list[tuple[str, str]], least: float = MIN_DICE) -> Templates:
    """Templates ready for ``find_licences`` with the same ``least``."""
    found, rare, needed = [], defaultdict(list), []
    for number, (name, text) in enumerate(templates):
        template_words = WORD.findall(text.lower())
        pairs = Counter(_pairs(template_words))
        size, taken = pairs.total(), 0
        # A match has at least size * least / (2 - least) of the pairs.
        missing = int(size * (1 - least / (2 - least)) + 1e-9)
        for pair in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p)):
            if taken > max(missing, size / 2):
                break
            taken += pairs[pair]
            rare[pair].append(number)
        found.append(Template(name, size, pairs, _marks(template_words) if size <= NOTICE_PAIRS else None))
        needed.append(taken - missing)
    return Templates(found, dict(rare), needed)


def _runs(pairs: list[tuple[str, str]], places: list[int], template: Template,
          least: float) -> Iterator[tuple[int, int, int]]:
    """Start, end and common pairs of the best runs as long as the template.

    ``places`` are the positions of the template's pairs.
    """
    inside: Counter[tuple[str, str]] = Counter()
    common = after = 0
    best = None
    for start in places:
        while after < len(places) and places[after] < start + template.size:
            pair = pairs[places[after]]
            common += inside[pair] < template.pairs[pair]
            inside[pair] += 1
            after += 1
        if common >= least * template.size:
            if best and start >= best[1]:
                yield best
                best = None
            if not best or common > best[2]:
                best = start, places[after - 1] + 1, common
        inside[pairs[start]] -= 1
        common -= inside[pairs[start]] < template.pairs[pairs[start]]
    if best:
        yield best


def _parts(text: str) -> list[tuple[int, int]]:
    """First and last word number of the text, its paragraphs and its lines."""
    parts = set()
    for pieces in ([text], PARAGRAPH.split(text), text.split("\n")):
        ends = list(accumulate(len(WORD.findall(piece)) for piece in pieces))
        parts.update((start, end - 1) for start, end in zip([0, *ends], ends) if end - start > 1)
    return sorted(parts)


def find_licences(text: str | None, templates: Templates, least: float = MIN_DICE) -> list[tuple[str, float]]:
    """Licences in one text with their best Dice coefficient, by name."""
    text = (text or "").lower()
    text_words = WORD.findall(text)
    pairs = _pairs(text_words)
    hits = Counter(chain.from_iterable(map(templates.rare.get, filter(templates.rare.__contains__, pairs))))
    possible = [templates.all[k] for k, n in hits.items() if n >= templates.needed[k]]
    parts = _parts(text) if possible else []
    matches = []
    for template in possible:
        name, size, wanted, marks = template
        places = [i for i, pair in enumerate(pairs) if pair in wanted]
        for start, end, common in _runs(pairs, places, template, least):
            if _same_licence(text_words, start, end, marks):
                matches.append((2 * common - least * 2 * size, common / size, name, start, end))
        for start, end in parts:
            both = size + end - start
            if 2 * min(size, end - start) < least * both or \
                    2 * (bisect_left(places, end) - bisect_left(places, start)) < least * both:
                continue
            common = (Counter(pairs[start:end]) & wanted).total()
            if 2 * common >= least * both and _same_licence(text_words, start, end, marks):
                matches.append((2 * common - least * both, 2 * common / both, name, start, end))
    # The match with the most pairs beyond the threshold takes its place in the text.
    best: dict[str, float] = {}
    owner: list[str | None] = [None] * len(pairs)
    for _, dice, name, start, end in sorted(matches, reverse=True):
        if 2 * sum(o not in (None, name) for o in owner[start:end]) <= end - start:
            owner[start:end] = [o or name for o in owner[start:end]]
            best[name] = max(dice, best.get(name, 0))
    return sorted(best.items())


RESULT = ArrayType(StructType([StructField("licence", StringType()), StructField("dice", DoubleType())]))


@F.pandas_udf(RESULT)
def _licences(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    templates = prepared(all_templates())
    for batch in texts:
        yield batch.map(lambda t: [{"licence": n, "dice": d} for n, d in find_licences(t, templates)])


def licences(text: Column) -> Column:
    """Array of ``licence`` and ``dice`` found in a text; empty if none."""
    return _licences(text)


def document_licences(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the ``licences`` found (comma-joined), their number
    ``n_licences`` and the ``best_dice`` coefficient (NULL if none)."""
    found = docs.select("doc_id", licences(F.col("text")).alias("found"))
    return found.select(
        "doc_id", F.size("found").cast("long").alias("n_licences"),
        F.array_join(F.col("found.licence"), ",").alias("licences"),
        F.array_max("found.dice").alias("best_dice"))
