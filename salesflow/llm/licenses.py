"""Licence notices in documents, by MinHash over overlapping windows of words.

Every template gets windows a little longer than itself, close enough together that one of them
covers the whole notice wherever it stands.  A window that holds four fifths of the template's word
shingles has a Jaccard similarity of at least 0.55 with it, and so shares one of BANDS single-value
MinHash bands with a probability of more than 99.9 percent.  The shingles of such windows are
then compared with the template's exactly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shingles import NONE, ranked, shingles

BANDS = 10
CONTAINMENT = 0.8
#: Texts are scanned together until they have so many characters.
PORTION_CHARS = 1 << 19
_GNU = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} {}"
_LATER = "either version {} of the License, or (at your option) any later version"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
)
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
_MIT_RIGHTS = ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _bsd(*conditions: str, end: str = "") -> tuple[str, str]:
    """The notice with its conditions numbered, and with other marks before them."""
    numbered = (f"{number}. {condition}" for number, condition in enumerate(conditions, 1))
    return " ".join([_BSD, *numbered, end]), " ".join([_BSD, *conditions, end])


#: (licence, notice): texts by which authors put a work under a licence.  Licences that begin alike have
#: notices that reach as far as the words that tell them apart; the opening alone names the family.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", _BSD),
    *(("BSD-2-Clause", notice) for notice in _bsd(*_BSD_CONDITIONS[:2], end="This software is provided")),
    *(("BSD-3-Clause", notice) for notice in _bsd(*_BSD_CONDITIONS)),
    *(("BSD-4-Clause", notice) for notice in _bsd(*_BSD_CONDITIONS[:2], _BSD_ADVERTISING, _BSD_CONDITIONS[2])),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License")
        for code, name in _CREATIVE_COMMONS.items()
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", _GNU.format("This program", ";", "", ";", _LATER.format("2"))),
    ("GPL-2.0", _GNU.format("This program", ";", "", ";", "version 2 of the License")),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-3.0", _GNU.format("This program", ":", "", ",", _LATER.format("3"))),
    ("GPL-3.0", _GNU.format("This program", ":", "", ",", "version 3 of the License")),
    ("AGPL-3.0", _GNU.format("This program", ":", "Affero ", ",", _LATER.format("3"))),
    ("AGPL-3.0", _GNU.format("This program", ":", "Affero ", ",", "version 3 of the License")),
    ("LGPL-2.0", _GNU.format("This library", ";", "Library ", ";", _LATER.format("2"))),
    ("LGPL-2.1", _GNU.format("This library", ";", "Lesser ", ";", _LATER.format("2.1"))),
    ("LGPL-2.1", _GNU.format("This library", ";", "Lesser ", ";", "version 2.1 of the License")),
    ("LGPL-3.0", _GNU.format("This program", ":", "Lesser ", ",", _LATER.format("3"))),
    ("LGPL-3.0", _GNU.format("This program", ":", "Lesser ", ",", "version 3 of the License")),
    ("ISC", _ISC),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", _ISC + ". The software is provided \"as is\" and the author disclaims all warranties"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _MIT),
    ("MIT", _MIT + _MIT_RIGHTS + ", subject to the following conditions"),
    ("MIT-0", _MIT + _MIT_RIGHTS + ". The software is provided \"as is\""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
)


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES
) -> DataFrame:
    """Notices in documents: (``id_col``, license, template, first_word, containment).

    One row for each place in a document where a template's shingles occur together to at least
    CONTAINMENT; a notice that stands there several times has as many rows.  Of notices that differ
    in a few words, or of which one begins another, only the best match at a place counts: the one with
    the most shingles there.  Null and empty texts hold none.  Templates need five words.  Repeated rows are reported again.
    """
    scanner = Scanner(templates)
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum().to_numpy()
            for _, part in batch.groupby(size // PORTION_CHARS, sort=False):
                row, template, word, share = scanner.scan(list(part["text"]))
                yield pd.DataFrame(
                    {"id": part["id"].to_numpy()[row], "template": template, "first_word": word, "containment": share}
                )

    named = F.element_at(F.array(*(F.lit(name) for name, _ in templates)), F.col("template") + 1)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"id {id_type}, template int, first_word long, containment double"
    )
    return found.select(F.col("id").alias(id_col), named.alias("license"), "template", "first_word", "containment")


class Scanner:
    """Finds templates in a list of texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        hashes = [h[h != NONE] for h in (shingles([text]).hashes for _, text in templates)]
        #: Shingles of each template, and how many places they take: a long notice repeats some.
        self.sets, self.spans = [np.unique(h) for h in hashes], [len(h) for h in hashes]
        if not all(map(len, self.sets)):
            raise ValueError("a template needs at least five words")
        self.lowest = [[ranked(own, band).min() for band in range(BANDS)] for own in self.sets]

    def scan(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Text, template, first word and containment of every match."""
        found, rows = shingles(texts), []
        candidates = [[] for _ in self.sets]
        if len(found.hashes):
            for band in range(BANDS):
                minima = _minima(ranked(found.hashes, band), max(self._window(span)[0] for span in self.spans))
                for number, span in enumerate(self.spans):
                    candidates[number].append(self._hits(minima, span, self.lowest[number][band]))
            for number, own in enumerate(self.sets):
                rows += self._verified(found, number, own, np.unique(np.concatenate(candidates[number])))
            rows = self._best_at_their_place(rows)
        row, template, word, share = (np.array(column) for column in zip(*rows)) if rows else [np.zeros(0, int)] * 4
        return row, template.astype(np.int32), word, share.astype(float)

    @staticmethod
    def _window(span: int) -> tuple[int, int]:
        """Shingles in a template's windows, and from one window to the next."""
        stride = max(1, span // 4)
        return span + stride - 1, stride

    def _hits(self, minima: list[np.ndarray], span: int, lowest: np.uint64) -> np.ndarray:
        size, stride = self._window(span)
        level = size.bit_length() - 1
        single = minima[level]
        two = np.minimum(single[::stride], single[np.minimum(np.arange(0, len(single), stride) + size - (1 << level), len(single) - 1)])
        return np.flatnonzero(two == lowest) * stride

    def _verified(self, found, number: int, own: np.ndarray, windows: np.ndarray) -> list[tuple]:
        size, matches = self._window(self.spans[number])[0], defaultdict(set)
        for at in windows:
            inside = np.flatnonzero(np.isin(found.hashes[at : at + size], own)) + at
            for text in np.unique(found.text[inside]):
                here = inside[found.text[inside] == text]
                share = len(np.unique(found.hashes[here])) / len(own)
                if share >= CONTAINMENT:
                    matches[text].add((-share, int(found.word[self._first(found.hashes, here)])))
        return [(text, number, word, share) for text, found_here in matches.items() for share, word in self._apart(found_here, self.spans[number])]

    @staticmethod
    def _first(hashes: np.ndarray, here: np.ndarray) -> int:
        """Where a notice begins: shingles before it that are part of another notice all come again in it."""
        _, from_end = np.unique(hashes[here][::-1], return_index=True)
        first = len(here) - 1 - from_end.max()
        while first and here[first - 1] == here[first] - 1:
            first -= 1
        return here[first]

    @staticmethod
    def _apart(matches: set[tuple[float, int]], span: int) -> list[tuple[float, int]]:
        """The best matches that don't overlap each other: windows around one notice all find it."""
        taken, kept = [], []
        for share, word in sorted(matches):
            at = bisect_left(taken, word)
            if all(abs(word - other) >= span for other in taken[max(0, at - 1) : at + 1]):
                taken.insert(at, word)
                kept.append((-share, word))
        return kept

    def _best_at_their_place(self, rows: list[tuple]) -> list[tuple]:
        """The best matches first, without those that overlap a better one in the same text."""
        rank = lambda row: (round(row[3] * len(self.sets[row[1]])), row[3], -row[1])
        kept, places, longest = [], defaultdict(list), max(self.spans)
        for row in sorted(rows, key=rank, reverse=True):
            (text, template, word, _), taken = row, places[row[0]]
            near = taken[bisect_left(taken, (word - longest, 0)) : bisect_left(taken, (word + self.spans[template], 0))]
            if all(word >= other + self.spans[number] for other, number in near):
                insort(taken, (word, template))
                kept.append(row)
        return kept


def _minima(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """Minimum of the 1, 2, 4, ... values from each place on, as far as ``longest``."""
    levels = [values]
    while (reach := 1 << len(levels)) <= longest:
        last = levels[-1]
        levels.append(np.minimum(last, np.concatenate([last[reach // 2 :], np.repeat(last[-1:], min(reach // 2, len(last)))])))
    return levels
