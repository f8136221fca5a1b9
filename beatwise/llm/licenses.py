"""License scans with a generalised suffix automaton over the words of license templates.

The automaton recognizes every run of words that any template holds. A text is streamed through it once,
which gives for each word the longest run ending there that is template text (the matching statistics).
Long runs are then chained, in the order of the template, into the span of the text that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.words import ALPHANUMERIC, pieces, split_words

#: Short phrases; every place where one stands is reported.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices as they stand at the head of files.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "lgpl-notice": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License,
        or (at your option) any later version.""",
    "agpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "cc0": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide.""",
    "mit-name": "the MIT License",
    "apache-name": "the Apache License",
    "cc-by-name": "Licensed under CC BY",
    "cc-by-sa-name": "Creative Commons Attribution ShareAlike",
    "cc-by-nc-name": "Creative Commons Attribution NonCommercial",
    "gpl-name": "GNU General Public License",
    "lgpl-name": "GNU Lesser General Public License",
    "agpl-name": "GNU Affero General Public License",
    "mpl-name": "Mozilla Public License",
}

#: Shortest run of template words that counts towards a span, and the share of a template that makes a license.
LEAST_RUN, LEAST_COVER = 3, 0.5
#: Templates of so few words are names: they stand whole or not at all.
NAME_WORDS = 8


def _tokens(text: str) -> list[int]:
    return split_words(pa.array([text]), ALPHANUMERIC, lower=True).hashes().tolist()


@dataclass
class State:
    """Runs of words that end at the same template places.

    `places` gives one such end per template; `whole` names the templates that a text has just completed here.
    """

    length: int
    link: int
    next: dict[int, int]
    places: dict[str, int]
    whole: set[str]


class Automaton:
    """A suffix automaton of several word sequences."""

    def __init__(self, templates: dict[str, list[int]]) -> None:
        self.states = [State(0, -1, {}, {}, set())]
        for name, words in templates.items():
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.states[last].places.setdefault(name, end)
            self.states[last].whole.add(name)
        by_length = sorted(self.states[1:], key=lambda state: state.length)
        for state in by_length:
            state.whole |= self.states[state.link].whole
        for state in reversed(by_length):
            for name, end in state.places.items():
                self.states[state.link].places.setdefault(name, end)

    def _extend(self, last: int, word: int) -> int:
        """The state of the run in `last` followed by `word`."""
        states = self.states
        if word in states[last].next:
            return self._exact(last, word)
        new, at = len(states), last
        states.append(State(states[last].length + 1, 0, {}, {}, set()))
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at >= 0:
            states[new].link = self._exact(at, word)
        return new

    def _exact(self, at: int, word: int) -> int:
        """The state whose longest run is that of `at` and `word`, parted from longer runs if need be."""
        states, target = self.states, self.states[at].next[word]
        old = states[target]
        if old.length == states[at].length + 1:
            return target
        copy = len(states)
        states.append(State(states[at].length + 1, old.link, dict(old.next), {}, set()))
        old.link = copy
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def runs(self, words: list[int]) -> Iterator[tuple[int, int, State]]:
        """After each word: its number, the length of the longest template run that ends there, and its state."""
        states, at, length = self.states, 0, 0
        for i, word in enumerate(words):
            while at and word not in states[at].next:
                at = states[at].link
                length = states[at].length
            if word in states[at].next:
                at, length = states[at].next[word], length + 1
            yield i, length, states[at]


class Scanner:
    """Templates and phrases compiled for scanning; all comparisons are on lower-cased words."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]) -> None:
        words = {name: _tokens(text) for name, text in {**templates, **phrases}.items()}
        self.size = {name: len(w) for name, w in words.items()}
        self.phrases, self.templates = set(phrases), set(templates)
        self.automaton = Automaton(words)
        self.known = np.unique(np.array([w for own in words.values() for w in own], np.uint64))

    def scan(self, words: list[int]) -> tuple[list[tuple], list[tuple]]:
        """Phrases (label, start, words) and template runs (label, start, words, template start) in known words."""
        places, found, open_ = [], [], None
        for i, length, state in self.automaton.runs(words):
            for name in self.phrases & state.whole:
                if length >= (size := self.size[name]):
                    places.append((name, i + 1 - size, size))
            if open_ and length != open_[1] + 1:
                found += self._template_runs(*open_)
            open_ = (i, length, state)
        if open_:
            found += self._template_runs(*open_)
        return places, found

    def _template_runs(self, i: int, length: int, state: State) -> Iterator[tuple]:
        if length >= LEAST_RUN:
            for name in self.templates & state.places.keys():
                yield name, i + 1 - length, length, state.places[name] - length

    def chain(self, runs: list[tuple]) -> list[dict]:
        """Per template, runs in template order joined into spans, with the share of the template they cover.

        Notices share much of their wording, so a notice whose span lies over that of one that fits better is left out.
        """
        best: dict[str, tuple] = {}
        for name in {r[0] for r in runs}:
            start = end = covered = at = 0
            for _, first, length, place in sorted(r for r in runs if r[0] == name):
                # A run that goes back in the template, or stands far away, starts a new chain.
                if not covered or place + length <= at or first - end > self.size[name]:
                    start, covered, at = first, 0, place
                covered += place + length - max(at, place)
                end, at = first + length, place + length
                best[name] = max(best.get(name, (0,)), (min(1.0, covered / self.size[name]), -start, end))
        names = {n for n in best if self.size[n] <= NAME_WORDS}
        kept = {n for n in names if best[n][0] == 1.0}
        for n in sorted(best.keys() - names, key=lambda n: (-best[n][0], n)):
            _, start, end = best[n]
            if all(end <= -best[k][1] or best[k][2] <= -start for k in kept - names):
                kept.add(n)
        return [{"label": n, "start": -best[n][1], "end": best[n][2], "cover": best[n][0]} for n in sorted(kept)]


PLACES = "array<struct<label: string, start: int, words: int>>"
SPANS = "array<struct<label: string, start: int, end: int, cover: double>>"


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per row of `docs`: key, `n_words`, `places` of the phrases, and template `spans` with their cover.

    Words are runs of letters and digits, counted from 0. A null or empty text has no words, places or spans.
    Repeated rows and null keys are kept; other columns are not read.
    """
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = own.select("key", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(PLACES).alias("places"),
                        F.lit(None).cast(SPANS).alias("spans")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, phrases)
        place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))
        span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("cover", pa.float64())]))
        for batch in batches:
            for part in pieces(batch):
                counts, found = _scan_texts(scanner, part.column("text"))
                rows = [found.get(i, ([], [])) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(counts, pa.int64()),
                     pa.array([[dict(zip(("label", "start", "words"), p)) for p in sorted(r[0], key=lambda p: p[1])]
                               for r in rows], place),
                     pa.array([scanner.chain(r[1]) for r in rows], span)],
                    ["key", "n_words", "places", "spans"])

    return own.mapInArrow(run, schema).withColumnRenamed("key", key)


def _scan_texts(scanner: Scanner, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[list, list]]]:
    """Word counts of all texts, and what was found in some. Only neighbouring known words go through the automaton."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    hashes, owner = words.hashes(), words.owner()
    near = np.minimum(np.searchsorted(scanner.known, hashes), len(scanner.known) - 1)
    at = np.flatnonzero(scanner.known[near] == hashes)
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1
    bounds = np.concatenate([[0], cut, [len(at)]])
    found: dict[int, tuple[list, list]] = {}
    for k in np.flatnonzero(np.diff(bounds) >= 2).tolist():
        begin, end = int(bounds[k]), int(bounds[k + 1])
        places, runs = scanner.scan(hashes[at[begin] : at[begin] + end - begin].tolist())
        if places or runs:
            doc = int(owner[at[begin]])
            shift = int(at[begin] - words.first[doc])
            own = found.setdefault(doc, ([], []))
            own[0].extend((name, start + shift, size) for name, start, size in places)
            own[1].extend((name, start + shift, size, place) for name, start, size, place in runs)
    return words.counts(), found
