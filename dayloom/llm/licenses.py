"""Find licence texts and notices, whole or in part, in the words of documents.

All templates form one suffix automaton. Streaming a text's words through it
gives, at each word, the longest stretch ending there that occurs in some
template. Long stretches of one template that follow each other are chained.
Where chains overlap, the one that covers most words wins, so a variant of a
licence is told from the licence whose words it shares.

Templates are the licence texts in ``license_texts``, named by their labels,
the notices below, and those a caller adds.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import flat
from dayloom.llm.corpus import documents

# Phrases that name a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices in common use, as (label, text). Names and dates are left out.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain "
                   "a copy of the License at"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
             "License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("cc0-1.0", "To the extent possible under law, has waived all copyright and related or neighboring "
                "rights to"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License 2.0 which is available at"),
    ("epl-1.0", "All rights reserved. This program and the accompanying materials are made available under "
                "the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Library General Public "
             "License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will "
             "the authors be held liable for any damages arising from the use of this software"),
]
# Creative Commons licences: the terms that follow "Attribution", and the versions.
CC_TERMS = {"": "", "-sa": "-ShareAlike", "-nc": "-NonCommercial", "-nd": "-NoDerivatives",
            "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}
CC_VERSIONS = ["4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic"]

MIN_MATCH = 4       # words; shorter stretches are ordinary language
MAX_GAP = 8         # words of the text between chained stretches
MAX_SKIP = 60       # words of the template between chained stretches
MIN_COVERED = 0.75  # of a template's words

Templates = tuple[tuple[str, str], ...]


def built_in_templates() -> Templates:
    """(label, text) of the stored licence texts and of the notices."""
    texts = sorted((resources.files("dayloom.llm") / "license_texts").iterdir(), key=lambda file: file.name)
    whole = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts]
    commons = []
    for terms, name in CC_TERMS.items():
        for version in CC_VERSIONS:
            # Before version 4.0 the licences say "NoDerivs".
            named = name if version[0] == "4" else name.replace("NoDerivatives", "NoDerivs")
            commons += [(f"cc-by{terms}", f"This work is licensed under a Creative Commons Attribution{named} {version} License"),
                        (f"cc-by{terms}", f"is licensed under CC BY{terms} {version.split()[0]}")]
    return (*whole, *NOTICES, *commons)


class TemplateAutomaton:
    """Suffix automaton of several word sequences with the places of each state."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]  # (sequence, end) of each state
        for number, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                self.places[state].add((number, end))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.places[self.link[state]] |= self.places[state]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for exactly the stretches of ``before`` followed by ``word``."""
        old = self.next[before][word]
        if self.length[old] == self.length[before] + 1:
            return old
        copy = self._state(self.length[before] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = copy
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, before = self._state(self.length[last] + 1, {}, 0), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            self.link[new] = self._split(before, word)
        return new

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each stretch of ``least`` words or more that can't grow on."""
        state = length = 0
        for end, word in enumerate([*words, None]):
            if word not in self.next[state] and length >= least:
                yield end, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1


class Chain(NamedTuple):
    """Stretches of one template that follow each other in a text."""

    template: int
    start: int    # in the text's words
    end: int
    reached: int  # in the template's words
    covered: int  # words of the template


class Scanner:
    """Licence templates, ready to be found in texts."""

    def __init__(self, templates: Templates):
        codes = [self._codes(text) for _, text in templates]
        self.labels, self.sizes = [label for label, _ in templates], [len(c) for c in codes]
        self.automaton = TemplateAutomaton([c.tolist() for c in codes])
        self.grams = np.unique(np.concatenate([_grams(c, np.arange(len(c) - MIN_MATCH + 1)) for c in codes]))
        self.phrases = {phrase: self._codes(phrase) for phrase in PHRASES}
        self._ends: dict[int, dict[int, list[int]]] = {}

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return flat.words(pa.array([text]), flat.ALPHANUMERIC, lower=True).code

    def _places(self, state: int) -> dict[int, list[int]]:
        """For each template, where the stretches of a state end, in order."""
        if state not in self._ends:
            ends = self._ends[state] = {}
            for template, end in sorted(self.automaton.places[state]):
                ends.setdefault(template, []).append(end)
        return self._ends[state]

    def stretches(self, found: flat.Words) -> Iterator[tuple[int, int, int]]:
        """(start, end, state) of all long stretches of template words, in order.

        Only runs of words whose every ``MIN_MATCH`` neighbours stand in a template can hold one.
        """
        at = np.flatnonzero(found.room() >= MIN_MATCH)
        at = at[np.isin(_grams(found.code, at), self.grams)]
        if not len(at):
            return
        cuts = np.flatnonzero(np.diff(at) > 1) + 1
        for begin, last in zip(at[[0, *cuts]].tolist(), at[[*(cuts - 1), -1]].tolist()):
            run = found.code[begin:last + MIN_MATCH].tolist()
            for stop, length, state in self.automaton.matches(run, MIN_MATCH):
                yield begin + stop - length, begin + stop, state

    def chains(self, stretches: list[tuple[int, int, int]]) -> list[Chain]:
        """Chain the stretches of one text for each template.

        A stretch continues a chain if it comes soon after it in both the text
        and the template. One that doesn't is passed over while the chain may
        still go on, unless it is longer than the chain.
        """
        going: dict[int, Chain] = {}
        done = []
        for start, end, state in stretches:
            for template, ends in self._places(state).items():
                chain = going.get(template)
                if chain and start - chain.end <= MAX_GAP:
                    after = bisect.bisect_right(ends, chain.reached)
                    if after < len(ends) and ends[after] - (end - start) - chain.reached <= MAX_SKIP:
                        new = ends[after] - max(ends[after] - (end - start), chain.reached)
                        going[template] = chain._replace(end=end, reached=ends[after], covered=chain.covered + new)
                        continue
                    if end - start <= chain.covered < MIN_COVERED * self.sizes[template]:
                        continue
                if chain:
                    done.append(chain)
                going[template] = Chain(template, start, end, ends[0], end - start)
        return done + list(going.values())

    def share(self, chain: Chain) -> float:
        return chain.covered / self.sizes[chain.template]

    def best(self, chains: list[Chain]) -> list[Chain]:
        """Chains that cover enough of their template, in order; of overlapping ones the largest."""
        taken: list[Chain] = []
        enough = [c for c in chains if self.share(c) >= MIN_COVERED]
        for chain in sorted(enough, key=lambda c: (-c.covered, -self.share(c), c.start, c.template)):
            place = bisect.bisect_left(taken, chain.start, key=lambda c: c.start)
            free_before = place == 0 or taken[place - 1].end <= chain.start
            if free_before and (place == len(taken) or chain.end <= taken[place].start):
                taken.insert(place, chain)
        return taken


def _grams(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Codes of the ``MIN_MATCH`` words from each place on."""
    return flat.Rolling(codes).code(at, at + MIN_MATCH)


@functools.cache
def scanner(more: Templates = ()) -> Scanner:
    """The scanner for the built-in templates and more, built once in each process."""
    return Scanner((*built_in_templates(), *more))


def scan(column: pa.Array, more: Templates = ()) -> dict[str, list]:
    """Phrase places, licences and score of each text of a column."""
    templates = scanner(more)
    found = flat.words(column, flat.ALPHANUMERIC, lower=True)
    rows, room = len(column), found.room()
    base: list[set[str]] = [set() for _ in range(rows)]
    places = []
    for phrase, codes in templates.phrases.items():
        at = np.flatnonzero((found.code == codes[0]) & (room >= len(codes)))
        for step, code in enumerate(codes):
            at = at[found.code[at + step] == code]
        places.append(at)
        for row in found.row[at]:
            base[row].add(PHRASES[phrase])
    places = np.sort(np.concatenate(places))
    n_base = np.bincount(found.row[places], minlength=rows)
    after = np.cumsum(n_base)
    inside = places - found.first[found.row[places]]
    by_row: dict[int, list[tuple[int, int, int]]] = {}
    for start, end, state in templates.stretches(found):
        row = int(found.row[start])
        first = int(found.first[row])
        by_row.setdefault(row, []).append((start - first, end - first, state))
    spans: list[list[dict]] = [[] for _ in range(rows)]
    score = [0.0] * rows
    for row, stretches in by_row.items():
        chains = templates.chains(stretches)
        best = templates.best(chains)
        score[row] = max(map(templates.share, best or chains))
        spans[row] = [{"label": templates.labels[c.template], "start": c.start, "end": c.end,
                       "share": templates.share(c)} for c in best]
    return {
        "n_words": found.counts.tolist(), "n_base": n_base.tolist(),
        "first_word": [int(inside[a - n]) if n else None for a, n in zip(after, n_base)],
        "last_word": [int(inside[a - 1]) if n else None for a, n in zip(after, n_base)],
        "base_labels": [",".join(sorted(x)) for x in base],
        "labels": [",".join(sorted(x | {s["label"] for s in own})) for x, own in zip(base, spans)],
        "score": score, "spans": spans,
    }


def license_labels(docs: DataFrame, more: Templates = ()) -> DataFrame:
    """Licence phrases, labels, score and spans of each row of ``docs``, in one pass without a shuffle.

    ``spans`` lists the licences found, each with its first word, the word after
    its last and the share of the template that the text holds; ``score`` is the
    greatest share. ``more`` adds templates as (label, text). Null and empty
    texts have no words and no labels; repeated rows are scanned each for
    itself; other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                      ("share", pa.float64())])))])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.text_slices(batch):
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id")} | scan(part.column("text"), more), schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan_batches, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                      "labels string, score double, spans array<struct<label:string,start:long,end:long,share:double>>")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_labels(documents(spark, tables_dir))
