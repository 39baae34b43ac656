"""Licence scan against plain phrase search and plain substring search."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from dayloom.llm import licenses


def plain_base(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = sorted((i, label) for phrase, label in licenses.PHRASES.items()
                for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None,
            ",".join(sorted({label for _, label in at})))


def test_labels_and_places(spark):
    texts = [None, "", "!!", "CC-BY", "cc by cc\nby", "Élan ALL rights, reserved; all rights reserved.",
             "x Released under the MIT License. y", "This work is licensed under the GNU General Public "
             "License, version 3.", "is this the use of a copy and the file in any work of the License",
             "Permission is hereby granted, free of charge, to any person getting a copy of this software "
             "and associated documentation files", "cc", "by", "general public", "license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by", "x")] * 2,
                                 "doc_id long, text string, score string").repartition(3)
    rows = licenses.license_labels(docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 2
    for i, text in enumerate(texts):
        r = by_id[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_base(text)
        assert 0 <= r.score <= 1
    assert by_id[6].labels == "mit" and by_id[6].score == 1
    assert by_id[7].labels == "gpl" and by_id[8].labels == "" and by_id[9].labels == "mit"


def found(text: str, more: licenses.Templates = ()) -> list[tuple]:
    return [(s["label"], s["start"], s["end"]) for s in licenses.scan(pa.array([text]), more)["spans"][0]]


def test_variants_are_told_from_the_licence_they_share_words_with():
    notices = {
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported "
                       "License.",
        "cc-by-nc-sa": "The photo is licensed under CC BY-NC-SA 4.0.",
        "cc0-1.0": "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights "
                   "to this work.",
        "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License 2.0 which is available at",
        "lgpl": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                "published by the Free Software Foundation.",
        "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
                "be held liable for any damages arising from the use of this software.",
    }
    for label, text in notices.items():
        assert [x for x, _, _ in found(f"Some words before. {text} And after.")] == [label]
    both = found(notices["cc-by-sa"] + " one two three " + notices["cc-by"] + " " + notices["cc-by"])
    assert [x for x, _, _ in both] == ["cc-by-sa", "cc-by", "cc-by"]


def test_whole_texts_are_found_at_their_place_though_words_changed():
    draw = random.Random(4)
    texts = [(label, text) for label, text in licenses.built_in_templates() if len(text) > 600]
    assert len(texts) >= 12
    for label, text in texts:
        words = re.findall("[A-Za-z0-9]+", text)
        changed = [f"new{i}" if 5 < i < len(words) - 5 and draw.random() < 0.01 else w for i, w in enumerate(words)]
        assert found(" ".join(["foreign"] * 7 + changed + ["foreign"] * 3)) == [(label, 7, 7 + len(words))]
        assert found(" ".join(words[:len(words) // 9])) != [(label, 0, len(words))]


def test_own_templates():
    own = (("house", "this text belongs to the house and stays in the house"),)
    text = "x y This text belongs to the house, and stays in the house!"
    assert found(text, own) == [("house", 2, 13)] and found(text) == []


def test_matching_statistics_equal_substring_search():
    draw = random.Random(1)
    for _ in range(300):
        sequences = [[draw.randrange(3) for _ in range(draw.randrange(1, 12))] for _ in range(3)]
        text = [draw.randrange(4) for _ in range(20)]
        known = {tuple(s[a:b]) for s in sequences for a in range(len(s)) for b in range(a + 1, len(s) + 1)}
        longest = [max((n for n in range(1, e + 1) if tuple(text[e - n:e]) in known), default=0)
                   for e in range(len(text) + 1)]
        expected = [(e, n) for e, n in enumerate(longest)
                    if n >= 2 and (e == len(text) or tuple(text[e - n:e + 1]) not in known)]
        automaton = licenses.TemplateAutomaton(sequences)
        found = list(automaton.matches(text, 2))
        assert [(e, n) for e, n, _ in found] == expected
        for end, length, state in found:
            places = {(i, b) for i, s in enumerate(sequences) for b in range(length, len(s) + 1)
                      if s[b - length:b] == text[end - length:end]}
            assert automaton.places[state] == places


def test_empty_table(spark):
    assert licenses.license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
