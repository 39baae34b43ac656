"""Phrase search through the positional index against a plain search."""

from __future__ import annotations

import random
import re

from dayloom.llm import decontaminate


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_match(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        terms = plain_words(body)
        for i in range(max(len(terms) - 9, 1) if terms else 0):
            window = terms[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_equal_a_plain_search(spark):
    draw = random.Random(9)
    pool = ["a", "the", "B", "É", "é", "c1", "of", "x", "中文", "to"]
    some = lambda n: " ".join(draw.choices(pool, k=n))
    passage = " ".join(f"w{i}" for i in range(25))
    items = [(1, passage), (2, passage.upper() + " tail"), (10, "short Item"), (3, None), (4, "?!"),
             (5, some(14)), (6, "a"), (7, "never-seen words"), (None, "short item")]
    items = items[:-1]
    texts = [None, "", "...", passage, f"x {passage[:40]} y", f"{some(30)}, {passage}! {passage}",
             "short  ITEM short item", "a a a", items[5][1] + " " + items[5][1],
             "w0 w1 w2 w3 w4 w5 w6 w7 w8 more w9 w10"] + [some(80) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(3, passage, "again"),
                                 (None, passage, None), (None, passage, None)],
                                 "doc_id long, text string, words string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.with_matches(docs, bench).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        assert (r._match.n_words, r._match.n_hit, r._match["items"]) == plain_match(r.text, items), r.text
    near = {r.doc_id: r._match.near for r in rows}
    # All but the last word of the second item's last window.
    assert not near[0] and [(m.start, m.words, m["items"]) for m in near[3]] == [(16, 9, ["2"])]
    clean = decontaminate.uncontaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in rows if not r._match.n_hit}


def test_proximity_matches_name_item_and_place(spark):
    draw = random.Random(3)
    item = [f"t{i}" for i in range(10)]
    filler = lambda n: [f"f{draw.randrange(50)}" for _ in range(n)]
    swapped = [*item[:3], item[4], item[3], *item[5:]]
    cases = {
        1: (filler(5) + item, None), 2: (filler(5) + swapped, 10),
        3: (filler(5) + item[:4] + ["unseen"] + item[5:], 9),      # one word replaced
        4: (filler(5) + item[:5] + ["put", "in"] + item[5:], 10),  # two words put in
        5: (filler(5) + item[:5] + filler(30) + item[5:], None), 6: (item[:7] + filler(9), None),
        7: (item[1:] + filler(4), 9),                              # cut off at the start of the text
        # The first seven words are frequent, so the starts come from the words after them.
        8: ([w for term in item[:7] for w in (term, *filler(12))], None),
    }
    docs = spark.createDataFrame([(i, " ".join(words)) for i, (words, _) in cases.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "words no document holds at all, not even one of these")],
                                  "item_id long, text string")
    for r in decontaminate.with_matches(docs, bench).collect():
        expected = cases[r.doc_id][1]
        assert r._match.n_hit == (10 if r.doc_id == 1 else 0)
        assert len(r._match.near) == (expected is not None), r
        for match in r._match.near:
            assert match["items"] == ["7"] and match.words == expected
            assert abs(match.start - (0 if r.doc_id == 7 else 5)) <= decontaminate.SLOP
    unseen = spark.createDataFrame([(9, " ".join([*item[:9], "nowhere"]))], "item_id long, text string")
    near = {r.doc_id: len(r._match.near) for r in decontaminate.with_matches(docs, unseen).collect()}
    assert near[1] == 1 and near[5] == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one text")], "item_id long, text string")
    assert decontaminate.with_matches(docs.limit(0), bench).count() == 0
    assert decontaminate.with_matches(docs, bench.limit(0)).first()._match.n_hit == 0
