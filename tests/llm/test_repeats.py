"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

from dayloom.llm import repeats


def plain(texts: list[str | None]) -> list[tuple]:
    words = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    windows = lambda own: [tuple(own[i:i + 35]) for i in range(len(own) - 34)]
    seen = Counter(w for own in words for w in windows(own))
    out = []
    for own in words:
        gone = {i + k for i, w in enumerate(windows(own)) if seen[w] > 1 for k in range(35)}
        out.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def test_removal_equals_a_plain_count(spark):
    draw = random.Random(13)
    some = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    passage, short, exact = some(90), some(34), some(35)
    texts = [None, "", "a b", "same " * 80, passage, some(7) + " " + passage + "\n" + some(11),
             some(3) + f" {short} {some(50)}", f"{some(19)}\t{short}", exact, f"{some(18)} {exact} {some(2)}",
             f"{some(17)} {exact}", passage[:300] + " " + some(40), some(400), f"{some(60)} é {some(60)}"]
    texts += [f"{some(draw.randrange(40))} {passage} {some(draw.randrange(60))}" for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(12, texts[12], "again"), (None, some(50), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string").repartition(5)
    got = repeats.without_repeats(docs).collect()
    expected = plain([t for _, t, _ in rows])
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == sorted(
        (-1 if i is None else i, *e) for (i, _, _), e in zip(rows, expected))


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
