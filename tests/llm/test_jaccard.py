"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dayloom.llm import components, jaccard


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= 85 * len(a | b)


def plain_components(rows: list[tuple]) -> list[int | None]:
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and similar(sets[i], sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = lambda g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None),
                          default=None)
    return [least(g) for g in group]


def edited_copies(draw: random.Random, groups: int) -> list[str]:
    """Made-up texts and copies of them with a few words changed, many close to the limit."""
    texts = []
    for _ in range(groups):
        words = [f"W{draw.randrange(10**6)}" for _ in range(draw.choice([3, 5, 12, 40, 150, 400]))]
        for _ in range(draw.randrange(1, 9)):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(words) // 25)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy[draw.randrange(3):]))
    return texts


@pytest.mark.parametrize("block", [jaccard.NEIGHBOURHOOD, 3])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "NEIGHBOURHOOD", block)
    draw = random.Random(block)
    texts = [None, None, "", "", "One two", "one  TWO", "É b c d e", "é b c d e", *edited_copies(draw, 60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, texts[20]), (None, texts[30]), (None, "alone x y z")]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = jaccard.near_duplicates(docs.repartition(4)).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    expected = [(i, len(shingles(t)), c) for (i, t), c in zip(rows, plain_components(rows))]
    assert sorted(key(r[1:4]) for r in got) == sorted(map(key, expected))


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d e"), (3, "A b c d e"), (3, "A b c d e"), (9, None), (8, ""), (None, "a b c d e"),
            (None, "x y z"), (7, "other words in here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group string")
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (3, "A b c d e"), (9, None), (8, ""), (None, "x y z"), (7, "other words in here")}
    assert kept.count() == 5


def test_common_passages_hide_no_link_and_join_no_strangers(spark):
    draw = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{t} {passage}" if draw.random() < 0.7 else t for t in edited_copies(draw, 50)]
    strangers = [" ".join([passage, *(f"s{draw.randrange(10**6)}" for _ in range(200))]) for _ in range(40)]
    rows = list(enumerate(texts + strangers))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert [got[i] for i, _ in rows] == plain_components(rows)
    names = {r.set_name for r in jaccard.shingle_sets(
        docs.where(f"doc_id >= {len(texts)}").selectExpr("doc_id AS doc_key", "doc_id", "text")).collect()}
    edges = jaccard.neighbours(docs).collect()
    assert sum(e.a in names for e in edges) < len(strangers) / 4


def test_linked_sets_share_a_signature():
    draw = random.Random(3)
    texts = edited_copies(draw, 150)
    sets = jaccard.Shingles(jaccard.pa.array(texts))
    row, code, spare = jaccard.signatures(sets)
    own = [set(code[row == i].tolist()) for i in range(len(texts))]
    plain = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            assert not similar(plain[i], plain[j]) or own[i] & own[j]
            if similar(plain[i], plain[j]):
                both = spare[(row == i) & np.isin(code, list(own[j]))]
                assert any((both == s).sum() > s % jaccard.NEXT_CLASS for s in set(both.tolist()))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (61, 60), (60, 61)]
    got = {r.node: r.component for r in components.components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 60)]} | {60: 60, 61: 60})


def test_empty_table(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
