"""Whitened embeddings against a plain version in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dayloom.llm import whitening


def plain(rows, components=4):
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = [list(x) for x in {tuple(x) for _, x in kept}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    return {(i, k + 1): (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)),
                         abs((np.array(x) - np.array(sums) / n) @ vectors[:, k]) / math.sqrt(values[k]),
                         values[k] / values.sum())
            for i, x in kept for k in range(components)}


def test_equals_plain_version(spark, monkeypatch):
    draw = np.random.default_rng(3)
    mixing = draw.normal(size=(9, 9))
    rows = [(i, (draw.normal(size=9) @ mixing + 2).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]  # many copies of one vector
    rows += [(2000, None), (2001, [None] + [1.0] * 8), (2002, [float("nan")] * 9), (2003, [float("inf")] * 9)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows],
                                  "vec_id long, embedding array<float>, row string").repartition(5)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 3)
    got = whitening.whitened(frame).collect()
    want = plain(rows)
    assert len(got) == len(want) == 4000
    for r in got:
        n, deviation, place, share = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(place, abs=1e-8) and r.explained == pytest.approx(share, rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    flat = [(None, [0.0, 1.0]), (1, [1.0, 1.0]), (1, [2.0, 1.0]), (2, [5.0]), (3, [])]  # spread in one direction only
    rows = whitening.whitened(spark.createDataFrame(flat, schema)).collect()
    assert sorted(r.whitened ** 2 for r in rows) == pytest.approx([0, 1.5, 1.5]) and {r.explained for r in rows} == {1.0}
