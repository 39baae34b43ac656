"""The class language model: counts against a plain version, classes and scores on made-up sentences."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dayloom.llm import class_model


def test_counts_and_base_score(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(
        os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()]
    docs += [(10_000_000, None), (10_000_001, ""), (10_000_002, " \x1c É é THE the "), (10_000_003, "neu " * 9000)]
    got = {r.doc_id: r for r in class_model.scored(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n long").repartition(4), rounds=1).collect()}

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in docs}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    count = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total = sum(count.values())
    assert len(got) == len(docs)
    for i, own in tokens.items():
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[i], len(own), sum(count[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0


def made_up_sentences(n, seed):
    """Sentences of a made-up language: article, noun, verb, noun."""
    draw = random.Random(seed)
    kinds = [[f"{k}{i}x{k}" for i in range(12)] for k in "anv"]
    return [" ".join(draw.choice(kinds["anv".index(k)]) for k in "anvanvan") for _ in range(n)]


def test_classes_make_held_out_text_likelier(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_sentences(1500, 1))), "doc_id long, text string")
    held = class_model.scored(docs).where("held_out").selectExpr("sum(score) s", "sum(base_score) b", "sum(n_tokens) n").first()
    # Three kinds in a fixed order: knowing the kind saves log10(3) a word.
    assert held.s - held.b > 0.35 * held.n


def test_probabilities_add_up(spark):
    """After any word, all known words, the text end and one unseen word of each class sum to 1."""
    docs = spark.createDataFrame(list(enumerate(made_up_sentences(60, 2))), "doc_id long, text string")
    encoded = class_model.chunks.encoded(docs.selectExpr("doc_id", "text", "false held_out"), class_model._tokens,
                                         "doc_id long, held_out boolean", "tokens")
    counts = class_model.chunks.key_totals(encoded)
    model = class_model.learned(docs, counts, rounds=2)
    rows = [(np.uint64(r.key % 2 ** 64), r.n) for r in counts.collect()]
    group = model.classes[class_model.symbols(np.array([k for k, _ in rows]), model.words)]
    within = np.bincount(group, [1.0 if not k else (n - model.discount) / model.size[g]
                                 for (k, n), g in zip(rows, group)], class_model.CLASSES + 1)
    whole = within + 10 ** model.unseen
    assert whole == pytest.approx(np.ones(class_model.CLASSES + 1))
    assert (10 ** model.follows).sum(axis=1) == pytest.approx(np.ones(class_model.CLASSES + 1))


def test_empty_and_unlearned_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert class_model.scored(docs.limit(0)).count() == 0
    rows = class_model.scored(docs, held_out="true").collect()
    assert all(r.held_out and r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
