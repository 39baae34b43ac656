"""Token counts against a full unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from dayloom.llm import token_counts


def reference(vocabulary) -> Tokenizer:
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    return tokenizer


def test_ties_and_unknown_characters():
    draw = random.Random(2)
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "▁a", "▁b", "bb", "abab"]
    vocabulary = [("<unk>", 0.0)] + [(p, -float(draw.randrange(1, 4))) for p in pieces]
    count, plain = token_counts.UnigramCounter(vocabulary), reference(vocabulary)
    for _ in range(3000):
        text = "".join(draw.choices("aabbbé x", k=draw.randrange(1, 14)))
        assert count(text) == len(plain.encode(text, add_special_tokens=False).ids), text


def test_counts_of_a_table(spark, data_root):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = reference(token_counts.ranked_vocabulary(model))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " "), (-4, "  a\n b "),
                                 (-5, "def f():\n        return 1\n" + " " * 40 + "x    |   y  ")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd)
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, model).collect()}
    assert got == {i: len(plain.encode(t).ids) if t else 0 for i, t in texts.items()}


def test_a_run_of_spaces_is_one_piece():
    count = token_counts.UnigramCounter([("<unk>", 0.0), ("▁", -2.0), ("▁" * 8, -3.0), ("a", -2.0), ("▁a", -2.5)])
    assert count("a" + " " * 8 + "a") == 3 and count("a" + " " * 9 + "a") == 3


def test_empty_table(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(docs, model).count() == 0
