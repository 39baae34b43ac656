"""Packing: exact ids, gapless sequences and few of them."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from dayloom.llm import packing
from dayloom.llm.token_ids import Encoder, default_tokenizer


def plain_ids(texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_tokenizer_on_odd_spacing():
    draw = random.Random(3)
    marks = [" ", "  ", "\n", "\t ", " \n", " ", "　 ", "\x1c ", "\x85", "a", "Bé", "it's", "'", "12",
             "<|endoftext|>", "😀", "中文", "...", "\r\n", "​", "\x00"]
    texts = ["".join(draw.choices(marks, k=draw.randrange(25))) for _ in range(4000)]
    encode = Encoder(default_tokenizer())
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in encode(texts)]
        assert got == plain_ids(texts)


def test_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(4)
    texts = [None, "", "a", "a", "word " * 5000, "one two " * 1024] + [
        "some words here " * draw.randrange(400) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x")], "doc_id long, text string")
    rows = packing.packed(docs.withColumn("length", packing.F.lit("x")).repartition(5)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length <= packing.SEQUENCE and zlib.crc32(r.ids) == r.ids_crc32
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, ids in zip([*range(len(texts)), None], plain_ids([t or "" for t in texts] + ["x"])):
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist() == ids + [0]
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == packing.SEQUENCE for r in pieces[1:])
    for slots in by_sequence.values():
        place = 0
        for offset, length in sorted(slots):
            assert offset == place
            place += length
        assert place <= packing.SEQUENCE
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / packing.SEQUENCE * 1.02 + 1


def test_plan_places_every_rank_once():
    histogram = {2048: 3, 1500: 7, 900: 2, 548: 4, 300: 50, 7: 1000, 1: 2500}
    seen, fill = defaultdict(set), defaultdict(int)
    for length, rank, count, sequence, offset in packing.best_fit_plan(histogram):
        for i in range(count):
            assert rank + i not in seen[length] and fill[sequence + i] == offset
            seen[length].add(rank + i)
            fill[sequence + i] += length
    assert {length: len(ranks) for length, ranks in seen.items()} == histogram
    assert max(fill.values()) <= 2048


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
