"""Shards: equal bytes, gapless slots, copies together and hot groups spread."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from dayloom.llm import shards

COLUMNS = "doc_id long, text string, shard string"


def test_shards_are_even_and_complete(spark):
    draw = random.Random(8)
    texts = [None, "", "é"] + ["x" * draw.randrange(4000) + str(i % 900) for i in range(3000)]
    texts += ["one text in a third of all rows " * 50] * 1500
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "null id", None)] * 2
    got = shards.sharded(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(shards.SHARDS))
    sizes = {s: sum(r.size for r in part) for s, part in by_shard.items()}
    assert max(sizes.values()) <= 1.03 * min(sizes.values())
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))


def test_few_rows_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, "x")], COLUMNS)
    assert [(r.size, r.slot) for r in shards.sharded(one).collect()] == [(1, 0)]
    assert shards.sharded(one.limit(0)).count() == 0
