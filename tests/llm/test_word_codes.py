"""Word codes of long texts, and codes packed for a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dayloom.llm import exchange, flat


def test_codes_do_not_depend_on_place_or_length_of_the_text():
    made_up = ["alpha", "x" * (flat.BLOCK_BYTES + 10), "béta", "alpha"] + [f"w{n % 1000}" for n in range(100_000)]
    whole = flat.words(pa.array([None, " ".join(made_up), ""]))
    alone = flat.words(pa.array(made_up))
    assert whole.counts.tolist() == [0, len(made_up), 0]
    assert (whole.code == alone.code).all()
    assert len(np.unique(whole.code)) == len(set(made_up))


def test_packed_codes_come_back_with_owner_and_place():
    random = np.random.default_rng(7)
    slices, expected = [], []
    for _ in range(3):
        keys = random.integers(-1 << 62, 1 << 62, 5)
        row = np.sort(random.integers(0, 5, 400))
        place = np.arange(400) * 3
        code = random.integers(0, 1 << 63, 400).astype(np.uint64)
        slices.append(exchange.packed(keys, row, place, code, 4, 5))
        expected += zip(keys[row].tolist(), place.tolist(), code.tolist())
    table = pa.Table.from_batches(slices)
    for part in range(4):
        found = exchange.unpacked(table.filter(pa.compute.equal(table["part"], part)), 5)
        assert sorted(zip(*(column.tolist() for column in found))) == sorted(
            (owner, place, code >> 24) for owner, place, code in expected if code % 4 == part)
    nothing = exchange.unpacked(table.slice(0, 0), 5)
    assert [len(column) for column in nothing] == [0, 0, 0]
