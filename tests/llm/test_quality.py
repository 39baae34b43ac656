"""Quality measures against a plain word-by-word version."""

from __future__ import annotations

import random
import re

import pytest

from dayloom.llm import quality

COLUMNS = "doc_id long, text string, n_words string"


def longest_repeats(words: list[str], least: int) -> tuple[int, int]:
    covered, longest = set(), 0
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        if best >= least:
            covered.update(range(i, i + best))
            longest = max(longest, best)
    return len(covered), longest


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), *longest_repeats(words, quality.MIN_REPEAT))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    some = lambda n, pool: " ".join(draw.choice(pool) for _ in range(n))
    wide = [f"wörd{i}" for i in range(400)]
    block = some(30, wide)
    return [None, "", " \n\t ", "one", "a b c <x>\x00|", "x\n\nx\r\nx\n x\nx",
            some(90, ["a", "b"]), some(300, wide), some(90, wide) + "\n" + some(90, wide),
            f"{block} {some(40, wide)} {block}\n{some(100, wide)} {block} end", f"{block}\n" * 6,
            " ".join(["same"] * 70), some(120, wide), some(120, wide)]


def test_measures_equal_a_plain_version(spark, texts):
    rows = [(i, text, "extra") for i, text in enumerate(texts)] + [(None, "one two", None)] * 2
    got = quality.judged(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.n_covered, r.longest_repeat) == expected(text), i


def test_varied_documents_stay_and_repeats_go(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], COLUMNS)
    kept = quality.passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {7, 8, 12, 13}


def test_empty_table(spark):
    assert quality.judged(spark.createDataFrame([], COLUMNS)).count() == 0
