"""Secrets hidden in task logs, against a plain search for each of them."""

from __future__ import annotations

import os
import re

from dayloom.plans import redaction


def plain(text: str, secrets: set[str]) -> tuple[str, int]:
    hidden = bytearray(len(text))
    for secret in secrets:
        at = text.find(secret)
        while at >= 0:
            hidden[at:at + len(secret)] = b"\1" * len(secret)
            at = text.find(secret, at + 1)
    runs = [m.span() for m in re.finditer(b"\1+", bytes(hidden))]
    for begin, end in reversed(runs):
        text = text[:begin] + "***" + text[end:]
    return text, len(runs)


def test_secrets_of_connections(spark):
    # All credentials are made up for the test.
    extras = [None, "", "[]", '"token"', '{"token": "t-1"}', '{"Api_KEY": "k é", "region": "eu"}', '{"secret": 12, "x": NaN}',
              '{"secret": "cut', '{"password": "old", "password": "new"}', '{"a": {"token": "inner"}, "conn": ""}',
              '{"token": "\\ud800"}', '{"token": "\\ud83d\\ude00"}', '{"token": "big", "n": ' + "9" * 5000 + "}"]
    rows = [("pw" if i % 2 else None, e) for i, e in enumerate(extras)] + [("", None)]
    found = redaction.connection_secrets(spark.createDataFrame(rows, "password string, extra string"))
    assert sorted(r.secret for r in found.collect()) == sorted(["pw", "t-1", "k é", "new", "\U0001F600", "big"])


def test_overlapping_touching_and_odd_places(spark):
    secrets = {"abab", "bc", "cd", "é\n", "\U0001F600x", "a.b", "1"}
    texts = ["", "nothing", "abababab", "xabcdy", "bccd", "é\né\n", "\U0001F600\U0001F600x a.b axb", "11 1", "ABAB", "bc", None]
    logs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, content string")
    frame = spark.createDataFrame([(s,) for s in secrets], "secret string")
    for block_chars in (redaction.BLOCK_CHARS, 5):
        rows = {r.path: (r.content, r.hidden) for r in redaction.hide_secrets(logs, frame, block_chars).collect()}
        assert rows == {str(i): (None, 0) if t is None else plain(t, secrets) for i, t in enumerate(texts)}
    none = redaction.hide_secrets(logs, frame.limit(0)).collect()
    assert {r.content for r in none} == set(texts) and not any(r.hidden for r in none)


def test_whole_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    secrets = {r.secret for r in redaction.connection_secrets(spark.read.parquet(f"{tables}/connections.parquet")).collect()}
    logs = {r.path: r.content for r in spark.read.parquet(f"{tables}/task_logs.parquet").collect()}
    rows = redaction.task_log_redaction(spark, tables).collect()
    assert {r.path: (r.content, r.hidden) for r in rows} == {p: plain(t, secrets) for p, t in logs.items()}
    assert any(r.hidden for r in rows)
