"""Order-document decoding against Python's json module, on made-up and table payloads."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from dayloom.functions.orderdoc import _reason, parse_order_payload, payload_reason_udf

# Made-up payloads covering every dirty form the decoder must classify.
EDGE_PAYLOADS = [
    '{"1001": 301.27, "1002": 433.21, "1003": 502.22}', "{}", " { } ", '{"a":1,"b":2}',
    '{"a":1,"a":2}', '{"a":1,"b":5,"a":2}', '{"a":null,"b":2}', '{"a":"1.5"}', '{"a":true}',
    '{"a":false, "b": -0.5}', '{"a":NaN}', '{"a":-Infinity,"b":Infinity}', '{"a":', "[1,2]", "",
    "   ", None, "{'a':1}", '{"a":1} x', '{"a":1}\n', '{"a":01}', '{"a":1.}', '{"a":1e5,"b":2E-3}',
    '{"a\\"b":1}', '{"\\u0061":1,"a":2}', '{"a":{"b":1}}', '{"a":[1]}', '"str"', "12", "null",
    '{"a":1,}', '{,"a":1}', '{"a":1 "b":2}', '{"a" : 1 , "b" : 2 }', '{"é":3}', '{"a":1}{"b":2}',
    '{"a":-0}', '{"a":tru}', '{"k": 1, "k": NaN}',
]


def python_decode(payload):
    """Brute-force reference: (valid, [(position, key, amount)], total)."""
    if payload is None:
        return False, None, None
    try:
        decoded = json.loads(payload)
        pairs = json.loads(payload, object_pairs_hook=lambda p: p)
    except ValueError:
        return False, None, None
    if not isinstance(decoded, dict) or not all(isinstance(v, (int, float)) for v in decoded.values()):
        return False, None, None
    last = {}
    for i, (k, _) in enumerate(pairs, 1):
        last[k] = i
    total = 0
    for v in decoded.values():
        total += v
    return True, [(last[k], k, float(v)) for k, v in decoded.items()], float(total)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def check(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i long, payload string")
    out = df.select("payload", parse_order_payload(F.col("payload")).alias("d")).collect()
    for row in out:
        valid, entries, total = python_decode(row.payload)
        assert row.d.valid == valid, row.payload
        if valid:
            got = [(e.position, e.order_key, e.amount) for e in row.d.entries]
            assert len(got) == len(entries), row.payload
            assert all(same(x, y) for g, e in zip(got, entries) for x, y in zip(g, e)), row.payload
            assert same(row.d.total, total), row.payload


def test_edge_payloads_match_python(spark):
    check(spark, EDGE_PAYLOADS)


def test_table_payloads_match_python(spark, sf):
    payloads = [r.payload for r in spark.read.parquet(f"{sf}/order_docs.parquet").collect()]
    check(spark, payloads)


def test_odd_payloads_match_python(spark, data_root):
    payloads = [r.payload for r in spark.read.parquet(f"{data_root}/odd/order_docs.parquet").collect()]
    check(spark, payloads)


def test_reasons(spark):
    df = spark.createDataFrame([(p,) for p in EDGE_PAYLOADS], "payload string")
    invalid = df.filter(~parse_order_payload(F.col("payload"))["valid"])
    got = {r.payload: r.reason for r in invalid.select("payload", payload_reason_udf("payload").alias("reason")).collect()}
    assert got["[1,2]"] == "not_object" and got["{'a':1}"] == "not_json"
    assert got['{"a":null,"b":2}'] == "bad_value" and got[""] == "null" and got[None] == "null"
    assert all(v == _reason(k) for k, v in got.items())
