"""Strict decoding of JSON order documents (order key -> amount) as column expressions.

A payload is valid when the whole text is one JSON object with double-quoted
keys whose values are all numbers (``true`` counts 1, ``false`` 0, ``NaN`` and
``Infinity`` are numbers), with nothing but JSON white space around it. A
repeated key keeps its last value but its first position, as a decoded Python
``dict`` would, so a document total folds the values in that order from 0.

Everything runs inside the JVM: the entries are found with one regular
expression, the text between consecutive entries must be exactly ``{``, ``,``
or ``}`` (plus white space) for the document to be valid, and repeated keys
are resolved with array functions. Python is only used to name the reason of
an invalid payload (see :func:`payload_reason_udf`), on invalid rows alone.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_WS = r"[ \t\n\r]*+"
# A JSON string: no raw control characters, only the standard escapes.
_KEY = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# A JSON number, or one of the literals a Python decoder turns into a number.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|NaN|-?Infinity"

ENTRY_PATTERN = f"({_KEY}){_WS}:{_WS}({_NUMBER})"
EMPTY_OBJECT_PATTERN = f"^{_WS}\\{{{_WS}\\}}{_WS}$"
OPEN_GAP_PATTERN = f"^{_WS}\\{{{_WS}$"
CLOSE_GAP_PATTERN = f"^{_WS}\\}}{_WS}$"
COMMA_GAP_PATTERN = f"^{_WS},{_WS}$"

ENTRY_TYPE = "array<struct<position:int,order_key:string,amount:double>>"


def _decode_key(raw: Column) -> Column:
    """Key text without its quotes; JSON escapes are decoded only when present."""
    unquoted = raw.substr(F.lit(2), F.length(raw) - 2)
    decoded = F.element_at(
        F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>"), 1)
    return F.when(F.instr(raw, "\\") > 0, decoded).otherwise(unquoted)


def _to_amount(text: Column) -> Column:
    return (F.when(text == "true", F.lit(1.0))
            .when(text == "false", F.lit(0.0))
            .otherwise(text.cast("double")))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Lambdas re-evaluate any outer expression they mention for every element;
    binding intermediate arrays this way keeps the parse linear in its size.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _entries(keys: Column, amounts: Column) -> Column:
    """Distinct keys in first-occurrence order, each with its last position and value.

    Documents without a repeated key (nearly all) map straight through. With
    repeats, entries are sorted by (key, index) so each key's occurrences are
    adjacent: the last of a run gives position and amount, the first gives the
    first-occurrence index used to restore document order. That is
    O(n log n), so documents with thousands of entries stay cheap.
    """
    simple = F.transform(keys, lambda k, i: F.struct(
        (i + 1).cast("int").alias("position"), k.alias("order_key"),
        F.element_at(amounts, (i + 1).cast("int")).alias("amount")))

    def dedup(srt: Column) -> Column:
        m = F.size(srt)
        at = lambda j: F.element_at(srt, j.cast("int"))
        ends = F.filter(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), lambda j: (j <= m) & (
            (j == m) | (at(F.least(j + 1, m))["key"] != at(j)["key"])))

        def groups(ends_bound: Column) -> Column:
            def group(e: Column, t: Column) -> Column:
                start = F.when(t == 0, F.lit(1)).otherwise(
                    F.element_at(ends_bound, t.cast("int")) + 1)
                return F.struct(at(start)["idx"].alias("first"), at(e)["idx"].alias("position"),
                                at(e)["key"].alias("order_key"), at(e)["amount"].alias("amount"))
            return F.transform(ends_bound, group)

        ordered = F.array_sort(_let(ends, groups))
        return F.transform(ordered, lambda g: F.struct(
            g["position"].alias("position"), g["order_key"].alias("order_key"),
            g["amount"].alias("amount")))

    has_repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    # Both branches may be evaluated, so the sorting branch only ever sees the
    # keys of documents that do repeat a key (an empty array otherwise).
    repeated = F.when(has_repeats, keys).otherwise(F.array().cast("array<string>"))
    by_key = F.array_sort(F.transform(repeated, lambda k, i: F.struct(
        k.alias("key"), (i + 1).cast("int").alias("idx"),
        F.element_at(amounts, (i + 1).cast("int")).alias("amount"))))
    return _let(F.struct(has_repeats.alias("rep"), by_key.alias("srt")),
                lambda b: F.when(b["rep"], dedup(b["srt"])).otherwise(simple))


def _shape_ok(text: Column, raw_keys: Column, gaps: Column) -> Column:
    """True when only ``{``, ``,``, ``}`` and white space lie between the entries."""
    m = F.size(raw_keys)
    shape_ok = F.when(m == 0, text.rlike(EMPTY_OBJECT_PATTERN)).otherwise(
        (F.size(gaps) == m + 1)
        & F.element_at(gaps, 1).rlike(OPEN_GAP_PATTERN)
        & F.element_at(gaps, -1).rlike(CLOSE_GAP_PATTERN)
        & F.forall(F.slice(gaps, F.lit(2), m - 1), lambda g: g.rlike(COMMA_GAP_PATTERN)))
    return F.coalesce(shape_ok, F.lit(False))


def is_valid_payload(payload: Column) -> Column:
    """Whether a payload can be totalled, without decoding its entries."""
    scanned = F.struct(
        payload.alias("text"),
        F.regexp_extract_all(payload, F.lit(ENTRY_PATTERN), 1).alias("raw_keys"),
        F.split(payload, ENTRY_PATTERN, -1).alias("gaps"))
    return _let(scanned, lambda sc: _shape_ok(sc["text"], sc["raw_keys"], sc["gaps"]))


def parse_order_payload(payload: Column) -> Column:
    """Decode a payload into ``struct<valid, entries, total>``.

    ``entries`` holds one element per distinct key in first-occurrence order,
    with ``position`` the 1-based index of the key's last occurrence among all
    entries in text order, and ``amount`` its last value. ``total`` folds the
    amounts from 0 in that order. ``entries`` and ``total`` are null when the
    payload is invalid; ``valid`` is never null.
    """
    scanned = F.struct(
        payload.alias("text"),
        F.regexp_extract_all(payload, F.lit(ENTRY_PATTERN), 1).alias("raw_keys"),
        F.regexp_extract_all(payload, F.lit(ENTRY_PATTERN), 2).alias("raw_vals"),
        F.split(payload, ENTRY_PATTERN, -1).alias("gaps"))

    def from_scan(sc: Column) -> Column:
        valid = _shape_ok(sc["text"], sc["raw_keys"], sc["gaps"])
        decoded = F.struct(F.transform(sc["raw_keys"], _decode_key).alias("keys"),
                           F.transform(sc["raw_vals"], _to_amount).alias("amounts"))
        entries = _let(F.when(valid, decoded),
                       lambda d: _entries(d["keys"], d["amounts"]))
        return _let(entries, lambda es: F.struct(
            valid.alias("valid"),
            es.cast(ENTRY_TYPE).alias("entries"),
            F.aggregate(es, F.lit(0.0), lambda acc, e: acc + e["amount"]).alias("total")))

    return _let(scanned, from_scan)


def _reason(text: str | None) -> str | None:
    if text is None or text.strip() == "":
        return "null"
    try:
        decoded = json.loads(text)
    except ValueError:
        return "not_json"
    except RecursionError:  # nested too deeply to decode, so no amounts
        return "bad_value" if text.lstrip().startswith("{") else "not_object"
    if not isinstance(decoded, dict):
        return "not_object"
    return "bad_value"


@F.pandas_udf(T.StringType())
def payload_reason_udf(payloads: pd.Series) -> pd.Series:
    """Why an invalid payload cannot be totalled: null, not_json, not_object or bad_value.

    Apply it only to rows already found invalid by :func:`parse_order_payload`.
    """
    return payloads.map(_reason)
