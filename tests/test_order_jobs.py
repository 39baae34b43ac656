"""Order jobs: laws between results, and the current table against DuckDB."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import rows_of, sql_rows
from dayloom.plans import orders as O


def test_daily_totals_add_up_to_document_totals(spark, sf):
    daily = {r.logical_date: r for r in O.daily_order_totals(spark, sf).collect()}
    per_day = {r.logical_date: r for r in O.order_doc_totals(spark, sf).groupBy("logical_date")
               .agg(F.sum("total_order_value").alias("t"), F.count("*").alias("n")).collect()}
    for day, row in daily.items():
        assert row.report_line.startswith("Total order value is: ")
        ref = per_day.get(day)
        if ref is None:
            assert row.documents == 0 and row.total_order_value == 0.0
            continue
        assert row.documents == ref.n
        if math.isnan(ref.t):
            assert math.isnan(row.total_order_value) and row.report_line.endswith("nan")
        else:
            assert math.isclose(row.total_order_value, ref.t, rel_tol=1e-12)


def test_quarantine_plus_valid_is_input(spark, sf):
    total = spark.read.parquet(f"{sf}/order_docs.parquet").count()
    bad = O.order_doc_quarantine(spark, sf)
    valid = (O.order_docs(spark, sf)
             .filter(O.parse_order_payload(F.col("payload"))["valid"]).count())
    assert bad.count() + valid == total
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "null", "not_json", "not_object", "bad_value"}


def test_entries_add_up_to_totals(spark, sf):
    entries = O.order_entries(spark, sf).groupBy("doc_id").agg(F.sum("amount").alias("s"))
    docs = O.order_doc_totals(spark, sf).filter("entries > 0")
    joined = docs.join(entries, "doc_id").filter(~F.isnan("total_order_value"))
    off = joined.filter(F.abs(F.col("s") - F.col("total_order_value")) > 1e-6).count()
    assert off == 0 and joined.count() == docs.filter(~F.isnan("total_order_value")).count()


def test_backfill_range_has_every_day(spark, sf):
    rows = O.order_interval_backfill(spark, sf).collect()
    assert len(rows) == 7
    daily = {r.logical_date: r for r in O.daily_order_totals(spark, sf).collect()}
    for r in rows:
        assert r.documents == daily[r.logical_date].documents


def test_upsert_matches_sql(spark, sf, duck):
    got = rows_of(O.order_doc_upsert(spark, sf).select(
        "doc_id", "received_ts", "payload", "first_received_ts", "versions"))
    ref = sql_rows(duck, """
        SELECT l.doc_id, l.received_ts, l.payload, a.f, a.v
        FROM (SELECT *, row_number() OVER (PARTITION BY doc_id
                     ORDER BY received_ts DESC, payload DESC NULLS LAST) rn FROM order_docs) l
        JOIN (SELECT doc_id, min(received_ts) f, count(DISTINCT received_ts) v
              FROM order_docs GROUP BY 1) a USING (doc_id)
        WHERE rn = 1""")
    assert got == ref


def test_rollup_levels(spark, sf):
    r = O.order_value_rollup(spark, sf)
    grand = r.filter("level = 0").first()
    assert grand.source is None and grand.logical_date is None
    per_source = r.filter("level = 1").agg(F.sum("documents")).first()[0]
    assert per_source == grand.documents


def test_late_docs_delay(spark, sf, duck):
    got = rows_of(O.late_order_docs(spark, sf))
    ref = sql_rows(duck, """
        SELECT doc_id, logical_date, received_ts,
               CAST(floor((epoch_us(received_ts) - epoch_us(CAST(logical_date + 1 AS TIMESTAMPTZ))) / 1e6) AS BIGINT)
        FROM order_docs
        WHERE epoch_us(received_ts) - epoch_us(CAST(logical_date + 1 AS TIMESTAMPTZ)) > 86400000000""")
    assert got == ref
