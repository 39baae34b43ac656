"""Order-document jobs: decode, total, report, audit and backfill delivered orders.

The daily job of the deployment reads a JSON object of order amounts, adds the
values and prints ``Total order value is: <amount>``. These jobs do the same
over the whole ``order_docs`` table: every document is decoded inside the JVM
(``dayloom.functions.orderdoc``), each ``doc_id`` counts once by its latest
delivery, and totals are rolled up per document, source or logical day.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that must persist results take an ``out_dir`` (default: a fresh folder under
the session's checkpoint folder) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.formatting import report_line
from dayloom.functions.orderdoc import is_valid_payload, parse_order_payload, payload_reason_udf
from dayloom.functions.outputs import named_outputs, select_output
from dayloom.functions.timez import day_start, to_utc
from dayloom.operators.latest import latest_per_key
from dayloom.session import shared_work_dir
from dayloom.sources.sinks import interval_result_sink, table_sink, text_sink
from dayloom.sources.tables import read_table

DOC = "doc"


def _valid() -> Column:
    return F.col(DOC)["valid"]


def _entries() -> Column:
    return F.col(DOC)["entries"]


def _total() -> Column:
    return F.col(DOC)["total"]


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or shared_work_dir(spark, purpose)


def order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_docs")


def latest_deliveries(docs: DataFrame) -> DataFrame:
    """Each doc_id's delivery with the greatest received_ts (ties: greatest payload, null lowest)."""
    docs = docs.select("doc_id", "source", "logical_date", "received_ts", "payload")
    return latest_per_key(docs, ["doc_id"], [
        F.col("received_ts").desc(), F.col("payload").desc_nulls_last(),
        F.col("source").desc(), F.col("logical_date").desc()])


def decoded_latest(docs: DataFrame) -> DataFrame:
    """Latest delivery per doc_id with its decoded payload in column ``doc``."""
    return latest_deliveries(docs).withColumn(DOC, parse_order_payload(F.col("payload")))


def valid_latest(docs: DataFrame) -> DataFrame:
    return decoded_latest(docs).filter(_valid())


def latest_entries(docs: DataFrame) -> DataFrame:
    """One row per distinct key of each valid latest document."""
    return (valid_latest(docs)
            .select("doc_id", "source", "logical_date", F.inline(_entries())))


# ---------------------------------------------------------------- per document

def order_doc_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid latest document's total, its amounts added from zero in key order."""
    return valid_latest(order_docs(spark, tables_dir)).select(
        "doc_id", "logical_date", "source",
        F.size(_entries()).cast("bigint").alias("entries"),
        _total().alias("total_order_value"))


def order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order entry of each valid latest document, with its position in the text."""
    return latest_entries(order_docs(spark, tables_dir)).select(
        "doc_id", "position", "order_key", "amount")


def order_summaries(docs: DataFrame) -> DataFrame:
    """Each valid latest document's summary as one struct of named outputs."""
    amounts = F.transform(_entries(), lambda e: e["amount"])
    return valid_latest(docs).select("doc_id", F.struct(
        _total().alias("total_order_value"),
        F.size(_entries()).cast("bigint").alias("order_count"),
        F.array_max(amounts).alias("max_amount"),
        F.array_min(amounts).alias("min_amount")).alias("summary"))


def order_summary_outputs(spark: SparkSession, tables_dir: str,
                          required: str = "total_order_value") -> DataFrame:
    """Split each summary into named output columns; selecting a missing output fails."""
    summaries = order_summaries(order_docs(spark, tables_dir))
    select_output(summaries, "summary", required, required=True)
    return named_outputs(summaries, "summary",
                         ["total_order_value", "order_count", "max_amount", "min_amount"],
                         keep=["doc_id"])


def report_lines(docs: DataFrame) -> DataFrame:
    return valid_latest(docs).select("doc_id", report_line(_total()).alias("line"))


def order_doc_report_lines(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The load step per document: one printed line with the total to two decimals.

    The lines are written as a text output under ``out_dir/report``.
    """
    out = _out(spark, out_dir, "order_doc_report_lines")
    lines = report_lines(order_docs(spark, tables_dir))
    text_sink(lines, "line", f"{out}/report")
    return lines


def order_created_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's naive local creation time as a UTC instant (null zone means UTC)."""
    return order_docs(spark, tables_dir).select(
        "doc_id", "received_ts", "created_local", "source_tz",
        to_utc(F.col("created_local"), F.col("source_tz")).alias("created_utc"))


# ---------------------------------------------------------------- quarantine

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("received_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType())])


def quarantine_rows(docs: DataFrame) -> DataFrame:
    """Every delivered row whose payload cannot be totalled, with the reason.

    Validity is decided in the JVM; only the invalid rows reach the Python
    helper that names the reason.
    """
    return (docs.select("doc_id", "received_ts", "payload")
            .filter(~is_valid_payload(F.col("payload")))
            .withColumn("reason", payload_reason_udf(F.col("payload"))))


def order_doc_quarantine(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write invalid deliveries to their own table and return that table."""
    out = _out(spark, out_dir, "order_doc_quarantine")
    table_sink(quarantine_rows(order_docs(spark, tables_dir)), f"{out}/quarantine")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- per day

DAILY_SCHEMA = T.StructType([
    T.StructField("total_order_value", T.DoubleType()), T.StructField("documents", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("report_line", T.StringType()),
    T.StructField("logical_date", T.DateType())])


def daily_totals(decoded: DataFrame) -> DataFrame:
    """Per logical day of the latest deliveries: total of valid ones, valid and rejected counts."""
    return (decoded.groupBy("logical_date")
            .agg(F.coalesce(F.sum(F.when(_valid(), _total())), F.lit(0.0)).alias("total_order_value"),
                 F.count_if(_valid()).alias("documents"),
                 F.count_if(~_valid()).alias("rejected"))
            .withColumn("report_line", report_line(F.col("total_order_value"))))


def daily_order_totals(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The whole daily job at table scale.

    Decodes every latest document, quarantines invalid deliveries with their
    reason (``out_dir/quarantine``), stores one result row per logical day
    partitioned by day so that a rerun replaces only its own days
    (``out_dir/daily``) and writes the report lines as text
    (``out_dir/report``). Returns the stored daily table.
    """
    out = _out(spark, out_dir, "daily_order_totals")
    docs = order_docs(spark, tables_dir)
    table_sink(quarantine_rows(docs), f"{out}/quarantine")
    # One row per day: a single writer task avoids a small file per day and partition.
    interval_result_sink(daily_totals(decoded_latest(docs)).coalesce(1), f"{out}/daily",
                         ["logical_date"])
    stored = spark.read.schema(DAILY_SCHEMA).parquet(f"{out}/daily")
    text_sink(stored.orderBy("logical_date"), "report_line", f"{out}/report")
    return stored.select("logical_date", "total_order_value", "documents", "rejected",
                         "report_line")


def order_total_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's total has moved since the daily job published it at the day's end.

    A delivery counts for its day until a later one of the same document takes
    its place, so it was published if the day ended in between. ``late_``
    columns are the documents of the day that had not arrived at all by then.
    Documents that cannot be totalled, or whose total isn't finite, count 0.
    """
    docs = order_docs(spark, tables_dir)
    days = docs.select("logical_date").distinct()
    last = latest_per_key(docs.select("doc_id", "source", "logical_date", "received_ts", "payload"), ["doc_id", "received_ts"], [
        F.col("payload").desc_nulls_last(), F.col("source").desc(), F.col("logical_date").desc()])
    in_time = Window.partitionBy("doc_id").orderBy("received_ts")
    published_at = day_start(F.date_add("logical_date", 1))
    spans = last.select(
        "logical_date", "payload",
        (F.lead("received_ts").over(in_time)).alias("replaced_ts"), "received_ts",
        (F.min("received_ts").over(Window.partitionBy("doc_id")) > published_at).alias("late"))
    current = F.col("replaced_ts").isNull()
    published = (F.col("received_ts") <= published_at) & (current | (F.col("replaced_ts") > published_at))
    counted = spans.select("logical_date", "payload", "late", current.alias("current"), published.alias("published")).where(
        "current or published")
    total = parse_order_payload(F.col("payload"))["total"]
    value = F.when(F.abs(total) < float("inf"), total).otherwise(0.0)
    sums = counted.select("logical_date", "late", "current", "published", value.alias("value")).groupBy("logical_date").agg(
        F.sum(F.when(F.col("published"), F.col("value"))).alias("published_total"),
        F.sum(F.when(F.col("current"), F.col("value"))).alias("current_total"),
        F.count_if(F.col("current") & F.col("late")).alias("late_documents"),
        F.sum(F.when(F.col("current") & F.col("late"), F.col("value"))).alias("late_total"))
    return days.join(sums, "logical_date", "left").fillna(0)


BACKFILL_SCHEMA = T.StructType([
    T.StructField("total_order_value", T.DoubleType()), T.StructField("documents", T.LongType()),
    T.StructField("logical_date", T.DateType())])


def interval_totals(spark: SparkSession, docs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Totals of valid latest documents for every day in ``[start, end)``, empty days as 0.

    An empty range has no days, so nothing stored is replaced.

    Only documents with some delivery in the range can have their latest one
    there, so the window runs over those doc_ids alone (a semi-join on a
    pruned, filter-pushed scan of the range).
    """
    if end <= start:
        return spark.createDataFrame([], "logical_date date, total_order_value double, documents bigint")
    in_range = (F.col("logical_date") >= F.lit(start)) & (F.col("logical_date") < F.lit(end))
    touched = docs.filter(in_range).select("doc_id").distinct()
    candidates = docs.join(touched, "doc_id", "left_semi")
    sums = (valid_latest(candidates).filter(in_range)
            .groupBy("logical_date")
            .agg(F.sum(_total()).alias("total_order_value"), F.count("*").alias("documents")))
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.date_sub(F.lit(end), 1))).alias("logical_date"))
    return (days.join(sums, "logical_date", "left")
            .select("logical_date",
                    F.coalesce("total_order_value", F.lit(0.0)).alias("total_order_value"),
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")))


def backfill_intervals(spark: SparkSession, docs: DataFrame, path: str,
                       start: dt.date, end: dt.date) -> None:
    """Recompute ``[start, end)`` and replace exactly those days' partitions under ``path``."""
    interval_result_sink(interval_totals(spark, docs, start, end), path, ["logical_date"])


def order_interval_backfill(spark: SparkSession, tables_dir: str,
                            start: dt.date = dt.date(2026, 3, 5),
                            end: dt.date = dt.date(2026, 3, 12),
                            out_dir: str | None = None) -> DataFrame:
    """Backfill a range of logical days in one run into a stored daily table.

    The stored table first holds every day's totals; the backfill then
    overwrites only the partitions of the range (an empty day gets an explicit
    zero row). Returns the stored rows of the range.
    """
    out = _out(spark, out_dir, "order_interval_backfill")
    docs = order_docs(spark, tables_dir)
    path = f"{out}/daily"
    every_day = (valid_latest(docs).groupBy("logical_date")
                 .agg(F.sum(_total()).alias("total_order_value"),
                      F.count("*").alias("documents")))
    interval_result_sink(every_day, path, ["logical_date"])
    backfill_intervals(spark, docs, path, start, end)
    stored = spark.read.schema(BACKFILL_SCHEMA).parquet(path)
    return (stored.filter((F.col("logical_date") >= F.lit(start)) & (F.col("logical_date") < F.lit(end)))
            .select("logical_date", "total_order_value", "documents"))


def late_order_docs(spark: SparkSession, tables_dir: str, lateness_seconds: int = 86400) -> DataFrame:
    """Deliveries received after their logical day closed plus ``lateness`` (repeats kept)."""
    day_end = day_start(F.date_add(F.col("logical_date"), 1))
    delay_us = F.unix_micros(F.col("received_ts")) - F.unix_micros(day_end)
    return (order_docs(spark, tables_dir)
            .filter(delay_us > F.lit(lateness_seconds * 1_000_000))
            .select("doc_id", "logical_date", "received_ts",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


# ---------------------------------------------------------------- per source / key

def order_totals_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total value, valid document count and refund entries per source."""
    refunds = F.size(F.filter(_entries(), lambda e: e["amount"] < 0))
    return (decoded_latest(order_docs(spark, tables_dir)).groupBy("source")
            .agg(F.count_if(_valid()).alias("documents"),
                 F.coalesce(F.sum(F.when(_valid(), refunds)), F.lit(0)).cast("bigint").alias("refunds"),
                 F.coalesce(F.sum(F.when(_valid(), _total())), F.lit(0.0)).alias("total_order_value")))


def duplicate_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys present in two or more valid latest documents (partial aggregation per key)."""
    return (latest_entries(order_docs(spark, tables_dir))
            .groupBy("order_key")
            .agg(F.count("*").alias("doc_count"), F.min("doc_id").alias("first_doc_id"),
                 F.max("doc_id").alias("last_doc_id"), F.sum("amount").alias("total_amount"))
            .filter(F.col("doc_count") >= 2))


def order_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of entry amounts per source (mergeable sketches, no sort)."""
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (latest_entries(order_docs(spark, tables_dir))
            .filter(~F.isnan("amount"))
            .groupBy("source")
            .agg(F.count("*").alias("n"), qs.alias("q"))
            .select("source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_order_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys and exact valid document count per source and day.

    Each document yields one row flagged as its first (``posexplode_outer``),
    so documents are counted without a distinct aggregate.
    """
    exploded = valid_latest(order_docs(spark, tables_dir)).select(
        "source", "logical_date", F.posexplode_outer(_entries()).alias("pos", "e"))
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return (exploded.groupBy("source", "logical_date")
            .agg(F.approx_count_distinct(F.col("e")["order_key"], rsd).alias("distinct_keys"),
                 F.count_if(first_row).alias("documents"),
                 F.count(F.col("e")["order_key"]).alias("_keys"))
            .filter(F.col("_keys") > 0).drop("_keys"))


def _non_nan_total() -> Column:
    kept = F.filter(_entries(), lambda e: ~F.isnan(e["amount"]))
    return F.aggregate(kept, F.lit(0.0), lambda acc, e: acc + e["amount"])


def order_total_anomalies(spark: SparkSession, tables_dir: str, days: int = 7,
                          min_days: int = 3, z_limit: float = 3.0) -> DataFrame:
    """Source-days whose total departs more than ``z_limit`` deviations from the prior week.

    The window runs over one row per (source, day), never over documents.
    """
    from pyspark.sql import Window
    daily = (valid_latest(order_docs(spark, tables_dir))
             .groupBy("source", "logical_date")
             .agg(F.sum(_non_nan_total()).alias("total_order_value"))
             .withColumn("_day", F.unix_date("logical_date")))
    w = Window.partitionBy("source").orderBy("_day").rangeBetween(-days, -1)
    stats = (daily.withColumn("baseline_mean", F.avg("total_order_value").over(w))
             .withColumn("baseline_sd", F.stddev_pop("total_order_value").over(w))
             .withColumn("_n", F.count("*").over(w)))
    z = F.when(F.col("baseline_sd") != 0,
               (F.col("total_order_value") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (stats.filter(F.col("_n") >= min_days).withColumn("z", z)
            .filter((F.abs("z") > z_limit) & ~F.isnan("z"))
            .select("source", "logical_date", "total_order_value", "baseline_mean",
                    "baseline_sd", "z"))


def order_value_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (source, day), per source and overall in one result.

    Documents are first reduced to one row per (source, day); the rollup's
    three grouping sets then expand only that small table.
    """
    per_day = (valid_latest(order_docs(spark, tables_dir))
               .groupBy("source", "logical_date")
               .agg(F.sum(_total()).alias("t"), F.count("*").alias("d")))
    return (per_day.rollup("source", "logical_date")
            .agg(F.sum("t").alias("total_order_value"), F.sum("d").alias("documents"),
                 F.grouping_id().alias("_g"))
            .select("source", "logical_date",
                    F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
                    .cast("int").alias("level"),
                    "total_order_value", F.col("documents").cast("bigint").alias("documents")))


# ---------------------------------------------------------------- user tasks

ORDER_PROFILE = T.StructType([
    T.StructField("largest_order", T.StringType()), T.StructField("refund_share", T.DoubleType())])


def order_profile(payload: str) -> dict:
    """The key of a document's largest order and the share of its value that was refunded."""
    import json
    amounts = json.loads(payload)
    sold = sum(v for v in amounts.values() if v > 0)
    refunded = -sum(v for v in amounts.values() if v < 0)
    return {"largest_order": max(sorted(amounts), key=amounts.get),
            "refund_share": refunded / sold if sold else None}


def refund_level(refund_share: float | None) -> str | None:
    """A word for how much of a document's value was refunded."""
    if refund_share is None:
        return None
    return "none" if refund_share == 0 else "usual" if refund_share < 0.1 else "high"


def apply_user_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run plain Python functions on every delivered document, the second on the first's output.

    The first returns two named outputs, the second one value. A document that
    the functions can't handle yields nulls for that row instead of failing the job.
    """
    from dayloom.functions.tasks import task
    docs = order_docs(spark, tables_dir).select("doc_id", "received_ts", "payload")
    return (docs
            .transform(task(order_profile, ["payload"], "profile", ORDER_PROFILE,
                            multiple_outputs=True, on_error="null"))
            .transform(task(refund_level, ["refund_share"], "refund_level", T.StringType(), on_error="null"))
            .select("doc_id", "received_ts", "largest_order", "refund_share", "refund_level"))


# ---------------------------------------------------------------- current table

CURRENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("logical_date", T.DateType()), T.StructField("received_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("first_received_ts", T.TimestampType()),
    T.StructField("versions", T.LongType())])


def merge_deliveries(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into the current table (one row per doc_id).

    The latest delivery wins (greatest received_ts, then greatest payload,
    null lowest); ``versions`` counts distinct received_ts values and
    ``first_received_ts`` keeps the smallest. Deliveries at or before a
    document's stored received_ts were merged before (batches come in
    received_ts order), so merging the same batch again changes nothing.
    """
    latest = latest_deliveries(batch)
    stamps = batch.select("doc_id", "received_ts").distinct()
    if current is None:
        counts = stamps.groupBy("doc_id").agg(F.count("*").alias("_new"),
                                              F.min("received_ts").alias("_first"))
        return (latest.join(counts, "doc_id")
                .select("doc_id", "source", "logical_date", "received_ts", "payload",
                        F.col("_first").alias("first_received_ts"),
                        F.col("_new").cast("bigint").alias("versions")))
    cur_ts = current.select("doc_id", F.col("received_ts").alias("_cur_ts"))
    counts = (stamps.join(cur_ts, "doc_id", "left").groupBy("doc_id")
              .agg(F.count_if(F.col("_cur_ts").isNull() | (F.col("received_ts") > F.col("_cur_ts")))
                   .alias("_new"), F.min("received_ts").alias("_first")))
    incoming = latest.join(counts, "doc_id").select(
        "doc_id", "source", "logical_date", "received_ts", "payload",
        F.col("_first").alias("first_received_ts"), F.col("_new").alias("versions"))
    both = current.select(*CURRENT_SCHEMA.fieldNames()).unionByName(
        incoming.withColumn("versions", F.col("versions").cast("bigint")))
    totals = both.groupBy("doc_id").agg(F.min("first_received_ts").alias("_first"),
                                        F.sum("versions").alias("_versions"))
    winner = latest_per_key(both, ["doc_id"], [
        F.col("received_ts").desc(), F.col("payload").desc_nulls_last(),
        F.col("source").desc(), F.col("logical_date").desc()])
    return (winner.join(totals, "doc_id")
            .select("doc_id", "source", "logical_date", "received_ts", "payload",
                    F.col("_first").alias("first_received_ts"),
                    F.col("_versions").cast("bigint").alias("versions")))


def order_doc_upsert(spark: SparkSession, tables_dir: str,
                     split_at: dt.datetime = dt.datetime(2026, 3, 16),
                     out_dir: str | None = None) -> DataFrame:
    """Merge all deliveries into a current table keyed by doc_id, in two received_ts halves.

    Each merge writes a new version folder (``out_dir/current/v=<n>``) and
    leaves the previous one intact, so a merge stopped midway is simply run
    again. The second half is merged twice to show the rerun changes nothing.
    """
    out = _out(spark, out_dir, "order_doc_upsert")
    docs = order_docs(spark, tables_dir)
    early = docs.filter(F.col("received_ts") < F.lit(split_at))
    late = docs.filter(F.col("received_ts") >= F.lit(split_at))
    current = None
    for version, batch in enumerate([early, late, late], start=1):
        path = f"{out}/current/v={version}"
        table_sink(merge_deliveries(current, batch), path)
        current = spark.read.schema(CURRENT_SCHEMA).parquet(path)
    return current
