"""Streaming order jobs: validated ingest with quarantine, and daily totals emitted per closed day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.orderdoc import parse_order_payload, payload_reason_udf
from dayloom.functions.timez import day_start
from dayloom.session import shared_work_dir
from dayloom.sources.tables import SCHEMAS, table_path
from dayloom.streaming.runner import drain_foreach_batch, table_stream

RAW_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("logical_date", T.DateType()), T.StructField("received_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("entries", T.LongType())])
DAY_SCHEMA = T.StructType([
    T.StructField("logical_date", T.DateType()), T.StructField("total_order_value", T.DoubleType()),
    T.StructField("documents", T.LongType())])
STORED_SCHEMA = T.StructType([
    T.StructField("_row", T.StringType()), T.StructField("_day", T.DateType()),
    T.StructField("batch", T.LongType())])
SEEN_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("batch", T.LongType())])
OPEN_SCHEMA = T.StructType([
    T.StructField("logical_date", T.DateType()), T.StructField("total_order_value", T.DoubleType()),
    T.StructField("documents", T.LongType()), T.StructField("emitted", T.BooleanType())])
META_SCHEMA = T.StructType([T.StructField("max_received", T.TimestampType())])


# ---------------------------------------------------------------- ingest

def exact(rows: DataFrame, column: str) -> Column:
    """A column that keeps its whole value as JSON, which cuts times to milliseconds."""
    kind = rows.schema[column].dataType
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).alias(column)
    return F.col(column).cast("string").alias(column) if isinstance(kind, T.TimestampNTZType) else F.col(column)


def split_valid(out: str):
    """A ``foreachBatch`` handler writing valid rows to ``out/raw`` and invalid ones to
    ``out/quarantine``, each batch into its own ``batch=<id>`` folder (overwritten on replay).

    Rows equal to one of an earlier batch are left out, however late they come.
    ``out/seen`` holds a digest of every stored row by day of receipt, and only
    the days of the batch are read from it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.to_date("received_ts"), F.lit("1970-01-01").cast("date"))
        digest = F.sha2(F.to_json(F.struct(*[exact(batch, c) for c in batch.columns]),
                                  {"ignoreNullFields": "false"}), 256)
        rows = batch.distinct().withColumn("_day", day).withColumn("_row", digest).persist()
        days = rows.agg(F.min("_day"), F.max("_day")).first()
        if batch_id > 0 and days[0] is not None:
            seen = (spark.read.schema(STORED_SCHEMA).parquet(f"{out}/seen")
                    .filter((F.col("batch") < batch_id) & F.col("_day").between(*map(F.lit, days))))
            new = rows.join(seen, ["_day", "_row"], "left_anti")
        else:
            new = rows
        parsed = new.withColumn("_d", parse_order_payload(F.col("payload"))).persist()
        valid = parsed.filter(F.col("_d")["valid"]).select(
            "doc_id", "source", "logical_date", "received_ts", "payload",
            F.size(F.col("_d")["entries"]).cast("bigint").alias("entries"))
        bad = (parsed.filter(~F.col("_d")["valid"]).drop("_d", "_day", "_row")
               .withColumn("reason", payload_reason_udf(F.col("payload"))))
        valid.write.mode("overwrite").parquet(f"{out}/raw/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.select("_row", "_day").write.mode("overwrite").parquet(f"{out}/seen/batch={batch_id}")
        parsed.unpersist()
        rows.unpersist()
    return handle


def ingest_order_docs(sdf: DataFrame, out: str, checkpoint: str) -> None:
    """Load a stream of deliveries: exact repeat rows once, valid to raw, invalid to quarantine."""
    drain_foreach_batch(sdf, split_valid(out), checkpoint)


def stream_order_doc_ingest(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Continuously load delivered order documents; returns the final raw table."""
    out = out_dir or shared_work_dir(spark, "stream_order_doc_ingest")
    sdf = table_stream(spark, table_path(tables_dir, "order_docs"), SCHEMAS["order_docs"])
    ingest_order_docs(sdf, out, f"{out}/checkpoint")
    return spark.read.schema(RAW_SCHEMA).parquet(f"{out}/raw").select(RAW_SCHEMA.fieldNames())


# ---------------------------------------------------------------- daily totals

def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def daily_totals_handler(out: str, lateness_seconds: int = 86400, close_after_seconds: int = 86400):
    """A ``foreachBatch`` handler for per-day totals of first deliveries.

    State lives in ``out/seen`` (every doc_id delivered so far, by batch) and
    ``out/state/v=<batch id>`` (open days with partial totals, greatest received_ts), derived only
    from the previous version and the batch, so a replayed batch rewrites the
    same version. The watermark is the greatest received_ts seen minus
    ``lateness``; a day is emitted once (to ``out/days/batch=<id>``) when the
    watermark passes its end plus ``close_after``. Rows of days that were
    already closed are dropped. The batch work is ordinary partial aggregation.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = f"{out}/state/v={batch_id - 1}"
        # Only the first batch may start without state; a lost state must fail, not restart from zero.
        state = lambda path, schema: (spark.read.schema(schema).parquet(path) if batch_id > 0
                                      else spark.createDataFrame([], schema))
        seen = state(f"{out}/seen", SEEN_SCHEMA).filter(F.col("batch") < batch_id)
        days = state(f"{prev}/days", OPEN_SCHEMA)
        prev_max = state(f"{prev}/meta", META_SCHEMA).first()
        prev_max = prev_max[0] if prev_max else None

        close_at = lambda c: F.unix_micros(day_start(F.date_add(c, 1))) + (close_after_seconds * 1_000_000)
        batch_max = batch.agg(F.max("received_ts")).first()[0]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        old_wm = None if prev_max is None else F.unix_micros(F.lit(prev_max)) - lateness_seconds * 1_000_000
        new_wm = (F.unix_micros(F.lit(new_max)) - lateness_seconds * 1_000_000) if new_max else None

        first = (batch.groupBy("doc_id").agg(F.min(F.struct(
            "received_ts", F.col("payload").isNull().alias("_nullp"), "payload", "logical_date")).alias("f"))
            .select("doc_id", F.col("f")["logical_date"].alias("logical_date"),
                    F.col("f")["payload"].alias("payload"))
            .join(seen.select("doc_id"), "doc_id", "left_anti"))
        first.select("doc_id").write.mode("overwrite").parquet(f"{out}/seen/batch={batch_id}")
        if old_wm is not None:
            first = first.filter(close_at(F.col("logical_date")) > old_wm)
        parsed = first.withColumn("_d", parse_order_payload(F.col("payload")))
        sums = (parsed.filter(F.col("_d")["valid"]).groupBy("logical_date")
                .agg(F.sum(F.col("_d")["total"]).alias("t"), F.count("*").alias("n")))
        merged = (days.join(sums, "logical_date", "full_outer")
                  .select("logical_date",
                          (F.coalesce("total_order_value", F.lit(0.0)) + F.coalesce("t", F.lit(0.0)))
                          .alias("total_order_value"),
                          (F.coalesce("documents", F.lit(0)) + F.coalesce("n", F.lit(0)))
                          .cast("bigint").alias("documents"),
                          F.coalesce("emitted", F.lit(False)).alias("emitted")))
        closing = (close_at(F.col("logical_date")) <= new_wm) if new_wm is not None else F.lit(False)
        merged = merged.withColumn("_close", closing)
        nxt = f"{out}/state/v={batch_id}"
        merged.write.mode("overwrite").parquet(f"{nxt}/all")
        merged = spark.read.parquet(f"{nxt}/all")
        (merged.filter(F.col("_close") & ~F.col("emitted"))
         .select("logical_date", "total_order_value", "documents")
         .write.mode("overwrite").parquet(f"{out}/days/batch={batch_id}"))
        (merged.filter(~F.col("_close"))
         .select("logical_date", "total_order_value", "documents", "emitted")
         .write.mode("overwrite").parquet(f"{nxt}/days"))
        spark.createDataFrame([(new_max,)], META_SCHEMA).write.mode("overwrite").parquet(f"{nxt}/meta")
    return handle


def stream_daily_totals(sdf: DataFrame, out: str, checkpoint: str) -> None:
    drain_foreach_batch(sdf, daily_totals_handler(out), checkpoint)


def stream_daily_order_totals(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Incremental daily totals of first deliveries; returns every day emitted so far."""
    out = out_dir or shared_work_dir(spark, "stream_daily_order_totals")
    sdf = table_stream(spark, table_path(tables_dir, "order_docs"), SCHEMAS["order_docs"])
    stream_daily_totals(sdf, out, f"{out}/checkpoint")
    emitted = _read_or_empty(spark, f"{out}/days", DAY_SCHEMA)
    return emitted.select("logical_date", "total_order_value", "documents")
