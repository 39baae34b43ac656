"""Explicit schemas of the deployment's raw tables and a reader that enforces them.

Reading with a declared schema avoids inference scans, keeps types stable
across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "task_runs": _schema(
        ("attempt_id", L), ("pipeline_id", S), ("task_id", S), ("run_id", S),
        ("logical_date", TS), ("try_number", I), ("state", S), ("queued_ts", TS),
        ("start_ts", TS), ("end_ts", TS), ("hostname", S), ("pool", S),
        ("operator", S), ("job_id", L), ("recorded_ts", TS)),
    "heartbeats": _schema(
        ("job_id", L), ("job_type", S), ("hostname", S), ("ts", TS), ("recorded_ts", TS)),
    "task_logs": _schema(("path", S), ("mtime", TS), ("content", S)),
    "pipeline_tasks": _schema(
        ("pipeline_id", S), ("task_id", S), ("operator", S), ("upstream", T.ArrayType(S)),
        ("pool", S), ("priority_weight", I), ("retries", I), ("sla_seconds", L),
        ("schedule", S), ("owner", S)),
    "order_docs": _schema(
        ("doc_id", L), ("source", S), ("logical_date", T.DateType()), ("received_ts", TS),
        ("created_local", T.TimestampNTZType()), ("source_tz", S), ("payload", S)),
    "environments": _schema(
        ("env_id", L), ("env_name", S), ("python_version", S), ("db_uri", S),
        ("default_tz", S), ("requirements_text", S), ("created_ts", TS)),
    "env_settings": _schema(
        ("env_id", L), ("layer", S), ("priority", I), ("setting_key", S),
        ("setting_value", S), ("set_ts", TS)),
    "installed_packages": _schema(
        ("env_id", L), ("package", S), ("version_text", S), ("observed_ts", TS)),
    "package_pins": _schema(("package", S), ("version", S)),
    "object_listings": _schema(
        ("env_id", L), ("store", S), ("path", S), ("size", L), ("mtime", TS),
        ("etag", S), ("listed_ts", TS)),
    "plugin_bundles": _schema(
        ("bundle_id", L), ("env_id", L), ("uploaded_ts", TS), ("content", T.BinaryType())),
    "connections": _schema(
        ("connection_id", L), ("env_id", L), ("conn_name", S), ("conn_type", S), ("host", S),
        ("port", I), ("login", S), ("password", S), ("extra", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
