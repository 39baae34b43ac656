"""Environment jobs: requirement files, version audits, layered and masked settings, URIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.text import (contains_keyword, contains_tokens, normalize_package,
                                    split_endpoint, version_from_text)
from dayloom.functions.versions import meets
from dayloom.operators.latest import latest_per_key
from dayloom.plans.sync import dag_sync_diff
from dayloom.sources.tables import read_table

CONSTRAINT_TOKENS = ("-c ", "--constraint ")
CONSTRAINT_WARNING = "WARNING: Constraints should be specified for requirements.txt"
# The two packages every environment must carry, checked against their pins.
REQUIRED_PACKAGES = ("flowcore", "logship")
EXPECTED_PYTHON_MINOR = "3.10"
SENSITIVE_KEYWORDS = ("password", "secret", "token", "key", "conn")
MASK = "***"


def requirements_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warn for environments whose requirements give no constraints (a literal token test)."""
    has = contains_tokens(F.col("requirements_text"), CONSTRAINT_TOKENS, "any")
    return (read_table(spark, tables_dir, "environments")
            .select("env_id", has.alias("has_constraint"))
            .withColumn("warning", F.when(~F.col("has_constraint"), F.lit(CONSTRAINT_WARNING))))


def requirements_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per requirement or option line of each requirements file."""
    envs = read_table(spark, tables_dir, "environments")
    lines = envs.select("env_id", F.posexplode(F.split("requirements_text", "\n", -1))
                        .alias("pos", "raw"))
    line = F.regexp_replace("raw", "\r$", "")
    text = F.regexp_replace(line, r"^\s+|\s+$", "")
    name_part = F.regexp_extract(text, r"^([^=<>~!;\[ ]*)", 1)
    rest = F.substring(text, F.length(name_part) + 1, 1 << 30)
    is_option = text.startswith("-")
    return (lines.withColumn("text", text)
            .filter((F.col("text") != "") & ~F.col("text").startswith("#"))
            .select("env_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.when(is_option, "option").otherwise("requirement").alias("kind"),
                    F.when(~is_option, F.regexp_replace(name_part, r"^\s+|\s+$", "")).alias("name"),
                    F.when(is_option, F.col("text"))
                    .otherwise(F.regexp_replace(rest, r"^\s+|\s+$", "")).alias("spec")))


def installed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observed version per environment and normalized package name."""
    pkgs = (read_table(spark, tables_dir, "installed_packages")
            .withColumn("pkg", normalize_package(F.col("package"))))
    latest = latest_per_key(pkgs, ["env_id", "pkg"], [
        F.col("observed_ts").desc(), F.col("version_text").desc_nulls_last()])
    return latest.select("env_id", "pkg", version_from_text(F.col("version_text")).alias("installed"))


def _pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "package_pins")
            .withColumn("pkg", normalize_package(F.col("package"))))


def required_version_audit(spark: SparkSession, tables_dir: str,
                           required: Sequence[str] = REQUIRED_PACKAGES) -> DataFrame:
    """Each environment's required packages against their pinned versions; reports, never fails."""
    envs = read_table(spark, tables_dir, "environments").select("env_id")
    wanted = envs.select("env_id", F.explode(F.array(*[F.lit(p) for p in required])).alias("pkg"))
    pins = _pins(spark, tables_dir).select("pkg", "package", F.col("version").alias("expected"))
    status = (F.when(F.col("_seen").isNull(), "missing")
              .when(F.col("installed") == F.col("expected"), "ok").otherwise("mismatch"))
    return (wanted.join(pins, "pkg", "left")
            .join(installed_versions(spark, tables_dir).withColumn("_seen", F.lit(True)),
                  ["env_id", "pkg"], "left")
            .select("env_id", F.coalesce("package", "pkg").alias("package"), "expected",
                    "installed", status.alias("status")))


def pin_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every installed package that has a pin, compared with the pinned version."""
    pins = _pins(spark, tables_dir).select("pkg", "package", F.col("version").alias("pinned"))
    status = F.when(F.col("installed") == F.col("pinned"), "ok").otherwise("mismatch")
    return (installed_versions(spark, tables_dir).join(pins, "pkg")
            .select("env_id", "package", "pinned", "installed", status.alias("status")))


def requirements_pin_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each requirements file could not be installed under the pinned versions.

    A line is ``unpinned`` without a pin for its package, ``ok`` or ``conflict``
    by whether the pinned version meets its condition, and ``unchecked`` when
    either isn't valid by PEP 440. Extras, environment markers and comments are
    no part of the condition.
    """
    lines = requirements_lines(spark, tables_dir).where(F.col("kind") == "requirement")
    condition = F.regexp_replace("spec", r"^\s*\[[^\]]*\]", "")
    condition = F.regexp_replace(F.regexp_replace(condition, r"(?s)(;|(^| )#).*$", ""), r"^\s+|\s+$", "")
    pins = _pins(spark, tables_dir).groupBy("pkg").agg(F.max_by("version", "package").alias("pinned"))
    met = F.when(F.col("condition") == "", True).otherwise(meets(F.col("pinned"), F.col("condition")))
    status = (F.when(F.col("pinned").isNull(), "unpinned").when(met, "ok").when(~met, "conflict").otherwise("unchecked"))
    return (lines.select("env_id", "line_no", "name", condition.alias("condition"), normalize_package(F.col("name")).alias("pkg"))
            .join(pins, "pkg", "left").select("env_id", "line_no", "name", "pinned", status.alias("status")))


def environment_readiness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per environment: required packages, interpreter, requirements and files to sync.

    A missing constraint only warns, and start-up syncs the files itself, so
    neither keeps an environment from being ready.
    """
    counted = lambda rows, name: rows.groupBy("env_id").agg(F.count("*").alias(name))
    packages = required_version_audit(spark, tables_dir).groupBy("env_id").agg(
        F.bool_and(F.col("status") == "ok").alias("packages_ok"))
    conflicts = counted(requirements_pin_test(spark, tables_dir).where("status = 'conflict'"), "requirement_conflicts")
    to_sync = counted(dag_sync_diff(spark, tables_dir).where("action != 'keep'"), "files_to_sync")
    runtime = runtime_version_check(spark, tables_dir).select("env_id", (F.col("status") == "ok").alias("runtime_ok"))
    report = read_table(spark, tables_dir, "environments").select("env_id", "env_name")
    for part in (packages, runtime, requirements_constraint_check(spark, tables_dir).drop("warning"), conflicts, to_sync):
        report = report.join(part, "env_id", "left")
    return report.fillna({"requirement_conflicts": 0, "files_to_sync": 0}).withColumn(
        "ready", F.col("packages_ok") & F.col("runtime_ok") & (F.col("requirement_conflicts") == 0))


def runtime_version_check(spark: SparkSession, tables_dir: str,
                          expected_minor: str = EXPECTED_PYTHON_MINOR) -> DataFrame:
    """Whether each environment runs the expected interpreter minor version."""
    minor = F.substring_index(F.col("python_version"), ".", 2)
    status = (F.when(F.col("python_version").isNull(), "missing")
              .when(minor == expected_minor, "ok").otherwise("mismatch"))
    return read_table(spark, tables_dir, "environments").select(
        "env_id", "python_version", status.alias("status"))


def layered_overlay(settings: DataFrame, keys: Sequence[str], priority: str, value: str,
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Per key, the row of the highest layer that sets a value (null or empty is unset)."""
    set_rows = settings.filter(F.col(value).isNotNull() & (F.col(value) != ""))
    order = [F.col(priority).desc(), *[F.col(c).desc() for c in tiebreak], F.col(value).desc()]
    return latest_per_key(set_rows, keys, order)


def effective_env_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each environment's resolved settings: the highest layer's value wins."""
    settings = read_table(spark, tables_dir, "env_settings")
    return (layered_overlay(settings, ["env_id", "setting_key"], "priority", "setting_value",
                            ["set_ts"])
            .select("env_id", "setting_key", F.col("setting_value").alias("value"), "layer"))


def env_settings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value and layer each setting had in effect, period by period.

    Rows only add to what is known, so the setting in effect at a time is the
    greatest row by priority, time, value and layer among those set by then.
    Neighbouring periods differ in value or layer, and the last one is open.
    """
    key = ["env_id", "setting_key"]
    rows = read_table(spark, tables_dir, "env_settings").where("setting_value is not null and setting_value != ''")
    changes = rows.groupBy(*key, "set_ts").agg(
        F.max(F.struct("priority", "set_ts", "setting_value", "layer")).alias("set"))
    in_time = Window.partitionBy(*key).orderBy("set_ts")
    best = F.max("set").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    now = changes.select(*key, "set_ts", best["setting_value"].alias("value"), best["layer"].alias("layer"))
    before = F.lag(F.struct("value", "layer")).over(in_time)
    return (now.withColumn("before", before).where(~F.struct("value", "layer").eqNullSafe(F.col("before")))
            .select(*key, F.col("set_ts").alias("valid_from"), F.lead("set_ts").over(in_time).alias("valid_to"),
                    "value", "layer"))


def mask_sensitive(df: DataFrame, key: str, value: str,
                   keywords: Sequence[str] = SENSITIVE_KEYWORDS) -> DataFrame:
    """Replace the value of rows whose key holds a sensitive keyword (nulls stay null)."""
    sensitive = contains_keyword(F.col(key), keywords)
    return df.withColumn(value, F.when(sensitive & F.col(value).isNotNull(), F.lit(MASK))
                         .otherwise(F.col(value)))


def mask_sensitive_map(df: DataFrame, map_col: str,
                       keywords: Sequence[str] = SENSITIVE_KEYWORDS) -> DataFrame:
    """The same rule for a ``map<string,string>`` of attributes."""
    return df.withColumn(map_col, F.transform_values(map_col, lambda k, v: F.when(
        contains_keyword(k, keywords) & v.isNotNull(), F.lit(MASK)).otherwise(v)))


def masked_env_settings(spark: SparkSession, tables_dir: str,
                        keywords: Sequence[str] = SENSITIVE_KEYWORDS) -> DataFrame:
    """Every setting row with the values of sensitive keys hidden."""
    return mask_sensitive(read_table(spark, tables_dir, "env_settings"),
                          "setting_key", "setting_value", keywords)


def db_endpoint_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint, host and port of each environment's metadata-database URI."""
    envs = read_table(spark, tables_dir, "environments").filter(F.col("db_uri").isNotNull())
    return envs.select("env_id", *split_endpoint(F.col("db_uri")))


# Reference SQL (DuckDB dialect, tables as views).
RUNTIME_VERSION_CHECK_SQL = """
SELECT env_id, python_version,
       CASE WHEN python_version IS NULL THEN 'missing'
            WHEN array_to_string(list_slice(string_split(python_version, '.'), 1, 2), '.') = '3.10'
            THEN 'ok' ELSE 'mismatch' END AS status
FROM environments
"""

EFFECTIVE_ENV_SETTINGS_SQL = """
SELECT env_id, setting_key, setting_value AS value, layer
FROM (SELECT *, row_number() OVER (PARTITION BY env_id, setting_key
                                   ORDER BY priority DESC, set_ts DESC, setting_value DESC) AS rn
      FROM env_settings
      WHERE setting_value IS NOT NULL AND setting_value <> '') s
WHERE rn = 1
"""
