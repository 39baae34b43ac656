"""Learned jobs on run history and logs: failure scoring, duration forecasts, log clusters.

All three train and score with distributed Spark operators: target statistics
are partial aggregates, the failure model is MLlib logistic regression, the
forecast is a per-task least-squares line from ``regr_*`` aggregates, and log
messages are clustered with hashed TF-IDF vectors and k-means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.timez import seconds_between
from dayloom.plans.logs import log_records_of
from dayloom.plans.runs import attempts

FAIL_STATES = ("failed", "up_for_retry")
TRAIN_BEFORE = dt.date(2026, 3, 21)


def _rate(train: DataFrame, keys: list[str], name: str, prior: float, strength: float = 5.0) -> DataFrame:
    """Smoothed failure rate per key: (failures + strength * prior) / (attempts + strength)."""
    return (train.groupBy(*keys)
            .agg(F.sum("label").alias("_f"), F.count("*").alias("_n"))
            .select(*keys, ((F.col("_f") + strength * prior) / (F.col("_n") + strength)).alias(name)))


def failure_features(labeled: DataFrame, train: DataFrame) -> DataFrame:
    """Features known before an attempt starts: its task, operator and pool failure
    rates in the training history, and its try number."""
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    feats = labeled
    for keys, name in ((["pipeline_id", "task_id"], "task_rate"), (["operator"], "op_rate"),
                       (["pool"], "pool_rate"), (["pipeline_id"], "pipe_rate")):
        feats = (feats.join(_rate(train, keys, name, prior), keys, "left")
                 .withColumn(name, F.coalesce(F.col(name), F.lit(prior))))
    return (feats.withColumn("try_f", F.col("try_number").cast("double"))
            .withColumn("retry_f", (F.col("try_number") > 1).cast("double")))


def attempt_failure_model(spark: SparkSession, tables_dir: str,
                          train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Probability of failure for each labeled attempt from ``train_before`` on,
    learned from the attempts before it."""
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "operator", "pool",
                    "try_number", "logical_date", "state")
    labeled = (runs.filter(F.col("state").isin("success", *FAIL_STATES))
               .withColumn("label", F.col("state").isin(*FAIL_STATES).cast("double")))
    cut = F.col("logical_date") < F.lit(train_before).cast("timestamp")
    train = labeled.filter(cut)
    scored = labeled.filter(~cut)
    cols = ["task_rate", "op_rate", "pool_rate", "pipe_rate", "try_f", "retry_f"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(failure_features(train, train))
    out = model.transform(failure_features(scored, train))
    return out.select("attempt_id", vector_to_array("probability")[1].alias("p_fail"))


def task_duration_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Expected duration of each task for the days after its history, with a band.

    A least-squares line of successful durations against the logical day is
    fitted per task from ``regr_*`` aggregates (one pass, partial aggregation);
    the band is two residual standard deviations. Durations never go below 0.
    """
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "logical_date", "state",
                    "start_ts", "end_ts")
    ok = (F.col("state") == "success") & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts"))
    hist = (runs.filter(ok)
            .select("pipeline_id", "task_id", F.unix_date(F.to_date("logical_date")).alias("x"),
                    seconds_between(F.col("end_ts"), F.col("start_ts")).alias("y")))
    fit = (hist.groupBy("pipeline_id", "task_id")
           .agg(F.count("*").alias("history_n"), F.max("x").alias("last_x"),
                F.avg("y").alias("mean_y"), F.avg("x").alias("mean_x"),
                F.regr_slope("y", "x").alias("slope"), F.regr_r2("y", "x").alias("r2"),
                F.var_pop("y").alias("var_y"))
           .withColumn("slope", F.coalesce("slope", F.lit(0.0)))
           .withColumn("resid_sd", F.sqrt(F.greatest(F.lit(0.0), F.col("var_y") * (
               1 - F.coalesce("r2", F.lit(0.0)))))))
    days = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    x = F.col("last_x") + F.col("h")
    point = F.greatest(F.lit(0.0), F.col("mean_y") + F.col("slope") * (x - F.col("mean_x")))
    return days.select(
        "pipeline_id", "task_id", F.date_from_unix_date(x.cast("int")).alias("forecast_date"),
        point.alias("forecast_s"),
        F.greatest(F.lit(0.0), point - 2 * F.coalesce("resid_sd", F.lit(0.0))).alias("lower_s"),
        (point + 2 * F.coalesce("resid_sd", F.lit(0.0))).alias("upper_s"), "history_n")


def log_message_clusters(spark: SparkSession, tables_dir: str, k: int = 12, seed: int = 7) -> DataFrame:
    """Warning and error records grouped into ``k`` learned clusters of similar messages.

    Each record's whole message, traceback included and with digit runs masked,
    is tokenized into words and weighted by hashed TF-IDF. K-means is fitted on
    the distinct masked messages and then assigns every record, so identical
    ones share a cluster. Some clusters stay empty when there are fewer of them.
    """
    recs = (log_records_of(spark, tables_dir).filter(F.col("level").isin("WARNING", "ERROR"))
            .select("path", "seq", "level",
                    F.regexp_replace("message", "[0-9]+", "#").alias("template")))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="template", outputCol="words", pattern=r"[^\p{L}#_]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        IDF(inputCol="tf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    templates = recs.select("template").distinct()
    if templates.isEmpty():
        return recs.withColumn("cluster", F.lit(None).cast("int"))
    model = pipeline.fit(templates)
    return model.transform(recs).select("path", "seq", "level", "template", "cluster")
