"""Environment audits, listing sync, definition graphs and archives on small made-up inputs."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from conftest import rows_of, sql_rows
from dayloom.operators.graph import reachable_pairs, topological_levels
from dayloom.plans import environments as E
from dayloom.sources.archives import archive_expand, archive_status


def test_runtime_and_settings_sql(spark, sf, duck):
    assert rows_of(E.runtime_version_check(spark, sf)) == sql_rows(duck, E.RUNTIME_VERSION_CHECK_SQL)
    assert rows_of(E.effective_env_settings(spark, sf)) == sql_rows(duck, E.EFFECTIVE_ENV_SETTINGS_SQL)


def test_masking_keeps_rows(spark, sf):
    masked = E.masked_env_settings(spark, sf)
    assert masked.count() == spark.read.parquet(f"{sf}/env_settings.parquet").count()
    leaked = masked.filter(F.lower("setting_key").contains("password")
                           & F.col("setting_value").isNotNull() & (F.col("setting_value") != "***"))
    assert leaked.count() == 0


def test_graph_operators(spark):
    # Made-up graph: a diamond a->b, a->c, b->d, c->d, plus a cycle x->y->x and z downstream of it.
    edges = spark.createDataFrame([("g", s, d) for s, d in [
        ("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("x", "y"), ("y", "x"), ("y", "z")]],
        "pipeline_id string, src string, dst string")
    nodes = spark.createDataFrame([("g", n) for n in "abcdxyz"], "pipeline_id string, node string")
    levels = {r.node: r.depth for r in topological_levels(nodes, edges, ["pipeline_id"]).collect()}
    assert levels == {"a": 0, "b": 1, "c": 1, "d": 2}
    pairs = {(r.src, r.dst) for r in reachable_pairs(edges, ["pipeline_id"]).collect()}
    assert ("a", "d") in pairs and ("x", "x") in pairs and ("y", "y") in pairs
    assert ("z", "z") not in pairs and len([p for p in pairs if p[0] == "a"]) == 3


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives(spark):
    import warnings
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        dup = _zip([("pkg/a.py", b"old"), ("pkg/", b""), ("pkg/b.py", b"bb"), ("pkg/a.py", b"new")])
    good = _zip([("m.py", b"x")])
    rows = [(1, dup), (2, good), (3, b""), (4, None), (5, good[:10])]
    df = spark.createDataFrame(rows, "bundle_id long, content binary")
    members = {(r.bundle_id, r.member): bytes(r.content) for r in archive_expand(df, "content", ["bundle_id"]).collect()}
    assert members == {(1, "pkg/a.py"): b"new", (1, "pkg/b.py"): b"bb", (2, "m.py"): b"x"}
    status = {r.bundle_id: r.status for r in archive_status(df, "content", ["bundle_id"]).collect()}
    assert status[1] == status[2] == "ok" and status[3] == "empty" and status[4] == "null"
    assert status[5].startswith("unreadable")
