"""Heartbeat and log jobs against DuckDB and a Python log parser."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from conftest import rows_of, sql_rows
from dayloom.plans import heartbeats as H
from dayloom.plans import logs as L


def test_gaps_match_sql(spark, sf, duck):
    assert rows_of(H.heartbeat_gaps(spark, sf)) == sql_rows(duck, H.HEARTBEAT_GAPS_SQL)


def test_sessions_match_sql(spark, sf, duck):
    got = rows_of(H.heartbeat_sessions(spark, sf))
    ref = sql_rows(duck, """
        WITH b AS (SELECT job_id, ts, min(job_type) jt, min(hostname) hn FROM heartbeats GROUP BY 1, 2),
             p AS (SELECT *, lag(ts) OVER (PARTITION BY job_id ORDER BY ts) pv FROM b),
             f AS (SELECT *, sum(CASE WHEN pv IS NULL OR epoch_us(ts) - epoch_us(pv) > 300000000
                                 THEN 1 ELSE 0 END) OVER (PARTITION BY job_id ORDER BY ts) sid FROM p)
        SELECT job_id, min(ts), max(ts), count(*), arg_min(jt, ts), arg_min(hn, ts)
        FROM f GROUP BY job_id, sid""")
    assert got == ref


def test_small_bucket_width_gives_same_sessions(spark, sf):
    from dayloom.operators.sequences import with_session_start
    beats = H.distinct_beats(H.beats(spark, sf))
    a = with_session_start(beats, ["job_id"], "ts", 300).select("job_id", "ts", "session_start")
    b = with_session_start(beats, ["job_id"], "ts", 300, bucket_seconds=600).select(
        "job_id", "ts", "session_start")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


HEADER = re.compile(r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \{(.*?):(\d+)\} (\S+) - (.*)\Z", re.S)


def python_records(path, content):
    lines = [] if content == "" else content.split("\n")
    if content.endswith("\n"):
        lines = lines[:-1]
    recs = []
    for line in lines:
        m = HEADER.match(line)
        if m:
            recs.append([m.group(4), m.group(5)])
        elif recs:
            recs[-1][1] += "\n" + line
        else:
            recs.append([None, line])
    return [(path, i, lvl, msg) for i, (lvl, msg) in enumerate(recs, 1)]


def test_log_parse_matches_python(spark, sf):
    files = spark.read.parquet(f"{sf}/task_logs.parquet").collect()
    ref = sorted(r for f in files for r in python_records(f.path, f.content))
    got = sorted((r.path, r.seq, r.level if r.ts else None, r.message)
                 for r in L.task_log_parse(spark, sf).collect())
    assert got == ref
