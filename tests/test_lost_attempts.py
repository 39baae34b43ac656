"""Alerts for silent attempts against a plain reading of all events, over restarts and late events."""

from __future__ import annotations

import datetime as dt
import random

from dayloom.streaming import attempts

START = dt.datetime(2026, 3, 1)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def expected(events, as_of):
    """Every sign of life followed by more than 300 seconds of silence."""
    rows = set()
    for job, start, kind, attempt, *names in events:
        if kind != "start":
            continue
        end = next((e[1] for e in events if e[2] == "end" and e[3] == attempt), None)
        signs = sorted({start} | {e[1] for e in events if e[2] == "beat" and e[0] == job and e[1] > start and (end is None or e[1] < end)})
        for sign, following in zip(signs, [*signs[1:], end or as_of]):
            if following - sign > dt.timedelta(seconds=300):
                rows.add((attempt, *names, sign, sign + dt.timedelta(seconds=300)))
    return rows


def run(spark, folder, batches):
    for batch in batches:
        spark.createDataFrame(batch, attempts.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/events")
        stream = spark.readStream.schema(attempts.EVENT_SCHEMA).parquet(f"{folder}/events")
        alerts = attempts.alert_lost_attempts(spark, stream, folder).collect()
    return alerts


def test_silences_of_many_attempts(spark, tmp_path):
    draw = random.Random(6)
    events = []
    for attempt in range(40):
        job, begin = attempt // 2, draw.randint(0, 3000)  # two attempts share a job
        events.append((job, at(begin), "start", attempt, "p", f"t{attempt}"))
        if draw.random() < 0.7:
            events.append((job, at(begin + draw.choice([0, 300, 301, 2500])), "end", attempt, "p", f"t{attempt}"))
    for job in range(20):
        beats = {draw.randint(0, 20) * 150 + draw.choice([0, 1e-6]) for _ in range(12)}
        events += [(job, at(s), "beat", None, None, None) for s in beats]
    as_of = at(6000)
    events.append((None, as_of + dt.timedelta(seconds=60), "clock", None, None, None))
    # Events arrive up to 50 seconds late, in four runs that each go on where the last one stopped.
    arrival = sorted(events, key=lambda e: e[1] + dt.timedelta(seconds=draw.randint(0, 50) if e[0] is not None else 0))
    cuts = [0, 40, 120, 200, len(events)]
    got = [tuple(r) for r in run(spark, str(tmp_path), [arrival[a:b] for a, b in zip(cuts, cuts[1:])])]
    assert len(got) == len(set(got)) and set(got) == expected(events, as_of)


def test_alert_comes_without_a_later_event_of_the_attempt(spark, tmp_path):
    first = [(1, at(0), "start", 1, "p", "t"), (2, at(500), "beat", None, None, None)]
    assert [r.last_sign for r in run(spark, str(tmp_path), [first])] == [at(0)]


def test_repeated_batch_and_attempts_that_revive(spark, tmp_path):
    handle = attempts.alerts_into(str(tmp_path))
    batches = [[(1, at(0), "start", 1, "p", "t"), (1, at(10), "start", 2, "p", "u"), (2, at(500), "beat", None, None, None)],
               [(1, at(600), "beat", None, None, None), (1, at(700), "end", 2, "p", "u"), (2, at(2000), "beat", None, None, None)]]
    for number in (0, 0, 1, 1):  # a stop before the end of a batch makes it come again
        handle(spark.createDataFrame(batches[number], attempts.EVENT_SCHEMA), number)
    got = spark.read.schema(attempts.ALERT_SCHEMA).parquet(f"{tmp_path}/alerts").collect()
    assert sorted((r.attempt_id, r.last_sign) for r in got) == [(1, at(0)), (1, at(600)), (2, at(10))]
