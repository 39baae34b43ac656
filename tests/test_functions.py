"""Named outputs, user tasks, literal tokens and time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.outputs import MissingOutputError, named_outputs, select_output
from dayloom.functions.tasks import apply_task, task
from dayloom.functions.timez import to_utc


def test_outputs_of_structs_and_maps(spark):
    rows = spark.sql("select 1 id, named_struct('total', 2.5D, 'n', 3) s, map('total', 2.5D) m")
    assert named_outputs(rows, "s", keep=["id"]).first().asDict() == {"id": 1, "total": 2.5, "n": 3}
    assert named_outputs(rows, "m", ["total", "other"]).first().asDict() == {"total": 2.5, "other": None}
    with pytest.raises(MissingOutputError):
        select_output(rows, "s", "other")
    with pytest.raises(Exception, match="no output named other"):
        rows.select(select_output(rows, "m", "other")).collect()
    assert rows.select(select_output(rows, "m", "other", required=False)).first()[0] is None


def test_user_tasks_chain_and_keep_failures_apart(spark):
    rows = spark.createDataFrame([(1, "3,4"), (2, "x"), (3, None)], "id long, text string")
    pair = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    split = lambda text: tuple(int(x) for x in text.split(","))
    got = (rows.transform(task(split, ["text"], "pair", pair, multiple_outputs=True, on_error="null"))
           .transform(task(lambda a, b: a * b, ["a", "b"], "product", T.LongType(), on_error="null")).collect())
    assert {r.id: (r.a, r.b, r["product"]) for r in got} == {1: (3, 4, 12), 2: (None, None, None), 3: (None, None, None)}
    with pytest.raises(Exception, match="invalid literal"):
        apply_task(rows.where("id = 2"), split, ["text"], "pair", pair).collect()


def test_local_times_in_gaps_and_repeats(spark):
    """Clocks in Berlin skip 02:00 to 03:00 on 29 March and repeat 02:00 to 03:00 on 25 October 2026."""
    rows = spark.sql("""select * from values (timestamp_ntz'2026-03-29 02:30:00', 'Europe/Berlin'),
                        (timestamp_ntz'2026-10-25 02:30:00', 'Europe/Berlin'), (timestamp_ntz'2026-07-01 00:00:00', null) t(at, zone)""")
    got = [r[0] for r in rows.select(to_utc(F.col("at"), F.col("zone"))).collect()]
    assert got == [dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 10, 25, 0, 30), dt.datetime(2026, 7, 1)]
