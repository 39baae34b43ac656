"""Requirements against pins, readiness and settings over time, on made-up environments."""

from __future__ import annotations

import datetime as dt
import random

from dayloom.plans import environments
from dayloom.sources.tables import SCHEMAS
from test_run_rules import at, store

__all__ = ["store"]

REQUIREMENTS = """--constraint pins.txt
# a comment
Flow.Core>=2.0,<3
flow_core[extra, other] ~= 2.6 ; python_version < "3.9"
flowcore==2.5   # old
flow-core
flow-core>=2.6.3 # newer # still a comment
flow-core @ https://example.org/flow.zip
unknown==1
odd>=1
odd
flow-core===2.6.3
"""


def test_requirement_lines_against_pins(spark, store):
    store("package_pins", [{"package": "flow-core", "version": "2.6.3"}, {"package": "Flow_Core", "version": "9"},
                           {"package": "odd", "version": "1.x"}, {"package": "flowcore", "version": "2.6.3"}])
    folder = store("environments", [{"env_id": 1, "env_name": "e", "requirements_text": REQUIREMENTS.replace("\n", "\r\n")},
                                    {"env_id": 2, "env_name": "none", "requirements_text": ""}])
    got = sorted(tuple(r) for r in environments.requirements_pin_test(spark, folder).collect())
    assert got == [
        (1, 3, "Flow.Core", "2.6.3", "ok"), (1, 4, "flow_core", "2.6.3", "ok"), (1, 5, "flowcore", "2.6.3", "conflict"),
        (1, 6, "flow-core", "2.6.3", "ok"), (1, 7, "flow-core", "2.6.3", "ok"), (1, 8, "flow-core", "2.6.3", "unchecked"),
        (1, 9, "unknown", None, "unpinned"), (1, 10, "odd", "1.x", "unchecked"), (1, 11, "odd", "1.x", "ok"),
        (1, 12, "flow-core", "2.6.3", "ok")]


def test_readiness(spark, store):
    store("package_pins", [{"package": "flowcore", "version": "2.6.3"}, {"package": "logship", "version": "2.0.1"}])
    store("environments", [{"env_id": i, "env_name": f"e{i}", "python_version": version, "requirements_text": text}
                           for i, version, text in ((1, "3.10.4", "flowcore>2"), (2, "3.10.4", "-c pins\nflowcore>3\nflowcore<1"),
                                                    (3, None, "-c pins"), (4, "3.10.1", ""))])
    store("installed_packages", [{"env_id": i, "package": p, "version_text": f"Version: {v}", "observed_ts": at(1)}
                                 for i in (1, 2, 3) for p, v in (("flowcore", "2.6.3"), ("logship", "2.0.1"))])
    listing = {"env_id": 1, "mtime": at(1), "listed_ts": at(1), "size": 1}
    folder = store("object_listings", [listing | {"store": s, "path": p} for s, p in
                                       (("remote", "new"), ("local", "old"), ("remote", "same"), ("local", "same"))])
    got = sorted(tuple(r) for r in environments.environment_readiness_report(spark, folder).collect())
    assert got == [(1, "e1", True, True, False, 0, 2, True), (2, "e2", True, True, True, 2, 0, False),
                   (3, "e3", True, False, True, 0, 0, False), (4, "e4", False, True, False, 0, 0, False)]


def test_settings_at_any_time_equal_the_effective_ones(spark, store, tmp_path):
    draw = random.Random(4)
    layers = [("default", 10), ("environment", 20), ("also", 20), ("forced", 40)]
    rows = []
    for _ in range(150):
        layer, priority = draw.choice(layers)
        rows.append({"env_id": draw.randint(1, 2), "layer": layer, "priority": priority, "setting_key": draw.choice(["k", "K"]),
                     "setting_value": draw.choice([None, "", "a", "b", " a"]), "set_ts": at(draw.randint(1, 28), draw.randint(0, 1))})
    periods = environments.env_settings_history(spark, store("env_settings", rows + rows[:20])).collect()
    by_key = {}
    for p in sorted(periods, key=lambda p: p.valid_from):
        by_key.setdefault((p.env_id, p.setting_key), []).append(p)
    for own in by_key.values():
        assert [p.valid_to for p in own] == [p.valid_from for p in own[1:]] + [None]
        assert all((a.value, a.layer) != (b.value, b.layer) for a, b in zip(own, own[1:]))
    for day in (1, 5, 9, 14, 21, 28):
        known = [r for r in rows if r["set_ts"] <= at(day)]
        best = {}
        for r in known:
            if r["setting_value"]:
                own = (r["priority"], r["set_ts"], r["setting_value"], r["layer"])
                best[r["env_id"], r["setting_key"]] = max(best.get((r["env_id"], r["setting_key"]), own), own)
        then = {(p.env_id, p.setting_key): (p.value, p.layer) for p in periods
                if p.valid_from <= at(day) and (p.valid_to is None or at(day) < p.valid_to)}
        assert then == {key: (row[2], row[3]) for key, row in best.items()}
