"""Jobs over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dayloom.plans import environments, orders, runs


def test_odd_keys_stay_unique(spark, data_root):
    odd = f"{data_root}/odd"
    latest = runs.latest_task_attempts(spark, odd)
    assert latest.count() == latest.select("pipeline_id", "task_id", "run_id").distinct().count()
    docs = orders.order_doc_totals(spark, odd)
    assert docs.count() == docs.select("doc_id").distinct().count()
    settings = environments.effective_env_settings(spark, odd)
    assert settings.count() == settings.select("env_id", "setting_key").distinct().count()
