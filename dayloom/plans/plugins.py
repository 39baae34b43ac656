"""Plugin bundle job: expand uploaded zip archives into member files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.session import shared_work_dir
from dayloom.sources.archives import archive_expand, archive_status
from dayloom.sources.sinks import table_sink
from dayloom.sources.tables import read_table


def plugin_bundle_members(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """One row per member file of every readable bundle; the later of two equal names wins.

    Unreadable, empty and null bundles are reported to ``out_dir/bundle_status``
    (one row per bundle with its status) instead of failing the job.
    """
    out = out_dir or shared_work_dir(spark, "plugin_bundle_members")
    bundles = read_table(spark, tables_dir, "plugin_bundles")
    table_sink(archive_status(bundles, "content", ["bundle_id", "env_id"]), f"{out}/bundle_status")
    return archive_expand(bundles, "content", ["bundle_id", "env_id"])
