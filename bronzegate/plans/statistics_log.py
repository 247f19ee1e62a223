"""Publish load statistics to a lakehouse table or a SQL database."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.storage.tables import Table

log = logging.getLogger(__name__)


def publish_statistics(table: Table, stats_df: DataFrame) -> None:
    """Write statistics partitioned by run. Republishing a run overwrites its previous rows."""
    table.replace_partitions(evolve_schema_and_align(table, stats_df, ["run_id"]))


def publish_or_warn(table: Table, stats_df: DataFrame) -> bool:
    """Call ``publish_statistics`` and log a warning on failure, since a completed load is valid without statistics."""
    try:
        publish_statistics(table, stats_df)
    except (PySparkException, Py4JError, ValueError):
        log.warning("statistics were not written to %s", table.name, exc_info=True)
        return False
    return True


def export_statistics(
    stats_df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append statistics to a SQL table over JDBC, skipping runs that were already exported."""
    options = dict(properties or {})
    stats_df.limit(0).write.jdbc(url, table, mode="append", properties=options)
    exported_runs = stats_df.sparkSession.read.jdbc(
        url, table, properties=options
    ).select("run_id")
    stats_df.join(exported_runs, "run_id", "anti").write.jdbc(
        url, table, mode="append", properties=options
    )
