"""Write raw service responses as extracts for validation and as an archive for replay."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from bronzegate.declarations import Declaration
from bronzegate.functions.raw_json import raw_text
from bronzegate.session import run_concurrently
from bronzegate.sources.page_audit import summarise_open_routes
from bronzegate.sources.pages import DELIVERY_KEY, PageLog
from bronzegate.storage.files import read_csv, read_json, write_csv, write_json
from bronzegate.storage.scratch import write_with_metrics
from bronzegate.storage.tables import Lakehouse

log = logging.getLogger(__name__)


def read_raw_route_records(page_log: PageLog, declaration: Declaration) -> DataFrame:
    """Read a route's records from complete fetches, keeping every declared field as its raw string."""
    records_df = page_log.records(
        page_log.complete_pages().filter(col("route") == declaration.name),
        declaration.columns,
    )
    return records_df.select(
        "run_id",
        *[raw_text(col("record")[name]).alias(name) for name in declaration.columns],
    )


def extract_routes(
    lake: Lakehouse, page_log: PageLog, declarations: Sequence[Declaration]
) -> DataFrame:
    """Write each route of open fetches to ``<route>_extract`` and return a read summary per run and route.

    A route with no records produces an empty table.
    """
    writes = [
        partial(
            lake.table(f"{decl.name}_extract").recreate,
            read_raw_route_records(page_log, decl),
        )
        for decl in declarations
    ]
    run_concurrently(lake.spark, writes)
    return summarise_open_routes(page_log)


def export_route(
    lake: Lakehouse, page_log: PageLog, declaration: Declaration, path: str
) -> DataFrame:
    """Export a route to a new directory of comma-separated CSV files and return the rows read back from it.

    Incomplete fetches are excluded and recorded in ``<route>_incomplete_fetches``.
    """
    incomplete_df = page_log.fetches().filter(
        (col("route") == declaration.name) & (col("outcome") != "complete")
    )
    report_table = lake.table(f"{declaration.name}_incomplete_fetches")
    _, metrics = write_with_metrics(
        incomplete_df, report_table.recreate, fetches=count("*")
    )
    if metrics["fetches"]:
        log.warning(
            "%s fetches of %s are not complete, see %s",
            metrics["fetches"],
            declaration.name,
            report_table.name,
        )
    records_df = read_raw_route_records(page_log, declaration).drop("run_id")
    write_csv(records_df, path)
    return read_csv(lake.spark, path, schema=records_df.schema)


def archive_responses(page_log: PageLog, path: str) -> DataFrame:
    """Write each page's response as JSON, partitioned by run and route, and return the archive read back."""
    responses_df = page_log.answers(
        page_log.pages.filter(col("response_id").isNotNull())
    )
    write_json(responses_df, path, DELIVERY_KEY)
    return read_json(responses_df.sparkSession, path, responses_df.schema)
