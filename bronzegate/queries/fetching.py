"""Queries that fetch from the paginated report service and audit its responses."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, octet_length, sha2

from bronzegate.functions.text import parse_day
from bronzegate.operators.inference import infer_json_types, read_with_inferred_schema
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.operators.reconcile import Reconciliation
from bronzegate.plans.check_extract import (
    archive_responses,
    export_route,
    extract_routes,
)
from bronzegate.plans.route_fetch import fetch_routes
from bronzegate.queries.inputs import Inputs
from bronzegate.runs import DateWindow, Run
from bronzegate.session import run_concurrently
from bronzegate.sources.clients import PageClient
from bronzegate.sources.page_audit import (
    summarise_requests,
    audit_pages,
    find_cross_page_duplicates,
)
from bronzegate.sources.pages import DELIVERY_KEY, FETCH_KEY, PAGE_KEY
from bronzegate.sources.recorded_service import (
    write_recording_files,
    build_page_recordings,
    make_replay_request_fn,
    make_file_replay_request_fn,
    replay_fetches,
)
from bronzegate.sources.service_table import MAX_FETCHES, ReportService
from bronzegate.storage.scratch import collect_bounded, materialize
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import DOCS, ROUTES, SALES, STOCKS

log = logging.getLogger(__name__)

# The month covered by the documents validation extract.
CHECKED_MONTH = DateWindow(date(2025, 3, 1), date(2025, 3, 31))


def read_paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page client against the recorded service and summarise the requests of each ``counted`` fetch."""
    counted_pages = (
        Inputs(spark, data_dir).report_pages().filter(col("paging") == "counted")
    )
    return summarise_requests(replay_fetches(counted_pages, retry_waits=(0, 0))).drop(
        "paging"
    )


def resume_report_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a service outage halfway through every fetch, then restart each run to fetch the remaining pages."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    client = PageClient(make_replay_request_fn(), credentials=lambda: "", waits=(0, 0))
    counted_pages = inputs.report_pages().filter(col("paging") == "counted")
    recordings = materialize(
        build_page_recordings(counted_pages, client.most_tries), "recordings"
    )
    fetches = materialize(
        recordings.groupBy(*FETCH_KEY).agg(ceil(F.max("page") / 2).alias("halfway")),
        "fetches",
    )
    before_outage = (
        skew_safe_join(recordings, fetches, FETCH_KEY)
        .filter(col("page") <= col("halfway"))
        .drop("halfway")
    )
    recorded_routes = collect_bounded(
        fetches.select("route").distinct(), MAX_FETCHES, "routes"
    )
    routes = sorted(
        {row.route for row in recorded_routes} | {route.name for route in ROUTES}
    )

    def fetch_with_restart(run: Run) -> DataFrame:
        run_filter = col("run_id") == run.run_id
        for available_pages in (before_outage, recordings):
            report = fetch_routes(
                lake,
                run,
                routes,
                client,
                fetches.filter(run_filter),
                page_context=available_pages.filter(run_filter),
            )
            if failures := report.failures:
                log.warning(
                    "run %s after start %s: %s",
                    run.run_id,
                    report.journal.start_no,
                    "; ".join(failures),
                )
        return (
            report.pages()
            .withColumn("body", sha2("body", 256))
            .withColumnRenamed("body", "body_hash")
        )

    return union_all(
        run_concurrently(
            spark, [partial(fetch_with_restart, run) for run in inputs.runs()]
        )
    )


def query_report_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the service as a table for each run's sales and stocks, including the pushed-down date range."""
    inputs = Inputs(spark, data_dir)
    client = PageClient(
        make_file_replay_request_fn(), credentials=lambda: "", waits=(0, 0)
    )
    fetches = materialize(write_recording_files(inputs.page_log("counted")), "fetches")
    services = {
        run: ReportService(client, fetches.filter(col("run_id") == run.run_id), ROUTES)
        for run in inputs.runs()
    }

    def with_run_id(df: DataFrame, run: Run) -> DataFrame:
        return df.select(lit(run.run_id).cast("bigint").alias("run_id"), "*")

    columns = [
        "route",
        "fetch_id",
        "page",
        "day",
        "buyerid",
        "productid",
        "qty",
        "sum",
        "sent_start",
        "sent_end",
    ]
    route_filter = col("route").isin(SALES.name, STOCKS.name)
    run_dfs = [
        with_run_id(
            service.table()
            .filter(route_filter & run.window.contains(col("date")))
            .select(*columns),
            run,
        )
        for run, service in services.items()
    ]
    records = materialize(union_all(run_dfs), "service-records")

    incomplete_table = Lakehouse.scratch(spark).table("incomplete_fetches")
    outcomes = union_all(
        [with_run_id(service.outcomes(), run) for run, service in services.items()]
    )
    incomplete_table.recreate(outcomes.filter(col("outcome") != "complete"))
    if count := incomplete_table.read().count():
        log.warning(
            "%s fetches weren't complete; %s lists them",
            count,
            incomplete_table.identifier,
        )
    return records


def read_routes_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each route with ``open`` paging into its own table and report truncation by an early empty page."""
    return extract_routes(
        Lakehouse.scratch(spark), Inputs(spark, data_dir).page_log("open"), ROUTES
    )


def extract_docs_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents validation extract as CSV and read it back as strings."""
    lake = Lakehouse.scratch(spark)
    pages = Inputs(spark, data_dir).page_log("open", DOCS.name)
    return export_route(lake, pages, DOCS, lake.folder("docs"))


def land_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page response as JSON and return each archived body's size and checksum to verify integrity."""
    archived = archive_responses(
        Inputs(spark, data_dir).page_log(), Lakehouse.scratch(spark).folder("answers")
    )
    return archived.select(
        *PAGE_KEY,
        "response_id",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def infer_route_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each run's complete fetches, to reveal schema drift between runs."""
    pages = Inputs(spark, data_dir).page_log("counted")
    return infer_json_types(pages.records(pages.complete_pages()), DELIVERY_KEY)


def read_inferred_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw stock records with an inferred schema, to inspect a delivery with schema drift."""
    pages = Inputs(spark, data_dir).page_log("counted", STOCKS.name)
    records = materialize(pages.records(pages.complete_pages()), "stock-records")
    return read_with_inferred_schema(records, "run_id", "fetch_id", "page", "position")


def audit_fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ``counted`` fetch received all expected pages and whether its total changed mid-fetch."""
    return audit_pages(Inputs(spark, data_dir).page_log("counted")).drop("paging")


def find_page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales keys duplicated across pages of one fetch, a sign that the source changed during pagination."""
    pages = Inputs(spark, data_dir).page_log("counted", SALES.name)
    return find_cross_page_duplicates(
        pages.records(pages.complete_pages(), SALES.key), SALES.key
    ).drop("route", "paging")


def recon_docs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored documents in ``CHECKED_MONTH`` against the service's raw extract by key."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.page_log("open", DOCS.name)
    in_month = CHECKED_MONTH.contains(parse_day("day"))
    extract = pages.typed_records(pages.complete_pages(), DOCS).select(*DOCS.columns)
    return Reconciliation(
        extract.filter(in_month), inputs.stored(DOCS).filter(in_month), DOCS.key
    ).findings()
