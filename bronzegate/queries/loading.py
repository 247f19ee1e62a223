"""Nightly report load over all landed pages, plus reports on the effects of its reloads."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from bronzegate.declarations import Declaration
from bronzegate.functions.text import parse_day
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.operators.reconcile import Reconciliation
from bronzegate.operators.records import explode_problems, is_loadable, problem_rates
from bronzegate.operators.reloads import (
    arrival_lag_distribution,
    find_restatements,
    find_stale_partitions,
)
from bronzegate.operators.statistics import build_stats_documents
from bronzegate.plans.entity_sync import build_entity_load_stats
from bronzegate.plans.provisioning import import_rows
from bronzegate.plans.route_fetch import fetch_and_load
from bronzegate.plans.route_load import (
    LOADED,
    SKIPPED,
    STEP,
    RouteLoader,
    build_delivery_load_stats,
)
from bronzegate.plans.statistics_log import publish_or_warn, publish_statistics
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.queries.inputs import Inputs
from bronzegate.runs import MAX_RUNS, Run
from bronzegate.session import run_concurrently
from bronzegate.sources.clients import PageClient
from bronzegate.sources.entity_responses import validate_snapshots, read_elements
from bronzegate.sources.pages import DELIVERY_KEY, FETCH_KEY
from bronzegate.sources.recorded_service import (
    delivery_recordings,
    make_replay_request_fn,
)
from bronzegate.storage.key_search import find_rows_by_key
from bronzegate.storage.scratch import collect_bounded, materialize, create_small_df
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import DOCS, EMP, ENTITIES, PRODUCTS, ROUTES, SALES, STOCKS

log = logging.getLogger(__name__)

KEY_INDEXED_DOCS = replace(DOCS, searched_by_key=True)


def _seed_lakehouse(inputs: Inputs, *stored: Declaration) -> Lakehouse:
    lake = Lakehouse.scratch(inputs.spark)
    import_rows(lake, {table: inputs.stored(table) for table in stored})
    return lake


def _load_every_run(
    inputs: Inputs, lake: Lakehouse, table: Declaration, merge_by_key: bool = False
) -> DataFrame:
    loader = RouteLoader(
        lake, inputs.page_log("counted", table.name), [table], merge_by_key=merge_by_key
    )
    for run in inputs.runs():
        log.info("run %s: %s", run.run_id, loader.load_route(run, table.name))
    return lake.table(table.name).read()


def _read_loadable_records(inputs: Inputs, table: Declaration) -> DataFrame:
    return (
        inputs.page_log("counted", table.name)
        .delivered_records(table, inputs.runs())
        .filter(is_loadable())
    )


def load_report_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every route for every nightly run and report each step. A run stops at its first rejected delivery."""
    inputs = Inputs(spark, data_dir)
    loader = RouteLoader(
        _seed_lakehouse(inputs, SALES, DOCS, EMP, PRODUCTS),
        inputs.page_log("counted"),
        ROUTES,
    )
    steps = []
    for run in inputs.runs():
        report = loader.load(run)
        for failure in report.failures:
            log.warning("run %s stopped at %s", run.run_id, failure)
        steps += [
            (
                run.run_id,
                step.route,
                step.status,
                step.records,
                step.written,
                step.volume.rows,
            )
            for step in report.routes
        ]
    schema = "run_id bigint, route string, status string, records bigint, written bigint, table_rows bigint"
    return create_small_df(spark, steps, schema)


def fetch_and_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run end to end against the recorded service and report each route's status and request counts."""
    inputs = Inputs(spark, data_dir)
    client = PageClient(make_replay_request_fn(), credentials=lambda: "", waits=(0, 0))
    counted_pages = inputs.report_pages().filter(col("paging") == "counted")
    counted_pages = counted_pages.filter(
        col("route").isin(*[route.name for route in ROUTES])
    )
    seed_lake = partial(_seed_lakehouse, inputs, SALES, DOCS, EMP, PRODUCTS)
    lake, recordings = run_concurrently(
        spark,
        [seed_lake, partial(delivery_recordings, counted_pages, client.most_tries)],
    )
    fetches = materialize(recordings.select(*FETCH_KEY).distinct(), "fetches")
    delivery_keys = set(
        map(
            tuple,
            collect_bounded(
                fetches.select(*DELIVERY_KEY).distinct(),
                MAX_RUNS * len(ROUTES),
                "deliveries",
            ),
        )
    )
    steps = []
    for run in inputs.runs():
        run_filter = col("run_id") == run.run_id
        routes = [
            route for route in ROUTES if (run.run_id, route.name) in delivery_keys
        ]
        report = fetch_and_load(
            lake,
            run,
            routes,
            client,
            fetches.filter(run_filter),
            page_context=recordings,
        )
        for failure in report.failures:
            log.warning("run %s stopped at %s", run.run_id, failure)
        steps += [
            (
                run.run_id,
                step.route,
                step.status if step.status in (LOADED, SKIPPED) else "failed",
            )
            + (step.requests, step.failed_requests, step.written or 0, step.volume.rows)
            for step in report.routes
        ]
    counts_ddl = (
        "requests bigint, failed_requests bigint, written bigint, table_rows bigint"
    )
    return create_small_df(
        spark, steps, f"run_id bigint, route string, status string, {counts_ddl}"
    )


def load_sales_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the sales table. Each run overwrites only the day partitions it delivered."""
    inputs = Inputs(spark, data_dir)
    return _load_every_run(inputs, _seed_lakehouse(inputs, SALES), SALES)


def load_stocks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the empty stocks table, load the later nightly windows and return the table."""
    return _load_every_run(Inputs(spark, data_dir), Lakehouse.scratch(spark), STOCKS)


def load_products_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the product catalogue. Each valid delivery is a full refresh."""
    inputs = Inputs(spark, data_dir)
    return _load_every_run(inputs, _seed_lakehouse(inputs, PRODUCTS), PRODUCTS)


def upsert_docs_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert documents by key, so a document whose date changed leaves no stale row in its old day partition."""
    inputs = Inputs(spark, data_dir)
    return _load_every_run(
        inputs,
        _seed_lakehouse(inputs, KEY_INDEXED_DOCS),
        KEY_INDEXED_DOCS,
        merge_by_key=True,
    )


def find_moved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the documents in each run's window by key and return stored headers whose day differs from the source."""
    inputs = Inputs(spark, data_dir)
    table = _seed_lakehouse(inputs, KEY_INDEXED_DOCS).table(DOCS.name)

    def find_moved_in_run(run: Run) -> DataFrame:
        source_df = inputs.source_sales().filter(
            run.window.contains(parse_day("day")) & col("docref").isNotNull()
        )
        source_df = materialize(
            source_df.select("docref", col("day").alias("source_day")).distinct(),
            "sent-documents",
        )
        moved_df = (
            find_rows_by_key(table, source_df, DOCS.key)
            .join(source_df, "docref")
            .filter(col("day") != col("source_day"))
        )
        run_id = lit(run.run_id).cast("bigint").alias("run_id")
        return moved_df.select(
            run_id,
            "docref",
            "buyerid",
            "docno",
            col("day").alias("stored_day"),
            "source_day",
        )

    return union_all(
        run_concurrently(
            spark, [partial(find_moved_in_run, run) for run in inputs.runs()]
        )
    )


def load_docs_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the last document load after staging and again mid-publish, to show that a restart recovers."""
    inputs = Inputs(spark, data_dir)
    lake = _seed_lakehouse(inputs, DOCS)
    pages = inputs.page_log("counted", DOCS.name)

    def create_loader() -> RouteLoader:
        return RouteLoader(lake.reopened(), pages, [DOCS])

    loader = create_loader()
    runs = [run for run in inputs.runs() if loader.is_sound(run, DOCS.name)]
    for run in runs[:-1]:
        loader.load_route(run, DOCS.name)
    for run in runs[-1:]:
        # The first attempt stops after staging.
        loader.stage(run, DOCS.name)

        # The second attempt publishes only one day of the delivery.
        loader = create_loader()
        staged = loader.stage(run, DOCS.name)
        first_day = staged.rows.filter(is_loadable()).agg(F.min("day")).collect()[0][0]
        loader.publish(
            replace(staged, rows=staged.rows.filter(col("day") == first_day))
        )

        # The third attempt is a normal load with no in-memory state from the first two.
        create_loader().load_route(run, DOCS.name)
    return lake.reopened().table(DOCS.name).read()


def check_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each complete delivery's field names against its table's columns before anything is written."""
    deliveries = Inputs(spark, data_dir).page_log("counted").deliveries(ROUTES)
    return deliveries.filter(col("status").isin("sound", "schema_mismatch")).select(
        "run_id",
        "route",
        array_join("extra_columns", ",").alias("extra_columns"),
        array_join("missing_columns", ",").alias("missing_columns"),
        (col("status") == "sound").alias("passes"),
    )


def report_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw value that causes a record in a valid delivery to be quarantined, with its page position."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.page_log("counted")
    runs = inputs.runs()
    valid_pages = materialize(pages.sound_pages(ROUTES), "sound-pages")
    location_columns = ["run_id", "route", "fetch_id", "page", "position"]
    problems = union_all(
        [
            explode_problems(
                pages.checked_records(valid_pages, table, runs), *location_columns
            )
            for table in ROUTES
        ]
    )
    quarantine = Lakehouse.scratch(spark).table("cast_failures")
    quarantine.replace_partitions(
        evolve_schema_and_align(quarantine, problems, ["run_id"])
    )
    return quarantine.read()


def rate_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid delivery's quarantine rate by reason, to alert on degrading source quality."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.page_log("counted")
    runs = inputs.runs()
    valid_pages = materialize(pages.sound_pages(ROUTES), "sound-pages")
    checked_dfs = [
        pages.checked_records(valid_pages, table, runs).select(
            *DELIVERY_KEY, "problems"
        )
        for table in ROUTES
    ]
    return problem_rates(union_all(checked_dfs), DELIVERY_KEY)


def recon_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and reconcile each sales day against the source, both before and after the loads."""
    inputs = Inputs(spark, data_dir)
    loaded = _load_every_run(inputs, _seed_lakehouse(inputs, SALES), SALES)
    before = (
        inputs.sales_sides()
        .partition_diagnoses("day")
        .select("day", col("diagnosis").alias("before_loads"))
    )
    after = Reconciliation(
        inputs.source_sales(), loaded, SALES.key
    ).partition_diagnoses("day")
    return skew_safe_join(
        after.withColumnRenamed("diagnosis", "after_loads"), before, ["day"]
    ).select(
        "day",
        "before_loads",
        "after_loads",
        "source_rows",
        "target_rows",
        "lacking_rows",
        "surplus_rows",
    )


def publish_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a nested statistics document for each run whose deliveries were all valid."""
    inputs = Inputs(spark, data_dir)
    deliveries = inputs.page_log("counted").deliveries(ROUTES)
    failed_runs = deliveries.filter(col("status") != "sound").select("run_id")
    load_stats = build_delivery_load_stats(
        deliveries.join(failed_runs, "run_id", "anti")
    ).drop("duration_seconds")
    documents = build_stats_documents(load_stats, inputs.runs(), STEP, "trade")
    table = Lakehouse.scratch(spark).table("load_statistics")
    return table.read() if publish_or_warn(table, documents) else documents


def entity_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one flat statistics record per run and entity, for both the report service and the CRM."""
    inputs = Inputs(spark, data_dir)
    load_stats = build_delivery_load_stats(
        inputs.page_log("counted").deliveries(ROUTES).filter(col("status") == "sound")
    )
    responses = inputs.crm_responses()
    for entity in ENTITIES:
        validation_results = validate_snapshots(
            read_elements(responses, entity), entity
        )
        load_stats = load_stats.unionByName(
            build_entity_load_stats(responses, validation_results, entity),
            allowMissingColumns=True,
        )
    table = Lakehouse.scratch(spark).table("entity_statistics")
    publish_statistics(table, load_stats)
    return table.read()


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each reload changed previously delivered sales days."""
    delivered = _read_loadable_records(Inputs(spark, data_dir), SALES).select(
        "run_id", *SALES.columns
    )
    return find_restatements(
        materialize(delivered, "delivered-sales"), SALES.columns, "day", "sum"
    )


def find_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day partitions in a sales load's window that received no data and so silently kept stale rows."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.page_log("counted", SALES.name)
    runs = inputs.runs()
    valid_runs_df = (
        pages.deliveries([SALES]).filter(col("status") == "sound").select("run_id")
    )
    valid_run_ids = {
        row.run_id for row in collect_bounded(valid_runs_df, MAX_RUNS, "runs")
    }
    delivered = pages.delivered_records(SALES, runs).filter(is_loadable())
    return find_stale_partitions(
        inputs.stored(SALES),
        delivered,
        [run for run in runs if run.run_id in valid_run_ids],
        "day",
        "sum",
    )


def late_document_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival lag in days for new documents. The reload window should cover most of it."""
    inputs = Inputs(spark, data_dir)
    return arrival_lag_distribution(
        inputs.stored(DOCS), _read_loadable_records(inputs, DOCS), "docref", "day"
    )
