"""Nightly ingestion from the live report service: fetch the pages of all routes, or fetch and load one route at a time.

Every response is persisted per run. A retry does not re-request pages already received for the same date window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size

from bronzegate.declarations import Declaration
from bronzegate.errors import RunFailedError
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.plans.provisioning import provision
from bronzegate.plans.route_load import (
    LOADED,
    SKIPPED,
    LoadReport,
    RouteLoader,
    RouteOutcome,
    resolve_load_window,
    publish_run_statistics,
)
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.runs import DateWindow, Run
from bronzegate.session import run_concurrently
from bronzegate.sources.clients import PageClient
from bronzegate.sources.journal import FetchJournal
from bronzegate.sources.pages import (
    DELIVERY_KEY,
    FETCH_KEY,
    LANDING_ID_COLUMN,
    PAGE_KEY,
    PageLog,
)
from bronzegate.sources.services import fetch_all, request_pages
from bronzegate.storage.tables import Lakehouse


def open_fetch_journal(lake: Lakehouse, run: Run, afresh: bool = False) -> FetchJournal:
    """Open the run's journal for a new attempt. Saved responses, even malformed ones, are reused unless ``afresh``."""
    return FetchJournal.start(
        lake.spark, lake.folder(f"fetches/run-{run.run_id}"), afresh
    )


def plan_fetches(
    lake: Lakehouse,
    run: Run,
    route: str,
    window: DateWindow,
    accounts: DataFrame | None,
) -> DataFrame:
    """Plan one fetch of the route per account, or a single fetch if ``accounts`` is None, using ``counted`` paging."""
    if accounts is None:
        accounts = lake.spark.range(1, 2, numPartitions=1).toDF("fetch_id")
    if "route" in accounts.columns:
        accounts = accounts.filter(col("route") == route)
    return accounts.withColumns(
        {
            "run_id": lit(run.run_id).cast("bigint"),
            "route": lit(route),
            "paging": lit("counted"),
            "dt_start": lit(window.start).cast("date"),
            "dt_end": lit(window.end).cast("date"),
        }
    )


def _filter_page_context(
    page_context: DataFrame | None, run: Run, routes: Sequence[str]
) -> DataFrame | None:
    if page_context is None:
        return None
    return page_context.filter(
        (col("run_id") == run.run_id) & col("route").isin(list(routes))
    )


@dataclass(frozen=True)
class FetchReport:
    """The status of a run's fetches after an attempt. ``log`` holds the pages read back from ``journal``."""

    run: Run
    journal: FetchJournal
    log: PageLog

    def pages(self) -> DataFrame:
        """Return each well-formed page up to its fetch's end or failure, with its ``body`` and ``records`` count.

        ``start_no`` is the attempt that received the page, ``requests`` counts the requests for it in that and later
        attempts, and ``complete`` indicates whether its fetch finished.
        """
        read_pages = self.log.pages.filter("was_read").select(
            "response_id",
            col("records").cast("bigint"),
            (col("outcome") == "complete").alias("complete"),
        )
        attempts = (
            self.journal.read()
            .groupBy(*PAGE_KEY)
            .agg(collect_list("start_no").alias("starts"))
        )
        request_count = (
            size(F.filter("starts", lambda attempt: attempt >= col("start_no")))
            .cast("bigint")
            .alias("requests")
        )
        responses = self.log.responses.join(read_pages, "response_id").join(
            attempts, PAGE_KEY
        )
        return responses.select(
            *PAGE_KEY, "start_no", request_count, "records", "body", "complete"
        ).drop("paging")

    def unfinished(self) -> DataFrame:
        """Return the incomplete fetches, with the ``end_page`` where each one stopped and the reason."""
        return self.log.fetches().filter(col("outcome") != "complete")

    @property
    def failures(self) -> list[str]:
        # Safe to collect: there are at most two rows per route.
        counts = self.unfinished().groupBy("route", "outcome").count().collect()
        return [
            f"{route}: {count} fetches {outcome}"
            for route, outcome, count in sorted(counts)
        ]

    def raise_for_failures(self) -> None:
        if failures := self.failures:
            raise RunFailedError(self.run.run_id, failures)


def fetch_routes(
    lake: Lakehouse,
    run: Run,
    routes: Sequence[str],
    client: PageClient,
    accounts: DataFrame | None = None,
    connections: int | None = None,
    page_context: DataFrame | None = None,
    afresh: bool = False,
) -> FetchReport:
    """Fetch all routes in parallel for the run's date window. Each fetch stops at its last page or first failure.

    No tables are loaded. See ``fetch_and_load`` for the remaining arguments.
    """
    journal = open_fetch_journal(lake, run, afresh).of_routes(routes)
    fetches = union_all(
        [plan_fetches(lake, run, route, run.window, accounts) for route in routes]
    )
    request_fn = partial(request_pages, client=client, connections=connections)
    return FetchReport(
        run,
        journal,
        fetch_all(
            fetches,
            request_fn,
            journal,
            _filter_page_context(page_context, run, routes),
        ),
    )


def _count_requests(log: PageLog) -> dict[str, int]:
    """Count the total and failed requests up to each fetch's last page or failure."""
    end_pages = log.pages.select(*FETCH_KEY, "end_page").distinct()
    responses = skew_safe_join(log.responses, end_pages, FETCH_KEY).filter(
        col("page") <= col("end_page")
    )
    return (
        responses.agg(
            F.count("*").alias("requests"), F.count("cause").alias("failed_requests")
        )
        .first()
        .asDict()
    )


def fetch_and_load(
    lake: Lakehouse,
    run: Run,
    declarations: Sequence[Declaration],
    client: PageClient,
    accounts: DataFrame | None = None,
    connections: int | None = None,
    page_context: DataFrame | None = None,
    schema_name: str = "trade",
    afresh: bool = False,
) -> LoadReport:
    """Fetch and load the routes one at a time, skipping the remaining routes once a delivery is rejected.

    Fact tables are fetched for their load window and dimensions in full. The responses, and this attempt's failures
    with their ``cause`` and ``error``, are stored in ``report_responses``.

    ``accounts`` has a ``fetch_id`` for each account or slice to read, any columns that the client's
    request function needs, and optionally the ``route`` that it applies to. If omitted, each route is
    read in a single fetch. ``page_context`` adds columns to the requests for individual pages.
    """
    responses_table = lake.table("report_responses")
    journal = open_fetch_journal(lake, run, afresh)
    request_fn = partial(request_pages, client=client, connections=connections)
    outcomes, deliveries = [], []
    for declaration, target in zip(declarations, provision(lake, declarations)):
        outcome = RouteOutcome(declaration.name, SKIPPED)
        if all(previous.status == LOADED for previous in outcomes):
            window = (
                resolve_load_window(target, run)
                if declaration.day_column
                else DateWindow()
            )
            fetches = plan_fetches(lake, run, declaration.name, window, accounts)
            routes = [declaration.name]
            log = fetch_all(
                fetches,
                request_fn,
                journal.of_routes(routes),
                _filter_page_context(page_context, run, routes),
            )
            loader = RouteLoader(lake, log, [declaration])
            deliveries.append(loader.assessed)
            tasks = [
                partial(loader.load_route, run, declaration.name),
                partial(_count_requests, log),
                partial(
                    responses_table.replace_partitions,
                    evolve_schema_and_align(
                        responses_table,
                        log.responses.drop(LANDING_ID_COLUMN),
                        DELIVERY_KEY,
                    ),
                ),
            ]
            outcome, request_counts, _ = run_concurrently(lake.spark, tasks)
            outcome = replace(outcome, **request_counts)
        outcomes.append(replace(outcome, volume=target.volume()))
    report = LoadReport(run, outcomes)
    if outcomes and not report.failures:
        publish_run_statistics(lake, report, union_all(deliveries), schema_name)
    return report
