"""Nightly report load: stage the landed pages and publish them to the declared tables.

Each route has a target table ``<route>``, the latest delivery in ``<route>_stage``, and the
invalid records in ``<route>_quarantine``. Writes are idempotent: each one overwrites the output of any
previous attempt of the same run, so a failed run can be retried from the beginning. Once a newer run
has loaded a table, an older run is rejected as ``superseded``, since it would restore stale data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from bronzegate.declarations import Declaration
from bronzegate.errors import RunFailedError, SchemaMismatchError
from bronzegate.functions.text import parse_day
from bronzegate.operators.changes import latest_per_key
from bronzegate.operators.lineage import (
    LINEAGE_COLUMNS,
    WRITTEN_RUN_ID_COLUMN,
    add_lineage,
)
from bronzegate.operators.records import flag_outside_window, is_loadable
from bronzegate.operators.schemas import align_schema
from bronzegate.operators.statistics import to_load_stats, build_stats_documents
from bronzegate.plans.provisioning import provision, get_declared_table
from bronzegate.plans.statistics_log import publish_or_warn
from bronzegate.plans.table_writes import partitions_of, replace_run_rows, upsert_into
from bronzegate.runs import MAX_RUNS, DateWindow, Run
from bronzegate.session import run_concurrently
from bronzegate.sources.pages import PageLog
from bronzegate.storage.scratch import (
    collect_bounded,
    materialize,
    write_with_metrics,
    create_small_df,
)
from bronzegate.storage.tables import Lakehouse, Table, TableSize

# Start date for the initial backfill of an empty fact table.
BACKFILL_FROM = date(2020, 1, 1)

# The lakehouse layer that these loads report their statistics under.
STEP = "bronze"

LOADED, SKIPPED = "loaded", "skipped"

# Broadcast threshold for joining page IDs to response bodies (about 100 MB of IDs). Larger deliveries shuffle the bodies.
MAX_BROADCAST_PAGES = 1_000_000

_RECORD_POSITION_COLUMNS = ["fetch_id", "page", "position"]
_BACKFILL_RUN_PROPERTY = "backfilled_by_run"
_LAST_RUN_PROPERTY = "last_loaded_run"


@dataclass(frozen=True)
class RouteOutcome:
    """The result of loading one route. ``status`` is ``loaded``, ``skipped``, or the rejection reason."""

    route: str
    status: str
    detail: str = ""
    records: int | None = None
    written: int | None = None
    volume: TableSize | None = None
    requests: int = 0
    failed_requests: int = 0


@dataclass(frozen=True)
class LoadReport:
    run: Run
    routes: list[RouteOutcome]

    @property
    def failures(self) -> list[str]:
        rejected = [
            outcome
            for outcome in self.routes
            if outcome.status not in (LOADED, SKIPPED)
        ]
        return [
            f"{outcome.route}: {outcome.status} {outcome.detail}".strip()
            for outcome in rejected
        ]

    def raise_for_failures(self) -> None:
        if self.failures:
            raise RunFailedError(self.run.run_id, self.failures)


@dataclass(frozen=True)
class StagedDelivery:
    """A delivery read back from its staging table, with each record's validation errors in ``problems``."""

    run: Run
    declaration: Declaration
    rows: DataFrame
    records: int
    loadable: int


def resolve_load_window(target: Table, run: Run) -> DateWindow:
    """Return the dates to fetch and accept for a fact table: the run's window, or full history if the table is empty.

    A backfill is recorded as a table property, so retrying a partial backfill still loads the full history.
    """
    if not target.partitions():
        target.set_property(_BACKFILL_RUN_PROPERTY, str(run.run_id))
    is_backfill = target.get_property(_BACKFILL_RUN_PROPERTY) == str(run.run_id)
    return (
        DateWindow(BACKFILL_FROM, run.started_at.date()) if is_backfill else run.window
    )


class RouteLoader:
    """Loads the deliveries with ``counted`` paging from ``responses``, which may cover one run or a backlog of runs.

    Fact tables have the delivered days overwritten and dimensions are fully overwritten. With
    ``merge_by_key``, records are upserted by key instead, regardless of the stored row's day.
    """

    def __init__(
        self,
        lake: Lakehouse,
        responses: DataFrame | PageLog,
        declarations: Sequence[Declaration],
        *,
        merge_by_key: bool = False,
        schema_name: str = "trade",
    ):
        self.lake = lake
        self.declarations = {
            declaration.name: declaration for declaration in declarations
        }
        self.merge_by_key = merge_by_key
        self.schema_name = schema_name
        response_filter = (col("paging") == "counted") & col("route").isin(
            *self.declarations
        )
        self.log = (
            responses
            if isinstance(responses, PageLog)
            else PageLog(responses.filter(response_filter))
        )
        provision(lake, declarations)

    @cached_property
    def assessed(self) -> DataFrame:
        deliveries = self.log.deliveries(list(self.declarations.values()))
        return materialize(
            deliveries.filter(col("status") != "undeclared"), "deliveries"
        )

    @cached_property
    def deliveries(self) -> dict[tuple[int, str], Row]:
        validation_results = self.assessed.drop(
            "first_requested_at", "last_received_at"
        )
        rows = collect_bounded(
            validation_results, MAX_RUNS * len(self.declarations), "deliveries"
        )
        return {(row.run_id, row.route): row for row in rows}

    def load(self, run: Run, routes: str | Sequence[str] | None = None) -> LoadReport:
        """Load one or more routes in order, defaulting to all routes that the run fetched.

        The first rejected delivery stops the run, since later tables reference earlier ones. If every
        route loads, a row is written to the statistics table.
        """
        if routes is None:
            routes = [
                route
                for route in self.declarations
                if (run.run_id, route) in self.deliveries
            ]
        routes = [routes] if isinstance(routes, str) else list(routes)
        if unknown_routes := [
            route for route in routes if route not in self.declarations
        ]:
            raise ValueError(f"no table is declared for the routes {unknown_routes}")
        accepted_routes = list(takewhile(partial(self._accepts, run), routes))
        # Each route has its own staging table, so staging can run concurrently; targets are written in order.
        staged_deliveries = run_concurrently(
            self.lake.spark,
            [partial(self.stage, run, route) for route in accepted_routes],
        )
        outcomes = [self.publish(staged) for staged in staged_deliveries]
        if remaining_routes := routes[len(accepted_routes) :]:
            outcomes += [
                self._refusal(run, remaining_routes[0]),
                *(RouteOutcome(route, SKIPPED) for route in remaining_routes[1:]),
            ]
        table_sizes = run_concurrently(
            self.lake.spark, [self._table(route).volume for route in routes]
        )
        report = LoadReport(
            run,
            [
                replace(outcome, volume=size)
                for outcome, size in zip(outcomes, table_sizes)
            ],
        )
        if accepted_routes and not remaining_routes:
            publish_run_statistics(self.lake, report, self.assessed, self.schema_name)
        return report

    def load_route(self, run: Run, route: str) -> RouteOutcome:
        """Stage and publish one delivery if it is valid and not superseded; otherwise leave all tables unchanged."""
        return (
            self.publish(self.stage(run, route))
            if self._accepts(run, route)
            else self._refusal(run, route)
        )

    def is_sound(self, run: Run, route: str) -> bool:
        delivery = self.deliveries.get((run.run_id, route))
        return delivery is not None and delivery.status == "sound"

    def _table(self, route: str, suffix: str = "") -> Table:
        return get_declared_table(self.lake, self.declarations[route], suffix)

    def _later_run(self, run: Run, route: str) -> str | None:
        last_run_id = self._table(route).get_property(_LAST_RUN_PROPERTY)
        return last_run_id if last_run_id and int(last_run_id) > run.run_id else None

    def _accepts(self, run: Run, route: str) -> bool:
        return self.is_sound(run, route) and not self._later_run(run, route)

    def delivered(self, run: Run, route: str) -> DataFrame:
        """Return a delivery's typed records. Response bodies are filtered in the tasks that read them."""
        pages = self.log.complete_pages().filter(
            (col("run_id") == run.run_id) & (col("paging") == "counted")
        )
        if self.deliveries[run.run_id, route].pages <= MAX_BROADCAST_PAGES:
            pages = broadcast(pages)
        return self.log.typed_records(pages, self.declarations[route])

    def stage(self, run: Run, route: str) -> StagedDelivery:
        """Overwrite the route's staging table, including its schema, with the run's typed and validated records.

        If the staged count differs from the count at page validation, the run fails before anything is published.
        """
        declaration = self.declarations[route]
        typed_df = self.delivered(run, route)
        if day_column := declaration.day_column:
            window = resolve_load_window(self._table(route), run)
            typed_df = flag_outside_window(
                typed_df, day_column, window.contains(parse_day(day_column))
            )
        staging_table = self._table(route, "_stage")
        staged_df = add_lineage(
            typed_df.select(
                *declaration.columns, *_RECORD_POSITION_COLUMNS, "problems"
            ),
            run,
        )
        _, metrics = write_with_metrics(
            staged_df,
            staging_table.recreate,
            records=count("*"),
            loadable=count_if(is_loadable()),
        )
        if metrics["records"] != (
            expected_count := self.deliveries[run.run_id, route].records
        ):
            raise RunFailedError(
                run.run_id,
                [
                    f"{route}: {metrics['records']} records were staged, but {expected_count} delivered"
                ],
            )
        return StagedDelivery(
            run,
            declaration,
            staging_table.read(),
            metrics["records"],
            metrics["loadable"],
        )

    def publish(self, staged: StagedDelivery) -> RouteOutcome:
        """Write valid records to the target table and invalid records to the quarantine table."""
        declaration = staged.declaration
        target = self._table(declaration.name)
        valid_df = staged.rows.filter(is_loadable())
        if self.merge_by_key:
            valid_df = latest_per_key(
                valid_df, declaration.key, _RECORD_POSITION_COLUMNS
            )
        output_df = valid_df.select(*LINEAGE_COLUMNS, *declaration.columns)
        if WRITTEN_RUN_ID_COLUMN in target.layout.schema.names:
            output_df = output_df.withColumn(
                WRITTEN_RUN_ID_COLUMN, lit(staged.run.run_id)
            )
        aligned_df = align_schema(output_df, target.layout.schema)

        def write_target() -> None:
            target.set_property(_LAST_RUN_PROPERTY, str(staged.run.run_id))
            if self.merge_by_key:
                upsert_into(target, aligned_df, declaration.key)
            elif declaration.partition_by:
                with target.keeping_volume(partial(partitions_of, target, aligned_df)):
                    target.replace_partitions(aligned_df)
            else:
                target.replace(aligned_df)

        write_quarantine = partial(
            replace_run_rows,
            self._table(declaration.name, "_quarantine"),
            staged.rows.filter(~is_loadable()),
            staged.run,
            known_empty=staged.loadable == staged.records,
        )
        run_concurrently(self.lake.spark, [write_quarantine, write_target])
        return RouteOutcome(
            declaration.name, LOADED, records=staged.records, written=staged.loadable
        )

    def _refusal(self, run: Run, route: str) -> RouteOutcome:
        if later_run_id := self._later_run(run, route):
            return RouteOutcome(route, "superseded", f"(by run {later_run_id})")
        delivery = self.deliveries.get((run.run_id, route))
        if delivery is None:
            return RouteOutcome(route, "fetch_failed", "(no response)")
        if delivery.status == "schema_mismatch":
            mismatch = SchemaMismatchError(
                "delivery", delivery.extra_columns, delivery.missing_columns
            )
            return RouteOutcome(route, delivery.status, f"({mismatch})")
        return RouteOutcome(route, delivery.status)


def publish_run_statistics(
    lake: Lakehouse, report: LoadReport, deliveries: DataFrame, schema_name: str
) -> None:
    """Write the statistics row for a fully loaded run, based on its validated deliveries."""
    sizes = [(outcome.route, outcome.volume.megabytes()) for outcome in report.routes]
    sizes_df = create_small_df(
        lake.spark, sizes, "entity string, volume_mb decimal(18,2)"
    )
    load_stats = build_delivery_load_stats(
        deliveries.filter(col("run_id") == report.run.run_id)
    ).join(sizes_df, "entity")
    publish_or_warn(
        lake.table("load_statistics"),
        build_stats_documents(load_stats, [report.run], STEP, schema_name),
    )


def build_delivery_load_stats(deliveries: DataFrame) -> DataFrame:
    """Build one load statistics record per validated delivery."""
    return to_load_stats(
        deliveries.select(
            "run_id",
            lit("reports").alias("source_system"),
            col("route").alias("entity"),
            col("records").alias("records_count"),
            col("pages").alias("pages_count"),
            "first_requested_at",
            "last_received_at",
        )
    )
