"""Run parameters. They are passed in rather than read from the system clock, so runs are reproducible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, unix_micros

from bronzegate.storage.scratch import collect_bounded, create_small_df

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Runs are collected to the driver and broadcast, so their count is capped. This allows a decade of hourly runs.
MAX_RUNS = 100_000


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range. If either bound is missing, it covers all dates."""

    start: date | None = None
    end: date | None = None

    @property
    def bounded(self) -> bool:
        return self.start is not None and self.end is not None

    def contains(self, date_col: Column) -> Column:
        """Return whether the date falls within the window; false for null dates."""
        is_not_null = date_col.isNotNull()
        return (
            is_not_null & date_col.between(self.start, self.end)
            if self.bounded
            else is_not_null
        )


@dataclass(frozen=True)
class Run:
    """A single execution of a load. Runs are applied in ``run_id`` order.

    A retry must reuse ``run_id``, which jobs use to identify their own earlier writes. Naive datetimes
    are treated as UTC.
    """

    run_id: int
    executor_run_id: str
    processor_run_id: str
    started_at: datetime
    business_time: datetime
    window: DateWindow = DateWindow()

    def __post_init__(self) -> None:
        for field_name in ("started_at", "business_time"):
            timestamp = getattr(self, field_name)
            timestamp = (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
            object.__setattr__(self, field_name, timestamp.replace(microsecond=0))

    @property
    def lineage(self) -> tuple[str, str, datetime, datetime]:
        """The values of the four lineage columns, in column order."""
        return (
            self.executor_run_id,
            self.processor_run_id,
            self.started_at,
            self.business_time,
        )


def read_runs(run_log_df: DataFrame) -> list[Run]:
    """Parse a run log into runs sorted by ``run_id``. Business times are ISO date or datetime strings."""
    rows = collect_bounded(
        run_log_df.withColumn("started_at", unix_micros("started_at")), MAX_RUNS, "runs"
    )
    runs = [
        Run(
            row.run_id,
            row.executor_run_id,
            row.processor_run_id,
            EPOCH + timedelta(microseconds=row.started_at),
            datetime.fromisoformat(row.business_datetime),
            DateWindow(row.dt_start, row.dt_end),
        )
        for row in rows
    ]
    return sorted(runs, key=lambda run: run.run_id)


def create_runs_df(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Create a broadcast-hinted DataFrame with one row per run, holding its lineage and date window.

    ``window_start`` and ``window_end`` are both null for a run with an unbounded window.
    """
    rows = [
        (
            run.run_id,
            *run.lineage,
            *(
                (run.window.start, run.window.end)
                if run.window.bounded
                else (None, None)
            ),
        )
        for run in runs
    ]
    schema = (
        "run_id bigint, techexecutorrunid string, techprocessorrunid string, techprocessingdatetime timestamp, "
        "techbusinessdatetime timestamp, window_start date, window_end date"
    )
    return broadcast(create_small_df(spark, rows, schema))


def in_run_window(date_col: Column) -> Column:
    """Return the equivalent of ``DateWindow.contains`` for rows joined with the output of ``create_runs_df``."""
    start = col("window_start")
    end = col("window_end")
    return date_col.isNotNull() & (start.isNull() | date_col.between(start, end))
