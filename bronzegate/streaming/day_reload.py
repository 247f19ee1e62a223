"""Maintain a fact table from a stream of pages, using the latest valid run for each day."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from bronzegate.declarations import Declaration
from bronzegate.functions.fingerprints import digest_columns
from bronzegate.operators.records import is_loadable, cast_records
from bronzegate.operators.schemas import add_missing_columns
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.runs import MAX_RUNS, Run
from bronzegate.session import run_concurrently
from bronzegate.sources.pages import (
    PAGE_KEY,
    PageLog,
    validate_run_windows,
    add_response_summaries,
    index_pages,
)
from bronzegate.storage.scratch import collect_bounded, create_small_df
from bronzegate.storage.tables import MAX_PARTITIONS, Lakehouse
from bronzegate.streaming.jobs import StreamJob, with_batch_id

_SEEDED = "seeded"
_PUBLISHED_SCHEMA = "run_id bigint, day string, digest decimal(38,0)"


class DayReload(StreamJob):
    """Reloads a declared table's daily partitions as its deliveries become valid, in any order.

    A later page can invalidate a delivery again, so every overwrite is reversible: each valid run's
    days are retained in ``<name>_delivered``, and ``baseline`` holds the rows that predate the stream.
    For each day, the table holds the latest valid run's rows with their ``run_id``, or the baseline
    rows with a null ``run_id``. ``runs`` is called on every micro-batch and returns the runs known so far.

    Each page is parsed once, on arrival. Later batches select stored records using the page summaries
    and never reread the body. ``<name>_published`` stores a digest per run and day, so that a batch
    rewrites only the days that changed.
    """

    def __init__(
        self,
        lake: Lakehouse,
        declaration: Declaration,
        baseline: DataFrame,
        runs: Callable[[], Sequence[Run]],
    ):
        super().__init__(lake, declaration.name)
        self.declaration = declaration
        self.runs = runs
        schema = StructType([*declaration.schema, StructField("run_id", LongType())])
        self.baseline = add_missing_columns(baseline, schema)
        self.table = lake.table(self.name).declare(schema, declaration.partition_by)
        self.delivered = lake.table(f"{self.name}_delivered").declare(
            schema, ["run_id", *declaration.partition_by]
        )
        self.published = lake.table(f"{self.name}_published").declare(
            StructType.fromDDL(_PUBLISHED_SCHEMA), ["run_id"]
        )
        self.pages = lake.table(f"{self.name}_pages")
        self.parsed = lake.table(f"{self.name}_parsed")
        self.records = lake.table(f"{self.name}_records")
        self.quarantine = lake.table(f"{self.name}_quarantine")

    def start(self, responses: DataFrame) -> list[StreamingQuery]:
        if not self.table.get_property(_SEEDED):
            self.table.replace(self.baseline)
            self.table.set_property(_SEEDED, "true")
        route_responses_df = responses.filter(
            (col("route") == self.name) & (col("paging") == "counted")
        )
        return [
            self._each_batch(add_response_summaries(route_responses_df), self._apply)
        ]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries_df = evolve_schema_and_align(
            self.pages,
            with_batch_id(batch_df.drop("body"), batch_id),
            ["run_id", "batch_id"],
        )
        affected_runs = [
            tuple(run)
            for run in collect_bounded(
                batch_df.select("run_id").distinct(), MAX_RUNS, "runs"
            )
        ]
        run_filter = col("run_id").isin([run_id for (run_id,) in affected_runs])
        processed_df = self.pages.read().filter(
            run_filter & (col("batch_id") < batch_id)
        )
        new_pages_df = batch_df.filter(col("answer").isNotNull()).join(
            processed_df, "response_id", "anti"
        )
        raw_df = PageLog(batch_df).records(
            new_pages_df, self.declaration.columns, ["response_id", *PAGE_KEY]
        )
        typed_df = cast_records(raw_df, self.declaration)
        self.parsed.replace_partitions(
            evolve_schema_and_align(
                self.parsed, with_batch_id(typed_df, batch_id), ["run_id", "batch_id"]
            )
        )
        self.pages.replace_partitions(summaries_df)

        pages_df = self.pages.read().filter(run_filter)
        valid_pages_df = PageLog(pages_df, index_pages(pages_df)).sound_pages(
            [self.declaration]
        )
        selected_df = (
            self.parsed.read()
            .filter(run_filter)
            .join(valid_pages_df, "response_id", "semi")
        )
        selected_df = selected_df.drop("response_id", "batch_id")
        self.records.recreate(
            validate_run_windows(selected_df, self.declaration, self.runs())
        )
        records_df = self.records.read()
        rejected_df = evolve_schema_and_align(
            self.quarantine, records_df.filter(~is_loadable()), ["run_id"]
        )
        loadable_df = records_df.filter(is_loadable()).select(
            *self.table.layout.schema.names
        )
        run_concurrently(
            self.lake.spark,
            [
                partial(
                    self.quarantine.replace_partitions,
                    rejected_df,
                    vacate=affected_runs,
                ),
                partial(
                    self._publish, loadable_df, {run_id for (run_id,) in affected_runs}
                ),
            ],
        )

    def _publish(self, loadable_df: DataFrame, affected_run_ids: set[int]) -> None:
        """Rewrite every day that an affected run has added, changed or retracted.

        Retracted partitions are dropped last, so a retried batch can still find the days to correct.
        """
        existing_partitions = {
            (int(run_id), day) for run_id, day in self.delivered.partitions()
        }
        old_partitions = {
            (run_id, day)
            for run_id, day in existing_partitions
            if run_id in affected_run_ids
        }
        digest = F.sum(digest_columns(loadable_df.schema)[0].cast("decimal(28,0)"))
        new_digests, published_digests = (
            set(map(tuple, collect_bounded(df, MAX_PARTITIONS, "days")))
            for df in (
                loadable_df.groupBy(*self.delivered.layout.partition_by).agg(digest),
                self.published.read().filter(
                    col("run_id").isin(list(affected_run_ids))
                ),
            )
        )
        new_partitions, changed_partitions = (
            {(run_id, day) for run_id, day, _ in digests}
            for digests in (new_digests, new_digests - published_digests)
        )
        affected_days = {
            day for _, day in changed_partitions | (old_partitions - new_partitions)
        }
        if not affected_days:
            return
        self.delivered.replace_partitions(
            loadable_df.filter(self.delivered.within(changed_partitions))
        )
        latest_run_by_day = _get_latest_run_per_day(
            partition
            for partition in (existing_partitions - old_partitions) | new_partitions
            if partition[1] in affected_days
        )
        latest_df = self.delivered.read().filter(
            self.delivered.within(
                (run_id, day) for day, run_id in latest_run_by_day.items()
            )
        )
        baseline_df = self.baseline.filter(
            self.table.within(
                (day,) for day in affected_days - latest_run_by_day.keys()
            )
        )
        self.table.replace_partitions(
            latest_df.unionByName(baseline_df), vacate=[(day,) for day in affected_days]
        )
        run_partitions = [(run_id,) for run_id in affected_run_ids]
        self.published.replace_partitions(
            create_small_df(self.lake.spark, sorted(new_digests), _PUBLISHED_SCHEMA),
            run_partitions,
        )
        self.delivered.drop_partitions(old_partitions - new_partitions)

    def read(self) -> DataFrame:
        return self.table.read()


def _get_latest_run_per_day(partitions: Iterable[tuple[int, str]]) -> dict[str, int]:
    return {day: run_id for run_id, day in sorted(partitions)}
