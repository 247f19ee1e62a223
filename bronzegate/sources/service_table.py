"""Expose the report service as a table, with filter pushdown determining which requests are made.

Intended for ad hoc queries. Every action calls the service again, and a fetch's pages are read sequentially
unless its date range is split into slices. Nightly loads use ``sources.services``, which persists every response.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource

from bronzegate.declarations import Declaration
from bronzegate.functions.nested import merge_types
from bronzegate.functions.nested_fitting import try_cast_field
from bronzegate.session import FILTER_PUSHDOWN_CONF, ensure_settings
from bronzegate.sources import clients, service_reader
from bronzegate.sources.clients import PageClient
from bronzegate.sources.service_reader import (
    MAX_FETCHES,
    SCHEMA,
    FetchOutcomes,
    ServiceReader,
)
from bronzegate.storage.scratch import collect_bounded, create_small_df

# Pickle the reader's modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(clients)
cloudpickle.register_pickle_by_value(service_reader)


class ReportService:
    """A data source over the counted ``fetches`` of ``routes``, each with ``route``, ``fetch_id`` and request context.

    ``slice_days`` splits a query's date range into slices of that many days. This parallelises a large account across
    tasks and skips slices that contain none of the dates in an ``IN`` filter. Each slice succeeds or fails independently.
    """

    def __init__(
        self,
        client: PageClient,
        fetches: DataFrame,
        routes: Sequence[Declaration],
        connections: int | None = None,
        slice_days: int | None = None,
    ):
        if slice_days is not None and slice_days < 1:
            raise ValueError(f"a slice has at least one day, not {slice_days}")
        self._is_sliced = slice_days is not None
        self.spark = ensure_settings(fetches.sparkSession, FILTER_PUSHDOWN_CONF)
        self._outcomes = self.spark.sparkContext.accumulator({}, FetchOutcomes())
        self._fields = StructType()
        for route in routes:
            self._fields = merge_types(self._fields, StructType(list(route.fields)))
        day_columns = {route.name: route.day_column for route in routes}
        fetch_rows = collect_bounded(
            fetches.filter(col("route").isin(*day_columns)), MAX_FETCHES, "fetches"
        )
        connections = connections or self.spark.sparkContext.defaultParallelism
        reader_args = (
            client,
            [row.asDict(recursive=True) for row in fetch_rows],
            day_columns,
            connections,
            self._outcomes,
        )
        self._format = source_name = f"report_service_{uuid.uuid4().hex}"

        class ReportDataSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return SCHEMA

            def reader(self, schema: StructType) -> ServiceReader:
                return ServiceReader(*reader_args, slice_days)

        self.spark.dataSource.register(ReportDataSource)

    def table(self) -> DataFrame:
        """Return the records of all complete fetches, with their page key, position, ``date`` and all routes' fields.

        A field that is missing or fails to cast is null. Filters on ``route`` and ``fetch_id`` select the fetches. If
        filters give ``date`` both a lower and an upper bound, the bounds are sent with every request and exposed as
        ``sent_start`` and ``sent_end``.
        """
        # Spark replans a data source only when it is filtered; otherwise it would reuse the previous query's reader.
        raw_df = (
            self.spark.read.format(self._format).load().filter(col("route").isNotNull())
        )
        record = from_json("_record", "map<string, string>")
        typed_columns = {
            field.name: try_cast_field(col("_record")[field.name], field)
            for field in self._fields
        }
        return (
            raw_df.withColumn("_record", record)
            .withColumns(typed_columns)
            .drop("_record")
        )

    def outcomes(self) -> DataFrame:
        """Return the latest outcome (``complete``, ``unanswered`` or ``malformed``) and end page of each fetch read.

        With ``slice_days``, there is one row per ``slice_start``.
        """
        rows = [
            (*fetch_key, *outcome)
            for fetch_key, outcome in self._outcomes.value.items()
        ]
        schema = "route string, fetch_id bigint, slice_start date, outcome string, end_page int"
        outcomes = create_small_df(self.spark, rows, schema)
        return outcomes if self._is_sliced else outcomes.drop("slice_start")
