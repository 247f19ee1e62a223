"""Streaming jobs over service responses, which may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from bronzegate.functions.text import to_utc
from bronzegate.operators.joins import skew_safe_join
from bronzegate.plans.table_writes import (
    partitions_of,
    upsert_into,
    evolve_schema_and_align,
)
from bronzegate.sources.clients import AUTH_FAILURE_STATUSES, TIMEOUT_STATUS
from bronzegate.sources.pages import (
    DELIVERY_KEY,
    FETCH_KEY,
    RESPONSE_SCHEMA,
    add_response_summaries,
    index_pages,
    summarise_fetches,
    mark_read_pages,
)
from bronzegate.storage.scratch import materialize
from bronzegate.streaming.jobs import StreamJob


class ResponseLanding(StreamJob):
    """Writes each response exactly once to Parquet files partitioned by route.

    There is no watermark because a duplicate can arrive at any time, so the state store keeps one ID per response.
    """

    def start(self, responses: DataFrame) -> list[StreamingQuery]:
        writer = self._writer(responses.dropDuplicates(["response_id"]))
        return [
            writer.partitionBy("route")
            .format("parquet")
            .start(self.lake.folder(self.name))
        ]

    def read(self) -> DataFrame:
        return self.lake.spark.read.schema(RESPONSE_SCHEMA).parquet(
            self.lake.folder(self.name)
        )


class FetchTracker(StreamJob):
    """Tracks the state of each fetch: ``waiting`` for a page, ``malformed``, or ``complete`` and ready to load.

    Responses are logged without their bodies. Each page's response is chosen by a min aggregate over that log,
    so arrival order and duplicates don't affect the result. A batch recomputes only the fetches it affects.
    """

    def start(self, responses: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                add_response_summaries(responses).drop("body"), self._apply
            )
        ]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.lake.table(f"{self.name}_responses")
        state_table = self.lake.table(self.name)
        log_table.append(evolve_schema_and_align(log_table, batch_df, DELIVERY_KEY))
        affected_df = skew_safe_join(
            log_table.read().filter(
                log_table.within(partitions_of(log_table, batch_df))
            ),
            batch_df.select(*FETCH_KEY),
            FETCH_KEY,
            "semi",
        )
        fetches_df = summarise_fetches(mark_read_pages(index_pages(affected_df)))
        updates_df = fetches_df.withColumnsRenamed(
            {"outcome": "state", "end_page": "at_page"}
        )
        upsert_into(
            state_table,
            evolve_schema_and_align(
                state_table, materialize(updates_df, "fetch-states"), DELIVERY_KEY
            ),
            FETCH_KEY,
            keys_move=False,
        )

    def read(self) -> DataFrame:
        return self.lake.table(self.name).read()


class ServiceHealth(StreamJob):
    """Aggregates errors, authentication failures, retries and latency per route in five-minute tumbling windows."""

    def start(self, responses: DataFrame) -> list[StreamingQuery]:
        status = col("status")
        latency = unix_micros("received_at") - unix_micros("requested_at")
        deduplicated_df = responses.select(
            "response_id",
            "route",
            "attempt",
            "status",
            "received_at",
            latency.alias("micros"),
        ).dropDuplicates(["response_id"])
        metrics_df = deduplicated_df.groupBy(
            "route", window("received_at", "5 minutes")["start"].alias("window_start")
        ).agg(
            count("*").alias("responses"),
            count_if(status != 200).alias("errors"),
            count_if(status == TIMEOUT_STATUS).alias("timeouts"),
            count_if(status.isin(*AUTH_FAILURE_STATUSES)).alias("refused"),
            count_if(col("attempt") > 1).alias("retries"),
            F.sum("micros").alias("total_micros"),
            F.max("micros").alias("max_micros"),
        )
        return [
            self._each_batch(
                metrics_df.withColumn("date", to_utc("window_start").cast("date")),
                self._apply,
                "update",
            )
        ]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.lake.table(self.name)
        upsert_into(
            table,
            evolve_schema_and_align(table, batch_df, ["date"]),
            ["route", "window_start"],
            keys_move=False,
        )

    def read(self) -> DataFrame:
        return self.lake.table(self.name).read().drop("date")
