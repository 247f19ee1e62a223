"""Replay landed responses through the clients to evaluate a retry policy against a real nightly run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from bronzegate.sources.clients import TIMEOUT_STATUS, PageClient, Request
from bronzegate.sources.entity_responses import MAX_ATTEMPTS
from bronzegate.sources.pages import DELIVERY_KEY, FETCH_KEY, PAGE_KEY, PageLog
from bronzegate.sources.services import fetch_all, request_pages
from bronzegate.storage.scratch import materialize, make_scratch_path

# Small row groups sorted by fetch let a read of one fetch skip nearly all of its file.
_RESPONSE_WRITE_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.column.statistics.enabled#body": False,
}
# Likewise for one request batch, sorted by page. Bodies are unique, so dictionary encoding would not help.
_RECORDING_WRITE_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.enable.dictionary": False,
}


def build_page_recordings(responses: DataFrame, most_tries: int) -> DataFrame:
    """Collect each page's first distinct responses in order, up to the client's limit of ``most_tries`` attempts."""
    deduplicated_df = responses.select(
        "response_id", *PAGE_KEY, "status", "body"
    ).dropDuplicates(["response_id"])
    # Spark applies a limit on row_number within each task before the shuffle.
    attempt_number = row_number().over(
        Window.partitionBy(*PAGE_KEY).orderBy("response_id")
    )
    earliest_df = deduplicated_df.withColumn("turn", attempt_number).filter(
        col("turn") <= most_tries
    )
    return earliest_df.groupBy(*PAGE_KEY).agg(
        sort_array(collect_list(struct("turn", "status", "body"))).alias("recorded")
    )


def delivery_recordings(responses: DataFrame, most_tries: int) -> DataFrame:
    """Persist ``build_page_recordings`` partitioned by delivery and sorted by page, so each request batch scans little else."""
    recordings = build_page_recordings(responses, most_tries).sortWithinPartitions(
        *DELIVERY_KEY, "page"
    )
    path = make_scratch_path(responses.sparkSession, "recordings")
    recordings.write.options(**_RECORDING_WRITE_OPTIONS).partitionBy(
        *DELIVERY_KEY
    ).parquet(path)
    return responses.sparkSession.read.schema(recordings.schema).parquet(path)


def build_entity_recordings(responses: DataFrame) -> DataFrame:
    """Collect the first response to each attempt a client can make, per run, tenant and entity."""
    group_keys = ["run_id", "tenant_id", "entity"]
    attempt = col("attempt")
    first_response = min_by(
        struct(attempt.alias("turn"), "status", "body"), "response_id"
    )
    attempts = responses.groupBy(
        *group_keys, when(attempt.between(1, MAX_ATTEMPTS), attempt)
    ).agg(first_response.alias("first"))
    return attempts.groupBy(*group_keys).agg(collect_list("first").alias("recorded"))


def make_replay_request_fn() -> Callable[[Request], tuple[int, str]]:
    """Return a request function that replays attempts from ``recorded``. Missing or timed-out attempts time out."""

    def replay(request: Request) -> tuple[int, str]:
        for response in request.context["recorded"] or []:
            if (
                response["turn"] == request.attempt
                and response["status"] != TIMEOUT_STATUS
            ):
                return response["status"], response["body"]
        raise TimeoutError("no response was recorded")

    return replay


def write_recording_files(log: PageLog) -> DataFrame:
    """Write each page's accepted response to Parquet and return each fetch with its ``recording`` file path."""
    accepted_df = (
        log.answers(log.pages.dropna(subset="response_id"))
        .repartition(*FETCH_KEY)
        .sortWithinPartitions(*PAGE_KEY)
    )
    path = make_scratch_path(accepted_df.sparkSession, "answers")
    accepted_df.write.options(**_RESPONSE_WRITE_OPTIONS).parquet(path)
    stored_df = accepted_df.sparkSession.read.schema(accepted_df.schema).parquet(path)
    return stored_df.select(
        *FETCH_KEY, col("_metadata.file_path").alias("recording")
    ).distinct()


def make_file_replay_request_fn() -> Callable[[Request], tuple[int, str]]:
    """Return a request function that replays fetches from ``write_recording_files``, caching one fetch at a time."""
    cache = {}

    def replay(request: Request) -> tuple[int, str]:
        fetch_filters = [(name, "=", request.context[name]) for name in FETCH_KEY]
        if cache.get("fetch") != fetch_filters:
            responses = pq.read_table(
                request.context["recording"],
                columns=["page", "body"],
                filters=fetch_filters,
            )
            cache.update(
                fetch=fetch_filters, bodies=dict(zip(*responses.to_pydict().values()))
            )
        return 200, cache["bodies"][request.parameters["page"]]

    return replay


def replay_fetches(responses: DataFrame, retry_waits: Sequence[float]) -> PageLog:
    """Rerun the fetches, serving the n-th request for a page from its n-th recorded response."""
    client = PageClient(
        make_replay_request_fn(), credentials=lambda: "", waits=retry_waits
    )
    recordings = materialize(
        build_page_recordings(responses, client.most_tries), "recordings"
    )
    fetches = recordings.select(*FETCH_KEY).distinct()
    return fetch_all(
        fetches,
        lambda pending_pages: request_pages(pending_pages, client),
        page_context=recordings,
    )
