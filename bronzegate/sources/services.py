"""Call the two services from the executors and persist every raw response.

Responses are stored in the schema that ``sources.pages`` and ``sources.entity_responses`` read, so a
service is called once and all downstream processing can be replayed from storage.

The page count is unknown until page 1 returns, so paginated fetches run in rounds: each round requests
its pages in parallel, and the responses determine the next round. Responses are written to a journal,
so a restarted job requests only the pages that have no answer recorded there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bronzegate.declarations import Entity
from bronzegate.operators.joins import skew_safe_join
from bronzegate.runs import Run
from bronzegate.sources import clients
from bronzegate.sources.clients import EntityClient, PageClient
from bronzegate.sources.journal import WINDOW_COLUMNS, FetchJournal
from bronzegate.sources.pages import FETCH_KEY, PAGE_KEY, PageLog, index_pages
from bronzegate.storage.scratch import (
    materialize,
    write_with_metrics,
    make_scratch_path,
    create_small_df,
)

# Serialize clients by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(clients)

# Cap how far each round reads ahead, so that an inflated page total wastes a bounded number of
# requests. Open-ended fetches have no total and double their page range each round instead.
COUNTED_FIRST_REACH = 256
COUNTED_PAGING_GROWTH_FACTOR = 8

# A task flushes its buffered responses once their bodies total this many characters.
_MAX_BATCH_CHARS = 2**24

_EXCHANGE_SCHEMA = (
    "attempt int, status int, requested_at timestamp, received_at timestamp, body string, after_renewal boolean, "
    "cause string, error string"
)


def _execute_requests(
    wanted: DataFrame,
    key_columns: Sequence[str],
    client: PageClient | EntityClient,
    connections: int | None,
) -> DataFrame:
    """Call the client for each row of ``wanted``, at most ``connections`` at a time, returning one row per attempt."""
    schema = StructType(
        [*wanted.select(*key_columns).schema, *StructType.fromDDL(_EXCHANGE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    max_batch_chars = _MAX_BATCH_CHARS

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for request_row in (row for batch in batches for row in batch.to_pylist()):
            for exchange in client.exchanges(request_row):
                buffer.append(
                    {name: request_row[name] for name in key_columns}
                    | exchange._asdict()
                )
                buffered_chars += len(exchange.body)
            if buffered_chars >= max_batch_chars:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    num_partitions = connections or wanted.sparkSession.sparkContext.defaultParallelism
    exchanges_df = wanted.repartition(num_partitions, *key_columns).mapInArrow(
        fetch_partition, schema
    )
    # A client stops at its first successful response, so IDs only need to be unique, not ordered.
    return exchanges_df.select(
        xxhash64(*key_columns, "attempt").alias("response_id"), "*"
    )


def fetch_entities(
    tenants: DataFrame,
    run: Run,
    entities: Sequence[Entity],
    client: EntityClient,
    connections: int | None = None,
) -> DataFrame:
    """Request every entity for each ``tenant_id`` and return the persisted responses.

    If ``tenants`` has an ``entity`` column, each row requests only that entity.
    """
    routes = [
        (entity.response_name, entity.route or entity.name, list(entity.path))
        for entity in entities
    ]
    routes = create_small_df(
        tenants.sparkSession, routes, "entity string, route string, path array<string>"
    )
    if "entity" not in tenants.columns:
        tenants = tenants.withColumn(
            "entity", explode(lit([entity.response_name for entity in entities]))
        )
    requests_df = tenants.withColumn("run_id", lit(run.run_id).cast("bigint")).join(
        routes, "entity"
    )
    responses_df = _execute_requests(
        requests_df, ["run_id", "tenant_id", "entity"], client, connections
    )
    return materialize(responses_df.drop("after_renewal"), "responses")


def request_pages(
    wanted: DataFrame, client: PageClient, connections: int | None = None
) -> DataFrame:
    """Return the responses for the pages in ``wanted``. Each evaluation calls the service, so evaluate only once."""
    return _execute_requests(
        wanted,
        [*PAGE_KEY, *(name for name in WINDOW_COLUMNS if name in wanted.columns)],
        client,
        connections,
    )


def _expand_page_ranges(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into one row per page from ``first`` to ``last``, in chunks to bound array size."""
    chunk_size = 4096
    chunks_df = ranges_df.withColumn(
        "first", explode(sequence("first", "last", lit(chunk_size)))
    )
    pages = explode(sequence("first", least(col("first") + chunk_size - 1, "last")))
    return (
        chunks_df.withColumn("page", pages)
        .withColumn("page", col("page").cast("int"))
        .drop("first", "last")
    )


def _get_next_page_ranges(index_df: DataFrame) -> DataFrame:
    """Return the next page range for each fetch that is only waiting on pages not yet requested."""
    latest_total = max_by(
        "total_pages", when(col("response_id").isNotNull(), col("page"))
    )
    stop_page = F.min(when(col("state") != "more", struct("page", "asked")))
    progress_df = index_df.groupBy(*FETCH_KEY).agg(
        stop_page.alias("stop"), latest_total.alias("total")
    )
    first_page = col("first")
    total_pages = col("total")
    unfinished_df = progress_df.where(~col("stop.asked")).withColumn(
        "first", col("stop.page")
    )
    page_limit = greatest(
        first_page * COUNTED_PAGING_GROWTH_FACTOR, lit(COUNTED_FIRST_REACH)
    )
    last_page = when(
        total_pages >= first_page, least(total_pages, page_limit)
    ).otherwise(2 * (first_page - 1))
    return unfinished_df.select(*FETCH_KEY, "first", last_page.alias("last"))


def _filter_to_page_ranges(rows: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Keep the rows whose page falls within the page range of their fetch."""
    joined_df = skew_safe_join(
        rows,
        ranges_df.select(*FETCH_KEY, struct("first", "last").alias("_span")),
        FETCH_KEY,
        "inner",
    )
    return joined_df.where(
        col("page").between(col("_span.first"), col("_span.last"))
    ).drop("_span")


def fetch_all(
    fetches: DataFrame,
    request: Callable[[DataFrame], DataFrame],
    journal: FetchJournal | None = None,
    page_context: DataFrame | None = None,
) -> PageLog:
    """Paginate every fetch until its last page or first failure, and return the persisted responses.

    ``fetches`` has one row per ``run_id``, ``route``, ``paging`` and ``fetch_id``, with ``dt_start``,
    ``dt_end`` and any other request parameters. ``request`` maps page requests to responses,
    typically via ``request_pages``. Pages requested past the end of a fetch are also persisted, but
    all readers ignore them. Without a ``journal``, responses are written to scratch storage.

    ``page_context`` adds columns to individual page requests. Each round shuffles only the rows for its own pages.
    """
    journal = journal or FetchJournal(
        fetches.sparkSession, make_scratch_path(fetches.sparkSession, "responses")
    )
    pending_df = fetches.withColumn("page", lit(1))
    ranges_df = None
    page_bounds = {"first": 1, "last": 1}
    while True:
        if journal.resumes:
            pending_df = skew_safe_join(
                pending_df,
                journal.standing(fetches).select(*PAGE_KEY),
                PAGE_KEY,
                "anti",
            )
        if page_context is not None:
            context_df = page_context.where(
                col("page").between(page_bounds["first"], page_bounds["last"])
            )
            # Build the hash table on the narrow side, so the potentially wide context is neither sorted nor broadcast.
            pending_df = skew_safe_join(
                pending_df.hint("shuffle_hash"),
                (
                    context_df
                    if ranges_df is None
                    else _filter_to_page_ranges(context_df, ranges_df)
                ),
                PAGE_KEY,
            )
        journal.add(request(pending_df))
        responses_df = journal.standing(fetches)
        index_df = materialize(index_pages(responses_df), "page-index")
        write_ranges = partial(materialize, purpose="page-spans")
        ranges_df, page_bounds = write_with_metrics(
            _get_next_page_ranges(index_df),
            write_ranges,
            first=F.min("first"),
            last=F.max("last"),
        )
        if page_bounds["first"] is None:
            # The journal has one file per connection per round, which is unrelated to the cores available for parsing.
            num_cores = fetches.sparkSession.sparkContext.defaultParallelism
            return PageLog(
                responses_df.drop("answer", "counts_from"),
                index_df,
                parsing_tasks=num_cores,
            )
        pending_df = _expand_page_ranges(
            skew_safe_join(fetches, ranges_df, FETCH_KEY, "inner")
        )
