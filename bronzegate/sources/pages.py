"""Extract records from the landed responses of a paginated API.

A response row has ``response_id``, its fetch key (``run_id``, ``route``, ``paging``,
``fetch_id``), ``page``, ``status``, ``requested_at``, ``received_at`` and the raw ``body``. Rows may
be duplicated or out of order, and a page may be requested many times.

* A page's *accepted response* (``answer``) is its first response with status 200 and a JSON body.
* A *counted* fetch ends at the page whose ``currentPage`` reaches ``totalPages``; an *open* fetch
  ends at the first empty page. A fetch is *complete* if every page up to its end is well-formed.
* A *delivery* is all counted fetches of one run and route. It is valid (status ``sound``) if they
  are complete and their records have exactly the declared fields.

Bodies are read twice. The first pass reduces each response to a small summary that drives every
decision, using aggregates rather than window functions so that one huge fetch is no slower than many
small ones. The second pass parses only the selected bodies. For rows from ``with_landing_ids``,
the first pass also picks one copy of each response, so deduplication never shuffles bodies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from bronzegate.declarations import Declaration
from bronzegate.functions.columns import total
from bronzegate.functions.raw_json import STRICT_JSON_OPTIONS, is_json, tag_scalars
from bronzegate.functions.text import parse_day
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.records import flag_outside_window, cast_records
from bronzegate.runs import Run, in_run_window, create_runs_df
from bronzegate.storage.scratch import materialize

DELIVERY_KEY = ["run_id", "route"]
FETCH_KEY = [*DELIVERY_KEY, "paging", "fetch_id"]
PAGE_KEY = [*FETCH_KEY, "page"]
LANDING_ID_COLUMN = "landing_id"

RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, route string, paging string, fetch_id bigint, page int, attempt int, "
    "status int, requested_at timestamp, received_at timestamp, body string"
)

_GENERIC_RECORD_TYPE = MapType(StringType(), StringType())
_OPEN_PAGE_SCHEMA = "data array<map<string, string>>"
_COUNTED_PAGE_SCHEMA = f"{_OPEN_PAGE_SCHEMA}, currentPage bigint, totalPages bigint"


def with_landing_ids(parquet_df: DataFrame) -> DataFrame:
    """Add a hash of each row's Parquet file path and row index to distinguish duplicate copies of a response."""
    return parquet_df.withColumn(
        LANDING_ID_COLUMN, xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def _is_counted_paging() -> Column:
    return col("paging") == "counted"


def _enveloped_body() -> Column:
    """Return the body, normalising the alternative formats of an open page to ``{"data": [...]}``."""
    body = col("body")
    return (
        when(_is_counted_paging(), body)
        .when(body.rlike(r"\A\s*\["), concat(lit('{"data":'), body, lit("}")))
        .when(body.rlike(r"\A\s*(?:\{\s*\}|null)\s*\z"), '{"data":[]}')
        .otherwise(body)
    )


def _parse_and_summarise(
    json_text: Column, schema_ddl: str, summarise: Callable[[Column], Column]
) -> Column:
    parsed = from_json(
        json_text,
        f"{schema_ddl}, _misshapen string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misshapen"},
    )
    # Passing the value as a lambda argument makes Spark parse it once, however often it is referenced.
    return transform(array(parsed), summarise)[0]


def _page_summary(
    data: Column, matches_schema: Column, is_last: Column, total_pages: Column
) -> Column:
    records = coalesce(data, array())
    is_well_formed = matches_schema & ~exists(records, isnull)
    return struct(
        col("response_id"),
        when(~is_well_formed, "malformed")
        .when(is_last, "last")
        .otherwise("more")
        .alias("state"),
        when(is_well_formed, total_pages).alias("total_pages"),
        when(is_well_formed, size(records)).alias("records"),
        when(
            is_well_formed,
            sort_array(array_distinct(flatten(transform(records, map_keys)))),
        ).alias("fields"),
    )


def _counted_page_summary(seal: Column) -> Column:
    """Summarise a counted page and validate its JSON in a single parse. Only invalid pages are checked again.

    The body is parsed between two sentinel pages numbered with ``seal``, the body's own hash, which it can't contain.
    The sentinels come first and third only if the body is exactly one complete JSON value.
    """

    def summarise(parsed: Column) -> Column:
        leading, page, trailing = (get(parsed["pages"], index) for index in range(3))
        sentinels_match = leading["currentPage"].eqNullSafe(seal) & trailing[
            "currentPage"
        ].eqNullSafe(seal)
        is_parsed = parsed["_misshapen"].isNull() & sentinels_match
        current_page = page["currentPage"]
        total_pages = page["totalPages"]
        summary = _page_summary(
            page["data"],
            is_parsed & current_page.isNotNull() & total_pages.isNotNull(),
            current_page >= total_pages,
            total_pages,
        )
        return when(is_parsed | is_json("body"), summary)

    sentinel = concat(lit('{"currentPage":'), seal.cast("string"), lit("}"))
    wrapped_body = concat(
        lit('{"pages":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    return _parse_and_summarise(
        wrapped_body, f"pages array<struct<{_COUNTED_PAGE_SCHEMA}>>", summarise
    )


def _open_page_summary() -> Column:
    def summarise(page: Column) -> Column:
        data = page["data"]
        null_total = lit(None).cast("bigint")
        return _page_summary(
            data,
            page["_misshapen"].isNull() & data.isNotNull(),
            size(data) == 0,
            null_total,
        )

    return when(
        is_json("body"),
        _parse_and_summarise(_enveloped_body(), _OPEN_PAGE_SCHEMA, summarise),
    )


def add_response_summaries(responses: DataFrame) -> DataFrame:
    """Add an ``answer`` column with a summary of each response body, or null if the request failed."""
    counted_summary = transform(array(xxhash64("body")), _counted_page_summary)[0]
    summary = when(_is_counted_paging(), counted_summary).otherwise(
        _open_page_summary()
    )
    return responses.withColumn("answer", when(col("status") == 200, summary))


def index_pages(summarised_responses: DataFrame) -> DataFrame:
    """Index each page with the ``response_id``, ``total_pages``, ``records`` and ``fields`` of its accepted response.

    ``state`` is ``more``, ``last``, ``malformed`` or ``missing``. Page 1 and the page after every
    requested one also get a row, so the first gap in a fetch always appears as ``missing``. ``asked``
    indicates whether the page was actually requested. For duplicate responses, the lowest landing ID is kept.
    """
    page = col("page").cast("bigint")
    summary = col("answer")
    if LANDING_ID_COLUMN in summarised_responses.columns:
        summary = summary.withField(LANDING_ID_COLUMN, col(LANDING_ID_COLUMN))
    candidate_pages = summarised_responses.withColumn(
        "slot", explode(array(page, page + 1, lit(1)))
    )
    pages = candidate_pages.groupBy(*FETCH_KEY, "slot").agg(
        F.min(when(col("slot") == page, summary)).alias("answer"),
        bool_or(col("slot") == page).alias("asked"),
        F.min("requested_at").alias("requested_at"),
        F.max("received_at").alias("received_at"),
    )
    pages = pages.select(
        *FETCH_KEY,
        col("slot").alias("page"),
        "answer.*",
        "asked",
        "requested_at",
        "received_at",
    )
    return pages.fillna({"state": "missing"})


def find_fetch_ends(page_index: DataFrame) -> DataFrame:
    """Find the ``end_page`` at which a sequential read from page 1 stops for each fetch, and the reason.

    ``outcome`` is ``complete``, ``malformed``, or ``waiting`` if that page has no accepted response.
    """
    terminal_pages = page_index.filter((col("page") >= 1) & (col("state") != "more"))
    end_pages = terminal_pages.groupBy(*FETCH_KEY).agg(
        F.min(struct("page", "state")).alias("stop")
    )
    state = col("stop.state")
    outcome = (
        when(state == "last", "complete")
        .when(state == "missing", "waiting")
        .otherwise(state)
    )
    return end_pages.select(
        *FETCH_KEY, col("stop.page").alias("end_page"), outcome.alias("outcome")
    )


def mark_read_pages(page_index: DataFrame) -> DataFrame:
    """Add each fetch's ``end_page`` and ``outcome``, and set ``was_read`` on the well-formed pages up to its end."""
    was_read = col("page").between(1, col("end_page")) & col("state").isin(
        "more", "last"
    )
    return skew_safe_join(
        page_index, find_fetch_ends(page_index), FETCH_KEY, "inner"
    ).withColumn("was_read", was_read)


def _sum_records_read() -> Column:
    return total(when(col("was_read"), col("records")))


def summarise_fetches(marked_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``outcome``, ``end_page`` and the number of ``pages`` and ``records`` read."""
    return marked_pages.groupBy(*FETCH_KEY, "outcome", "end_page").agg(
        count_if("was_read").alias("pages"), _sum_records_read().alias("records")
    )


def validate_deliveries(
    marked_pages: DataFrame, declarations: Sequence[Declaration]
) -> DataFrame:
    """Return one row per delivery with its counts, timestamps, extra and missing columns, and ``status``.

    The status is the first match among ``undeclared``, ``fetch_failed``, ``empty``,
    ``schema_mismatch`` and ``sound``.
    """
    # Explode to one row per field name so only distinct names are collected. Only a page's first row is counted.
    field_names = posexplode_outer(when(col("was_read"), col("fields"))).alias(
        "name_no", "name"
    )
    deliveries = (
        marked_pages.filter(_is_counted_paging())
        .select("*", field_names)
        .withColumn("was_read", col("was_read") & (coalesce("name_no", lit(0)) == 0))
        .groupBy(*DELIVERY_KEY)
        .agg(
            bool_and(col("outcome") == "complete").alias("complete"),
            count_if("was_read").alias("pages"),
            _sum_records_read().alias("records"),
            collect_set("name").alias("fields"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    declared_columns = coalesce(
        *[
            when(col("route") == table.name, lit(table.columns))
            for table in declarations
        ]
    )
    status = (
        when(declared_columns.isNull(), "undeclared")
        .when(~col("complete"), "fetch_failed")
        .when(col("records") == 0, "empty")
        .when(size("extra_columns") + size("missing_columns") > 0, "schema_mismatch")
        .otherwise("sound")
    )
    schema_diff = {
        "extra_columns": sort_array(array_except("fields", declared_columns)),
        "missing_columns": sort_array(array_except(declared_columns, "fields")),
    }
    return (
        deliveries.withColumns(schema_diff)
        .withColumn("status", status)
        .drop("complete", "fields")
    )


def validate_run_windows(
    typed_df: DataFrame, declaration: Declaration, runs: Sequence[Run]
) -> DataFrame:
    """Add run lineage to typed records and flag those outside their run's date window."""
    joined_df = typed_df.join(create_runs_df(typed_df.sparkSession, runs), "run_id")
    if day_column := declaration.day_column:
        joined_df = flag_outside_window(
            joined_df, day_column, in_run_window(parse_day(day_column))
        )
    return joined_df.drop("window_start", "window_end")


class PageLog:
    """Landed responses, indexed once and exposed as fetches, deliveries or records."""

    def __init__(
        self,
        responses: DataFrame,
        page_index: DataFrame | None = None,
        parsing_tasks: int | None = None,
    ):
        """Pass ``page_index`` to reuse a precomputed ``index_pages`` result for these responses.

        Bodies are parsed in the tasks that read them, unless ``parsing_tasks`` is set to repartition them first.
        """
        self.responses = responses
        self._index = page_index
        self._parsing_tasks = parsing_tasks

    @cached_property
    def pages(self) -> DataFrame:
        page_index = self._index or materialize(
            index_pages(add_response_summaries(self.responses)), "page-index"
        )
        return materialize(mark_read_pages(page_index), "pages")

    def fetches(self) -> DataFrame:
        return summarise_fetches(self.pages)

    def deliveries(self, declarations: Sequence[Declaration]) -> DataFrame:
        return validate_deliveries(self.pages, declarations)

    def complete_pages(self) -> DataFrame:
        """Return the pages read in complete fetches."""
        return self.pages.filter(col("was_read") & (col("outcome") == "complete"))

    def sound_pages(self, declarations: Sequence[Declaration]) -> DataFrame:
        """Return the pages read in valid deliveries."""
        valid_deliveries = (
            self.deliveries(declarations)
            .filter(col("status") == "sound")
            .select(*DELIVERY_KEY)
        )
        return skew_safe_join(
            self.complete_pages().filter(_is_counted_paging()),
            valid_deliveries,
            DELIVERY_KEY,
            "semi",
        )

    def answers(self, pages: DataFrame) -> DataFrame:
        """Return the single accepted response for each of the given pages, including its body."""
        # The ID alone would suffice. Adding run and route to the join key pushes filters on either down to the scan.
        has_landing_id = LANDING_ID_COLUMN in pages.columns
        join_keys = ["response_id", *DELIVERY_KEY] + [
            LANDING_ID_COLUMN
        ] * has_landing_id
        successful_df = self.responses.filter(col("status") == 200)
        accepted_df = successful_df.join(
            pages.select(*join_keys), join_keys, "semi"
        ).select("response_id", *PAGE_KEY, "body")
        return accepted_df if has_landing_id else accepted_df.dropDuplicates(join_keys)

    def records(
        self,
        pages: DataFrame,
        fields: Sequence[str] | None = None,
        key_columns: Sequence[str] = PAGE_KEY,
    ) -> DataFrame:
        """Explode the given pages to one row per record, with its one-based ``position`` in the page.

        ``record`` holds tagged JSON values: a struct of ``fields`` if given, otherwise a map of all fields.
        """
        record_type = (
            StructType([StructField(name, StringType()) for name in fields])
            if fields
            else _GENERIC_RECORD_TYPE
        )
        envelope = from_json(
            tag_scalars(_enveloped_body()),
            StructType().add("data", ArrayType(record_type)),
            STRICT_JSON_OPTIONS,
        )
        accepted_df = self.answers(pages)
        if self._parsing_tasks:
            accepted_df = accepted_df.repartition(self._parsing_tasks, "response_id")
        exploded_df = accepted_df.select(
            *key_columns, posexplode(envelope["data"]).alias("position", "record")
        )
        return exploded_df.withColumn("position", col("position") + 1)

    def typed_records(self, pages: DataFrame, declaration: Declaration) -> DataFrame:
        """Return the records of the table's route, cast to the declared types and with their ``problems``."""
        route_pages = pages.filter(col("route") == declaration.name)
        return cast_records(self.records(route_pages, declaration.columns), declaration)

    def checked_records(
        self, pages: DataFrame, declaration: Declaration, runs: Sequence[Run]
    ) -> DataFrame:
        """Return ``typed_records`` with run lineage, validated against each run's date window."""
        return validate_run_windows(
            self.typed_records(pages, declaration), declaration, runs
        )

    def delivered_records(
        self, declaration: Declaration, runs: Sequence[Run]
    ) -> DataFrame:
        """Return the ``checked_records`` of all valid deliveries of a table."""
        return self.checked_records(self.sound_pages([declaration]), declaration, runs)
