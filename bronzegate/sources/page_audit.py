"""Audit metrics for fetches: page completeness, request counts and records a sequential reader would miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from bronzegate.functions.columns import total
from bronzegate.functions.raw_json import raw_text
from bronzegate.operators.joins import skew_safe_join
from bronzegate.sources.pages import DELIVERY_KEY, FETCH_KEY, PAGE_KEY, PageLog


def _sum_records_where(condition: Column) -> Column:
    return total(when(condition, col("records")))


def audit_pages(log: PageLog) -> DataFrame:
    """Audit all pages of each fetch, counting missing pages and flagging changes in the reported page total."""
    totals = log.pages.groupBy(*FETCH_KEY).agg(
        F.min("total_pages").alias("min_total"), F.max("total_pages").alias("max_total")
    )
    is_received = col("state") != "missing"
    page = col("page")
    expected_pages = col("max_total")
    page_counts = (
        skew_safe_join(log.pages, totals, FETCH_KEY, "inner")
        .groupBy(*FETCH_KEY, "min_total", "max_total")
        .agg(
            count_if(col("state").isin("more", "last")).alias("good_pages"),
            count_if(col("state") == "malformed").alias("malformed_pages"),
            count_if(is_received & page.between(1, expected_pages)).alias("arrived"),
            count_if(is_received & (page > expected_pages)).alias("beyond"),
        )
    )
    response_counts = log.responses.groupBy(*FETCH_KEY).agg(
        count_distinct("response_id").alias("responses")
    )
    return page_counts.join(response_counts, FETCH_KEY).select(
        *FETCH_KEY,
        "responses",
        "good_pages",
        "malformed_pages",
        "min_total",
        "max_total",
        when(
            expected_pages.isNotNull(),
            greatest(expected_pages, lit(0)) - col("arrived"),
        ).alias("missing_pages"),
        when(expected_pages.isNotNull(), col("beyond")).alias("surplus_pages"),
        (~col("min_total").eqNullSafe(expected_pages)).alias("total_moved"),
    )


def summarise_requests(log: PageLog) -> DataFrame:
    """Summarise each fetch of ``fetch_all``: its outcome, and the requests and token renewals up to its end page."""
    request_counts = log.responses.groupBy(*PAGE_KEY).agg(
        count("*").alias("requests"), bool_or("after_renewal").alias("renewed")
    )
    pages_up_to_end = log.pages.filter(col("page") <= col("end_page")).join(
        request_counts, PAGE_KEY
    )
    outcome = when(col("outcome") == "waiting", "unanswered").otherwise(col("outcome"))
    return pages_up_to_end.groupBy(*FETCH_KEY, outcome.alias("outcome")).agg(
        count_if("was_read").alias("pages"),
        _sum_records_where(col("was_read")).alias("records"),
        F.sum("requests").alias("requests"),
        count_if("renewed").alias("renewals"),
    )


def summarise_open_routes(log: PageLog) -> DataFrame:
    """Summarise open fetches per run and route: the data read, and the records ignored after the first empty page."""
    is_complete = col("outcome") == "complete"
    page = col("page")
    end_page = col("end_page")
    is_data_page = is_complete & col("was_read") & (page < end_page)
    return log.pages.groupBy(*DELIVERY_KEY).agg(
        count_if(page == end_page).alias("fetches"),
        count_if((page == end_page) & ~is_complete).alias("failed_fetches"),
        count_if(is_data_page).alias("pages"),
        _sum_records_where(is_data_page).alias("records"),
        _sum_records_where(is_complete & (page > end_page)).alias("ignored_records"),
    )


def find_cross_page_duplicates(
    records: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys, as raw text, that appear on more than one page of the same fetch."""
    raw_keys = [raw_text(col("record")[name]).alias(name) for name in key_columns]
    page_ranges = records.groupBy(*FETCH_KEY, *raw_keys).agg(
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        count("*").alias("records"),
    )
    return page_ranges.filter(col("first_page") < col("last_page"))
