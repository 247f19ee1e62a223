"""Builders for landed API responses. All test data is synthetic."""

import json
from datetime import UTC, datetime

from pyspark.sql.types import IntegerType

from bronzegate.declarations import Declaration, optional_field, required_field
from bronzegate.sources.pages import RESPONSE_SCHEMA
from tests.helpers import frame

VISITS = Declaration(
    "visits",
    (required_field("day"), optional_field("id", IntegerType())),
    key=("id",),
    day_column="day",
)
STAFF = Declaration("staff", (required_field("id", IntegerType()),), key=("id",))

FIXED_TIMESTAMP = datetime(2025, 4, 1, tzinfo=UTC)


def make_visit(day, visit_id):
    return {"day": f"2025-04-{day:02}", "id": visit_id}


def make_page_response(
    response_id, run_id, route, records, page_number=1, total_pages=1, fetch_id=1
):
    body = json.dumps(
        {"data": records, "currentPage": page_number, "totalPages": total_pages}
    )
    return (
        response_id,
        run_id,
        route,
        "counted",
        fetch_id,
        page_number,
        1,
        200,
        FIXED_TIMESTAMP,
        FIXED_TIMESTAMP,
        body,
    )


def make_responses_df(spark, *pages):
    return frame(spark, pages, RESPONSE_SCHEMA)


def responses(spark, *specs):
    """Build a DataFrame of CRM responses from ``(run_id, tenant_id, entity, body)`` tuples."""
    rows = [
        (
            response_id,
            *spec[:3],
            1,
            200,
            FIXED_TIMESTAMP,
            FIXED_TIMESTAMP,
            json.dumps(spec[3]),
        )
        for response_id, spec in enumerate(specs)
    ]
    schema = (
        "response_id bigint, run_id bigint, tenant_id bigint, entity string, attempt int, status int, "
        "requested_at timestamp, received_at timestamp, body string"
    )
    return frame(spark, rows, schema)
