"""Tests for classifying landed page responses. The bodies are synthetic, and most are deliberately corrupted."""

import pytest

from bronzegate.sources.pages import add_response_summaries
from tests.helpers import frame
from tests.plain.reports import parse_page_body
from tests.plain.tables import INVALID_JSON, parse

VALID_BODY = '{"data":[{"id":1.5,"tags":[{"a":"]}"}]},{"day":null}],"note":{"x":[1]},"currentPage":1,"totalPages":2}'


def get_expected_page_summary(body, paging):
    if body is None or parse(body) is INVALID_JSON:
        return None
    if (parsed_page := parse_page_body(body, paging)) is None:
        return "malformed", None, None, None
    data, is_last, total_pages = parsed_page
    return (
        "last" if is_last else "more",
        total_pages,
        len(data),
        sorted(set().union(*data)),
    )


@pytest.mark.parametrize("paging", ["counted", "open"])
def test_parsing_corrupted_bodies_matches_python_reference(spark, paging):
    offsets = range(len(VALID_BODY) + 1)
    bodies = [VALID_BODY[:i] for i in offsets] + [VALID_BODY[i:] for i in offsets]
    bodies += [
        VALID_BODY[:i] + char + VALID_BODY[i + skip :]
        for i in offsets
        for char in ["", *'{}[],:"7x']
        for skip in (0, 1)
    ]
    bodies += [
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}]}}",
        f'{{}}],"pages":[{{}},{VALID_BODY}',
        f'{VALID_BODY},{{"currentPage":1}}]}}',
    ]
    bodies += [
        None,
        "null",
        "7",
        '""',
        "{}",
        "[]",
        f"[{VALID_BODY}]",
        f" {VALID_BODY}\n",
        '{"currentPage":2,"totalPages":2}',
    ]
    rows = [(response_id, paging, 200, body) for response_id, body in enumerate(bodies)]
    responses_df = frame(
        spark, rows, "response_id bigint, paging string, status int, body string"
    ).repartition(2)
    for row in add_response_summaries(responses_df).collect():
        assert (row.answer and row.answer[1:]) == get_expected_page_summary(
            row.body, paging
        ), row.body
