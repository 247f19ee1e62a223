"""Tests for the API clients and executor-side fetching, using plain functions as fake services."""

import json
from collections import Counter
from datetime import date
from hashlib import shake_128
from itertools import count

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bronzegate.plans.entity_sync import EntitySync
from bronzegate.plans.route_fetch import fetch_and_load
from bronzegate.sources import clients, services
from bronzegate.sources.clients import EntityClient, PageClient
from bronzegate.sources.pages import PageLog
from bronzegate.sources.recorded_service import write_recording_files
from bronzegate.sources.services import fetch_all, fetch_entities, request_pages
from bronzegate.trade import TERRITORY
from tests.helpers import bag, frame, night, records
from tests.landed import STAFF, VISITS, make_responses_df, make_page_response

PAGE_REQUEST = {"route": "sales", "page": 4}


class FakeService:
    """Fake service that returns the given responses in order, raising any exceptions. Tokens are dummy values."""

    def __init__(self, *responses, client=PageClient):
        self.answers = list(responses)
        self.requests = []
        self.tokens = count(1)
        self.client = client(self.request, lambda: f"token-{next(self.tokens)}")

    def request(self, request):
        self.requests.append(request)
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response if isinstance(response, tuple) else (response, "{}")


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(clients, "sleep", sleep_durations.append)
    return sleep_durations


def test_page_client_makes_three_attempts_with_exponential_backoff(waits):
    service = FakeService(TimeoutError(), (200, "NaN"), 500)
    assert [exchange.status for exchange in service.client.exchanges(PAGE_REQUEST)] == [
        0,
        200,
        500,
    ]
    assert waits == [2, 4]


def test_any_exception_is_retried_and_recorded_with_its_cause(waits):
    service = FakeService(KeyError("data"), 200)
    tokens = iter([None, "made-up token"])
    service.client.credentials = lambda: next(tokens).strip()
    exchanges = list(service.client.exchanges(PAGE_REQUEST))
    assert [(exchange.attempt, exchange.cause) for exchange in exchanges] == [
        (1, "raised"),
        (2, "raised"),
        (3, None),
    ]
    assert (
        exchanges[0].error.startswith("AttributeError: ")
        and exchanges[1].error == "KeyError: 'data'"
    )


def test_auth_failure_on_third_attempt_refreshes_token_once(waits):
    service = FakeService(401, 500, 403, 401, 401, 401, 200)
    assert [
        exchange.after_renewal for exchange in service.client.exchanges(PAGE_REQUEST)
    ] == [False] * 3 + [True] * 3
    list(service.client.exchanges(PAGE_REQUEST))
    assert [request.token for request in service.requests] == ["token-1"] * 3 + [
        "token-2"
    ] * 4


def test_expired_token_is_refreshed_before_next_request():
    service = FakeService(200, 200)
    service.client.token_lifetime = 0
    for _ in range(2):
        list(service.client.exchanges(PAGE_REQUEST))
    assert [request.token for request in service.requests] == ["token-1", "token-2"]


def test_date_window_is_sent_only_when_both_bounds_are_set():
    service = FakeService(200, 200)
    for end_date in (None, date(2025, 4, 5)):
        list(
            service.client.exchanges(
                PAGE_REQUEST | {"dt_start": date(2025, 4, 1), "dt_end": end_date}
            )
        )
    assert [request.parameters for request in service.requests] == [
        {"page": 4},
        {"page": 4, "dtStart": "2025-04-01", "dtEnd": "2025-04-05"},
    ]


def test_fetch_all_paginates_to_last_page_in_parallel_batches(spark, monkeypatch):
    monkeypatch.setattr(services, "COUNTED_FIRST_REACH", 4)

    def handle_request(request):
        page = request.parameters["page"]
        account = request.context["account"]
        if account == "open":
            return 200, json.dumps([{"id": page}] if page <= 5 else [])
        total_pages = {"long": 40, "growing": min(page + 2, 6), "absurd": 10**12}[
            account
        ]
        return (
            (500, "")
            if account == "absurd" and page > 2
            else (
                200,
                json.dumps(
                    {
                        "data": [{"id": page}],
                        "currentPage": page,
                        "totalPages": total_pages,
                    }
                ),
            )
        )

    accounts = [
        (1, "counted", "long"),
        (2, "counted", "growing"),
        (3, "counted", "absurd"),
        (4, "open", "open"),
    ]
    fetches_df = frame(
        spark,
        [(1, "sales", *row) for row in accounts],
        "run_id bigint, route string, fetch_id bigint, paging string, account string",
    )
    client = PageClient(handle_request, lambda: "", waits=(0, 0))
    page_log = fetch_all(
        fetches_df, lambda requests_df: request_pages(requests_df, client)
    )
    assert bag(page_log.fetches(), "fetch_id", "outcome", "records") == Counter(
        [(1, "complete", 40), (2, "complete", 6), (3, "waiting", 2), (4, "complete", 5)]
    )
    assert page_log.responses.filter(col("fetch_id") == 1).count() == 40
    assert (
        page_log.responses.filter(col("fetch_id") == 3).agg(F.max("page")).first()[0]
        <= 16
    )


def test_entity_client_makes_three_attempts_ten_seconds_apart_regardless_of_status(
    waits,
):
    service = FakeService(
        (200, "<html>"),
        (200, '{"d":{"rows":{}}}'),
        (500, '{"d":{"rows":[]}}'),
        client=EntityClient,
    )
    assert (
        len(list(service.client.exchanges({"route": "prices", "path": ["d", "rows"]})))
        == 3
    )
    assert waits == [10, 10]


def test_fetch_and_load_backfills_empty_table_then_loads_incrementally(spark, lake):
    def handle_request(request):
        visit = {
            "day": request.parameters.get("dtStart"),
            "id": request.parameters["page"],
        }
        record = visit if request.route == "visits" else {"id": len(request.parameters)}
        return 200, json.dumps(
            {
                "data": [record],
                "currentPage": request.parameters["page"],
                "totalPages": 2,
            }
        )

    for run in (night(1, 1, 1), night(2, 2, 2)):
        fetch_and_load(
            lake, run, [VISITS, STAFF], PageClient(handle_request, lambda: "")
        ).raise_for_failures()
    assert bag(lake.table("visits").read(), "day") == {
        ("2020-01-01",): 2,
        ("2025-04-02",): 2,
    }
    assert bag(lake.table("staff").read(), "id") == {(1,): 2}
    assert bag(lake.table("report_responses").read(), "run_id") == {(1,): 4, (2,): 4}


def test_fetched_entities_can_be_synced(spark, lake):
    def handle_request(request):
        if request.attempt < request.context["tenant_id"]:
            raise TimeoutError
        return 200, json.dumps(
            {
                "value": [
                    {
                        "Id": request.route,
                        "Name": None,
                        "ParentId": None,
                        "IsActive": True,
                    }
                ]
            }
        )

    tenants_df = frame(spark, [(1,), (3,), (4,)], "tenant_id bigint")
    responses_df = fetch_entities(
        tenants_df,
        night(1),
        [TERRITORY],
        EntityClient(handle_request, lambda: "", waits=(0, 0)),
    )
    assert bag(responses_df, "tenant_id") == {(1,): 1, (3,): 3, (4,): 3}
    report = EntitySync(lake, responses_df, [TERRITORY]).run(night(1))
    assert report.tenants == {"Territory": {"valid": 2, "fetch_failed": 1}}


def test_reading_one_recorded_fetch_prunes_row_groups(spark):
    # Synthetic, incompressible records.
    notes = [{"note": shake_128(bytes(i)).hexdigest(4_000)} for i in range(4_000)]
    pages = [
        make_page_response(i, 1, "visits", [note], fetch_id=i)
        for i, note in enumerate(notes)
    ]
    fetch = records(write_recording_files(PageLog(make_responses_df(spark, *pages))))[0]
    (fragment,) = ds.dataset(fetch["recording"]).get_fragments()
    pruned_fragment = fragment.subset(ds.field("fetch_id") == fetch["fetch_id"])
    assert (
        sum(group.num_rows for group in pruned_fragment.row_groups)
        < fragment.count_rows() / 2
    )
