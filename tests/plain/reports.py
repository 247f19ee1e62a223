"""Plain Python reference implementations of the report service fetches and loads."""

import hashlib
import json
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cache
from itertools import count, pairwise

from bronzegate.trade import DOCS, PRODUCTS, ROUTES, SALES, STOCKS
from tests.plain.tables import (
    CAST_FAILED,
    INVALID_JSON,
    RawNumber,
    to_raw_text,
    date_of,
    fit,
    group_by,
    parse,
    strip,
    total,
)

TABLES = {table.name: table for table in ROUTES}


def _parse_integer(value):
    return (
        int(value.text)
        if isinstance(value, RawNumber) and re.fullmatch(r"-?\d+", value.text)
        else None
    )


def _is_record_list(value):
    return isinstance(value, list) and all(isinstance(record, dict) for record in value)


def parse_page_body(body, paging):
    """Parse a response body into (records, is_last_page, total_pages), or return None if it is malformed."""
    payload = parse(body)
    if paging == "open":
        data = (
            []
            if payload in (None, {})
            else payload.get("data") if isinstance(payload, dict) else payload
        )
        return (data, not data, None) if _is_record_list(data) else None
    if not isinstance(payload, dict):
        return None
    data = [] if payload.get("data") is None else payload["data"]
    current_page = _parse_integer(payload.get("currentPage"))
    total_pages = _parse_integer(payload.get("totalPages"))
    return (
        (data, current_page >= total_pages, total_pages)
        if _is_record_list(data) and None not in (current_page, total_pages)
        else None
    )


def _is_successful(response):
    return response["status"] == 200 and parse(response["body"]) is not INVALID_JSON


@dataclass
class Fetch:
    identity: dict
    responses: list
    answers: dict = field(default_factory=dict)
    read: dict = field(default_factory=dict)
    state: str = "waiting"
    at_page: int = 1

    def __post_init__(self):
        for response in self.responses:
            if _is_successful(response):
                self.answers.setdefault(response["page"], response)
        while self.at_page in self.answers:
            parsed_page = self.answer(self.at_page)
            if parsed_page is None:
                self.state = "malformed"
                return
            self.read[self.at_page] = parsed_page[0]
            if parsed_page[1]:
                self.state = "complete"
                return
            self.at_page += 1

    def answer(self, page):
        return parse_page_body(self.answers[page]["body"], self.identity["paging"])

    @property
    def records(self):
        return [
            self.identity | {"page": page, "position": position, "record": record}
            for page, records in self.read.items()
            for position, record in enumerate(records, start=1)
        ]


@cache
def all_fetches(tables):
    deduplicated = sorted(
        {row["response_id"]: row for row in tables["report_pages"]}.items()
    )
    key_columns = ("run_id", "route", "paging", "fetch_id")
    return [
        Fetch(dict(zip(key_columns, key)), rows)
        for key, rows in sorted(
            group_by([row for _, row in deduplicated], *key_columns).items()
        )
    ]


def fetches(tables, state=None, **filters):
    return [
        f
        for f in all_fetches(tables)
        if filters.items() <= f.identity.items() and state in (None, f.state)
    ]


def flatten_records(fetch_list):
    return [record for fetch in fetch_list for record in fetch.records]


def deliveries(tables):
    """Group the fetches that use counted pagination by (run_id, route)."""
    grouped = {}
    for fetch in fetches(tables, paging="counted"):
        grouped.setdefault(
            (fetch.identity["run_id"], fetch.identity["route"]), []
        ).append(fetch)
    return grouped


def get_field_names(delivery):
    return {name for item in flatten_records(delivery) for name in item["record"]}


def get_delivery_status(delivery):
    if any(fetch.state != "complete" for fetch in delivery):
        return "fetch_failed"
    if not flatten_records(delivery):
        return "empty"
    return (
        "sound"
        if get_field_names(delivery)
        == set(TABLES[delivery[0].identity["route"]].columns)
        else "schema_mismatch"
    )


def is_in_window(day, start, end):
    return date_of(day) is not None and (
        start is None or end is None or start <= date_of(day) <= end
    )


def find_record_errors(record, table, window):
    for column in table.fields:
        value = fit(record.get(column.name), column.dataType)
        if value is CAST_FAILED:
            yield column.name, "misfit"
        elif value is None and not column.nullable:
            yield column.name, "required_null"
        elif column.name == table.day_column and not is_in_window(value, *window):
            yield column.name, "outside_window"


def get_run_window(tables, run_id):
    return tables.runs[run_id]["dt_start"], tables.runs[run_id]["dt_end"]


def loadable(tables, delivery, window=None):
    run_id = delivery[0].identity["run_id"]
    table = TABLES[delivery[0].identity["route"]]
    return [
        tables.lineage(run_id)
        | {
            column.name: fit(item["record"].get(column.name), column.dataType)
            for column in table.fields
        }
        for item in flatten_records(delivery)
        if not any(
            find_record_errors(
                item["record"], table, window or get_run_window(tables, run_id)
            )
        )
    ]


def sound(tables, table):
    return {
        run_id: delivery
        for (run_id, route), delivery in deliveries(tables).items()
        if route == table.name and get_delivery_status(delivery) == "sound"
    }


def apply_delivery(tables, rows, delivery):
    """Load a valid delivery and return the resulting table rows and the number of rows written."""
    run_id = delivery[0].identity["run_id"]
    table = TABLES[delivery[0].identity["route"]]
    new_rows = loadable(
        tables,
        delivery,
        None if rows else (date(2020, 1, 1), tables.runs[run_id]["started_at"].date()),
    )
    if not table.day_column:
        return new_rows, len(new_rows)
    overwritten_days = {row["day"] for row in new_rows}
    return [row for row in rows if row["day"] not in overwritten_days] + new_rows, len(
        new_rows
    )


def _load_table(tables, table):
    rows = [] if table is STOCKS else tables[f"stored_{table.name}"]
    for delivery in sound(tables, table).values():
        rows, _ = apply_delivery(tables, rows, delivery)
    return rows


def load_sales_window(tables):
    return _load_table(tables, SALES)


def load_stocks_backfill(tables):
    return _load_table(tables, STOCKS)


def load_docs_restart(tables):
    return _load_table(tables, DOCS)


def load_products_refresh(tables):
    return _load_table(tables, PRODUCTS)


def load_report_routes(tables):
    rows_by_route = {
        route: [] if route == "stocks" else tables[f"stored_{route}"]
        for route in TABLES
    }
    for run_id in tables.runs:
        status = "loaded"
        for route in TABLES:
            if delivery := deliveries(tables).get((run_id, route)):
                status = (
                    get_delivery_status(delivery).replace("sound", "loaded")
                    if status == "loaded"
                    else "skipped"
                )
                record_count = written_count = None
                if status == "loaded":
                    rows_by_route[route], written_count = apply_delivery(
                        tables, rows_by_route[route], delivery
                    )
                    record_count = len(flatten_records(delivery))
                yield dict(
                    run_id=run_id,
                    route=route,
                    status=status,
                    records=record_count,
                    written=written_count,
                    table_rows=len(rows_by_route[route]),
                )


def _tries(responses):
    """Return the responses a retrying client receives for one page, up to and including the first success."""
    attempts = responses + [{"status": 0, "body": ""}] * 6
    attempts = attempts[: 6 if attempts[2]["status"] in (401, 403) else 3]
    return attempts[
        : next(
            (
                attempt_no
                for attempt_no, response in enumerate(attempts, 1)
                if _is_successful(response)
            ),
            6,
        )
    ]


def fetch_and_load_reports(tables):
    served_responses = []
    request_counts = Counter()
    failure_counts = Counter()
    for fetch in fetches(tables, paging="counted"):
        responses_by_page = group_by(fetch.responses, "page")
        delivery_key = (fetch.identity["run_id"], fetch.identity["route"])
        served_responses.append(
            fetch.responses[0]
            | dict(response_id=-len(served_responses) - 1, status=500)
        )
        for page in count(1):
            attempts = _tries(responses_by_page.get(page, []))
            request_counts[delivery_key] += len(attempts)
            failure_counts[delivery_key] += len(attempts) - _is_successful(attempts[-1])
            if not _is_successful(attempts[-1]):
                break
            served_responses.append(attempts[-1])
            parsed_page = parse_page_body(attempts[-1]["body"], "counted")
            if parsed_page is None or parsed_page[1]:
                break
    for result in load_report_routes(
        tables.replacing("report_pages", served_responses)
    ):
        was_requested = result["status"] != "skipped"
        delivery_key = (result["run_id"], result["route"])
        yield result | dict(
            status=(
                result["status"]
                if result["status"] in ("loaded", "skipped")
                else "failed"
            ),
            requests=request_counts[delivery_key] * was_requested,
            failed_requests=failure_counts[delivery_key] * was_requested,
            written=result["written"] or 0,
        )


def upsert_docs_by_key(tables):
    rows = tables["stored_docs"]
    for delivery in sound(tables, DOCS).values():
        latest_by_key = {row["docref"]: row for row in loadable(tables, delivery)}
        rows = [row for row in rows if row["docref"] not in latest_by_key] + list(
            latest_by_key.values()
        )
    return rows


def check_schema_contract(tables):
    for (run_id, route), delivery in deliveries(tables).items():
        if get_delivery_status(delivery) in ("sound", "schema_mismatch"):
            source = get_field_names(delivery)
            target = set(TABLES[route].columns)
            extra = ",".join(sorted(source - target))
            missing = ",".join(sorted(target - source))
            yield dict(
                run_id=run_id,
                route=route,
                extra_columns=extra,
                missing_columns=missing,
                passes=source == target,
            )


def report_cast_failures(tables):
    for table in ROUTES:
        for run_id, delivery in sound(tables, table).items():
            for item in flatten_records(delivery):
                for name, reason in find_record_errors(
                    item["record"], table, get_run_window(tables, run_id)
                ):
                    yield item | dict(
                        column_name=name,
                        reason=reason,
                        raw_value=to_raw_text(item["record"].get(name)),
                    )


def compute_load_times(responses):
    start = min(row["requested_at"] for row in responses)
    end = max(row["received_at"] for row in responses)
    elapsed = end - start
    seconds = (
        Decimal(elapsed.days * 86400 + elapsed.seconds)
        + Decimal(elapsed.microseconds) / 10**6
    )
    duration = seconds.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    return dict(
        start_utc=start.replace(microsecond=0),
        end_utc=end.replace(microsecond=0),
        duration_seconds=duration,
    )


def delivery_statistics(tables):
    for (run_id, route), delivery in deliveries(tables).items():
        if get_delivery_status(delivery) == "sound":
            counts = dict(
                records_count=len(flatten_records(delivery)),
                pages_count=sum(len(fetch.read) for fetch in delivery),
            )
            times = compute_load_times(
                [row for fetch in delivery for row in fetch.responses]
            )
            yield dict(
                run_id=run_id, source_system="reports", entity=route
            ) | counts | times


def publish_load_statistics(tables):
    failed_run_ids = {
        run_id
        for (run_id, _), delivery in deliveries(tables).items()
        if get_delivery_status(delivery) != "sound"
    }
    for run_id, loads in group_by(delivery_statistics(tables), "run_id").items():
        entities = [
            {
                "entityName": load["entity"],
                "recordsCount": load["records_count"],
                "pagesCount": load["pages_count"],
                "startDateTimeUTC": f"{load['start_utc']:%F %T}",
                "endDateTimeUTC": f"{load['end_utc']:%F %T}",
            }
            for load in loads
        ]
        document = [
            {
                "step": "bronze",
                "bySystem": [
                    {
                        "systemName": "reports",
                        "bySchema": [{"schemaName": "trade", "byEntity": entities}],
                    }
                ],
            }
        ]
        executor_run_id, _, _, business_time = tables.lineage(run_id).values()
        if run_id not in failed_run_ids:
            stats = json.dumps(document, separators=(",", ":"))
            yield dict(
                run_id=run_id,
                created_by=executor_run_id,
                updated_by=executor_run_id,
                business_datetime=f"{business_time:%F %T}",
                stats=stats,
            )


def _group_sales_by_day_and_run(tables):
    """Group valid sales rows by raw ``day`` string, then by the run that delivered them."""
    sales_by_day = {}
    for run_id, delivery in sound(tables, SALES).items():
        for day, rows in group_by(loadable(tables, delivery), "day").items():
            sales_by_day.setdefault(day, {})[run_id] = rows
    return sales_by_day


def sales_restatements(tables):
    for day, runs in _group_sales_by_day_and_run(tables).items():
        for (previous_run_id, before), (run_id, after) in pairwise(runs.items()):
            old_counts, new_counts = (
                Counter(tuple(row[name] for name in SALES.columns) for row in rows)
                for rows in (before, after)
            )
            yield dict(
                day=day,
                run_id=run_id,
                previous_run_id=previous_run_id,
                rows_before=len(before),
                rows_after=len(after),
                rows_added=(new_counts - old_counts).total(),
                rows_removed=(old_counts - new_counts).total(),
                amount_change=(total(after, "sum") or 0) - (total(before, "sum") or 0),
            )


def find_stale_days(tables):
    stored_by_day = {
        day: (None, rows)
        for day, rows in group_by(tables["stored_sales"], "day").items()
    }
    for run_id, delivery in sound(tables, SALES).items():
        incoming_by_day = group_by(loadable(tables, delivery), "day")
        for day, (loaded_run_id, rows) in stored_by_day.items():
            if day not in incoming_by_day and is_in_window(
                day, *get_run_window(tables, run_id)
            ):
                yield dict(
                    run_id=run_id,
                    day=day,
                    loaded_run_id=loaded_run_id,
                    kept_rows=len(rows),
                    kept_amount=total(rows, "sum"),
                )
        stored_by_day |= {day: (run_id, rows) for day, rows in incoming_by_day.items()}


def stream_sales_reload(tables):
    stored_by_day = {
        day: (None, rows)
        for day, rows in group_by(tables["stored_sales"], "day").items()
    }
    stored_by_day |= {
        day: max(runs.items())
        for day, runs in _group_sales_by_day_and_run(tables).items()
    }
    for day, (run_id, rows) in stored_by_day.items():
        yield dict(
            day=day,
            run_id=run_id,
            row_count=len(rows),
            qty=total(rows, "qty"),
            amount=total(rows, "sum"),
        )


def late_document_arrivals(tables):
    seen = {row["docref"] for row in tables["stored_docs"]}
    lag_counts = Counter()
    for delivery in sound(tables, DOCS).values():
        for docref, rows in group_by(loadable(tables, delivery), "docref").items():
            if docref not in seen:
                seen.add(docref)
                lag_counts[
                    (
                        rows[0]["techbusinessdatetime"].date()
                        - min(date_of(row["day"]) for row in rows)
                    ).days
                ] += 1
    for lag, document_count in lag_counts.items():
        share = (
            sum(n for other_lag, n in lag_counts.items() if other_lag <= lag)
            / lag_counts.total()
        )
        yield dict(lag_days=lag, documents=document_count, cumulative_share=share)


def read_paged_source(tables):
    for fetch in fetches(tables, paging="counted"):
        responses_by_page = group_by(fetch.responses, "page")
        result = dict(outcome="unanswered", pages=0, records=0, requests=0, renewals=0)
        for page in count(1):
            attempts = responses_by_page.get(page, []) + [{"status": 0, "body": ""}] * 6
            needs_token_refresh = not any(
                map(_is_successful, attempts[:3])
            ) and attempts[2]["status"] in (401, 403)
            attempts = attempts[: 6 if needs_token_refresh else 3]
            success_index = next(
                (
                    index
                    for index, response in enumerate(attempts)
                    if _is_successful(response)
                ),
                None,
            )
            result["renewals"] += needs_token_refresh
            result["requests"] += (
                len(attempts) if success_index is None else success_index + 1
            )
            if success_index is None:
                break
            parsed_page = parse_page_body(attempts[success_index]["body"], "counted")
            if parsed_page is None:
                result["outcome"] = "malformed"
                break
            result["pages"] += 1
            result["records"] += len(parsed_page[0])
            if parsed_page[1]:
                result["outcome"] = "complete"
                break
        yield fetch.identity | result


def resume_report_fetch(tables):
    for fetch, read_result in zip(
        fetches(tables, paging="counted"), read_paged_source(tables)
    ):
        responses_by_page = group_by(fetch.responses, "page")
        for page in range(1, read_result["pages"] + 1):
            yield fetch.identity | dict(
                page=page,
                start_no=1 if 2 * page <= max(responses_by_page) + 1 else 2,
                requests=responses_by_page[page].index(fetch.answers[page]) + 1,
                records=len(fetch.read[page]),
                body_hash=hashlib.sha256(
                    fetch.answers[page]["body"].encode()
                ).hexdigest(),
                complete=read_result["outcome"] == "complete",
            )


def query_report_service(tables):
    for table in (SALES, STOCKS):
        for item in flatten_records(
            fetches(tables, "complete", paging="counted", route=table.name)
        ):
            values = {
                column.name: fit(item["record"].get(column.name), column.dataType)
                for column in table.fields
            }
            values = {
                name: None if value is CAST_FAILED else value
                for name, value in values.items()
            }
            window = get_run_window(tables, item["run_id"])
            if is_in_window(values["day"], *window):
                yield item | values | dict(
                    zip(
                        ["sent_start", "sent_end"],
                        window if all(window) else [None, None],
                    )
                )


def read_routes_until_empty(tables):
    for run_id, route in {
        (fetch.identity["run_id"], fetch.identity["route"])
        for fetch in fetches(tables, paging="open")
    }:
        route_fetches, complete_fetches = (
            fetches(tables, state, run_id=run_id, route=route, paging="open")
            for state in (None, "complete")
        )
        trailing_pages = [
            fetch.answer(page)
            for fetch in complete_fetches
            for page in fetch.answers
            if page > fetch.at_page
        ]
        yield dict(
            run_id=run_id,
            route=route,
            fetches=len(route_fetches),
            failed_fetches=len(route_fetches) - len(complete_fetches),
            pages=sum(fetch.at_page - 1 for fetch in complete_fetches),
            records=len(flatten_records(complete_fetches)),
            ignored_records=sum(
                len(parsed_page[0]) for parsed_page in trailing_pages if parsed_page
            ),
        )


def extract_docs_to_csv(tables):
    for item in flatten_records(
        fetches(tables, "complete", route="docs", paging="open")
    ):
        yield {
            name: to_raw_text(item["record"].get(name)) or None for name in DOCS.columns
        }


def land_raw_responses(tables):
    for fetch in all_fetches(tables):
        for response in fetch.answers.values():
            body = response["body"].encode()
            yield response | dict(
                body_bytes=len(body), body_sha256=hashlib.sha256(body).hexdigest()
            )


def _infer_type(values):
    values = [value for value in values if value is not None]
    type_checks = {
        "void": not values,
        "bigint": all(
            _parse_integer(value) is not None
            and -(2**63) <= _parse_integer(value) < 2**63
            for value in values
        ),
        "double": all(isinstance(value, RawNumber) for value in values),
        "boolean": all(isinstance(value, bool) for value in values),
    }
    return next(
        (type_name for type_name, matches in type_checks.items() if matches), "string"
    )


def infer_route_schemas(tables):
    records = flatten_records(fetches(tables, "complete", paging="counted"))
    cells = [
        item | dict(field=name, value=value)
        for item in records
        for name, value in item["record"].items()
    ]
    for field_cells in group_by(cells, "run_id", "route", "field").values():
        values = [cell["value"] for cell in field_cells]
        yield field_cells[0] | dict(
            inferred_type=_infer_type(values),
            records=len(values),
            nulls=values.count(None),
        )


def audit_fetch_pages(tables):
    for fetch in fetches(tables, paging="counted"):
        page_totals = [
            parsed_page[2]
            for page in fetch.answers
            if (parsed_page := fetch.answer(page))
        ]
        max_total = max(page_totals, default=None)
        yield fetch.identity | dict(
            responses=len(fetch.responses),
            good_pages=len(page_totals),
            malformed_pages=len(fetch.answers) - len(page_totals),
            min_total=min(page_totals, default=None),
            max_total=max_total,
            missing_pages=(
                None
                if max_total is None
                else len(set(range(1, max_total + 1)) - set(fetch.answers))
            ),
            surplus_pages=(
                None
                if max_total is None
                else sum(page > max_total for page in fetch.answers)
            ),
            total_moved=len(set(page_totals)) > 1,
        )


def find_page_overlaps(tables):
    for fetch in fetches(tables, "complete", route="sales", paging="counted"):
        keyed_items = [
            item | {name: to_raw_text(item["record"].get(name)) for name in SALES.key}
            for item in fetch.records
        ]
        for items in group_by(keyed_items, *SALES.key).values():
            if items[0]["page"] != items[-1]["page"]:
                yield items[0] | dict(
                    first_page=items[0]["page"],
                    last_page=items[-1]["page"],
                    records=len(items),
                )


def stream_fetch_completion(tables):
    for fetch in fetches(tables, paging="counted"):
        yield fetch.identity | dict(
            state=fetch.state, at_page=fetch.at_page, records=len(fetch.records)
        )


def recon_docs_extract(tables):
    def cast_record(record):
        values = {
            column.name: fit(record.get(column.name), column.dataType)
            for column in DOCS.fields
        }
        return {
            name: None if value is CAST_FAILED else value
            for name, value in values.items()
        }

    def normalize(value):
        return strip(value) if isinstance(value, str) else value

    extracted_rows = [
        cast_record(item["record"])
        for item in flatten_records(
            fetches(tables, "complete", route="docs", paging="open")
        )
    ]
    source, target = (
        group_by(
            [
                row
                for row in rows
                if is_in_window(row["day"], date(2025, 3, 1), date(2025, 3, 31))
            ],
            "docref",
        )
        for rows in (extracted_rows, tables["stored_docs"])
    )
    for docref in source.keys() | target.keys():
        source_rows, target_rows = source.get(docref, []), target.get(docref, [])
        finding = dict(
            docref=docref,
            differing_columns=None,
            source_rows=len(source_rows),
            target_rows=len(target_rows),
        )
        if not source_rows or not target_rows:
            yield finding | dict(
                finding="source_only" if source_rows else "target_only"
            )
        elif len(source_rows) + len(target_rows) > 2:
            yield finding | dict(finding="duplicate")
        elif differing_columns := [
            name
            for name in DOCS.columns[1:]
            if normalize(source_rows[0][name]) != normalize(target_rows[0][name])
        ]:
            yield finding | dict(
                finding="differs", differing_columns=",".join(differing_columns)
            )


def rate_quarantined_records(tables):
    for table in ROUTES:
        for run_id, delivery in sound(tables, table).items():
            window = get_run_window(tables, run_id)
            errors_per_record = [
                {
                    reason
                    for _, reason in find_record_errors(item["record"], table, window)
                }
                for item in flatten_records(delivery)
            ]
            quarantined_count = sum(map(bool, errors_per_record))
            counts = {
                reason: sum(reason in errors for errors in errors_per_record)
                for reason in ("misfit", "required_null", "outside_window")
            }
            totals = dict(
                records=len(errors_per_record),
                quarantined=quarantined_count,
                quarantined_share=quarantined_count / len(errors_per_record),
            )
            yield dict(run_id=run_id, route=table.name) | counts | totals


def read_inferred_stocks(tables):
    items = flatten_records(
        fetches(tables, "complete", route="stocks", paging="counted")
    )
    rows = [dict(item) for item in items]
    name_counts = Counter()
    for name in sorted({name for item in items for name in item["record"]}):
        name_counts[name.lower()] += 1
        column = (
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{name_counts[name.lower()]}"
        )
        type_name = _infer_type([item["record"].get(name) for item in items])
        convert = {"bigint": int, "double": float, "boolean": json.loads}.get(
            type_name, str
        )
        for row in rows:
            text = to_raw_text(row["record"].get(name))
            row[column] = None if text is None else convert(text)
    return rows


def _diagnose_days(source_rows, target_rows):
    source = group_by(source_rows, "day")
    target = group_by(target_rows, "day")
    for day in source.keys() | target.keys():
        source_counts, target_counts = (
            Counter(
                tuple(row[name] for name in SALES.columns) for row in side.get(day, [])
            )
            for side in (source, target)
        )
        missing_count = (source_counts - target_counts).total()
        extra_count = (target_counts - source_counts).total()
        conditions = {
            "missing": not target_counts,
            "withdrawn": not source_counts,
            "doubled": source_counts + source_counts <= target_counts,
            "restated": missing_count and extra_count,
            "partial": missing_count,
            "surplus": extra_count,
        }
        counts = dict(
            source_rows=source_counts.total(),
            target_rows=target_counts.total(),
            lacking_rows=missing_count,
            surplus_rows=extra_count,
        )
        yield dict(
            day=day,
            diagnosis=next(
                (diagnosis for diagnosis, matches in conditions.items() if matches),
                "intact",
            ),
        ) | counts


def diagnose_day_loads(tables):
    return _diagnose_days(tables["source_sales"], tables["stored_sales"])


def recon_loaded_sales(tables):
    initial_diagnoses = {
        row["day"]: row["diagnosis"] for row in diagnose_day_loads(tables)
    }
    for row in _diagnose_days(tables["source_sales"], load_sales_window(tables)):
        yield row | dict(
            before_loads=initial_diagnoses.get(row["day"]), after_loads=row["diagnosis"]
        )
