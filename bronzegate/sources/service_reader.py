"""Data source reader for ``service_table``. It runs in Spark's planner and tasks, and depends only on ``clients``."""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import count, islice, product
from tempfile import SpooledTemporaryFile
from typing import Any

import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import datasource as D

from bronzegate.sources.clients import PageClient

SCHEMA = "route string, fetch_id bigint, page int, position int, date date, sent_start date, sent_end date, _record string"
_ARROW_SCHEMA = pa.schema(
    {
        "route": pa.string(),
        "fetch_id": pa.int64(),
        "page": pa.int32(),
        "position": pa.int32(),
    }
    | {
        "date": pa.date32(),
        "sent_start": pa.date32(),
        "sent_end": pa.date32(),
        "_record": pa.string(),
    }
)

# Fetches are planned on the driver, so their number is capped.
MAX_FETCHES = 100_000

# A fetch's records are buffered until its last page arrives. Above this size they spill to the task's local disk.
_MAX_BUFFERED_BYTES = 64 << 20

# Pages are emitted to Spark as a batch once their records reach this many characters.
_MAX_BATCH_CHARS = 1 << 20

_ISO_DATE = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


class FetchOutcomes(AccumulatorParam):
    """Accumulates the latest outcome of each fetch and slice. A retried task only overwrites its own entries."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, acc: dict, updates: dict) -> dict:
        acc.update(updates)
        return acc


class _RawNumber(str):
    """A JSON number preserved as its original text."""


def _tag_json_scalars(value: Any) -> Any:
    """Recursively tag the scalars of a JSON value in the format that ``functions.raw_json`` expects."""
    if isinstance(value, dict):
        return {name: _tag_json_scalars(member) for name, member in value.items()}
    if isinstance(value, list):
        return list(map(_tag_json_scalars, value))
    if isinstance(value, (_RawNumber, bool)):
        return f"|{json.dumps(value) if isinstance(value, bool) else value}|"
    return None if value is None else f"||{value}"


def _parse_page(body: str) -> tuple[list[dict], bool] | None:
    """Return a page's records and whether it is the last page, or None if the body is malformed."""
    envelope = json.loads(body, parse_int=_RawNumber, parse_float=_RawNumber)
    if not isinstance(envelope, dict):
        return None
    records = [] if envelope.get("data") is None else envelope["data"]
    counters = [envelope.get("currentPage"), envelope.get("totalPages")]
    has_counters = all(
        isinstance(number, _RawNumber) and number.lstrip("-").isdigit()
        for number in counters
    )
    if (
        not has_counters
        or not isinstance(records, list)
        or not all(isinstance(record, dict) for record in records)
    ):
        return None
    return records, int(counters[0]) >= int(counters[1])


def _parse_date(day: Any) -> date | None:
    try:
        return (
            date.fromisoformat(day[:10])
            if isinstance(day, str) and _ISO_DATE.match(day)
            else None
        )
    except ValueError:
        return None


def _build_fetch_predicate(
    condition: D.Filter,
) -> Callable[[Mapping[str, Any]], bool] | None:
    """Convert a filter on ``route`` or ``fetch_id`` to a fetch predicate, or return None if it is unsupported."""
    if isinstance(condition, D.Not):
        predicate = _build_fetch_predicate(condition.child)
        return predicate and (lambda fetch: not predicate(fetch))
    if isinstance(condition, (D.EqualTo, D.In)) and condition.attribute in (
        ("route",),
        ("fetch_id",),
    ):
        values = condition.value if isinstance(condition, D.In) else [condition.value]
        return lambda fetch: fetch[condition.attribute[0]] in values
    return None


def _split_date_range(
    start: date, end: date, slice_days: int, selected_dates: Sequence[date] | None
) -> list[tuple[date, date]]:
    """Split a date range into slices of ``slice_days``, keeping only those containing ``selected_dates`` if given."""
    max_offset = (end - start).days
    offsets = (
        range(0, max_offset + 1, slice_days)
        if selected_dates is None
        else [(day - start).days for day in selected_dates]
    )
    slice_offsets = sorted(
        {
            offset - offset % slice_days
            for offset in offsets
            if 0 <= offset <= max_offset
        }
    )
    return [
        (
            start + timedelta(offset),
            start + timedelta(min(offset + slice_days - 1, max_offset)),
        )
        for offset in slice_offsets
    ]


def _to_record_batches(pages: Iterable[list[tuple]]) -> Iterator[pa.RecordBatch]:
    """Convert pages of rows to Arrow record batches, which Spark consumes without per-value conversion."""
    rows, char_count = [], 0
    for page in pages:
        rows += page
        char_count += sum(len(row[-1]) for row in page)
        if char_count >= _MAX_BATCH_CHARS:
            yield pa.record_batch(list(zip(*rows)), schema=_ARROW_SCHEMA)
            rows, char_count = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ARROW_SCHEMA)


class ServiceReader(D.DataSourceReader):
    """Reads ``fetches`` in up to ``connections`` tasks. Each has a ``route``, a ``fetch_id`` and any request context."""

    def __init__(
        self,
        client: PageClient,
        fetches: Sequence[dict[str, Any]],
        day_columns: Mapping[str, str | None],
        connections: int,
        outcomes: Accumulator,
        slice_days: int | None = None,
    ):
        self.client = client
        self.fetches = fetches
        self.day_columns = day_columns
        self.connections = connections
        self.outcomes = outcomes
        self.slice_days = slice_days
        self.windows: list[tuple[date | None, date | None]] = [(None, None)]

    def pushFilters(self, filters: list[D.Filter]) -> list[D.Filter]:
        """Push filters down to the requests. Spark still applies them all, as a service may return extra records."""
        lower_bounds = []
        upper_bounds = []
        selected_dates = None
        one_day = timedelta(1)
        for condition in filters:
            if predicate := _build_fetch_predicate(condition):
                self.fetches = list(filter(predicate, self.fetches))
            match condition:
                case D.EqualTo(("date",), date() as day):
                    lower_bounds.append(day)
                    upper_bounds.append(day)
                case D.In(("date",), days) if any(days):
                    selected_dates = list(filter(None, days))
                    lower_bounds.append(min(selected_dates))
                    upper_bounds.append(max(selected_dates))
                case D.GreaterThanOrEqual(("date",), date() as day):
                    lower_bounds.append(day)
                case D.GreaterThan(("date",), date() as day) if day < date.max:
                    lower_bounds.append(day + one_day)
                case D.LessThanOrEqual(("date",), date() as day):
                    upper_bounds.append(day)
                case D.LessThan(("date",), date() as day) if day > date.min:
                    upper_bounds.append(day - one_day)
        if lower_bounds or upper_bounds or D.IsNotNull(("date",)) in filters:
            self.fetches = [
                fetch for fetch in self.fetches if self.day_columns[fetch["route"]]
            ]
        if lower_bounds and upper_bounds:
            window = max(lower_bounds), min(upper_bounds)
            self.windows = (
                _split_date_range(*window, self.slice_days, selected_dates)
                if self.slice_days
                else [window]
            )
        return filters

    def partitions(self) -> list[D.InputPartition]:
        if (slice_count := len(self.fetches) * len(self.windows)) > MAX_FETCHES:
            raise ValueError(f"more than {MAX_FETCHES} slices of fetches")
        return list(
            map(D.InputPartition, range(max(min(self.connections, slice_count), 1)))
        )

    def read(self, partition: D.InputPartition) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(self._pages(partition))

    def _pages(self, partition: D.InputPartition) -> Iterator[list[tuple]]:
        for fetch, (start, end) in islice(
            product(self.fetches, self.windows), partition.value, None, self.connections
        ):
            slice_start = start if self.slice_days else None
            with SpooledTemporaryFile(_MAX_BUFFERED_BYTES) as buffer:
                outcome, page_count = self._walk(
                    fetch, start, end, lambda rows: pickle.dump(rows, buffer)
                )
                self.outcomes.add(
                    {
                        (fetch["route"], fetch["fetch_id"], slice_start): (
                            outcome,
                            page_count,
                        )
                    }
                )
                buffer.seek(0)
                for _ in range(page_count if outcome == "complete" else 0):
                    yield pickle.load(buffer)

    def _walk(
        self,
        fetch: dict[str, Any],
        start: date | None,
        end: date | None,
        on_page: Callable[[list[tuple]], None],
    ) -> tuple[str, int]:
        """Paginate through a fetch, passing each page's rows to ``on_page``. Return the outcome and end page.

        A slice keeps only records within its own date range, which avoids duplicates if the service returns extras.
        """
        day_column = self.day_columns[fetch["route"]]
        is_slice = self.slice_days and start
        for page in count(1):
            *_, response = self.client.exchanges(
                fetch | {"page": page, "dt_start": start, "dt_end": end}
            )
            if response.cause:
                return "unanswered", page
            if (parsed := _parse_page(response.body)) is None:
                return "malformed", page
            records, is_last = parsed
            page_key = fetch["route"], fetch["fetch_id"], page
            days = [_parse_date(record.get(day_column)) for record in records]
            on_page(
                [
                    (
                        *page_key,
                        position,
                        day,
                        start,
                        end,
                        json.dumps(_tag_json_scalars(record)),
                    )
                    for position, (record, day) in enumerate(zip(records, days), 1)
                    if not is_slice or (day and start <= day <= end)
                ]
            )
            if is_last:
                return "complete", page
