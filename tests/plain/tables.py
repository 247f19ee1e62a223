"""Input tables as lists of dicts, with helpers for parsing and casting individual values."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

LINEAGE_COLUMNS = [
    "techexecutorrunid",
    "techprocessorrunid",
    "techprocessingdatetime",
    "techbusinessdatetime",
]
NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INVALID_JSON = object()
CAST_FAILED = object()

_WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)
        self._rows = {}

    def replacing(self, name, rows):
        """Return a new ``Tables`` for the same folder, with the rows of table ``name`` overridden."""
        overridden = Tables(self.folder)
        overridden._rows[name] = rows
        return overridden

    def __getitem__(self, name):
        if name not in self._rows:
            self._rows[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._rows[name]

    @cached_property
    def runs(self):
        return {
            run["run_id"]: run
            for run in sorted(self["load_runs"], key=lambda run: run["run_id"])
        }

    def lineage(self, run_id, suffix=""):
        run = self.runs[run_id]
        business_time = datetime.fromisoformat(run["business_datetime"]).replace(
            tzinfo=UTC
        )
        values = (
            run["executor_run_id"],
            run["processor_run_id"],
            run["started_at"].replace(microsecond=0),
            business_time,
        )
        return {name + suffix: value for name, value in zip(LINEAGE_COLUMNS, values)}

    def sql(self, query):
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(self.folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return column_names, [dict(zip(column_names, row)) for row in cursor.fetchall()]


def group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[key_columns[0]]
                if len(key_columns) == 1
                else tuple(row[name] for name in key_columns)
            )
        ].append(row)
    return dict(groups)


def total(rows, name):
    values = [row[name] for row in rows if row[name] is not None]
    return sum(values) if values else None


def strip(text):
    return None if text is None else text.strip(_WHITESPACE)


def is_blank(text):
    return strip(text) in (None, "", "-")


def date_of(day):
    try:
        return (
            date.fromisoformat(day[:10])
            if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day or "")
            else None
        )
    except ValueError:
        return None


class RawNumber:
    """A JSON number that preserves its original text."""

    def __init__(self, text):
        self.text = text


def parse(body):
    try:
        return json.loads(
            body, parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
        )
    except ValueError:
        return INVALID_JSON


def to_raw_text(value):
    if isinstance(value, (list, dict)):
        return _to_json_text(value)
    return (
        value.text
        if isinstance(value, RawNumber)
        else json.dumps(value) if isinstance(value, bool) else value
    )


def _to_json_text(value):
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(name)}:{_to_json_text(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    return (
        value.text
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def fit(value, data_type):
    """Cast a JSON value or string to ``data_type``, returning ``CAST_FAILED`` if it cannot be cast."""
    type_name = data_type.simpleString().split("(")[0]
    if value is None or type_name == "boolean":
        return value if value is None or isinstance(value, bool) else CAST_FAILED
    if isinstance(value, (list, dict)):
        return CAST_FAILED
    text = to_raw_text(value)
    if type_name == "string":
        return text
    if type_name == "date":
        return (len(text) == 10 and date_of(text)) or CAST_FAILED
    if type_name == "timestamp":
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return CAST_FAILED
        return timestamp.astimezone(UTC) if timestamp.tzinfo else CAST_FAILED
    if not NUMBER_PATTERN.fullmatch(text):
        return CAST_FAILED
    if type_name == "decimal":
        unscaled = Fraction(text) * 10**data_type.scale
        return (
            Decimal(text)
            if unscaled.denominator == 1 and abs(unscaled) < 10**data_type.precision
            else CAST_FAILED
        )
    limit = 2**31 if type_name == "int" else 2**63
    return (
        int(Fraction(text))
        if Fraction(text).denominator == 1 and -limit <= Fraction(text) < limit
        else CAST_FAILED
    )
