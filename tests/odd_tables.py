"""Generate small input tables covering edge cases. All data is synthetic, and much of it is deliberately malformed."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bronzegate import trade

RUN_IDS = (7, 9, 10, 2**40)
BASE_TIMESTAMP = datetime(2025, 4, 1, 23, 57, tzinfo=UTC)
DAYS = [
    f"2025-{day}T00:00:00.000Z"
    for day in ("02-27", "03-19", "03-20", "03-30", "03-31", "04-01", "04-03")
]
EDGE_CASE_DAYS = [
    "-",
    "",
    "2025-02-30T00:00:00.000Z",
    "2025-03-31",
    "2025-03-31 a/b=c%41'${x}",
    " 2025-03-30",
    "2019-12-31",
    "2025-3-1",
]
TEXTS = [
    "a",
    "b",
    "A",
    "a ",
    "\xa0a",
    "",
    " ",
    "-",
    " - ",
    "007",
    "7",
    'ж,"ї"',
    "x\ty",
    "x\r\ny\\",
    "𝒳|",
    "null",
]
KEYS = ["1", "01", "1 ", "2", "-"]
AMOUNTS = [
    Decimal(text) for text in ("0", "-0.5", "12.5", "0.001", "99999999999999999.999")
]

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
ARROW_TYPES["timestamp"] = pa.timestamp("us", "UTC")

VALID_JSON_VALUES = {
    "string": [
        '"a"',
        '"b "',
        '""',
        '"-"',
        '"\\u0436\\"|"',
        '"x,\\ty"',
        "12.50",
        "true",
        '"1e3"',
    ],
    "int": ["1", "-0", '"2"', "3.00", '"007"', "2147483647"],
    "bigint": ["1", "2", '"3"', "9223372036854775807"],
    "decimal": ["1", "12.50", '"12.5"', "-0.100000", "1234567890123456.7"],
    "boolean": ["true", "false"],
    "date": ['"2025-04-01"', '"2025-05-01"', '"2024-02-29"'],
    "timestamp": [
        '"2025-03-01T10:00:00.000+0000"',
        '"2025-03-01T12:00:00+02:00"',
        '"2025-03-02T00:00:00.5Z"',
    ],
}
INVALID_JSON_VALUES = {
    "string": ['{"k":[1.50,"v",null]}', "[]"],
    "int": ['"-"', "1.5", "2147483648", "1e1", '" 1"', '"1\\n"', "true", '""'],
    "bigint": ["9223372036854775808", '"1,0"', '"+1"', "[1]"],
    "decimal": ['"1 2,5"', "0.0001", "1E2", "1" * 40, '".5"'],
    "boolean": ['"n/a"', "1"],
    "date": ['"2025-02-30"', '"2025-4-1"', "20250401"],
    "timestamp": ['"2025-03-01T10:00:00"', '"2025-03-01"', '"2025-03-01T25:00:00Z"'],
}
MALFORMED_JSON_BODIES = [
    "",
    "<html>",
    '{"data":[',
    "{'data':[]}",
    '{"data":[]} x',
    '{"data":[NaN]}',
    '{"data":["\t"]}',
]


def _parse_arrow_schema(ddl):
    return pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in (column.split() for column in ddl.split(", "))
        ]
    )


def _get_type_name(field):
    return field.dataType.simpleString().split("(")[0]


class EdgeCaseGenerator(random.Random):
    def sometimes(self, probability):
        return self.random() < probability

    def value(self, field):
        if field.nullable and self.sometimes(0.08):
            return None
        if field.name == "day":
            return self.choice(EDGE_CASE_DAYS if self.sometimes(0.15) else DAYS)
        if field.name.endswith("ref"):
            return self.choice(KEYS)
        choices = {"string": TEXTS, "int": [1, -2, 2**31 - 1], "bigint": [1, 2, 2**40]}
        choices |= {
            "decimal": AMOUNTS if field.name == "sum" else AMOUNTS[:3],
            "boolean": [True, False],
        }
        choices["timestamp"] = [
            BASE_TIMESTAMP + timedelta(hours=hours) for hours in range(3)
        ]
        return self.choice(choices[_get_type_name(field)])

    def row(self, fields):
        return {field.name: self.value(field) for field in fields}

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def edited(self, row, fields):
        return row | self.row([self.choice(fields)])

    def runs(self):
        windows = [
            (date(2025, 3, 30), date(2025, 4, 1)),
            (None, date(2025, 3, 1)),
            (date(2025, 3, 19), date(2025, 4, 3)),
        ]
        windows.append(
            (date(2025, 3, 31), date(2025, 3, 30))
            if self.sometimes(0.3)
            else (date(2025, 3, 20), date(2025, 3, 31))
        )
        business_datetimes = [
            "2025-03-31",
            "2025-04-04",
            "2025-04-01 18:30:00",
            "2025-04-05",
        ]
        return [
            {
                "run_id": run_id,
                "executor_run_id": f"exec-{run_id}",
                "processor_run_id": f"proc-{run_id}",
                "started_at": BASE_TIMESTAMP
                + timedelta(days=run_index, microseconds=999_999),
                "business_datetime": business_datetimes[run_index],
                "dt_start": windows[run_index][0],
                "dt_end": windows[run_index][1],
            }
            for run_index, run_id in enumerate(RUN_IDS)
        ][::-1]

    def source_of(self, stored_rows):
        fields = [
            StructField(field.name, field.dataType) for field in trade.SALES.fields
        ]
        rows = []
        for row in stored_rows:
            keep_unchanged = row["day"] == DAYS[0]
            if keep_unchanged or self.sometimes(0.9):
                rows.append(
                    row
                    if keep_unchanged or self.sometimes(0.6)
                    else self.edited(row, fields)
                )
        return [row for row in rows if row["day"] != DAYS[1]]

    def staff(self):
        names = [f"name {number}" for number in range(40)]
        rows = [
            self.row(trade.EMP.schema)
            | {
                "empref": f"{index:02}",
                "salerepname": name,
                "supervisorname": names[index - 1],
            }
            for index, name in enumerate(names)
        ]
        for row in self.sample(rows, 7):
            row["supervisorname"] = self.choice(
                [None, " - ", "nobody", row["salerepname"], self.choice(names)]
            )
        return rows + [
            self.row(trade.EMP.schema) | {"salerepname": self.choice(names)}
            for _ in range(4)
        ]

    def snapshots(self, fields, run_ids):
        key_field, *value_fields = fields
        state = {str(number): self.row(value_fields) for number in range(60)}
        rows = []
        for run_id in run_ids:
            for key in self.sample(sorted(state), 14):
                state[key + self.choice(["0", " "])] = state.pop(key)
            for key in self.sample(sorted(state), 20):
                state[key] = self.edited(state[key], value_fields)
            for key, values in state.items():
                row = {
                    "run_id": run_id,
                    key_field.name: None if self.sometimes(0.03) else key,
                    **values,
                }
                if self.sometimes(0.85):
                    rows += (
                        [row, self.edited(row, value_fields)]
                        if self.sometimes(0.12)
                        else [row]
                    )
        # Shift text between adjacent columns, a change that comparing concatenated values would miss.
        string_columns = [
            field.name for field in value_fields if _get_type_name(field) == "string"
        ][1:3]
        base_row = self.row(value_fields) | {key_field.name: "slipped"}
        for run_id, values in zip(
            run_ids, [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc")]
        ):
            rows.append(
                base_row | {"run_id": run_id} | dict(zip(string_columns, values))
            )
        return self.with_repeats(rows)

    def record(self, fields, invalid_rate, **overrides):
        members = {}
        for field in fields:
            if self.sometimes(invalid_rate):
                members[field.name] = self.choice(
                    [*INVALID_JSON_VALUES[_get_type_name(field)], "null"]
                )
            elif field.name == "day":
                members[field.name] = json.dumps(self.value(field))
            else:
                members[field.name] = (
                    "null"
                    if field.nullable and self.sometimes(0.1)
                    else self.choice(VALID_JSON_VALUES[_get_type_name(field)])
                )
        return {
            name: text
            for name, text in (members | overrides).items()
            if text is not None
        }

    def json_object(self, members):
        items = [
            f"{json.dumps(name)}{self.choice([':', ' : '])}{text}"
            for name, text in members.items()
        ]
        self.shuffle(items)
        return "{" + self.choice([",", ",\n"]).join(items) + "}"

    def page_bodies(self, table, paging, fault):
        """Return the response body for each page of a fetch, with ``None`` for a missing response."""
        page_count = self.randint(2, 4)
        bodies = []
        for page in range(1, page_count + 2):
            records = [
                self.record(table.fields, 0.3 / len(table.fields))
                for _ in range(self.choice([0, 3, 6, 6]))
            ]
            for record in records[1:2]:
                del record[self.choice(list(record))]
            if fault == "renamed":
                records = [
                    {name.replace("id", "ID"): text for name, text in record.items()}
                    for record in records
                ]
            if bodies and records and bodies[-1][1]:
                records[0] = bodies[-1][1][-1]
            data = (
                "["
                + ",".join(map(self.json_object, [] if fault == "empty" else records))
                + "]"
            )
            if paging == "open":
                variants = (
                    ["[]", " {\n} ", "null", '{"data":[]}']
                    if page == page_count
                    else [data, f'{{"data":{data}}}']
                )
                bodies.append((self.choice(variants), records))
                continue
            total_pages = (
                page_count - 1
                if page < page_count - 1 and self.sometimes(0.5)
                else page_count
            )
            members = {
                "currentPage": str(page),
                "totalPages": str(total_pages),
                "note": '{"data":"x"}',
                "data": data,
            }
            if data == "[]" and self.sometimes(0.6):
                members["data"] = "null"
            bodies.append((self.json_object(members), records))
        bodies = [body for body, _ in bodies]
        if fault == "gap":
            bodies[self.randrange(page_count)] = None
        if fault == "malformed":
            invalid_counters = [
                '"currentPage":"1","totalPages":9',
                '"currentPage":1,"totalPages":9.0',
                '"totalPages":9',
            ]
            invalid_bodies = [
                '{"data":{},"currentPage":1,"totalPages":9}',
                '{"data":[1],"currentPage":1,"totalPages":9}',
                "7",
            ]
            invalid_bodies += (
                [f'{{"data":[],{pair}}}' for pair in invalid_counters]
                if paging == "counted"
                else ['{"data":null}', '{"x":1}']
            )
            bodies[self.randrange(page_count)] = self.choice(invalid_bodies)
        return bodies

    def report_pages(self):
        rows = []
        faults = [None] * 14 + ["gap", "malformed", "renamed", "empty"]
        for run_index, run_id in enumerate(RUN_IDS):
            for table in trade.ROUTES:
                route_fault = self.choice(faults)
                fetches = [
                    ("counted", 1, route_fault),
                    (
                        "counted",
                        2**35,
                        route_fault if route_fault in ("renamed", "empty") else None,
                    ),
                ]
                if table.name in ("docs", "emp") and run_index % 2:
                    fetches += [
                        ("open", number, self.choice([None, None, "gap", "malformed"]))
                        for number in range(1, 5)
                    ]
                for paging, fetch_id, fault in fetches if self.sometimes(0.9) else []:
                    for page, body in enumerate(
                        self.page_bodies(table, paging, fault), start=1
                    ):
                        failures = [
                            (0, ""),
                            (401, "{}"),
                            (403, "[]"),
                            (500, body or "{}"),
                            (200, self.choice(MALFORMED_JSON_BODIES)),
                        ]
                        responses = self.choices(
                            failures, k=self.choice([0] * 10 + [1, 2, 3, 3, 6])
                        )
                        responses += (
                            []
                            if body is None
                            else [(200, body)] + [(200, "[]")] * self.sometimes(0.1)
                        )
                        for attempt, (status, text) in enumerate(responses, start=1):
                            page_key = {
                                "run_id": run_id,
                                "route": table.name,
                                "paging": paging,
                                "fetch_id": fetch_id,
                                "page": page,
                            }
                            rows.append(
                                page_key
                                | self.exchange(
                                    len(rows), run_index, attempt, status, text
                                )
                            )
        return self.with_repeats(rows)

    def exchange(self, response_index, run_index, attempt, status, body):
        requested_at = BASE_TIMESTAMP + timedelta(
            days=run_index,
            seconds=response_index % 400,
            microseconds=self.choice([0, 5_000, 999_999]),
        )
        received_at = requested_at + timedelta(
            microseconds=self.choice([5_000, 15_000, 60_000_000])
        )
        timestamps = {"requested_at": requested_at, "received_at": received_at}
        return {
            "response_id": 2**33 + response_index,
            "attempt": attempt,
            "status": status,
            "body": body,
        } | timestamps

    def entity_list(self, entity):
        records = [
            self.record(entity.fields, 0.01, **{entity.key[0]: json.dumps(key)})
            for key in self.sample(["1", "2", "2 ", "ж"], self.choice([0, 2, 3, 4, 4]))
        ]
        if self.sometimes(0.6):
            constant_values = {
                field.name: VALID_JSON_VALUES[_get_type_name(field)][0]
                for field in entity.fields
                if field.name != entity.key[0]
            }
            records = [record | constant_values for record in records]
        elements = [self.json_object(record) for record in records]
        if records and self.sometimes(0.25):
            name = self.choice(entity.fields).name
            renamed = {
                field.lower() if field == name else field: text
                for field, text in records[0].items()
            }
            invalid_records = [
                records[0],
                renamed,
                records[0] | {"Notes": "null"},
                records[0] | {entity.key[0]: "null"},
            ]
            elements.append(
                self.choice(
                    [*map(self.json_object, invalid_records), "null", '"{}"', "[]"]
                )
            )
        body = "[" + ",".join(elements) + "]"
        for key in reversed(entity.path):
            body = self.json_object({key: body, "other": "[1]"})
        return body

    def crm_responses(self):
        rows = []
        wrong_shape_bodies = [
            '{"value":"[]","d":[],"result":{"data":{"rows":{}}}}',
            '{"Value":[]}',
            '[{"value":[]}]',
            "null",
        ]
        for run_index, run_id in enumerate(RUN_IDS):
            for tenant_id in (*range(7), 2**40):
                for entity in trade.ENTITIES:
                    bodies = self.choices(
                        MALFORMED_JSON_BODIES + wrong_shape_bodies,
                        k=self.choice([0] * 6 + [1, 2, 3]),
                    )
                    bodies += [
                        self.entity_list(entity)
                        for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2]))
                    ]
                    name = entity.name if self.sometimes(0.95) else entity.name.lower()
                    for attempt, body in enumerate(bodies, start=1):
                        exchange = self.exchange(
                            len(rows),
                            run_index,
                            attempt - self.sometimes(0.2) or 1,
                            self.choice([200, 500]),
                            body,
                        )
                        rows.append(
                            {"run_id": run_id, "tenant_id": tenant_id, "entity": name}
                            | exchange
                        )
        self.shuffle(rows)
        return rows

    def export_lines(self):
        numbers = [
            "1",
            "01",
            "1.0",
            "-0",
            "0",
            "12.50",
            " 12.5\xa0",
            "",
            "1" * 25,
            "1" * 24 + "2",
        ]
        value_pools = [
            numbers,
            numbers[:2],
            ["TRUE", "false", ""],
            [""],
            [*numbers, "-", "a", "A", 'q"', "x,y", "x\ty", "1e3"],
        ]
        rows = []
        for entity, key_columns in [*trade.EXPORT_KEYS.items(), ("ignored", ("id",))]:
            value_columns = ["qty", "sum", "liters", "a.b`c", "Name ", "name"]
            column_pools = {
                name: self.choice(value_pools) for name in value_columns
            } | {name: ["", "1", "2", " 2", "x"] for name in key_columns}
            column_pools |= {
                "_": ["r"],
                "TechExecutorRunID": ["9"],
                "extra": ["e"],
                key_columns[0]: ["", *map(str, range(25))],
            }
            base_rows = [
                {name: self.choice(values) for name, values in column_pools.items()}
                for _ in range(16)
            ]
            headers = {
                "source": ["_", *key_columns, *value_columns],
                "target": [
                    "TechExecutorRunID",
                    *value_columns[:0:-1],
                    *key_columns,
                    "extra",
                ],
            }
            for side, header in list(headers.items())[: 1 if entity == "emp" else 2]:
                separator = self.choice(",\t")
                for chunk in (base_rows[:10], base_rows[10:], []):
                    data_rows = [
                        [
                            (
                                self.choice(column_pools[name])
                                if self.sometimes(0.15)
                                else row[name]
                            )
                            for name in header
                        ]
                        for row in chunk
                    ]
                    lines = [
                        self.csv_line(fields, separator)
                        for fields in [header, *data_rows]
                    ]
                    lines += self.sample(
                        ["", lines[-1] + separator, lines[-1] + separator + '"open'],
                        2 * bool(chunk),
                    )
                    file_metadata = {
                        "file_id": 2**35 + len(rows),
                        "entity": entity,
                        "side": side,
                        "sep": separator,
                    }
                    rows += [
                        file_metadata | {"line_no": line_no, "line": line}
                        for line_no, line in enumerate(lines, start=1)
                    ]
        self.shuffle(rows)
        return rows

    def csv_line(self, fields, separator):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            delimiter=separator,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")


OWNER_FIELDS = [
    StructField(name, data_type)
    for name, data_type in {
        "id": StringType(),
        "isdeleted": BooleanType(),
        "name": StringType(),
        "createddate": TimestampType(),
        "createdbyid": StringType(),
        "lastmodifieddate": TimestampType(),
        "systemmodstamp": TimestampType(),
        "productref": StringType(),
        "country": StringType(),
        "ownerref": StringType(),
        "direction": StringType(),
        "currentcycle": BooleanType(),
        "division": StringType(),
    }.items()
]

EXCHANGE_COLUMNS = "attempt int, status int, requested_at timestamp, received_at timestamp, body string"


def write_edge_case_tables(output_dir, seed):
    generator = EdgeCaseGenerator(seed)

    def write_parquet(name, rows, schema):
        if isinstance(schema, str):
            schema = _parse_arrow_schema(schema)
        else:
            schema = to_arrow_schema(
                StructType(
                    [StructField(field.name, field.dataType) for field in schema]
                )
            )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    write_parquet(
        "load_runs",
        generator.runs(),
        "run_id bigint, executor_run_id string, processor_run_id string, started_at timestamp, "
        "business_datetime string, dt_start date, dt_end date",
    )
    stored_tables = {trade.EMP: generator.with_repeats(generator.staff())}
    for table, row_count in (
        (trade.SALES, 300),
        (trade.DOCS, 12),
        (trade.BUYERS, 3),
        (trade.PRODUCTS, 3),
    ):
        stored_tables[table] = generator.with_repeats(
            [generator.row(table.schema) for _ in range(row_count)]
        )
    for table, rows in stored_tables.items():
        write_parquet(f"stored_{table.name}", rows, table.schema)
    write_parquet(
        "source_sales",
        generator.source_of(stored_tables[trade.SALES]),
        trade.SALES.fields,
    )
    run_id_field = StructField("run_id", LongType())
    outlets = generator.snapshots(trade.OUTLETS.fields, RUN_IDS)
    for row in outlets:
        if row["outletref"] and row["outletuniqueref"] in ("1", "01", "2"):
            row["outletuniqueref"] = "shop " + row["outletref"][:2].strip()
    write_parquet("outlet_snapshots", outlets, [run_id_field, *trade.OUTLETS.fields])
    write_parquet(
        "owner_snapshots",
        generator.snapshots(OWNER_FIELDS, [RUN_IDS[0], *RUN_IDS[2:]]),
        [run_id_field, *OWNER_FIELDS],
    )
    write_parquet(
        "report_pages",
        generator.report_pages(),
        "response_id bigint, run_id bigint, route string, paging string, fetch_id bigint, page int, "
        + EXCHANGE_COLUMNS,
    )
    write_parquet(
        "crm_responses",
        generator.crm_responses(),
        "response_id bigint, run_id bigint, tenant_id bigint, entity string, "
        + EXCHANGE_COLUMNS,
    )
    write_parquet(
        "export_lines",
        generator.export_lines(),
        "file_id bigint, line_no int, entity string, side string, sep string, line string",
    )
