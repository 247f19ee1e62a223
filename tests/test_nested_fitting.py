"""Tests for casting and loading nested JSON records. All data is synthetic, and much of it is deliberately corrupted."""

import json
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import from_json, inline_outer
from pyspark.sql.types import DataType

from bronzegate.declarations import Declaration, Entity, optional_field, required_field
from bronzegate.functions.raw_json import tag_scalars
from bronzegate.operators.records import explode_problems, cast_records
from bronzegate.plans.entity_sync import EntitySync
from bronzegate.plans.route_load import RouteLoader
from bronzegate.sources.entity_responses import find_invalid_values
from tests.helpers import bag, frame, night, records
from tests.landed import make_responses_df, make_page_response, responses
from tests.plain.nested import cast_nested
from tests.plain.tables import parse

ORDER_SCHEMA = (
    "struct<party: struct<id: bigint NOT NULL, `a.b`: string>, lines: array<struct<qty: int, sum: decimal(24,2)>>, "
    "flags: map<string, array<boolean>>, value: date, problems: string>"
)
JUNK_VALUES = [
    None,
    7,
    1.5,
    "7",
    "",
    "null",
    "[1]",
    '{"id":1}',
    "|7|",
    True,
    [],
    {},
    [None],
    [[2]],
    {"z": "|", "id": 1},
]


def corrupt_value(value, rng):
    """Return the value with random parts replaced, dropped or added, and its object keys shuffled."""
    if rng.random() < 0.05:
        return rng.choice(JUNK_VALUES)
    if isinstance(value, list):
        return [corrupt_value(element, rng) for element in value]
    if not isinstance(value, dict):
        return value
    members = [
        (name, corrupt_value(member, rng))
        for name, member in value.items()
        if rng.random() > 0.05
    ]
    members += [(rng.choice(["ID", "note"]), rng.choice(JUNK_VALUES))] * (
        rng.random() < 0.05
    )
    return dict(rng.sample(members, len(members)))


def test_casting_corrupted_values_matches_python_reference(spark):
    field = required_field("order", DataType.fromDDL(ORDER_SCHEMA))
    rng = random.Random(0)
    lines = [{"qty": 2, "sum": 12345678901234567890}, {"qty": "3", "sum": 0.5}]
    valid_order = {
        "party": {"id": 1, "a.b": "{ж"},
        "lines": lines,
        "flags": {"x": [True], "y": []},
        "value": "2025-04-01",
    }
    payloads = [
        json.dumps(value)
        for value in [
            *JUNK_VALUES,
            *(corrupt_value(valid_order, rng) for _ in range(600)),
        ]
    ]
    payloads.append('{"party":{"id":"-","id":2},"problems":1.50}')
    bodies_df = frame(
        spark, [(f'{{"order":{payload}}}',) for payload in payloads], "body string"
    ).repartition(2)
    raw_df = bodies_df.withColumn(
        "record", from_json(tag_scalars("body"), "order string")
    )
    reason_counts = Counter()
    for row in cast_records(raw_df, Declaration("orders", (field,), key=())).collect():
        problems = []
        value = cast_nested(
            parse(row.body)["order"], field.dataType, "order", False, problems
        )
        assert (
            row.asDict(recursive=True)["order"],
            list(map(tuple, row.problems)),
        ) == (value, problems), row.body
        reason_counts.update([reason for _, reason, _ in problems] or ["sound"])
    assert len(reason_counts) == 4 and min(reason_counts.values()) > 20


def test_load_resolves_nested_fields_by_name_and_quarantines_with_field_paths(
    spark, lake
):
    def make_declaration(line_ddl):
        fields = required_field("day"), optional_field(
            "lines", DataType.fromDDL(f"array<struct<{line_ddl}>>")
        )
        return Declaration("orders", fields, key=(), day_column="day")

    first_batch = [{"day": "2025-04-01", "lines": [{"qty": 2, "id": 1}]}]
    first_batch.append(
        {"day": "2025-04-01", "lines": [{"id": 3, "qty": 1}, {"qty": 1.5, "sum": 4}]}
    )
    second_batch = [
        {"day": "2025-04-02", "lines": [{"sum": 0.25, "qty": 6, "id": 5}]},
        {"day": "2025-04-02", "lines": None},
    ]
    pages_df = make_responses_df(
        spark,
        make_page_response(1, 1, "orders", first_batch),
        make_page_response(2, 2, "orders", second_batch),
    )
    for run_id, line_ddl in enumerate(
        ["id: int NOT NULL, qty: int", "id: int NOT NULL, sum: decimal(9,2), qty: int"],
        1,
    ):
        RouteLoader(lake.reopened(), pages_df, [make_declaration(line_ddl)]).load(
            night(run_id)
        ).raise_for_failures()

    stored_df = lake.table("orders").read().select(inline_outer("lines"))
    assert bag(stored_df, "id", "qty", "sum") == Counter(
        [(1, 2, None), (5, 6, Decimal("0.25")), (None, None, None)]
    )
    assert bag(
        explode_problems(lake.table("orders_quarantine").read()),
        "column_name",
        "reason",
        "raw_value",
    ) == Counter(
        [
            ("lines[1].id", "required_null", None),
            ("lines[1].qty", "misfit", "1.5"),
            ("lines[1].sum", "undeclared", "4"),
        ]
    )


def test_sync_detects_nested_changes_and_rejects_response_with_nested_type_mismatch(
    spark, lake
):
    column_types = {"Id": "string", "Home": "struct<City: string, Zip: int>"}
    config = {"load_type": "full", "api_response_path": "value", "primary_key": ["Id"]}
    config["spark_schema"] = {
        name: {"type": data_type, "nullable": True}
        for name, data_type in column_types.items()
    }
    entity = Entity.from_config("Client", config)
    homes = [(1, tenant_id, {"City": "A", "Zip": 1}) for tenant_id in (1, 2, 3)]
    homes += [
        (2, 1, {"Zip": 1, "City": "A"}),
        (2, 2, {"City": "A", "Zip": 2}),
        (2, 3, {"City": "A", "Zip": "-"}),
    ]
    responses_df = responses(
        spark,
        *[
            (*run_and_tenant, "Client", {"value": [{"Id": "a", "Home": home}]})
            for *run_and_tenant, home in homes
        ],
    )
    sync = EntitySync(lake, responses_df, [entity])
    for run_id in (1, 2):
        sync.run(night(run_id))
    assert bag(
        sync.outcomes().filter("run_id = 2"), "tenant_id", "status", "updated"
    ) == Counter([(1, "synced", 0), (2, "synced", 1), (3, "bad_value", None)])
    assert [
        (row["path"], row["raw_value"])
        for row in records(find_invalid_values(responses_df, entity))
    ] == [("$.value[0].Home.Zip", "-")]
