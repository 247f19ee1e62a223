"""Tests for the CRM entity sync: configuration, failure isolation and statistics."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, DecimalType, StructType

from bronzegate.declarations import (
    Entity,
    entities_from_config,
    optional_field,
    required_field,
)
from bronzegate.errors import IncompatibleSchemaChangeError, RunFailedError
from bronzegate.operators.scopes import TemplateScope
from bronzegate.plans.entity_sync import EntitySync
from bronzegate.sources.entity_responses import validate_snapshots, read_elements
from bronzegate.storage.scratch import materialize
from tests.helpers import bag, files_of, frame, night, records
from tests.landed import responses

CONFIG = {
    "load_type": "full",
    "api_response_path": "d|rows",
    "primary_key": ["Id"],
    "spark_schema": {
        "Id": {"data_type": "StringType", "nullable": False},
        "Price": {
            "data_type": "DecimalType",
            "data_type_config": {"precision": 9, "scale": 2},
            "nullable": True,
        },
    },
}
PRICE = Entity.from_config("Price", CONFIG)
REGION = Entity("Region", ("value",), (required_field("Id"),), ("Id",))


def test_entity_is_parsed_from_config():
    assert PRICE == Entity(
        "Price",
        ("d", "rows"),
        (required_field("Id"), optional_field("Price", DecimalType(9, 2))),
        ("Id",),
    )


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"load_type": "incremental"}, "only full loads"),
        ({"primary_key": ["Other"]}, "must be declared"),
        (
            {"spark_schema": {"Id": {"data_type": "ArrayType", "nullable": True}}},
            "unsupported type",
        ),
    ],
)
def test_invalid_config_is_rejected(change, reason):
    with pytest.raises(ValueError, match=reason):
        Entity.from_config("Price", CONFIG | change)


def test_rejected_snapshots_are_reported_together_without_blocking_valid_ones(
    spark, lake
):
    responses_df = responses(
        spark,
        (1, 1, "Price", {"d": {"rows": [{"Id": "a", "Price": 1.5}]}}),
        (
            1,
            2,
            "Price",
            {"d": {"rows": [{"Id": "a", "Price": 1}, {"Id": "b", "Price": "n/a"}]}},
        ),
        (1, 1, "Region", {"error": "signed out"}),
    )
    report = EntitySync(lake, responses_df, [PRICE, REGION]).run(night(1))
    with pytest.raises(RunFailedError) as exc_info:
        report.raise_for_failures()
    assert exc_info.value.failures == [
        "Price: bad_value for 1 tenants",
        "Region: fetch_failed for 1 tenants",
    ]
    assert bag(lake.table("price").read(), "tenant_id", "id") == {(1, "a"): 1}
    (stats_row,) = records(lake.table("sync_statistics").read())
    (entity_stats,) = json.loads(stats_row["stats"])[0]["bySystem"][0]["bySchema"][0][
        "byEntity"
    ]
    assert (entity_stats["entityName"], entity_stats["recordsCount"]) == (
        "Price",
        1,
    ) and entity_stats["targetDataVolumeMB"] > 0


def test_entity_error_is_raised_after_other_entities_are_synced(spark, lake):
    lake.table("price").declare(StructType([optional_field("price", BooleanType())]))
    responses_df = responses(
        spark,
        (1, 1, "Price", {"d": {"rows": []}}),
        (1, 1, "Region", {"value": [{"Id": "north"}]}),
    )
    with pytest.raises(IncompatibleSchemaChangeError):
        EntitySync(lake, responses_df, [PRICE, REGION]).run(night(1))
    assert bag(lake.table("region").read(), "id") == Counter([("north",)])


def test_rerun_preserves_counts_and_rewrites_only_the_affected_tenant_bucket(
    spark, lake
):
    initial_responses = [
        (1, tenant, "Region", {"value": [{"Id": "north"}]}) for tenant in range(20)
    ]
    responses_df = responses(
        spark, *initial_responses, (2, 3, "Region", {"value": [{"Id": "south"}]})
    )
    bucketed_entity = replace(REGION, tenant_buckets=8)
    EntitySync(lake, responses_df, [bucketed_entity]).run(night(1))
    files_before = files_of(lake.table("region"))
    for _ in range(2):
        sync = EntitySync(lake.reopened(), responses_df, [bucketed_entity])
        sync.run(night(2))
    assert bag(
        sync.outcomes().filter("run_id = 2"), "tenant_id", "inserted", "deleted"
    ) == {(3, 1, 1): 1}
    assert (
        len(files_before) > 4
        and len(files_before - files_of(sync.feeds[0].tables.current)) == 1
    )


def test_body_is_parsed_once_without_precision_loss_and_is_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    entity = replace(
        PRICE,
        fields=(required_field("Id"), optional_field("Price", DecimalType(24, 2))),
    )
    body = '{"d":{"rows":[{"Id":"x","Id":12.50,"Price":12345678901234567890.12}]}}'
    responses_df = responses(session, (1, 1, "Price", None)).withColumn(
        "body", lit(body)
    )
    elements_df = read_elements(materialize(responses_df, "responses"), entity)
    assert bag(elements_df, "id", "price") == {
        ("12.50", Decimal("12345678901234567890.12")): 1
    }

    node, shuffle_schemas, parse_count = (
        validate_snapshots(elements_df, entity)._jdf.queryExecution().executedPlan(),
        "",
        0,
    )
    while node.children().nonEmpty():
        shuffle_schemas += (
            node.schema().catalogString() if node.nodeName() == "Exchange" else ""
        )
        parse_count = parse_count + node.simpleString(100).count("parseJson")
        node = node.children().head()
    assert (
        parse_count == 1
        and "place" in shuffle_schemas
        and not any(token in shuffle_schemas for token in ("array", "variant", "body"))
    )


def test_configured_scope_applies_only_with_parameters_and_is_not_widened_by_or_clause(
    spark, lake
):
    entity = Entity.from_config(
        "Price",
        CONFIG | {"filter_pattern": "Id = '{id}' OR array_contains({more}, Id)"},
    )

    def build_price_body(price, ids="abc"):
        return {"d": {"rows": [{"Id": record_id, "Price": price} for record_id in ids]}}

    snapshots = [
        (1, 1, build_price_body(1)),
        (1, 2, build_price_body(1)),
        (2, 1, build_price_body(2, "acd")),
        (2, 2, build_price_body("n/a")),
    ]
    sync = EntitySync(
        lake,
        responses(
            spark,
            *[(run_id, tenant, "Price", body) for run_id, tenant, body in snapshots]
        ),
        [entity],
    )
    sync.run(night(1))
    sync.run(night(2), {"Price": {"id": "a", "more": ["b"]}})
    assert bag(
        lake.table("price").read(), "tenant_id", "id", "price", "techexecutorrunid"
    ) == Counter(
        [
            (1, "a", 2, "exec-2"),
            (1, "c", 1, "exec-1"),
            *[(2, record_id, 1, "exec-1") for record_id in "abc"],
        ]
    )
    assert bag(lake.table("price_quarantine").read(), "_reason", "id") == Counter(
        ("OutOfScope", record_id) for record_id in "cd"
    )
    with pytest.raises(ValueError, match="no such entities"):
        sync.run(night(3), {"price": {"id": "a"}})


def test_scope_parameters_are_safe_from_sql_injection(spark):
    values = [
        "x' OR '1'='1",
        "back\\",
        "\\' OR true --",
        "${spark.app.name}",
        "{name}",
        ":name",
        'say "x"',
        "plain",
    ]
    df = frame(
        spark,
        [(value, date(2025, 4, 1)) for value in [*values, None]],
        "name string, day date",
    )
    for value in values:
        parameters = {"name": value, "day": date(2025, 4, 1)}
        in_scope_df, out_of_scope_df = TemplateScope(
            "name = {name} AND day = {day} AND name != '{}'", parameters
        ).split(df)
        assert bag(in_scope_df, "name") == {(value,): 1} and len(
            records(out_of_scope_df)
        ) == len(values)
    for template, expected_error in (
        ("name = {other}", "needs a value"),
        ("name LIKE '{name}%'", "inside the text"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            TemplateScope(template, {"name": "a"})


def test_config_can_be_nested_by_schema():
    entities = entities_from_config(
        {"Price": CONFIG, "shop": {"Price": CONFIG}, "depot": {"Price": CONFIG}}
    )
    assert [entity.full_name for entity in entities] == [
        "Price",
        "shop.Price",
        "depot.Price",
    ]
