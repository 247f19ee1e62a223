"""Snapshots of CRM entities from landed responses.

A response row has ``response_id``, ``run_id``, ``tenant_id``, ``entity``, ``attempt``, ``status``,
``requested_at``, ``received_at`` and the raw ``body``, which holds one tenant's whole list. The
*snapshot* is the array at the entity's path in the first of three attempts that has one. The HTTP
status says nothing: the CRM answers a lost session with a sign-in page and status 200.

A body is parsed once, into a variant, and its list is taken apart where it is read. Which attempt counts is decided
afterwards, on a few small columns, so neither a body nor a list is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    col,
    concat,
    count_if,
    exists,
    explode,
    floor,
    isnull,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from bronzegate.declarations import Entity
from bronzegate.functions.columns import quoted
from bronzegate.functions.nested_fitting import cast_variant, try_cast_field
from bronzegate.functions.raw_json import parse_json_strict, tag_scalars
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.records import explode_problems
from bronzegate.session import ALLOW_DUPLICATE_KEYS_CONF, ensure_settings
from bronzegate.storage.scratch import materialize

MAX_ATTEMPTS = 3

SNAPSHOT_KEY = ["run_id", "tenant_id"]

STATUSES = ("fetch_failed", "structure_mismatch", "bad_value", "duplicate_key", "valid")

_RESPONSE_KEY = [*SNAPSHOT_KEY, "attempt", "response_id"]
_ELEMENTS_PER_SLICE = 4_096
_STRUCTURE_PROBLEMS = ("not_object", "extra", "missing")


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """The responses with their ``body`` as a variant of tagged values, null if it isn't JSON."""
    ensure_settings(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF)
    # As a generator's output, it is parsed once however often it is used.
    return responses.withColumn(
        "body", explode(array(parse_json_strict(tag_scalars("body"))))
    )


def _records_at_path(
    entity: Entity, element_type: str = "map<string, string>"
) -> Column:
    """The elements at the entity's path, with null for one of another type; null if there is no array."""
    steps = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in entity.path)
    return try_variant_get("body", f"${steps}", f"array<{element_type}>")


def _explode_and_repartition(listed: DataFrame) -> DataFrame:
    """One tenant may hold much of the data. Its list is dealt out before the costly part, which is the typing."""
    return listed.repartition(*SNAPSHOT_KEY, floor(col("place") / _ELEMENTS_PER_SLICE))


def _is_valid_attempt() -> Column:
    return col("attempt").between(1, MAX_ATTEMPTS)


def find_failed_attempts(responses: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """The attempts before the first good one, with their ``error`` and whether a retry ``recovered``."""
    error = when(isnull("body"), "not_json")
    for entity in entities:
        error = error.when(
            (col("entity") == entity.response_name) & _records_at_path(entity).isNull(),
            "no_array",
        )
    is_declared = col("entity").isin(*[entity.response_name for entity in entities])
    counted = _parse_bodies(responses.filter(is_declared & _is_valid_attempt()))
    lists = [*SNAPSHOT_KEY, "entity"]
    attempts = materialize(
        counted.select(
            "response_id", *lists, "attempt", "status", error.alias("error")
        ),
        "attempts",
    )
    turn = struct("attempt", "response_id")
    successes = (
        attempts.filter(col("error").isNull())
        .groupBy(*lists)
        .agg(F.min(turn).alias("success"))
    )
    recovered = col("success").isNotNull()
    return (
        skew_safe_join(attempts, successes, lists)
        .filter(~recovered | (turn < col("success")))
        .withColumn("recovered", recovered)
        .drop("success")
    )


def _element_problems(entity: Entity) -> Column:
    """Everything that is wrong with one element, as a list of ``field`` and ``problem``."""

    def listed(names: Column, problem: str) -> Column:
        return transform(
            names,
            lambda name: struct(name.alias("field"), lit(problem).alias("problem")),
        )

    record = col("record")
    declared = lit([field.name for field in entity.fields])
    present = map_keys(record)
    nulls = [
        when(
            array_contains(present, field.name) & record[field.name].isNull(),
            field.name,
        )
        for field in entity.fields
        if not field.nullable
    ]
    misfits = [
        when(
            record[field.name].isNotNull() & col(quoted(field.name.lower())).isNull(),
            field.name,
        )
        for field in entity.fields
    ]
    of_object = concat(
        listed(array_except(present, declared), "extra"),
        listed(array_except(declared, present), "missing"),
        listed(array_compact(array(*nulls)), "null"),
        listed(array_compact(array(*misfits)), "misfit"),
    )
    not_object = listed(array(lit(None).cast("string")), "not_object")
    return (
        when(~col("is_element"), array())
        .when(record.isNull(), not_object)
        .otherwise(of_object)
    )


def read_elements(responses: DataFrame, entity: Entity) -> DataFrame:
    """Every element of every attempt, in the declared types and with its ``place`` and its ``problems``.

    A response whose list is empty, or wasn't ``found``, keeps one row with ``is_element`` false.
    """
    own = responses.filter(col("entity") == entity.response_name)
    parsed = _parse_bodies(
        own.withColumn("body", when(_is_valid_attempt(), col("body")))
    )
    lists = parsed.select(
        *_RESPONSE_KEY, explode(array(_records_at_path(entity))).alias("records")
    )
    lists = lists.withColumn("found", col("records").isNotNull())
    listed = lists.select(
        *_RESPONSE_KEY, "found", posexplode_outer("records").alias("place", "record")
    )
    values = {
        field.name.lower(): try_cast_field(col("record")[field.name], field)
        for field in entity.fields
    }
    typed = (
        _explode_and_repartition(listed)
        .withColumn("is_element", col("place").isNotNull())
        .withColumns(values)
    )
    return typed.withColumn("problems", _element_problems(entity)).drop("record")


def find_invalid_values(responses: DataFrame, entity: Entity) -> DataFrame:
    """Each value that the entity's declaration can't hold, in any attempt, with its JSON ``path`` in the body.

    The ``reason`` is one of ``functions.nested_fitting``, and ``raw_value`` is what stood there.
    """
    parsed = _parse_bodies(responses.filter(col("entity") == entity.response_name))
    lists = parsed.select(
        *_RESPONSE_KEY,
        explode(array(_records_at_path(entity, "variant"))).alias("records"),
    )
    listed = _explode_and_repartition(
        lists.select(*_RESPONSE_KEY, posexplode("records").alias("place", "record"))
    )
    path = concat(
        lit(".".join(["$", *entity.path]) + "["), col("place").cast("string"), lit("]")
    )
    fitted = cast_variant(
        col("record"), StructType(list(entity.fields)), path, nullable=False
    )
    faults = explode_problems(
        listed.withColumn("problems", fitted["problems"]), *_RESPONSE_KEY
    )
    return faults.withColumnRenamed("column_name", "path")


def validate_snapshots(elements: DataFrame, entity: Entity) -> DataFrame:
    """One row per run and tenant: the ``response_id`` that counts, and the first of ``STATUSES`` that applies.

    A valid snapshot also has its number of ``records``.
    """
    misshapen = exists(
        "problems", lambda found: found["problem"].isin(*_STRUCTURE_PROBLEMS)
    )
    keys = elements.groupBy(
        *_RESPONSE_KEY, "found", *[quoted(name.lower()) for name in entity.key]
    ).agg(
        bool_or("is_element").alias("is_element"),
        (F.min("place") != F.max("place")).alias("repeated"),
        bool_or(misshapen).alias("misshapen"),
        bool_or(size("problems") > 0).alias("faulty"),
    )
    status = (
        when(~col("found"), "fetch_failed")
        .when(bool_or("misshapen"), "structure_mismatch")
        .when(bool_or("faulty"), "bad_value")
        .when(bool_or("repeated"), "duplicate_key")
        .otherwise("valid")
    )
    attempts = keys.groupBy(*_RESPONSE_KEY, "found").agg(
        status.alias("status"), count_if("is_element").alias("records")
    )
    first = F.min(
        struct(~col("found"), "attempt", "response_id", "status", "records")
    ).alias("first")
    chosen = attempts.groupBy(*SNAPSHOT_KEY).agg(first)
    return chosen.select(
        *SNAPSHOT_KEY, "first.response_id", "first.status", "first.records"
    )


def snapshot_elements(elements: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The elements of the responses that these rows of ``assess_snapshots`` stand for."""
    chosen = verdicts.select(*SNAPSHOT_KEY, "response_id")
    return skew_safe_join(elements.filter("is_element"), chosen, chosen.columns, "semi")
