"""Nested schema inference for JSON documents, using a full scan rather than a sample.

Each value sets the flag for its type in a bitmask for its path. A mask maps to the narrowest type that can hold all
of its flagged types, and bitwise OR is associative and commutative. ``collect_path_stats`` therefore returns a small
table that is independent of row and element order, and the stats of different nightly runs can be merged without
rereading any documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from bronzegate.functions.raw_json import parse_json_strict
from bronzegate.operators.inference import MAX_FIELDS, deduplicate_names
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.session import (
    ALLOW_DUPLICATE_KEYS_CONF,
    INFER_SHREDDING_SCHEMA_CONF,
    ensure_settings,
)
from bronzegate.storage.scratch import (
    collect_bounded,
    materialize,
    materialize_counting,
)

# Bit flag for each type, keyed by the leading type name in the output of schema_of_variant.
_TYPE_FLAGS = {
    "BIGINT": 1,
    "DECIMAL": 2,
    "DOUBLE": 2,
    "BOOLEAN": 4,
    "STRING": 8,
    "OBJECT": 16,
    "ARRAY": 32,
}
# Inferred type for each bitmask. Any other combination falls back to string.
_TYPE_NAMES_BY_MASK = {
    0: "void",
    1: "bigint",
    2: "double",
    3: "double",
    4: "boolean",
    8: "string",
    16: "struct",
    32: "array",
}


def _type_flag(value: Column) -> Column:
    type_name = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return coalesce(
        map_from_arrays(lit(list(_TYPE_FLAGS)), lit(list(_TYPE_FLAGS.values())))[
            type_name
        ],
        lit(0),
    )


def collect_path_stats(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the type mask (``kinds``), ``occurrences`` and ``nulls`` for each group and JSON path.

    Only documents that are JSON objects are included. A path is an array of ``steps``, each either a field name or
    null for array elements. If an object has duplicate keys, the last value is used. Documents are parsed once and
    then exploded one nesting level per pass.
    """
    spark = ensure_settings(
        df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF, INFER_SHREDDING_SCHEMA_CONF
    )
    value = col("value")
    type_mask = col("kinds")
    # Wrap the parse in a generator so that it runs once, however often the value is referenced.
    roots_df = df.select(
        *group_cols, explode(array(parse_json_strict(column))).alias("value")
    )
    level_df = roots_df.select(
        *group_cols,
        array().cast("array<string>").alias("steps"),
        value,
        _type_flag(value).alias("kinds"),
    )
    level_df = level_df.filter(type_mask == _TYPE_FLAGS["OBJECT"])
    level_dfs = []
    while True:
        # Keep values only for objects and arrays, which are exploded in the next pass.
        pruned_df = level_df.withColumn(
            "value", when(type_mask >= _TYPE_FLAGS["OBJECT"], value)
        )
        materialized_df, container_count = materialize_counting(
            pruned_df, "json-level", value.isNotNull()
        )
        level_dfs.append(materialized_df.drop("value"))
        if not container_count:
            break
        parents_df = materialized_df.filter(value.isNotNull()).withColumnRenamed(
            "value", "parent"
        )
        level_df = parents_df.lateralJoin(
            spark.tvf.variant_explode(col("parent").outer())
        ).select(
            *group_cols,
            array_append("steps", col("key")).alias("steps"),
            value,
            _type_flag(value).alias("kinds"),
        )
    count_exprs = {"occurrences": lit(1), "nulls": (type_mask == 0).cast("int")}
    return materialize(
        merge_path_stats([union_all(level_dfs).withColumns(count_exprs)], group_cols),
        "json-paths",
    )


def merge_path_stats(
    stats_dfs: Sequence[DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge path stats, giving the same result as ``collect_path_stats`` over all the underlying documents."""
    return (
        union_all(stats_dfs)
        .groupBy(*group_cols, "steps")
        .agg(
            bit_or("kinds").alias("kinds"),
            F.sum("occurrences").alias("occurrences"),
            F.sum("nulls").alias("nulls"),
        )
    )


def format_json_path() -> Column:
    """Format ``steps`` as a path like ``$.rows[].Id``, backslash-escaping ``.``, ``[`` and backslashes in names."""

    def format_step(step: Column) -> Column:
        return coalesce(
            concat(lit("."), regexp_replace(step, r"[.\[\\]", r"\\$0")), lit("[]")
        )

    return concat_ws("", lit("$"), transform("steps", format_step))


def format_type_mask(type_mask: Column) -> Column:
    """Format a type mask as a comma-separated list of type names."""
    flags = sorted(set(_TYPE_FLAGS.values()))
    return concat_ws(
        ",",
        *[
            when(type_mask.bitwiseAND(flag) != 0, _TYPE_NAMES_BY_MASK[flag])
            for flag in flags
        ],
    )


def can_read_types(known_mask: Column, observed_mask: Column) -> Column:
    """Return whether a reader of the known types can read all observed types. Integers can be widened to doubles."""
    readable_mask = known_mask.bitwiseOR(
        when(
            known_mask.bitwiseAND(_TYPE_FLAGS["DOUBLE"]) != 0, _TYPE_FLAGS["BIGINT"]
        ).otherwise(0)
    )
    return readable_mask.bitwiseOR(observed_mask) == readable_mask


def infer_path_types(stats_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each observed ``path`` with its ``inferred_type``.

    A path with conflicting types can only be stored as a string, so its descendants are excluded.
    """
    type_by_mask = map_from_arrays(
        lit(list(_TYPE_NAMES_BY_MASK)), lit(list(_TYPE_NAMES_BY_MASK.values()))
    )
    typed_df = stats_df.withColumn(
        "inferred_type", coalesce(type_by_mask[col("kinds")], lit("string"))
    ).drop("kinds")
    string_paths_df = typed_df.filter(col("inferred_type") == "string").select(
        *group_cols, col("steps").alias("above")
    )
    ancestor_path = explode(
        transform("steps", lambda _, depth: F.slice("steps", 1, depth))
    ).alias("above")
    descendants_df = skew_safe_join(
        typed_df.select(*group_cols, "steps", ancestor_path),
        string_paths_df,
        [*group_cols, "above"],
        "semi",
    )
    return skew_safe_join(
        typed_df, descendants_df.drop("above"), [*group_cols, "steps"], "anti"
    ).withColumn("path", format_json_path())


def build_nested_schema(paths_df: DataFrame) -> StructType:
    """Build the schema for one group of ``infer_path_types``. Values that were always null or empty become strings."""
    type_by_path, children = {}, defaultdict(list)
    for row in collect_bounded(paths_df, MAX_FIELDS, "paths"):
        type_by_path[tuple(row.steps)] = row.inferred_type
        if row.steps:
            children[tuple(row.steps[:-1])].append(row.steps[-1])

    def build_type(steps: tuple) -> DataType:
        if type_by_path[steps] == "array":
            return ArrayType(
                build_type((*steps, None)) if children[steps] else StringType()
            )
        if children[steps]:
            return StructType(
                [
                    StructField(name, build_type((*steps, name)))
                    for name in sorted(children[steps])
                ]
            )
        return (
            StringType()
            if type_by_path[steps] in ("void", "struct")
            else DataType.fromDDL(type_by_path[steps])
        )

    return build_type(()) if children[()] else StructType()


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        names = deduplicate_names(data_type.names)
        return StructType(
            [
                StructField(name, _deduplicate_field_names(field.dataType))
                for name, field in zip(names, data_type)
            ]
        )
    return (
        ArrayType(_deduplicate_field_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def parse_json_column(df: DataFrame, column: str) -> DataFrame:
    """Parse a JSON string column into a struct with an inferred schema. Values that aren't JSON objects become null.

    Field names that differ only in case get a numeric suffix. If no object has any fields, the result is an all-null
    string column.
    """
    schema = build_nested_schema(infer_path_types(collect_path_stats(df, column)))
    if not schema.names:
        return df.withColumn(column, lit(None).cast("string"))
    return df.withColumn(
        column,
        parse_json_strict(column)
        .try_cast(schema)
        .cast(_deduplicate_field_names(schema)),
    )
