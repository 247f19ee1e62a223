"""Create, populate and describe declared tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from bronzegate.declarations import Declaration
from bronzegate.functions.columns import quoted
from bronzegate.operators.joins import union_all
from bronzegate.operators.schemas import align_schema
from bronzegate.session import run_concurrently
from bronzegate.storage.tables import Lakehouse, Table


def get_declared_table(
    lake: Lakehouse, declaration: Declaration, suffix: str = ""
) -> Table:
    """Return the declared table, or the table in the same schema with ``suffix`` appended to its name."""
    return lake.schema(declaration.schema_name).table(declaration.name + suffix)


def provision(lake: Lakehouse, declarations: Iterable[Declaration]) -> list[Table]:
    """Idempotently create missing tables and add missing fields, including nested ones, to existing tables.

    If any table would require a type change, no table is modified.
    """
    declared_tables = [
        (get_declared_table(lake, declaration), declaration)
        for declaration in declarations
    ]
    for table, declaration in declared_tables:
        if table.exists():
            table.missing_fields(declaration.schema)
    return [
        table.declare(
            decl.schema,
            decl.partition_by,
            searched_by=decl.key if decl.searched_by_key else (),
        )
        for table, decl in declared_tables
    ]


def import_rows(
    lake: Lakehouse, dfs_by_declaration: Mapping[Declaration, DataFrame]
) -> list[Table]:
    """Provision the tables and overwrite them with the given rows, preserving those rows' lineage."""
    tables = provision(lake, dfs_by_declaration)
    writes = [
        partial(table.replace, align_schema(df, table.layout.schema))
        for table, df in zip(tables, dfs_by_declaration.values())
    ]
    run_concurrently(lake.spark, writes)
    return tables


def describe_columns(tables: Iterable[Table]) -> DataFrame:
    """Return one row per table and column, with its catalog metadata and non-null count."""

    def describe_table(table: Table) -> DataFrame:
        layout = table.layout
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(not field.nullable).alias("required"),
                lit(field.name in layout.partition_by).alias("is_partition"),
                count(quoted(field.name)).alias("filled_rows"),
            )
            for position, field in enumerate(layout.schema, start=1)
        ]
        return (
            table.read()
            .agg(array(*column_stats).alias("columns"))
            .select(lit(table.name).alias("table_name"), inline("columns"))
        )

    return union_all([describe_table(table) for table in tables])
