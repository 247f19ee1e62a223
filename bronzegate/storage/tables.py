"""Parquet tables in the session catalog, and the write operations used to load them.

Parquet has no transactions, so writes are designed to be safe to retry: full overwrites go to a
staging directory that is then swapped in, and partitions are replaced only when their job
commits. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from decimal import ROUND_HALF_EVEN, Decimal
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bronzegate.errors import IncompatibleSchemaChangeError, SchemaMismatchError
from bronzegate.functions.columns import quoted, sql_literal
from bronzegate.functions.fingerprints import DIGEST_COLUMNS, digest_columns
from bronzegate.functions.nested import (
    conform_to_type,
    field_paths,
    is_same_type,
    merge_types,
)
from bronzegate.storage.scratch import (
    collect_bounded,
    write_with_metrics,
    make_scratch_path,
)

# Partition values are collected to the driver, as the catalog itself does, so their count is capped.
MAX_PARTITIONS = 1_000_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_SUFFIX = ".spare"
_TABLE_SIZE_PROPERTY = "rows_and_bytes"

Partition = tuple[str | None, ...]


def _fields_to_ddl(fields: Iterable[StructField]) -> str:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toDDL()


def _normalize_partition(values: Iterable[Any]) -> Partition:
    """Convert partition values to strings as the catalog does. Nulls and empty strings share one partition, None."""
    return tuple(
        None if value in (None, "", _NULL_PARTITION) else str(value) for value in values
    )


def _build_bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Build writer options for Bloom filters sized per row group, with few false positives even for thousands of keys."""
    options = (
        {"adaptive.enabled": "true", "max.bytes": str(16 << 20)} if columns else {}
    )
    for name in columns:
        options |= {
            f"enabled#{name}": "true",
            f"fpp#{name}": "1e-7",
            f"candidates.number#{name}": "15",
        }
    return {f"parquet.bloom.filter.{name}": value for name, value in options.items()}


def _format_assignments(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(name)} = {sql_literal(value)}" for name, value in values.items()
    )


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing by ``key`` into ``count`` sorted buckets, with a per-row digest of the non-key columns.

    Joins and aggregations on the key avoid shuffling the table, and change detection reads only keys and digests.
    The digest excludes the ``undigested`` columns. One task reads a whole bucket, so aim for about 1 GB per bucket.
    """

    key: tuple[str, ...]
    count: int
    undigested: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableLayout:
    """Catalog metadata for a table. ``schema`` has the declared column order and nullability."""

    schema: StructType
    stored_order: list[str]
    partition_by: tuple[str, ...]
    location: str
    properties: dict[str, str]
    buckets: BucketSpec | None


@dataclass(frozen=True)
class TableSize:
    rows: int
    size_bytes: int

    def megabytes(self, decimal_places: int = 2) -> Decimal:
        return (Decimal(self.size_bytes) / 2**20).quantize(
            Decimal(10) ** -decimal_places, ROUND_HALF_EVEN
        )


class Table:
    """A table in a ``Lakehouse``.

    Spark moves partition columns to the end of a Parquet table and drops ``NOT NULL`` constraints. Column
    order and nullability are therefore stored as table properties, restored on read and enforced on write.
    """

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.name = name
        self.identifier = f"{quoted(database)}.{quoted(name)}"
        self._layout: TableLayout | None = None

    def exists(self) -> bool:
        return self._layout is not None or self.spark.catalog.tableExists(
            self.identifier
        )

    @property
    def layout(self) -> TableLayout:
        """The table's catalog metadata, cached until this instance alters the table."""
        if self._layout is None:
            self._layout = self._describe()
        return self._layout

    def _describe(self) -> TableLayout:
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.identifier} AS JSON").collect()[0][
                0
            ]
        )
        properties = details.get("table_properties", {})
        stored_schema = self.spark.table(self.identifier).schema
        declared_order = json.loads(properties.get("column_order", "[]"))
        required_columns = json.loads(properties.get("required_columns", "[]"))
        column_order = [
            name
            for name in dict.fromkeys([*declared_order, *stored_schema.names])
            if name in stored_schema.names
        ]
        fields = [
            StructField(
                name, stored_schema[name].dataType, name not in required_columns
            )
            for name in column_order
        ]
        buckets = None
        if "undigested" in properties:
            excluded_from_digest = tuple(json.loads(properties["undigested"]))
            buckets = BucketSpec(
                tuple(details["bucket_columns"]),
                details["num_buckets"],
                excluded_from_digest,
            )
            fields = [field for field in fields if field.name not in DIGEST_COLUMNS]
        partition_by = tuple(details.get("partition_columns", ()))
        return TableLayout(
            StructType(fields),
            stored_schema.names,
            partition_by,
            details["location"],
            properties,
            buckets,
        )

    def declare(
        self,
        schema: StructType,
        partition_by: Sequence[str] | None = None,
        buckets: BucketSpec | None = None,
        searched_by: Sequence[str] = (),
    ) -> Table:
        """Create the table, or evolve its schema by adding missing fields at any depth (null for existing rows).

        No files are rewritten, and fields absent from ``schema`` are kept. Changes to types, partitioning or bucketing
        are rejected before anything is altered; pass None to accept the existing partitioning or bucketing. A new table
        gets Bloom filters on the ``searched_by`` columns.
        """
        if not self.exists():
            self._create(schema, partition_by, buckets, searched_by)
            return self
        layout = self.layout
        merged_schema = merge_types(layout.schema, schema, self.name)
        if partition_by is not None and tuple(partition_by) != layout.partition_by:
            raise IncompatibleSchemaChangeError(
                f"{self.name} is partitioned by {list(layout.partition_by)}"
            )
        if buckets not in (None, layout.buckets):
            raise IncompatibleSchemaChangeError(
                f"{self.name} has {layout.buckets or 'no buckets'}"
            )
        evolved_fields = {
            field.name: merged_schema[field.name]
            for field in layout.schema
            if set(field_paths(field.dataType))
            != set(field_paths(merged_schema[field.name].dataType))
        }
        if evolved_fields:
            self._retype(
                StructType(
                    [
                        evolved_fields.get(field.name, field)
                        for field in self.spark.table(self.identifier).schema
                    ]
                )
            )
        if new_fields := [
            field for field in merged_schema if field.name not in layout.schema.names
        ]:
            self.set_property("column_order", json.dumps(merged_schema.names))
            self._alter(f"ADD COLUMNS ({_fields_to_ddl(new_fields)})")
        return self

    def _create(
        self,
        schema: StructType,
        partition_by: Sequence[str] | None,
        buckets: BucketSpec | None,
        searched_by: Sequence[str],
    ) -> None:
        fields, clauses = list(schema), []
        properties = {
            "column_order": schema.names,
            "required_columns": [field.name for field in schema if not field.nullable],
        }
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        if buckets:
            bucket_key = ", ".join(map(quoted, buckets.key))
            clauses.append(
                f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets.count} BUCKETS"
            )
            fields += [StructField(name, LongType()) for name in DIGEST_COLUMNS]
            properties["undigested"] = buckets.undigested
        if searched_by:
            properties["searched_by"] = list(searched_by)
        options = {"partitionOverwriteMode": "dynamic"} | _build_bloom_filter_options(
            searched_by
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({_fields_to_ddl(fields)}) USING parquet "
            f"OPTIONS ({_format_assignments(options)}) {' '.join(clauses)} "
            f"TBLPROPERTIES ({_format_assignments({name: json.dumps(value) for name, value in properties.items()})})"
        )

    def _retype(self, new_schema: StructType) -> None:
        """Replace the catalog schema with one that has additional nested fields, in a single operation.

        Parquet resolves fields by name, so existing files stay readable. No SQL statement makes this change, and dropping
        and recreating the table would put its files at risk, so this calls the internal API behind ``ADD COLUMNS``.
        """
        session_state = self.spark._jsparkSession.sessionState()
        table_id = session_state.sqlParser().parseTableIdentifier(self.identifier)
        session_state.catalog().alterTableSchema(
            table_id, self.spark._jsparkSession.parseDataType(new_schema.json())
        )
        self._layout = None
        self._refresh()

    def missing_fields(self, schema: StructType) -> set[str]:
        """Return the dotted paths of fields missing from the table. Raises if an existing field would change type."""
        current_schema = self.layout.schema
        return set(field_paths(merge_types(current_schema, schema, self.name))) - set(
            field_paths(current_schema)
        )

    def set_property(self, name: str, value: str) -> None:
        self.set_properties({name: value})

    def set_properties(self, values: Mapping[str, str]) -> None:
        cached_layout = self._layout
        self._alter(f"SET TBLPROPERTIES ({_format_assignments(values)})")
        if cached_layout and not values.keys() & {"column_order", "required_columns"}:
            self._layout = replace(
                cached_layout, properties={**cached_layout.properties, **values}
            )

    def get_property(self, name: str) -> str | None:
        return self.layout.properties.get(name)

    def read(self, digest: bool = False) -> DataFrame:
        """Read the table in declared column order. For a bucketed table, ``digest`` appends ``DIGEST_COLUMNS``."""

        def build_read_expr(field: StructField) -> str:
            name = quoted(field.name)
            # Empty strings are stored in the null partition, so null in a required column must have been an empty string.
            if (
                field.name in self.layout.partition_by
                and not field.nullable
                and field.dataType == StringType()
            ):
                return f"coalesce({name}, '') AS {name}"
            return name

        extra_columns = DIGEST_COLUMNS if digest and self.layout.buckets else []
        return self.spark.table(self.identifier).selectExpr(
            *map(build_read_expr, self.layout.schema), *extra_columns
        )

    def partitions(self) -> list[Partition]:
        """List the values of every partition as strings, using only catalog metadata."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.identifier}")
        paths = [
            row[0]
            for row in collect_bounded(
                partitions_df, MAX_PARTITIONS, f"partitions of {self.name}"
            )
        ]
        return [
            _normalize_partition(
                unquote(part.split("=", 1)[1]) for part in path.split("/")
            )
            for path in paths
        ]

    def within(self, partitions: Iterable[Sequence[Any]]) -> Column:
        """Build a predicate that selects the given partitions and allows Spark to prune all others."""
        column_exprs = ", ".join(
            f"coalesce(cast({quoted(name)} AS string), '')"
            for name in self.layout.partition_by
        )
        in_list = ", ".join(
            f"array({', '.join(sql_literal(value or '') for value in _normalize_partition(values))})"
            for values in partitions
        )
        return expr(f"array({column_exprs}) IN ({in_list})" if in_list else "false")

    def volume(self) -> TableSize:
        """Return the row count and the total size of the live data files.

        The result is cached in a table property until a write invalidates it, so repeated calls read no files.
        """
        if cached_size := self.get_property(_TABLE_SIZE_PROPERTY):
            return TableSize(*json.loads(cached_size))
        return self._note(self._measure(lit(True)))

    @contextmanager
    def keeping_volume(
        self, find_partitions: Callable[[], Iterable[Sequence[Any]]]
    ) -> Iterator[None]:
        """Wrap a partition-level write and update any cached table size by measuring only the affected partitions."""
        if not self.get_property(_TABLE_SIZE_PROPERTY):
            yield
            return
        partition_filter = self.within(find_partitions())
        total = self.volume()
        before = self._measure(partition_filter)
        yield
        after = self._measure(partition_filter)
        self._note(
            TableSize(
                total.rows - before.rows + after.rows,
                total.size_bytes - before.size_bytes + after.size_bytes,
            )
        )

    def _measure(self, condition: Column) -> TableSize:
        df = self.spark.table(self.identifier).filter(condition)
        total_file_size = "sum(if(_metadata.row_index = 0, _metadata.file_size, 0))"
        row_count, size_bytes = df.selectExpr("count(*)", total_file_size).collect()[0]
        return TableSize(row_count, size_bytes or 0)

    def _note(self, size: TableSize) -> TableSize:
        self.set_property(
            _TABLE_SIZE_PROPERTY, json.dumps([size.rows, size.size_bytes])
        )
        return size

    def _forget_volume(self) -> None:
        if self.get_property(_TABLE_SIZE_PROPERTY):
            self.set_property(_TABLE_SIZE_PROPERTY, "")

    def append(self, rows: DataFrame) -> None:
        self._forget_volume()
        self._prepared(rows).write.insertInto(self.identifier)
        self._refresh()

    def replace(self, rows: DataFrame, pre_bucketed: bool = False) -> None:
        """Overwrite the whole table. ``rows`` may be derived from the table itself.

        An unpartitioned table alternates between two directories, so the old rows stay visible, even if the write fails,
        until the catalog points to the new ones. Set ``pre_bucketed`` to skip repartitioning if each task holds one bucket.
        """
        if self.layout.partition_by:
            self.replace_partitions(rows, self.partitions(), pre_bucketed)
            return
        self._forget_volume()
        layout = self.layout
        live_path = self.layout.location
        staging_path = (
            live_path.removesuffix(_STAGING_SUFFIX)
            if live_path.endswith(_STAGING_SUFFIX)
            else live_path + _STAGING_SUFFIX
        )
        bloom_options = _build_bloom_filter_options(
            json.loads(layout.properties.get("searched_by", "[]"))
        )
        writer = (
            self._prepared(rows, pre_bucketed)
            .write.mode("overwrite")
            .format("parquet")
            .options(**bloom_options)
        )
        if layout.buckets:
            # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
            staging_table = f"{self.identifier[:-1]}__successor`"
            writer = writer.bucketBy(layout.buckets.count, *layout.buckets.key).sortBy(
                *layout.buckets.key
            )
            writer.saveAsTable(staging_table, path=staging_path)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save(staging_path)
        self._alter(f"SET LOCATION {sql_literal(staging_path)}")
        self._layout = replace(layout, location=staging_path)

    def replace_partitions(
        self,
        rows: DataFrame,
        vacate: Iterable[Sequence[Any]] = (),
        pre_bucketed: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched.

        Partitions listed in ``vacate`` are dropped if ``rows`` has no data for them.
        """
        if not self.layout.partition_by:
            raise ValueError(f"{self.name} is not partitioned")

        def overwrite(prepared_df: DataFrame) -> None:
            prepared_df.write.insertInto(self.identifier, overwrite=True)

        self._forget_volume()
        vacate = set(map(_normalize_partition, vacate))
        if vacate:
            written_partitions = collect_set(
                when(
                    self.within(vacate), struct(*map(quoted, self.layout.partition_by))
                )
            )
            _, metrics = write_with_metrics(
                self._prepared(rows, pre_bucketed), overwrite, filled=written_partitions
            )
            self.drop_partitions(
                vacate - set(map(_normalize_partition, metrics["filled"]))
            )
        else:
            overwrite(self._prepared(rows, pre_bucketed))
        self._refresh()

    def drop_partitions(self, partitions: Iterable[Sequence[Any]]) -> None:
        specs = [
            ", ".join(
                f"{quoted(name)} = {sql_literal(value)}"
                for name, value in zip(self.layout.partition_by, values)
            )
            for values in map(_normalize_partition, partitions)
        ]
        if specs:
            self._forget_volume()
            self._alter(
                "DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs)
            )

    def recreate(self, rows: DataFrame) -> None:
        """Overwrite both data and schema. Intended for intermediate tables, which are rebuilt after a failed run."""
        rows.write.mode("overwrite").format("parquet").saveAsTable(self.identifier)
        self._layout = None
        self._refresh()

    def _prepared(self, rows: DataFrame, pre_bucketed: bool = False) -> DataFrame:
        """Validate the rows, match the stored field order at every depth, and repartition to avoid small files."""
        layout = self.layout
        actual_fields = set(field_paths(rows.schema))
        expected_fields = set(field_paths(layout.schema))
        if actual_fields != expected_fields:
            raise SchemaMismatchError(
                self.name,
                actual_fields - expected_fields,
                expected_fields - actual_fields,
            )
        self.missing_fields(rows.schema)
        for field in layout.schema:
            if not is_same_type(
                source_type := rows.schema[field.name].dataType, field.dataType
            ):
                rows = rows.withColumn(
                    field.name,
                    conform_to_type(
                        col(quoted(field.name)), source_type, field.dataType
                    ),
                )
        if buckets := layout.buckets:
            digest_fields = [
                field
                for field in layout.schema
                if field.name not in (*buckets.key, *buckets.undigested)
            ]
            rows = rows.withColumns(
                dict(zip(DIGEST_COLUMNS, digest_columns(digest_fields)))
            )

        def enforce_not_null(name: str) -> str:
            if name not in layout.schema.names or layout.schema[name].nullable:
                return quoted(name)
            error_message = sql_literal(
                f"{self.name}.{name} is required, but a row has null in it"
            )
            return f"coalesce({quoted(name)}, raise_error({error_message})) AS {quoted(name)}"

        rows = rows.selectExpr(*map(enforce_not_null, layout.stored_order))
        if buckets:
            return (
                rows
                if pre_bucketed
                else rows.repartition(buckets.count, *map(quoted, buckets.key))
            )
        # Unlike repartition, a rebalance splits skewed partitions across multiple tasks.
        return (
            rows.hint("rebalance", *layout.partition_by)
            if layout.partition_by
            else rows
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")
        self._layout = None

    def _refresh(self) -> None:
        self.spark.catalog.refreshTable(self.identifier)


class Lakehouse:
    """A database whose tables are stored under one directory that all executors can access."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._tables: dict[str, Table] = {}
        self._schemas: dict[str, Lakehouse] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """A new, empty lakehouse under ``spark.checkpoint.dir``, for trial runs and replays."""
        return cls(
            spark,
            f"bronzegate_{uuid.uuid4().hex}",
            make_scratch_path(spark, "lakehouse"),
        )

    def reopened(self) -> Lakehouse:
        """Return a new instance for the same tables with no cached metadata, as after a job restart."""
        return Lakehouse(self.spark, self.database, self.location)

    def schema(self, name: str | None) -> Lakehouse:
        """Return a namespace with its own database and directory, so table names can repeat across namespaces."""
        if name is None:
            return self
        if name not in self._schemas:
            self._schemas[name] = Lakehouse(
                self.spark,
                f"{self.database}_{name}",
                f"{self.location}/schemas.d/{name}",
            )
        return self._schemas[name]

    def table(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.spark, self.database, name))

    def folder(self, name: str) -> str:
        """Return a directory path for non-table data, such as exports and streaming checkpoints."""
        return f"{self.location}/files.d/{name}"
