"""Declarative definitions of tables and CRM entities."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE_FIELDS = (
    StructField("techexecutorrunid", StringType()),
    StructField("techprocessorrunid", StringType()),
    StructField("techprocessingdatetime", TimestampType()),
    StructField("techbusinessdatetime", TimestampType()),
)

# Marker column that CRM exports add to each record. Like the lineage columns, it is not a business column.
EXPORT_MARKER = "_"

# Data types allowed in configuration files, keyed by their class name in pyspark.sql.types.
CONFIGURABLE_TYPES = {
    type_class.__name__: type_class
    for type_class in (
        StringType,
        BooleanType,
        ByteType,
        ShortType,
        IntegerType,
        LongType,
        FloatType,
        DoubleType,
        DecimalType,
        DateType,
        TimestampType,
    )
}


def optional_field(name: str, data_type: DataType = StringType()) -> StructField:
    return StructField(name, data_type, nullable=True)


def required_field(name: str, data_type: DataType = StringType()) -> StructField:
    return StructField(name, data_type, nullable=False)


@dataclass(frozen=True)
class Declaration:
    """A lakehouse table definition: business columns, primary key and, for fact tables, a date partition column.

    ``day_column`` is a string column whose first ten characters are the row's date. A table with one is
    fetched by date window and reloaded day by day. Any table can instead be partitioned by the ``split_by``
    columns, in which case a load overwrites the partitions in the batch. A table with neither is fully overwritten.
    ``schema_name`` sets the schema that the table belongs to. With ``searched_by_key``, the table is created with Bloom
    filters on its key, so a merge by key can avoid scanning for keys that moved between partitions.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...]
    day_column: str | None = None
    split_by: tuple[str, ...] = ()
    schema_name: str | None = None
    searched_by_key: bool = False

    def __post_init__(self) -> None:
        if self.day_column and self.split_by and self.day_column not in self.split_by:
            raise ValueError(
                f"{self.name}: a table that is reloaded by day must be split by its day column"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The table schema: lineage columns followed by business columns."""
        return StructType([*LINEAGE_FIELDS, *self.fields])

    @property
    def partition_by(self) -> tuple[str, ...]:
        return self.split_by or ((self.day_column,) if self.day_column else ())

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Declaration:
        """Build a declaration from its configuration. See the README for the format.

        Types are DDL strings, so parsing them requires an active SparkSession. Any listed lineage columns are ignored.
        """
        lineage_columns = {field.name for field in LINEAGE_FIELDS}
        fields = tuple(
            StructField(
                column["name"],
                DataType.fromDDL(column["type"]),
                column.get("nullable", True),
            )
            for column in config["columns"]
            if column["name"].lower() not in lineage_columns
        )
        partition_columns = tuple(config.get("partition_by") or ())
        day_column = config.get(
            "day_column", "day" if "day" in partition_columns else None
        )
        key = tuple(config.get("key", ()))
        searched_by_key = config.get("searched_by_key", False)
        return cls(
            config["name"],
            fields,
            key,
            day_column,
            partition_columns,
            config.get("schema_name"),
            searched_by_key,
        )


@dataclass(frozen=True)
class Entity:
    """A CRM entity extracted as a full snapshot: the path to its records in a response, and their schema.

    ``fields``, ``key`` and ``tracking`` use the CRM's casing; tables store the names in lowercase.
    ``route`` is the endpoint that the client requests and ``landed_as`` is the ``entity`` value of its responses.
    Set them only if they differ from the name. ``schema_name`` sets the schema that the entity's tables belong to.

    ``scope`` is a ``TemplateScope`` template that filters runs which supply parameters for it. With
    ``tenant_buckets``, the table is partitioned into that many tenant buckets, and unchanged buckets are not
    rewritten. This helps when there are far more buckets than tenants that change in a nightly run.
    """

    name: str
    path: tuple[str, ...]
    fields: tuple[StructField, ...]
    key: tuple[str, ...]
    tracking: str | None = None
    route: str | None = None
    load_type: str = "full"
    schema_name: str | None = None
    landed_as: str | None = None
    scope: str | None = None
    tenant_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.load_type != "full":
            raise ValueError(
                f"{self.name}: only full loads can be synced, not {self.load_type!r}"
            )
        referenced_columns = {*self.key, self.tracking} - {None}
        if not self.key or not referenced_columns <= {
            field.name for field in self.fields
        }:
            raise ValueError(
                f"{self.name}: the key and the tracking column must be declared fields"
            )

    @property
    def full_name(self) -> str:
        return f"{self.schema_name}.{self.name}" if self.schema_name else self.name

    @property
    def response_name(self) -> str:
        return self.landed_as or self.full_name

    @property
    def table_name(self) -> str:
        return self.name.lower()

    @property
    def columns(self) -> list[str]:
        return [field.name.lower() for field in self.fields]

    @classmethod
    def from_config(
        cls, name: str, config: Mapping[str, Any], schema_name: str | None = None
    ) -> Entity:
        """Build an entity from its configuration. See the README for the format."""
        fields = []
        for field_name, spec in config["spark_schema"].items():
            if "type" in spec:
                data_type = DataType.fromDDL(spec["type"])
            elif spec["data_type"] in CONFIGURABLE_TYPES:
                data_type = CONFIGURABLE_TYPES[spec["data_type"]](
                    **spec.get("data_type_config", {})
                )
            else:
                raise ValueError(
                    f"{name}.{field_name}: unsupported type {spec['data_type']!r}"
                )
            fields.append(StructField(field_name, data_type, spec["nullable"]))
        return cls(
            name,
            path=tuple(config["api_response_path"].split("|")),
            fields=tuple(fields),
            key=tuple(config["primary_key"]),
            tracking=config.get("change_tracking_attribute"),
            route=config.get("api_endpoint_route"),
            load_type=config["load_type"],
            schema_name=schema_name,
            landed_as=config.get("landed_as"),
            scope=config.get("filter_pattern"),
            tenant_buckets=config.get("tenant_buckets"),
        )


def read_config(path: str | Path) -> Any:
    """Parse a configuration file as JSON if it has a ``.json`` extension, and as YAML otherwise."""
    text = Path(path).read_text("utf-8")
    return (
        json.loads(text)
        if Path(path).suffix.lower() == ".json"
        else yaml.safe_load(text)
    )


def read_declarations(path: str | Path) -> list[Declaration]:
    """Read the declarations listed under ``tables`` in a configuration file."""
    return [Declaration.from_config(table) for table in read_config(path)["tables"]]


def entities_from_config(config: Mapping[str, Any]) -> list[Entity]:
    """Build the configured entities in order. Each top-level entry is an entity or a schema containing entities."""
    entities = []
    for name, entry in config.items():
        if "spark_schema" in entry:
            entities.append(Entity.from_config(name, entry))
        else:
            entities += [
                Entity.from_config(*item, schema_name=name) for item in entry.items()
            ]
    return entities
