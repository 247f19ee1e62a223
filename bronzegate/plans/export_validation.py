"""Validate a load by comparing columns, keys and cells of source and target CSV exports, for many entities at once.

Values remain strings and are compared after trimming whitespace. Empty strings equal null, and two
plain decimal strings are compared numerically. Keys must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from bronzegate.errors import SchemaMismatchError
from bronzegate.functions.columns import total
from bronzegate.functions.fitting import normalize_decimal_text
from bronzegate.functions.text import strip
from bronzegate.operators.joins import join_materialized_lookup, union_all
from bronzegate.operators.sides import (
    SOURCE_ONLY,
    TARGET_ONLY,
    is_comparable,
    is_duplicate,
    orphan_side,
    pair_sides_by_key,
    side_counts,
)
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.session import run_concurrently
from bronzegate.sources.exports import (
    business_column_names,
    field_at,
    place_in_header,
    read_data_lines,
    read_export_lines,
    read_headers,
)
from bronzegate.storage.scratch import collect_bounded, materialize
from bronzegate.storage.tables import Lakehouse, Table

# Column names are collected to the driver, so their count is capped.
MAX_COLUMNS = 100_000


@dataclass(frozen=True)
class ExportSpec:
    """An entity to validate. ``separator`` overrides the delimiter recorded with its target lines."""

    entity: str
    key: Sequence[str]
    separator: str | None = None


def _names_for_entity(names_by_entity: dict[str, Sequence[str]]) -> Column:
    """Look up the array of column names for each row's entity."""
    name_arrays = {
        entity: lit(list(names)).cast("array<string>")
        for entity, names in names_by_entity.items()
    }
    return coalesce(
        *[when(col("entity") == entity, names) for entity, names in name_arrays.items()]
    )


def _key_text() -> Column:
    return array_join("key", "+", "").alias("key_text")


class ExportComparison:
    """Compares source and target exports and exposes the results as DataFrames."""

    def __init__(self, lines: DataFrame, exports: Sequence[ExportSpec]):
        self.keys = {export.entity: export.key for export in exports}
        separator_overrides = [
            when(
                (col("entity") == export.entity) & (col("side") == "target"),
                export.separator,
            )
            for export in exports
            if export.separator
        ]
        self.lines = lines.filter(col("entity").isin(*self.keys)).withColumn(
            "sep", coalesce(*separator_overrides, "sep")
        )
        self.headers = read_headers(self.lines)

    def columns(self) -> DataFrame:
        """Return each business column name with its ``presence`` and its position in the source and target."""
        indexed_names = posexplode(business_column_names("header")).alias(
            "place", "column_name"
        )
        position = col("place") + 1
        is_source = col("side") == "source"
        positions_df = (
            self.headers.select("entity", "side", indexed_names)
            .groupBy("entity", "column_name")
            .agg(
                F.min(when(is_source, position)).alias("source_position"),
                F.min(when(~is_source, position)).alias("target_position"),
            )
        )
        presence = when(isnull("target_position"), SOURCE_ONLY).when(
            isnull("source_position"), TARGET_ONLY
        )
        return positions_df.select(
            "entity",
            "column_name",
            presence.otherwise("both").alias("presence"),
            "source_position",
            "target_position",
        )

    @cached_property
    def _names(self) -> dict[str, dict[str, Sequence[str]]]:
        """Column names grouped by presence and entity. The ``both`` group excludes key columns."""
        names = {
            presence: {entity: [] for entity in self.keys}
            for presence in ("both", SOURCE_ONLY, TARGET_ONLY)
        }
        for row in sorted(
            collect_bounded(self.columns(), MAX_COLUMNS, "columns"),
            key=lambda row: row.column_name,
        ):
            if row.presence != "both" or row.column_name not in self.keys[row.entity]:
                names[row.presence][row.entity].append(row.column_name)
        return names

    @cached_property
    def rows(self) -> DataFrame:
        """Data lines with their ``key`` and the ``cells`` to compare, both null for malformed lines."""
        index_columns = {
            "key_places": transform(_names_for_entity(self.keys), place_in_header),
            "cell_places": transform(
                _names_for_entity(self._names["both"]), place_in_header
            ),
        }
        data_lines_df = read_data_lines(
            self.lines, self.headers.withColumns(index_columns)
        )
        is_well_formed = col("fields").isNotNull()
        cells = transform(
            "cell_places", lambda index: nullif(strip(get("fields", index)), lit(""))
        )
        rows_df = data_lines_df.select(
            "entity",
            "side",
            "file_id",
            "line_no",
            "line",
            when(is_well_formed, transform("key_places", field_at)).alias("key"),
            when(is_well_formed, cells).alias("cells"),
        )
        return materialize(rows_df, "export-rows")

    @cached_property
    def _paired(self) -> DataFrame:
        """One row per key with its ``differences``. An entity's malformed lines are grouped under the null key."""
        tagged_df = self.rows.withColumn("is_source", col("side") == "source")
        paired_df = pair_sides_by_key(
            tagged_df, ["entity", "key"], struct("file_id", "line_no", "cells")
        )

        def build_cell_pair(name: Column, index: Column) -> Column:
            values = [
                get(f"{side}.cells", index).alias(f"{side}_value")
                for side in ("source", "target")
            ]
            return struct(name.alias("column_name"), *values)

        def values_differ(pair: Column) -> Column:
            source = pair["source_value"]
            target = pair["target_value"]
            return ~source.eqNullSafe(target) & ~normalize_decimal_text(
                source
            ).eqNullSafe(normalize_decimal_text(target))

        differences = F.filter(
            transform(_names_for_entity(self._names["both"]), build_cell_pair),
            values_differ,
        )
        any_cell_differs = is_comparable() & (
            col("source.cells") != col("target.cells")
        )
        summary_df = paired_df.select(
            "entity",
            "key",
            "source_rows",
            "target_rows",
            col("source.file_id").alias("source_file_id"),
            col("source.line_no").alias("source_line_no"),
            when(any_cell_differs, differences).otherwise(array()).alias("differences"),
        )
        return materialize(summary_df, "export-keys")

    def require_keys(self) -> None:
        """Raise ``SchemaMismatchError`` if any file's header is missing a key column."""
        missing_df = self.headers.select(
            "entity",
            explode(array_except(_names_for_entity(self.keys), "header")).alias("name"),
        )
        if missing := collect_bounded(missing_df.distinct(), MAX_COLUMNS, "columns"):
            raise SchemaMismatchError(
                f"the key of {missing[0].entity}", [], [row.name for row in missing]
            )

    def unpaired_keys(self) -> DataFrame:
        """Return unmatched and duplicate keys with their ``finding`` and source and target row counts."""
        unpaired_df = self._paired.filter(col("key").isNotNull() & ~is_comparable())
        finding = coalesce(orphan_side(), lit("duplicate")).alias("finding")
        return unpaired_df.select(
            "entity", finding, _key_text(), "source_rows", "target_rows"
        )

    def broken_lines(self) -> DataFrame:
        return self.rows.filter(col("key").isNull()).drop("key", "cells")

    def orphan_rows(self) -> DataFrame:
        """Return the full lines whose key exists on only one side."""
        orphan_keys_df = self._paired.filter(
            col("key").isNotNull() & orphan_side().isNotNull()
        ).select("entity", "key")
        return join_materialized_lookup(
            self.rows.drop("cells"), orphan_keys_df, ["entity", "key"], "semi"
        )

    def cells(self) -> DataFrame:
        """Return one row per mismatched cell, with its source file, line number and both trimmed values."""
        return self._paired.select(
            "entity",
            "source_file_id",
            "source_line_no",
            _key_text(),
            inline("differences"),
        )

    def verdicts(self) -> DataFrame:
        """Return summary counts for each entity that has files. Row counts don't affect ``matches``."""
        is_well_formed = col("key").isNotNull()
        entities_df = self.headers.select("entity")
        counts_df = (
            self._paired.unionByName(entities_df, allowMissingColumns=True)
            .groupBy("entity")
            .agg(
                total(when(is_well_formed, col("source_rows"))).alias("source_rows"),
                total(when(is_well_formed, col("target_rows"))).alias("target_rows"),
                total(
                    when(~is_well_formed, col("source_rows") + col("target_rows"))
                ).alias("broken_lines"),
                size(_names_for_entity(self._names[SOURCE_ONLY]))
                .cast("bigint")
                .alias("missing_columns"),
                size(_names_for_entity(self._names[TARGET_ONLY]))
                .cast("bigint")
                .alias("extra_columns"),
                count_if(is_well_formed & (col("target_rows") == 0)).alias(
                    "source_only_keys"
                ),
                count_if(is_well_formed & (col("source_rows") == 0)).alias(
                    "target_only_keys"
                ),
                count_if(is_well_formed & is_duplicate()).alias("duplicate_keys"),
                total(when(is_well_formed, size("differences"))).alias(
                    "differing_cells"
                ),
            )
        )
        finding_count = sum(
            col(name)
            for name in counts_df.columns
            if name not in ("entity", "source_rows", "target_rows")
        )
        return counts_df.withColumn("matches", finding_count == 0)


def _publish(lake: Lakehouse, comparison: ExportComparison) -> DataFrame:
    findings = {
        "columns": comparison.columns().filter(col("presence") != "both"),
        "broken_lines": comparison.broken_lines(),
        "keys": comparison.unpaired_keys(),
        "orphan_rows": comparison.orphan_rows(),
        "cells": comparison.cells(),
        "verdicts": comparison.verdicts(),
    }

    def write_findings(table: Table, df: DataFrame) -> None:
        stale_partitions = (
            [part for part in table.partitions() if part[0] in comparison.keys]
            if table.exists()
            else []
        )
        table.replace_partitions(
            evolve_schema_and_align(table, df, ["entity"]), vacate=stale_partitions
        )

    run_concurrently(
        lake.spark,
        [
            partial(write_findings, lake.table(f"validation_{name}"), df)
            for name, df in findings.items()
        ],
    )
    return (
        lake.table("validation_verdicts")
        .read()
        .filter(col("entity").isin(*comparison.keys))
    )


def validate_exports(
    lake: Lakehouse, lines: DataFrame, exports: ExportSpec | Sequence[ExportSpec]
) -> DataFrame:
    """Compare the exports, overwrite their entities' ``validation_*`` partitions, and return a summary per entity."""
    return _publish(
        lake,
        ExportComparison(
            lines, [exports] if isinstance(exports, ExportSpec) else exports
        ),
    )


def validate_files(
    lake: Lakehouse,
    source_path: str,
    target_path: str,
    entity: str,
    key: Sequence[str],
    separators: Sequence[str] = (",", "\t"),
) -> DataFrame:
    """Validate two CSV files or directories like ``validate_exports``, raising if any header lacks a key column."""
    inputs = zip(
        (source_path, target_path), ("source", "target"), separators, strict=True
    )
    reads = [
        partial(read_export_lines, lake.spark, path, entity, side, separator)
        for path, side, separator in inputs
    ]
    lines = materialize(union_all(run_concurrently(lake.spark, reads)), "csv-records")
    comparison = ExportComparison(lines, [ExportSpec(entity, key)])
    comparison.require_keys()
    return _publish(lake, comparison)


def read_findings(lake: Lakehouse) -> DataFrame:
    """Read all validation results, one row per ``finding``, with nulls in columns that don't apply."""

    def read_validation_table(name: str, finding: Column | None = None) -> DataFrame:
        df = lake.table(f"validation_{name}").read()
        return df if finding is None else df.withColumn("finding", finding)

    malformed_df = read_validation_table("broken_lines", lit("broken")).withColumn(
        "is_source", col("side") == "source"
    )
    finding_dfs = [
        read_validation_table(
            "columns",
            when(col("presence") == SOURCE_ONLY, "missing_column").otherwise(
                "extra_column"
            ),
        ),
        read_validation_table("keys"),
        read_validation_table("cells", lit("differs")),
        malformed_df.groupBy("entity", "finding").agg(*side_counts()),
        read_validation_table(
            "verdicts", when(col("matches"), "match").otherwise("mismatch")
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), finding_dfs
    ).select(
        "entity",
        "finding",
        "key_text",
        "column_name",
        "source_value",
        "target_value",
        "source_rows",
        "target_rows",
    )
