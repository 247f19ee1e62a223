"""Source-to-target table reconciliation at the column, key, cell and row level."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    nullif,
    pmod,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from bronzegate.declarations import EXPORT_MARKER
from bronzegate.functions.columns import quoted, total
from bronzegate.functions.fingerprints import key_hash
from bronzegate.functions.text import strip
from bronzegate.operators.joins import skew_safe_join, join_materialized_lookup
from bronzegate.operators.lineage import drop_lineage
from bronzegate.operators.ranking import add_row_numbers
from bronzegate.operators.schemas import (
    check_columns,
    escape_column_name,
    own_name,
    restore_column_names,
)
from bronzegate.operators.sides import (
    SOURCE_ONLY,
    TARGET_ONLY,
    is_source_row,
    is_comparable,
    is_duplicate,
    orphan_side,
    pair_sides_by_key,
    side_counts,
    union_sides,
)
from bronzegate.storage.scratch import materialize, create_small_df

# Names reserved for the intermediate and output columns of the comparisons.
_WORKING_COLUMNS = frozenset(
    "cause cells column_name comparable diagnosis differing_columns doubled finding group_size is_single is_source "
    "lacking_rows mismatches position row same side source source_copies source_rows source_value status surplus_rows "
    "target target_copies target_rows target_value".split()
)


def _escape_name(name: str) -> str:
    return escape_column_name(name, _WORKING_COLUMNS)


def _restores_column_names(
    method: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    return wraps(method)(
        lambda *args, **kwargs: restore_column_names(method(*args, **kwargs))
    )


def _are_types_comparable(left_type: DataType, right_type: DataType) -> bool:
    return left_type == right_type or (
        isinstance(left_type, NumericType) and isinstance(right_type, NumericType)
    )


class Reconciliation:
    """Compare a source table with its lakehouse copy on their shared business columns.

    Keys are matched exactly, using null-safe equality. Cells are compared only for keys with one row on
    each side: strings after trimming whitespace, numbers by value, and other mismatched types as strings.

    Business columns may have any name. If one collides with a report column, such as ``side``, the business column
    keeps its name and the report column becomes ``_side``.
    """

    def __init__(self, source: DataFrame, target: DataFrame, key: Sequence[str]):
        business_dfs = (drop_lineage(df).drop(EXPORT_MARKER) for df in (source, target))
        self.source, self.target = (
            df.toDF(*map(_escape_name, df.columns)) for df in business_dfs
        )
        self.key = list(map(_escape_name, key))
        self.shared = [
            name for name in self.source.columns if name in self.target.columns
        ]
        self.compared = [name for name in self.shared if name not in self.key]
        check_columns("key", key, set(key) & set(map(own_name, self.shared)))
        self._key = [quoted(name) for name in self.key]

    @cached_property
    def _whole_sides(self) -> DataFrame:
        """The union of source and target with all columns of both, null where a side lacks the column."""

        def align_column_type(name: str) -> str:
            data_types = [
                df.schema[name].dataType
                for df in (self.source, self.target)
                if name in df.columns
            ]
            types_comparable = _are_types_comparable(data_types[0], data_types[-1])
            return (
                quoted(name)
                if types_comparable
                else f"cast({quoted(name)} AS string) AS {quoted(name)}"
            )

        source, target = (
            df.selectExpr(*map(align_column_type, df.columns))
            for df in (self.source, self.target)
        )
        return union_sides(source, target)

    @cached_property
    def sides(self) -> DataFrame:
        return self._whole_sides.selectExpr(*map(quoted, self.shared), "is_source")

    def _stripped(self, columns: Sequence[str]) -> Column:
        string_cols = {
            field.name for field in self.sides.schema if field.dataType == StringType()
        }
        return struct(
            *[
                strip(quoted(name)).alias(name) if name in string_cols else quoted(name)
                for name in columns
            ]
        )

    def cell_values(self) -> Column:
        """Return a struct of the compared columns, normalized for comparison."""
        return self._stripped(self.compared)

    @cached_property
    def paired(self) -> DataFrame:
        return pair_sides_by_key(self.sides, self.key, self.cell_values())

    def _differing_cells(self) -> Column:
        cell_diffs = []
        for name in self.compared:
            source = col(f"source.{quoted(name)}")
            target = col(f"target.{quoted(name)}")
            cell_diff = struct(
                lit(own_name(name)).alias("column_name"),
                source.cast("string").alias("source_value"),
                target.cast("string").alias("target_value"),
            )
            cell_diffs.append(when(~source.eqNullSafe(target), cell_diff))
        empty_array = array().cast(
            "array<struct<column_name: string, source_value: string, target_value: string>>"
        )
        has_mismatch = is_comparable() & (col("source") != col("target"))
        return (
            when(has_mismatch, array_compact(array(*cell_diffs))).otherwise(empty_array)
            if cell_diffs
            else empty_array
        )

    def require_same_columns(self) -> Reconciliation:
        check_columns(
            "reconciliation",
            map(own_name, self.source.columns),
            map(own_name, self.target.columns),
        )
        return self

    def column_differences(self) -> DataFrame:
        """Return the column names that exist on only one side."""
        columns_by_side = {
            SOURCE_ONLY: self.source.columns,
            TARGET_ONLY: self.target.columns,
        }
        unmatched_cols = [
            (own_name(name), side)
            for side, names in columns_by_side.items()
            for name in names
            if name not in self.shared
        ]
        return create_small_df(
            self.source.sparkSession, unmatched_cols, "column_name string, side string"
        )

    @_restores_column_names
    def orphan_keys(self) -> DataFrame:
        """Return the distinct keys that exist on only one ``side``."""
        return self.paired.select(orphan_side().alias("side"), *self._key).filter(
            col("side").isNotNull()
        )

    @_restores_column_names
    def orphan_rows(self) -> DataFrame:
        """Return every row with an orphan key: its ``side``, followed by all columns from either side."""
        return self._orphans(self._whole_sides)

    @_restores_column_names
    def matched_rows(self) -> DataFrame:
        """Return the source rows whose key exists in the target, with the same business columns as ``orphan_rows``."""
        source_df = self._whole_sides.filter(is_source_row())
        target_keys_df = self._whole_sides.filter(~is_source_row()).select(*self._key)
        return skew_safe_join(
            source_df.drop("is_source"), target_keys_df.distinct(), self.key, "semi"
        )

    def _orphans(self, combined_df: DataFrame) -> DataFrame:
        """Return the rows whose key exists on only one side.

        Rows with a unique key come directly from the aggregate. Only the few duplicate keys are joined back.
        """
        columns = [quoted(name) for name in combined_df.columns if name != "is_source"]
        value_cols = [name for name in columns if name not in self._key]
        paired_df = pair_sides_by_key(
            combined_df, self.key, struct(*value_cols or ["is_source"])
        )
        orphans_df = paired_df.filter(orphan_side().isNotNull()).select(
            orphan_side().alias("side"),
            *self._key,
            (col("source_rows") + col("target_rows") == 1).alias("is_single"),
            coalesce("source", "target").alias("row"),
        )
        orphans_df = materialize(orphans_df, "orphans")
        unique_rows_df = (
            orphans_df.filter("is_single")
            .select("side", *self._key, "row.*")
            .drop("is_source")
        )
        duplicate_keys_df = orphans_df.filter(~col("is_single")).select(
            "side", *self._key
        )
        return (
            join_materialized_lookup(combined_df, duplicate_keys_df, self.key, "inner")
            .select("side", *columns)
            .unionByName(unique_rows_df)
        )

    @_restores_column_names
    def common_keys(self) -> DataFrame:
        """Return the keys present on both sides, with their row counts and whether their cells are ``comparable``."""
        return self.paired.filter(orphan_side().isNull()).select(
            *self._key,
            "source_rows",
            "target_rows",
            is_comparable().alias("comparable"),
        )

    @_restores_column_names
    def cells(self) -> DataFrame:
        """Return one row per mismatched cell, with the source and target values as strings."""
        return self.paired.select(*self._key, inline(self._differing_cells()))

    @_restores_column_names
    def keys_by_column(self) -> DataFrame:
        """Return all mismatched keys for each column, numbered in key order."""
        mismatches_df = self.paired.select(
            explode(self._differing_cells()["column_name"]).alias("column_name"),
            *self._key,
        )
        mismatches_df = materialize(mismatches_df, "differing-cells")
        numbered_df = add_row_numbers(mismatches_df, ["column_name"], self._key)
        return numbered_df.select(
            "column_name", "position", col("group_size").alias("mismatches"), *self._key
        )

    @_restores_column_names
    def findings(self) -> DataFrame:
        """Return one row per key flagged as an orphan, ``duplicate`` or ``differs``, with its mismatched columns."""
        mismatched_cols = array_join(self._differing_cells()["column_name"], ",")
        finding = when(is_duplicate(), "duplicate").when(
            col("source") != col("target"), "differs"
        )
        findings_df = self.paired.select(
            *self._key,
            coalesce(orphan_side(), finding).alias("finding"),
            nullif(mismatched_cols, lit("")).alias("differing_columns"),
            "source_rows",
            "target_rows",
        )
        return findings_df.filter(col("finding").isNotNull())

    def verdict(self) -> DataFrame:
        """Return one row of counts. The sides match if no column, key or cell differs and no key is duplicated."""
        counts_df = self.paired.withColumn("cells", size(self._differing_cells())).agg(
            total("source_rows").alias("source_rows"),
            total("target_rows").alias("target_rows"),
            count_if(col("target_rows") == 0).alias("source_only_keys"),
            count_if(col("source_rows") == 0).alias("target_only_keys"),
            count_if(orphan_side().isNull()).alias("common_keys"),
            count_if(is_duplicate()).alias("duplicate_keys"),
            count_if(col("cells") > 0).alias("differing_keys"),
            total("cells").alias("differing_cells"),
        )
        finding_count = expr(
            "source_only_keys + target_only_keys + duplicate_keys + differing_cells"
        )
        has_same_columns = set(self.source.columns) == set(self.target.columns)
        return counts_df.withColumn(
            "matches", (finding_count == 0) & lit(has_same_columns)
        )

    def row_copies(self) -> DataFrame:
        """Return every distinct row, compared exactly, with its count on each side."""
        return self.sides.groupBy(*map(quoted, self.shared)).agg(*side_counts())

    @_restores_column_names
    def bag_differences(self) -> DataFrame:
        """Return the multiset difference: rows that occur more often on one side than the other, regardless of key."""
        return (
            self.row_copies()
            .filter(col("source_rows") != col("target_rows"))
            .withColumnsRenamed(
                {"source_rows": "source_copies", "target_rows": "target_copies"}
            )
        )

    @_restores_column_names
    def partition_totals(
        self, partition_col: str, measures: dict[str, str] | None = None
    ) -> DataFrame:
        """Return control totals per partition, with status ``match`` if both sides hold the same multiset of rows.

        ``measures`` maps the name of each total to the column to sum.
        """
        partition_col = _escape_name(partition_col)
        total_exprs = []
        for name, column in (measures or {}).items():
            for side in ("source", "target"):
                row_count = col(f"{side}_rows")
                total_exprs.append(
                    F.sum(
                        when(row_count > 0, col(_escape_name(column)) * row_count)
                    ).alias(f"{side}_{name}")
                )
        per_partition_df = (
            self.row_copies()
            .groupBy(partition_col)
            .agg(
                bool_and(col("source_rows") == col("target_rows")).alias("same"),
                F.sum("source_rows").alias("source_rows"),
                F.sum("target_rows").alias("target_rows"),
                *total_exprs,
            )
        )
        status = coalesce(
            orphan_side(), when(col("same"), "match").otherwise("differs")
        )
        return per_partition_df.select(
            partition_col, status.alias("status"), *per_partition_df.columns[2:]
        )

    @_restores_column_names
    def partition_diagnoses(self, partition_col: str) -> DataFrame:
        """Classify each partition by the kind of load that would explain its source-to-target row differences.

        A ``missing`` partition exists only in the source and a ``withdrawn`` one only in the target. In a
        ``doubled`` partition, every row occurs at least twice as often in the target as in the source. A
        ``partial`` one has only missing rows, a ``surplus`` one only extra rows, and a ``restated`` one both.
        """
        partition_col = _escape_name(partition_col)
        source_count = col("source_rows")
        target_count = col("target_rows")
        per_partition_df = (
            self.row_copies()
            .groupBy(partition_col)
            .agg(
                F.sum(source_count).alias("source_rows"),
                F.sum(target_count).alias("target_rows"),
                F.sum(greatest(source_count - target_count, lit(0))).alias(
                    "lacking_rows"
                ),
                F.sum(greatest(target_count - source_count, lit(0))).alias(
                    "surplus_rows"
                ),
                bool_and(target_count >= 2 * source_count).alias("doubled"),
            )
        )
        has_missing_rows = col("lacking_rows") > 0
        has_extra_rows = col("surplus_rows") > 0
        diagnosis = (
            when(target_count == 0, "missing")
            .when(source_count == 0, "withdrawn")
            .when(col("doubled"), "doubled")
            .when(has_missing_rows & has_extra_rows, "restated")
            .when(has_missing_rows, "partial")
            .when(has_extra_rows, "surplus")
            .otherwise("intact")
        )
        count_cols = ["source_rows", "target_rows", "lacking_rows", "surplus_rows"]
        return per_partition_df.select(
            partition_col, diagnosis.alias("diagnosis"), *count_cols
        )

    @_restores_column_names
    def orphan_causes(
        self, column_by_cause: dict[str, str], default_cause: str
    ) -> DataFrame:
        """Return the orphan rows, each with its likely ``cause``.

        The cause is ``padded_key`` if the key exists on the other side after trimming whitespace. Otherwise it
        is the first entry of ``column_by_cause`` whose column holds a value that never occurs on the other side,
        falling back to ``default_cause``.
        """
        combined_df = self.sides.withColumn("_stripped", self._stripped(self.key))
        orphans_df = self._orphans(self.sides).withColumn(
            "_stripped", self._stripped(self.key)
        )
        is_on_both_sides = bool_or(is_source_row()) & bool_or(~is_source_row())
        for cause, column in {"padded_key": "_stripped", **column_by_cause}.items():
            presence_df = combined_df.groupBy(_escape_name(column)).agg(
                is_on_both_sides.alias(f"_{cause}")
            )
            orphans_df = skew_safe_join(
                orphans_df, presence_df, [_escape_name(column)], "inner"
            )
        cause = when(col("_padded_key"), "padded_key")
        for name in column_by_cause:
            cause = cause.when(~col(f"_{name}"), name)
        return orphans_df.select(
            "side",
            cause.otherwise(default_cause).alias("cause"),
            *map(quoted, self.shared),
        )

    def sampled_mismatch_rate(self, one_in: int) -> DataFrame:
        """Estimate the fraction of keys whose multisets of rows differ, sampling one key in ``one_in``.

        Keys are sampled by hash, so both sides and every rerun select the same keys. Unsampled
        rows are only counted, and collapse into a single group before the shuffle.
        """
        is_sampled = pmod(key_hash(self.key), lit(one_in)) == 0
        masked_df = self.sides.select(
            "is_source",
            when(is_sampled, struct(*self._key)).alias("key"),
            when(is_sampled, struct(*map(quoted, self.shared))).alias("row"),
        )
        per_key_df = (
            masked_df.groupBy("key", "row")
            .agg(*side_counts())
            .groupBy("key")
            .agg(
                bool_or(col("source_rows") != col("target_rows")).alias("differs"),
                F.sum("source_rows").alias("source_rows"),
                F.sum("target_rows").alias("target_rows"),
            )
        )
        counts_df = per_key_df.agg(
            total("source_rows").alias("source_rows"),
            total("target_rows").alias("target_rows"),
            count("key").alias("sampled_keys"),
            count_if(col("key").isNotNull() & col("differs")).alias("mismatched_keys"),
        )
        return counts_df.withColumn(
            "mismatch_rate", try_divide("mismatched_keys", "sampled_keys")
        )
