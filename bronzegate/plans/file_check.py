"""Reconcile a CSV file, such as a manually maintained list, against a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bronzegate.operators.reconcile import Reconciliation
from bronzegate.session import run_concurrently
from bronzegate.sources.csv_tables import CsvTable
from bronzegate.storage.scratch import materialize
from bronzegate.storage.tables import Lakehouse

FINDING_COLUMN = "_finding"


class FileCheck:
    """Reconciles a source CSV file against ``target``, exposing the reconciliation as ``comparison``.

    Shared columns are cast to the target's types; file-only columns remain strings. ``run`` overwrites three tables:
    ``<name>_lone_columns``, ``<name>_broken_records``, and ``<name>_lone_rows`` with the full rows of unmatched keys.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        path: str,
        target: DataFrame,
        key: Sequence[str],
        separator: str = ",",
    ):
        self.file = CsvTable(lake.spark, path, separator)
        source_df = self.file.rows(
            {field.name: field.dataType for field in target.schema}
        )
        self.comparison = Reconciliation(
            materialize(source_df, "csv-rows") if source_df.columns else source_df,
            target,
            key,
        )
        self.lone_columns = lake.table(f"{name}_lone_columns")
        self.broken_records = lake.table(f"{name}_broken_records")
        self.lone_rows = lake.table(f"{name}_lone_rows")

    def run(self) -> FileCheck:
        unmatched_df = self.comparison.orphan_rows()
        findings = {
            self.lone_columns: self.comparison.column_differences(),
            self.broken_records: self.file.broken(),
            self.lone_rows: unmatched_df.toDF(
                FINDING_COLUMN, *unmatched_df.columns[1:]
            ),
        }
        run_concurrently(
            unmatched_df.sparkSession,
            [partial(table.recreate, df) for table, df in findings.items()],
        )
        return self

    def rows(self) -> DataFrame:
        """Return all file records and target-only rows, with ``FINDING_COLUMN`` set to ``both`` or the row's side."""
        matched_df = self.comparison.matched_rows().withColumn(
            FINDING_COLUMN, lit("both")
        )
        return self.lone_rows.read().unionByName(matched_df)
