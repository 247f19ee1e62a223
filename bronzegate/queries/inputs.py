"""Readers for the input tables, stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bronzegate.declarations import Declaration
from bronzegate.operators.reconcile import Reconciliation
from bronzegate.operators.snapshots import SnapshotSeries
from bronzegate.runs import Run, read_runs
from bronzegate.sources.pages import PageLog, with_landing_ids
from bronzegate.trade import BUYERS, DOCS, EMP, OUTLETS, PRODUCTS, SALES

# Declared tables that already contain data before the first run.
STORED_TABLES = (SALES, DOCS, EMP, BUYERS, PRODUCTS)


class Inputs:
    """Reads input tables from one data directory. See ``README.md`` for the list of tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._runs: list[Run] | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def _for_parsing(self, name: str, *partition_columns: str) -> DataFrame:
        """Read a raw text table. Parsing costs far more than reading, so repartition small tables to use all cores."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, *partition_columns)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def runs(self) -> list[Run]:
        if self._runs is None:
            self._runs = read_runs(self.table("load_runs"))
        return self._runs

    def stored(self, declaration: Declaration) -> DataFrame:
        """Read the initial state of a lakehouse table, before any run."""
        return self.table(f"stored_{declaration.name}")

    def source_sales(self) -> DataFrame:
        return self.table("source_sales")

    def sales_sides(self) -> Reconciliation:
        return Reconciliation(self.source_sales(), self.stored(SALES), SALES.key)

    def report_pages(self) -> DataFrame:
        return self._for_parsing("report_pages", "response_id")

    def page_log(self, paging: str | None = None, route: str | None = None) -> PageLog:
        responses = with_landing_ids(self.report_pages())
        for name, value in (("paging", paging), ("route", route)):
            if value is not None:
                responses = responses.filter(col(name) == value)
        return PageLog(responses)

    def crm_responses(self) -> DataFrame:
        return self._for_parsing("crm_responses", "run_id", "tenant_id")

    def export_lines(self) -> DataFrame:
        return self._for_parsing("export_lines", "file_id", "line_no")

    def outlet_snapshots(self) -> SnapshotSeries:
        return SnapshotSeries(self.table("outlet_snapshots"), OUTLETS.key)

    def owner_snapshots(self) -> SnapshotSeries:
        return SnapshotSeries(self.table("owner_snapshots"), ["id"])
