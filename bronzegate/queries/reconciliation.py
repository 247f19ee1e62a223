"""Reconciliation of stored sales against a fresh source extract, from an overall summary to cell-level diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bronzegate.plans.day_repair import repair_days
from bronzegate.plans.provisioning import import_rows
from bronzegate.queries.inputs import Inputs
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import SALES, SALES_TOTALS


def recon_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of whether the stored sales match the source, with supporting counts."""
    return Inputs(spark, data_dir).sales_sides().require_same_columns().verdict()


def recon_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales keys that exist only in the source or only in the lakehouse."""
    return Inputs(spark, data_dir).sales_sides().orphan_keys()


def recon_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows for sales keys that exist on only one side, for inspection or reloading."""
    return Inputs(spark, data_dir).sales_sides().orphan_rows()


def recon_common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales keys present on both sides, with their row count on each side."""
    return Inputs(spark, data_dir).sales_sides().common_keys()


def recon_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mismatched day, quantity or amount for sales keys with exactly one row on each side."""
    return Inputs(spark, data_dir).sales_sides().cells()


def recon_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sorted list of mismatched sales keys for each column."""
    return Inputs(spark, data_dir).sales_sides().keys_by_column()


def recon_row_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows that occur more often on one side, comparing full rows without relying on a key."""
    return Inputs(spark, data_dir).sales_sides().bag_differences()


def recon_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which day partitions differ between the source and the lakehouse, with control totals for each."""
    return Inputs(spark, data_dir).sales_sides().partition_totals("day", SALES_TOTALS)


def diagnose_day_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose load issues per sales day: never loaded, partially loaded, loaded twice, or restated after loading."""
    return Inputs(spark, data_dir).sales_sides().partition_diagnoses("day")


def classify_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmatched sales by side, buyer and cause: a padded key, or a missing day, document or line."""
    cause_columns = {"day_missing": "day", "document_missing": "docref"}
    orphans_df = (
        Inputs(spark, data_dir)
        .sales_sides()
        .orphan_causes(cause_columns, "line_missing")
    )
    return orphans_df.groupBy("side", "cause", "buyerid").agg(
        count("*").alias("row_count"), F.sum("sum").alias("amount")
    )


def recon_sampled_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales key mismatch rate from the same 10% sample of keys on both sides."""
    return Inputs(spark, data_dir).sales_sides().sampled_mismatch_rate(one_in=10)


def repair_mismatched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the days that differ from the source and return the repaired sales table."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    (table,) = import_rows(lake, {SALES: inputs.stored(SALES)})
    repair_days(lake, SALES, inputs.source_sales(), inputs.runs()[-1])
    return table.read()
