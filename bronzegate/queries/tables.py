"""Queries that provision, measure and read lakehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzegate.functions.text import parse_day
from bronzegate.operators.windows import totals_per_window_date
from bronzegate.plans.provisioning import describe_columns, import_rows, provision
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.queries.inputs import STORED_TABLES, Inputs
from bronzegate.session import run_concurrently
from bronzegate.storage.scratch import create_small_df
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import SALES_TOTALS, TABLES


def provision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, import the stored rows, provision again, and describe every column."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    provision(lake, TABLES)
    import_rows(lake, {table: inputs.stored(table) for table in STORED_TABLES})
    return describe_columns(provision(lake.reopened(), TABLES))


def measure_table_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored table and return its row count, day partition count and storage size."""
    inputs = Inputs(spark, data_dir)
    tables = import_rows(
        Lakehouse.scratch(spark),
        {table: inputs.stored(table) for table in STORED_TABLES},
    )
    rows = []
    for table, volume in zip(
        tables, run_concurrently(spark, [table.volume for table in tables])
    ):
        day_count = len(table.partitions()) if table.layout.partition_by else None
        rows.append(
            (table.name, volume.rows, day_count, volume.size_bytes, volume.megabytes())
        )
    schema = "table_name string, row_count bigint, day_count bigint, size_bytes bigint, volume_mb decimal(18,2)"
    return create_small_df(spark, rows, schema)


def read_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for each date in each run's window, reading only the matching partitions."""
    inputs = Inputs(spark, data_dir)
    table = Lakehouse.scratch(spark).table("sales_by_date")
    sales_df = inputs.source_sales().withColumn("sale_date", parse_day("day"))
    table.replace_partitions(evolve_schema_and_align(table, sales_df, ["sale_date"]))
    return totals_per_window_date(
        table.read(), "sale_date", inputs.runs(), SALES_TOTALS
    )
