"""Reconcile a fact table with its source by reloading only the daily partitions that differ."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from bronzegate.declarations import Declaration
from bronzegate.functions.text import parse_day
from bronzegate.operators.lineage import add_lineage
from bronzegate.operators.reconcile import Reconciliation
from bronzegate.operators.schemas import align_schema
from bronzegate.operators.sides import SOURCE_ONLY, TARGET_ONLY
from bronzegate.plans.table_writes import partitions_of, replace_run_rows
from bronzegate.runs import Run
from bronzegate.session import run_concurrently
from bronzegate.storage.tables import Lakehouse


def repair_days(
    lake: Lakehouse, declaration: Declaration, source_df: DataFrame, run: Run
) -> DataFrame:
    """Sync the table with the source's dated rows and return the days ``replaced``, ``added`` or ``removed``.

    Partitions that already match keep their files and lineage. Source rows without a valid date are
    written to ``<table>_undated``, and the repaired days are recorded in ``<table>_repairs``.
    """
    table = lake.table(declaration.name)
    day_column = declaration.day_column
    repairs_table = lake.table(f"{declaration.name}_repairs")
    dated_df = source_df.filter(parse_day(day_column).isNotNull())
    status = col("status")
    action = (
        when(status == SOURCE_ONLY, "added")
        .when(status == TARGET_ONLY, "removed")
        .otherwise("replaced")
    )
    totals_df = (
        Reconciliation(dated_df, table.read(), declaration.key)
        .require_same_columns()
        .partition_totals(day_column)
    )
    mismatches_df = totals_df.filter(status != "match").select(
        day_column, action.alias("action"), "source_rows", "target_rows"
    )
    undated_df = add_lineage(source_df.filter(parse_day(day_column).isNull()), run)
    run_concurrently(
        lake.spark,
        [
            partial(replace_run_rows, repairs_table, mismatches_df, run),
            partial(
                replace_run_rows,
                lake.table(f"{declaration.name}_undated"),
                undated_df,
                run,
            ),
        ],
    )
    repairs_df = repairs_table.read().filter(col("run_id") == run.run_id)
    if stale_partitions := partitions_of(table, repairs_df):
        reloaded_df = add_lineage(dated_df.filter(table.within(stale_partitions)), run)
        table.replace_partitions(
            align_schema(reloaded_df, table.layout.schema), vacate=stale_partitions
        )
    return repairs_df
