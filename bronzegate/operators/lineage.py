"""Helpers for the four lineage columns that identify the run that wrote a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from bronzegate.declarations import LINEAGE_FIELDS
from bronzegate.runs import Run

LINEAGE_COLUMNS = [field.name for field in LINEAGE_FIELDS]

# In a history table, the unsuffixed columns identify the archiving run and these identify the run that wrote the row.
ORIGINAL_LINEAGE_COLUMNS = [f"{name}original" for name in LINEAGE_COLUMNS]

# Two runs can have identical lineage values, so a synced table also stores the ID of the run that wrote each row.
WRITTEN_RUN_ID_COLUMN = "written_run_id"


def lineage_literals(run: Run) -> list[Column]:
    return [lit(value).alias(name) for name, value in zip(LINEAGE_COLUMNS, run.lineage)]


def add_lineage(df: DataFrame, run: Run) -> DataFrame:
    """Prepend the run's lineage columns, replacing any existing ones."""
    return drop_lineage(df).select(*lineage_literals(run), "*")


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop any lineage columns that are present."""
    return df.drop(*LINEAGE_COLUMNS, WRITTEN_RUN_ID_COLUMN)


def is_written_by(run: Run) -> Column:
    """Return a predicate matching the rows of a synced table that were written by any attempt of this run."""
    return col(WRITTEN_RUN_ID_COLUMN).eqNullSafe(run.run_id)
