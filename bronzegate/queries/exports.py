"""CSV export queries: parsing, source-to-target reconciliation and round-trip verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bronzegate.operators.inference import infer_text_types
from bronzegate.operators.lineage import LINEAGE_COLUMNS
from bronzegate.plans.csv_export import export_and_verify
from bronzegate.plans.export_validation import (
    ExportSpec,
    ExportComparison,
    validate_exports,
)
from bronzegate.queries.inputs import Inputs
from bronzegate.runs import create_runs_df
from bronzegate.sources.exports import read_cells, read_typed_lines
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import EXPORT_KEYS, OUTLETS, STOCKS

EXPORTS = [ExportSpec(entity, key) for entity, key in EXPORT_KEYS.items()]


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entity's target export against its source export and return one result per entity."""
    return validate_exports(
        Lakehouse.scratch(spark), Inputs(spark, data_dir).export_lines(), EXPORTS
    )


def recon_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column presence and position between each entity's source and target exports."""
    return ExportComparison(Inputs(spark, data_dir).export_lines(), EXPORTS).columns()


def recon_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that differs between a target export and its source export."""
    return ExportComparison(Inputs(spark, data_dir).export_lines(), EXPORTS).cells()


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source and target stock exports into one typed DataFrame, regardless of delimiter or column order."""
    lines = Inputs(spark, data_dir).export_lines().filter(col("entity") == STOCKS.name)
    return read_typed_lines(lines, STOCKS.fields).drop("entity")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each exported column, separately for the source and target."""
    lines = (
        Inputs(spark, data_dir).export_lines().filter(col("entity").isin(*EXPORT_KEYS))
    )
    return infer_text_types(
        read_cells(lines), ["entity", "side", "column_name", "position"]
    )


def roundtrip_csv_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all outlet snapshots with their lineage as tab-separated CSV, verify the export and read it back."""
    inputs = Inputs(spark, data_dir)
    outlets_with_lineage = inputs.outlet_snapshots().rows.join(
        create_runs_df(spark, inputs.runs()), "run_id"
    )
    return export_and_verify(
        outlets_with_lineage.select("run_id", *LINEAGE_COLUMNS, *OUTLETS.columns),
        Lakehouse.scratch(spark).folder("outlets"),
        "\t",
    )
