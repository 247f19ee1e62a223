"""Data quality checks and imputation using models trained on the loaded data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, substring, when

from bronzegate.functions.text import null_if_blank
from bronzegate.models.anomalies import find_anomalous_lines
from bronzegate.models.categories import predict_category
from bronzegate.models.shops import find_near_duplicate_outlets, propose_shops
from bronzegate.models.volume import forecast_daily_rows
from bronzegate.operators.lineage import drop_lineage
from bronzegate.queries.inputs import Inputs
from bronzegate.runs import DateWindow
from bronzegate.storage.scratch import materialize
from bronzegate.trade import PRODUCTS, SALES

TRAINING_WINDOW = DateWindow(date(2025, 1, 1), date(2025, 3, 16))
EVALUATION_WINDOW = DateWindow(date(2025, 3, 17), date(2025, 4, 6))

# Outlets whose key ends in one of these digits form the holdout set, so accuracy can be measured from each result.
HOLDOUT_SUFFIXES = ("0", "5")


def _split_outlets(inputs: Inputs, label_column: str) -> DataFrame:
    """Return the latest outlets with their ``actual`` label and a subset: ``missing``, ``test`` or ``known``."""
    is_holdout = substring("outletref", -1, 1).isin(*HOLDOUT_SUFFIXES)
    subset = (
        when(isnull("actual"), "missing").when(is_holdout, "test").otherwise("known")
    )
    outlets = (
        inputs.outlet_snapshots()
        .last_clean()
        .withColumn("actual", null_if_blank(label_column))
    )
    return materialize(
        outlets.withColumn("subset", subset).drop(label_column), "outlets"
    )


def near_duplicate_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the latest outlets to find pairs that are likely the same shop spelled differently."""
    return find_near_duplicate_outlets(
        Inputs(spark, data_dir).outlet_snapshots().last_clean()
    )


def forecast_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales row counts for the evaluation window and flag days whose stored count is far lower."""
    inputs = Inputs(spark, data_dir)
    forecast = forecast_daily_rows(
        inputs.source_sales(),
        inputs.stored(SALES),
        "day",
        TRAINING_WINDOW,
        EVALUATION_WINDOW,
    )
    return forecast.withColumnRenamed("date", "sale_date")


def predict_outlet_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for unlabelled and holdout outlets, alongside the actual category where there is one."""
    outlets = _split_outlets(Inputs(spark, data_dir), "categorytt")
    is_known = col("subset") == "known"
    predictions = predict_category(
        outlets.filter(is_known),
        outlets.filter(~is_known),
        "actual",
        ["outletname", "chainname", "custchain"],
    )
    return predictions.select("outletref", "subset", "actual", "predicted")


def link_outlets_to_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a shop ID for unlinked and holdout outlets, alongside the actual ID where there is one."""
    outlets = _split_outlets(Inputs(spark, data_dir), "outletuniqueref")
    is_known = col("subset") == "known"
    proposals = propose_shops(
        outlets.withColumn("shop", when(is_known, col("actual"))).drop("actual")
    )
    return (
        outlets.filter(~is_known)
        .join(proposals, "outletref", "left")
        .select("outletref", "subset", "actual", "proposed")
    )


def flag_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored sales lines whose price or quantity suggests a unit or data entry error, with typical values."""
    inputs = Inputs(spark, data_dir)
    return find_anomalous_lines(
        drop_lineage(inputs.stored(SALES)), inputs.stored(PRODUCTS)
    )
