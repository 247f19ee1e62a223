"""Detect sales lines whose price or quantity is an outlier for their product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log10,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from bronzegate.operators.joins import skew_safe_join, join_materialized_lookup
from bronzegate.operators.quality import add_dimension_attribute
from bronzegate.storage.scratch import materialize

# Products with fewer priced lines than this fall back to the category baseline, then to the global baseline.
MIN_LINES = 5

# An outlier is more than this many interquartile ranges from the median, on a log scale.
IQR_MULTIPLIER = 4.0
# It must also differ from the median by more than these factors, since discounts and bulk orders are normal.
MIN_PRICE_FACTOR = 4.0
MIN_QUANTITY_FACTOR = 20.0

# An outlier whose ratio to the median price is within this factor of a power of ten is treated as a decimal shift.
SCALE_TOLERANCE = 1.3

_PERCENTILE_ACCURACY = 1_000
_MEASURES = ("log_price", "log_qty")


def _robust_stats(column: str, within_group_spread: Column | float = 0.0) -> Column:
    quartiles = percentile_approx(column, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
    return struct(
        quartiles[1].alias("centre"),
        (quartiles[2] - quartiles[0] + within_group_spread).alias("spread"),
    )


def _compute_baselines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's baseline (``norm``), using category or global statistics if it has too few lines."""
    product_stats = lines.groupBy("productid").agg(
        (col("productid").isNotNull() & (count("log_price") >= MIN_LINES)).alias(
            "reliable"
        ),
        struct(*[_robust_stats(name).alias(name) for name in _MEASURES]).alias("own"),
    )
    product_stats = materialize(
        add_dimension_attribute(product_stats, products, "productid", "category"),
        "product-norms",
    )
    pooled_aggs = [
        _robust_stats(
            f"own.{name}.centre", percentile_approx(f"own.{name}.spread", 0.5)
        ).alias(name)
        for name in _MEASURES
    ]
    category_stats = (
        product_stats.filter("reliable")
        .groupBy("category")
        .agg(struct(*pooled_aggs).alias("shared"))
    )
    global_stats = product_stats.agg(struct(*pooled_aggs)).scalar()
    baseline = when(col("reliable"), col("own")).otherwise(
        coalesce("shared", global_stats)
    )
    return skew_safe_join(product_stats, category_stats, ["category"]).select(
        "productid", baseline.alias("norm")
    )


def _compute_deviation(column: str, min_factor: float) -> tuple[Column, Column]:
    """Return a line's signed deviation from the baseline median and whether it is an outlier."""
    deviation = col(column) - col(f"norm.{column}.centre")
    return deviation, F.abs(deviation) > greatest(
        IQR_MULTIPLIER * col(f"norm.{column}.spread"), log10(lit(min_factor))
    )


def find_anomalous_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales lines that look like unit or data entry errors, with their baseline values and a ``reason``.

    Medians and quartiles are estimated from the input itself and are robust to a few extreme values.
    The reason is the first match among ``sign_mismatch`` (quantity and amount have opposite
    signs), ``decimal_shift``, ``price_high``, ``price_low`` and ``quantity_high``.
    """
    qty = col("qty").cast("double")
    amount = col("sum").cast("double")
    unit_price = try_divide(amount, qty)
    lines = sales.withColumns(
        {
            "unit_price": unit_price,
            "log_price": log10(F.abs(unit_price)),
            "log_qty": log10(F.abs(qty)),
        }
    )
    price_deviation, is_price_outlier = _compute_deviation(
        "log_price", MIN_PRICE_FACTOR
    )
    qty_deviation, is_qty_outlier = _compute_deviation("log_qty", MIN_QUANTITY_FACTOR)
    near_power_of_ten = F.abs(price_deviation - F.round(price_deviation)) < log10(
        lit(SCALE_TOLERANCE)
    )
    reason = (
        when(col("unit_price") < 0, "sign_mismatch")
        .when(is_price_outlier & near_power_of_ten, "decimal_shift")
        .when(
            is_price_outlier,
            when(price_deviation > 0, "price_high").otherwise("price_low"),
        )
        .when(is_qty_outlier & (qty_deviation > 0), "quantity_high")
    )
    flagged = join_materialized_lookup(
        lines, _compute_baselines(lines, products), ["productid"]
    ).select(
        *sales.columns,
        F.round("unit_price", 3).alias("unit_price"),
        F.round(F.pow(10.0, "norm.log_price.centre"), 3).alias("usual_price"),
        F.round(F.pow(10.0, "norm.log_qty.centre")).alias("usual_qty"),
        reason.alias("reason"),
    )
    return flagged.filter(col("reason").isNotNull())
