"""Forecast daily row counts and flag days with low volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_add, dayofweek, lit, median, when

from bronzegate.functions.text import parse_day
from bronzegate.operators.sides import side_counts, union_sides
from bronzegate.runs import DateWindow

# A day is flagged when its stored row count is below this fraction of the forecast.
SUSPICIOUS_VOLUME_RATIO = 0.5


def forecast_daily_rows(
    source: DataFrame,
    target: DataFrame,
    date_column: str,
    training_window: DateWindow,
    check_window: DateWindow,
) -> DataFrame:
    """Return expected, source and stored row counts and a ``suspicious`` flag for each date in ``check_window``.

    Sales have weekly seasonality, so the forecast is the median source count for the same weekday in
    ``training_window``. The median is robust to holidays and withdrawn days, which count as zero.
    """
    combined = union_sides(
        source.select(date_column), target.select(date_column)
    ).select(parse_day(date_column).alias("date"), "is_source")
    start_date = min(training_window.start, check_window.start)
    end_date = max(training_window.end, check_window.end)
    calendar = source.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("date"))
    date = col("date")
    daily_counts = (
        combined.filter(date.between(start_date, end_date))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("date")
        .agg(*side_counts())
    )
    weekday_median = median(
        when(training_window.contains(date), col("source_rows"))
    ).over(Window.partitionBy(dayofweek(date)))
    return (
        daily_counts.withColumn("expected_rows", coalesce(weekday_median, lit(0.0)))
        .filter(check_window.contains(date))
        .select(
            "date",
            "expected_rows",
            "source_rows",
            col("target_rows").alias("stored_rows"),
        )
        .withColumn(
            "suspicious",
            col("stored_rows") < SUSPICIOUS_VOLUME_RATIO * col("expected_rows"),
        )
    )
