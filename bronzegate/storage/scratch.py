"""Materialize intermediate results in shared storage, and move small datasets to and from the driver safely."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bronzegate-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/bronzegate/{purpose}-{uuid.uuid4().hex}"


def is_scratch_path(spark: SparkSession, path: str) -> bool:
    """Whether the path lies under ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return bool(checkpoint_dir) and path.startswith(f"{checkpoint_dir.rstrip('/')}/")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to shared storage and read them back, so they are computed once and survive executor loss.

    Parquet is used instead of ``checkpoint()`` so that readers can prune columns and the planner
    has accurate size statistics when choosing a join strategy.
    """
    path = make_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], Any], /, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Call ``write`` on the rows and return its result along with ``metrics`` observed in the same pass.

    The write must not shuffle, because retried tasks are counted exactly once only in the final stage.
    """
    observation = Observation()
    result = write(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return result, observation.get


def materialize_counting(
    rows: DataFrame, purpose: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and count those matching ``condition`` (all by default), for loop termination checks."""
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df, metrics = write_with_metrics(
        rows, lambda observed_df: materialize(observed_df, purpose), rows=count_expr
    )
    return materialized_df, metrics["rows"]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata rows such as runs or partitions to the driver, raising if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to keep Python workers out of the plan."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
