"""Recommended Spark session settings and a helper for running small jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Keep the last value of a duplicate JSON key. Otherwise variant parsing rejects the object as invalid.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Store variants unshredded. With shredding, an integer is read back as a decimal if another row holds a decimal.
INFER_SHREDDING_SCHEMA_CONF = "spark.sql.variant.inferShreddingSchema"
# Push query filters down to Python data sources.
FILTER_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"

SETTINGS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    INFER_SHREDDING_SCHEMA_CONF: "false",
    FILTER_PUSHDOWN_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every key seen, so it is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A nightly run compiles several hundred classes that the next run reuses, but the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs add no session JARs, and with isolation the compiler queries the driver for every unresolved class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "bronzegate") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def ensure_settings(spark: SparkSession, *config_keys: str) -> SparkSession:
    """Apply the given ``SETTINGS`` entries, which correct results depend on, to an externally created session."""
    for config_key in config_keys:
        spark.conf.set(config_key, SETTINGS[config_key])
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Every action runs to completion even if another fails. A single failure is re-raised unchanged;
    multiple failures are raised as an ``ExceptionGroup``.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    errors = [error for future in futures if (error := future.exception())]
    if errors:
        raise (
            errors[0]
            if len(errors) == 1
            else ExceptionGroup("several actions failed", errors)
        )
    return [future.result() for future in futures]
