"""Entity and hierarchy resolution for dimension tables whose rows are linked by shared ids or by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from bronzegate.functions.text import null_if_blank
from bronzegate.operators.graphs import connected_components, resolve_chains
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize


def resolve_identities(
    df: DataFrame, key_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return each key with the smallest key in its group (``group_ref``) and the ``group_size``.

    Keys that share a non-blank value in any link column belong to the same group. Each key is linked only
    to the smallest key with that value, so a value shared by n keys produces n edges rather than n squared.
    """
    keyed_rows = df.filter(col(key_column).isNotNull())
    link_values = keyed_rows.select(
        key_column, *[null_if_blank(name).alias(name) for name in link_columns]
    )
    links = link_values.unpivot(key_column, list(link_columns), "link", "value").filter(
        col("value").isNotNull()
    )
    min_keys = links.groupBy("link", "value").agg(F.min(key_column).alias("right"))
    edges = skew_safe_join(links, min_keys, ["link", "value"], "inner").select(
        col(key_column).alias("left"), "right"
    )
    roots = connected_components(edges)
    group_sizes = roots.groupBy(col("root").alias("group_ref")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        keyed_rows.select(key_column)
        .distinct()
        .join(roots.withColumnRenamed("node", key_column), key_column, "left")
    )
    grouped = members.select(
        key_column, coalesce("root", key_column).alias("group_ref")
    )
    return skew_safe_join(grouped, group_sizes, ["group_ref"]).fillna({"group_size": 1})


def resolve_reporting_lines(
    staff: DataFrame, key_column: str, name_column: str, supervisor_column: str
) -> DataFrame:
    """Resolve each employee's supervisor chain by name, returning its ``outcome``, ``last`` employee and ``depth``.

    The outcome is ``top`` (no supervisor), ``unknown`` or ``ambiguous`` (the supervisor name matches no employee
    or several), or ``cycle``.
    """
    employees = staff.groupBy(col(key_column).alias("node")).agg(
        F.min(name_column).alias("name"),
        F.min(null_if_blank(supervisor_column)).alias("boss"),
    )
    name_lookup = employees.groupBy(col("name").alias("boss")).agg(
        count("*").alias("bearers"), F.min("node").alias("bearer")
    )
    stop_reason = (
        when(col("boss").isNull(), "top")
        .when(col("bearers").isNull(), "unknown")
        .when(col("bearers") > 1, "ambiguous")
    )
    links = skew_safe_join(employees, name_lookup, ["boss"]).select(
        "node", col("bearer").alias("next"), stop_reason.alias("stop")
    )
    links = materialize(links, "staff")
    terminal_nodes = links.filter(col("stop").isNotNull()).select(
        col("node").alias("end"), col("stop").alias("outcome")
    )
    chains = resolve_chains(links.filter(col("stop").isNull()).select("node", "next"))
    zero_hop_chains = terminal_nodes.select(
        col("end").alias("node"), "end", lit(0).alias("hops"), "outcome"
    )
    reporting_lines = (
        skew_safe_join(chains, terminal_nodes, ["end"])
        .fillna({"outcome": "cycle"})
        .unionByName(zero_hop_chains)
    )
    return reporting_lines.select(
        col("node").alias(key_column),
        "outcome",
        col("end").alias("last"),
        col("hops").cast("int").alias("depth"),
    )
