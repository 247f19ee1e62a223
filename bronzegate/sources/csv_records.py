"""Detect CSV record boundaries with a state machine that runs on all file splits in parallel.

Whether a line break ends a record depends on all preceding text: a quote opens a quoted field only at the start of a
field and is literal elsewhere. At a line break, however, the parser has only two states: inside or outside quotes. Each
line is therefore parsed from both states, giving a *transition* from start state to end state. Transitions are composed
within each split, and a prefix scan over a file's splits then determines the actual start state of each split.

A transition is two boolean columns: whether it ends inside quotes when starting outside (``opens``) or inside (``stays``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bronzegate.functions.csv_text import ends_in_quotes
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize, materialize_counting

# Metadata for this many splits (about 100 TB of files) is under 100 MB and is broadcast. Above it, all lines are shuffled.
MAX_BROADCAST_SPLITS = 800_000

_SPLIT_KEY = ["file", "split"]


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEY).orderBy("turn")


def _read_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each line with its state transition. ``turn`` is a row ID that is consecutive within a split."""
    line = col("value")
    has_quote = line.contains('"')
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("turn"),
        line.alias("line"),
        (~line.isin("", "\r")).alias("filled"),
        (has_quote & ends_in_quotes(line, separator)).alias("opens"),
        (~has_quote | ends_in_quotes(concat(lit('"'), line), separator)).alias("stays"),
    )
    return materialize(lines_df, "csv-lines")


def _scan_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the inclusive (``through``) and exclusive (``before``) prefix scans of the transitions.

    A transition either resets the state to a constant, preserves it, or toggles it. The state is therefore the parity
    of the ``opens`` count from the most recent reset onward.
    """
    opens_flag = col("opens").cast("int")
    counts_df = transitions_df.withColumn("_openings", F.sum(opens_flag).over(window))
    count_before_reset = F.max(
        when(col("opens") == col("stays"), col("_openings") - opens_flag)
    ).over(window)
    opens = (col("_openings") - coalesce(count_before_reset, lit(0))) % 2 == 1
    inclusive_scan = struct(
        opens.alias("opens"), (opens != count_before_reset.isNull()).alias("stays")
    )
    exclusive_scan = coalesce(
        lag("through").over(window), expr("struct(false AS opens, true AS stays)")
    )
    return (
        counts_df.withColumn("through", inclusive_scan)
        .withColumn("before", exclusive_scan)
        .drop("_openings")
    )


def _is_inside_quotes(transition_column: str, starts_inside: Column) -> Column:
    return when(starts_inside, col(f"{transition_column}.stays")).otherwise(
        col(f"{transition_column}.opens")
    )


def _multiline_record_start(starts_inside: Column) -> Column:
    """Return the line's ``turn`` if it starts a multiline record, otherwise null."""
    return when(
        _is_inside_quotes("through", starts_inside)
        & ~_is_inside_quotes("before", starts_inside),
        col("turn"),
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset and start state. No line text is read, and a task sees one row per split of a file.

    ``shift`` is the offset from ``turn`` to the line number. ``carried`` is the start line of the last multiline record
    that began before the split, and ``unclosed`` is the start line of a record left unterminated at the end of the file.
    """
    state_changes_df = _scan_transitions(
        lines_df.filter(col("opens") | ~col("stays")).drop("line"), _split_window()
    )
    transitions_df = state_changes_df.groupBy(*_SPLIT_KEY).agg(
        *[
            max_by(f"through.{field}", "turn").alias(field)
            for field in ("opens", "stays")
        ],
        F.max(_multiline_record_start(lit(False))).alias("opening_from_outside"),
        F.max(_multiline_record_start(lit(True))).alias("opening_from_inside"),
    )
    split_stats_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.min("turn").alias("first_turn"),
        F.min(when(col("filled"), col("turn"))).alias("first_filled"),
    )
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("split")
    starts_inside = col("before.opens")
    last_record_start = when(starts_inside, col("opening_from_inside")).otherwise(
        col("opening_from_outside")
    )
    splits_df = (
        _scan_transitions(
            split_stats_df.join(transitions_df, _SPLIT_KEY, "left").fillna(
                {"opens": False, "stays": True}
            ),
            ordered_window,
        )
        .withColumn(
            "shift",
            F.sum("lines").over(ordered_window) - col("lines") - col("first_turn") + 1,
        )
        .withColumn("opening", last_record_start + col("shift"))
    )
    return splits_df.select(
        *_SPLIT_KEY,
        "shift",
        starts_inside.alias("starts_inside"),
        (starts_inside | col("opening").isNotNull()).alias("tangled"),
        F.max("opening")
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
        when(
            max_by("through.opens", "split").over(file_window),
            F.max("opening").over(file_window),
        ).alias("unclosed"),
        F.min(col("first_filled") + col("shift")).over(file_window).alias("header_no"),
    )


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read CSV records recursively from a path, returning a numeric ``file`` ID, ``line_no`` and the raw ``line`` text.

    Records end at LF or CRLF outside quoted fields and are numbered by their start line; the header is always 1.
    Byte-order marks and empty lines are dropped. If a file ends inside a quoted field, each line of the unterminated
    record is returned as a separate record, so the error corrupts one record instead of the rest of the file.

    Only splits that contain part of a multiline record are shuffled.
    """
    lines_df = _read_lines(spark, path, separator)
    splits_df, split_count = materialize_counting(
        _compute_split_offsets(lines_df), "csv-splits"
    )
    if split_count <= MAX_BROADCAST_SPLITS:
        splits_df = broadcast(splits_df)
    simple_df, mixed_df = (
        skew_safe_join(
            lines_df, splits_df.filter(predicate), _SPLIT_KEY, "inner"
        ).withColumn("line_no", col("turn") + col("shift"))
        for predicate in (~col("tangled"), col("tangled"))
    )
    starts_inside = col("starts_inside")
    record_id = col("record")
    columns = ["file", "header_no", "line_no", "line"]
    start_line = coalesce(
        F.max(_multiline_record_start(starts_inside)).over(_split_window())
        + col("shift"),
        "carried",
    )
    is_multiline = _is_inside_quotes("before", starts_inside) | _is_inside_quotes(
        "through", starts_inside
    )
    mixed_df = _scan_transitions(mixed_df, _split_window()).withColumn(
        "record", when(is_multiline, start_line)
    )
    mixed_df = mixed_df.withColumn("record", nullif(record_id, col("unclosed")))

    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    ).alias("line")
    multiline_df = (
        mixed_df.filter(record_id.isNotNull())
        .groupBy("file", "header_no", record_id.alias("line_no"))
        .agg(record_text)
    )
    single_line_df = (
        simple_df.unionByName(
            mixed_df.filter(record_id.isNull()).select(*simple_df.columns)
        )
        .filter("filled")
        .select(*columns)
    )
    return single_line_df.unionByName(multiline_df).select(
        "file",
        when(col("line_no") == col("header_no"), 1)
        .otherwise(col("line_no"))
        .alias("line_no"),
        regexp_replace("line", r"\r\z", "").alias("line"),
    )
