"""Column expressions for document words, lines and keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bronzegate.functions.columns import let, total
from bronzegate.storage.scratch import materialize, write_with_metrics

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
DOC_KEY = ["doc_id", "text_hash"]

BROADCAST_BYTES = 64 << 20


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Check whether the text has a word. The first character usually decides, which avoids decoding for the regex."""
    return (F.ascii(text) > ord(" ")) | text.rlike(f"[^{WHITESPACE_CHARS}]")


def has_min_words(text: Column, count: int) -> Column:
    """Check whether the text has at least ``count`` words. Matching stops as soon as that many are found."""
    return text.rlike(rf"\A(?:[{WHITESPACE_CHARS}]*+{WORD_PATTERN}+){{{count}}}+")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines with the given 0-based numbers. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: text_lines[i]), "\n")

    return when(
        size(line_numbers) > 0, let(lines(text), join_remaining_lines)
    ).otherwise(text)


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which distinguish documents that share an id."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def pack_documents(docs: DataFrame, *more: Column) -> DataFrame:
    """Select the document key and nest all input columns in a ``row`` struct to avoid clashes with working columns."""
    return docs.select(*key_columns(), *more, struct("*").alias("row"))


def unpack_documents(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """Expand the ``row`` struct into document columns, replacing the text if ``text`` is given."""
    if text is None:
        return rows.select("row.*")
    rows = rows.select("row", text.alias("text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in (row_schema := rows.schema["row"].dataType).names:
        row = row.withField(
            "n_chars", length(text_or_empty()).cast(row_schema["n_chars"].dataType)
        )
    return rows.select(row.alias("row")).select("row.*")


def lookup(
    rows: DataFrame, purpose: str, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize the small side of a join, to be broadcast if it fits in ``BROADCAST_BYTES`` and shuffled otherwise.

    ``variable_bytes`` is the per-row size of the string and array columns.
    """
    row_bytes = lit(32 + 8 * len(rows.columns))
    if variable_bytes is not None:
        row_bytes += coalesce(variable_bytes, lit(0))
    stored_df, metrics = write_with_metrics(
        rows,
        lambda observed_df: materialize(observed_df, purpose),
        size=total(row_bytes),
    )
    return broadcast(stored_df) if metrics["size"] <= BROADCAST_BYTES else stored_df


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings to the jobs that run inside the block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
