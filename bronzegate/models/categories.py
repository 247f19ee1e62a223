"""Impute missing categories with a naive Bayes classifier over the words in a row's other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from bronzegate.functions.columns import total
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.storage.scratch import materialize, materialize_counting

# Assumed vocabulary size for Laplace (add-one) smoothing.
SMOOTHING_VOCABULARY_SIZE = 2**16

# A bag of words is first scored against only the top k labels for each word, ranked by word count. This is k.
LEADING_LABELS = 64


def _words(name: str) -> Column:
    words = regexp_extract_all(
        lower(coalesce(col(name).cast("string"), lit(""))), lit(r"([\p{L}\p{Nd}]+)")
    )
    return transform(words, lambda word: concat(lit(f"{name}:"), word))


def _select_best_labels(matches: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each bag's ``best`` score and label, given one row per word that it shares with a label."""
    # Sum as decimals so the result does not depend on row order.
    log_count_sum = F.sum(log1p("count").cast("decimal(18,9)")).alias("evidence")
    scores = skew_safe_join(
        matches.groupBy("_words", "label").agg(log_count_sum), labels, ["label"]
    )
    score = (
        log("rows")
        + col("evidence")
        - size("_words") * log(col("volume") + SMOOTHING_VOCABULARY_SIZE)
    )
    return scores.groupBy("_words").agg(
        F.max(struct(score.alias("score"), "label")).alias("best")
    )


def _explode_words(bags: DataFrame) -> DataFrame:
    return bags.withColumn("word", explode(array_append("_words", "")))


def _settled_by_leaders(
    bags: DataFrame, counts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``_select_best_labels`` for bags whose best top-k label exceeds the score bound of all other labels.

    If a label is outside the top k for all of a bag's words, its count for each word is at most that of the label
    ranked k + 1. For the empty word, labels are ranked by row count, which bounds the prior.
    """
    counts_with_priors = counts.filter(col("word") != "").union(
        labels.select(lit(""), "label", "rows")
    )
    rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("count"), desc("label"))
    )
    ranked = materialize(
        counts_with_priors.withColumn("place", rank).filter(
            col("place") <= LEADING_LABELS + 1
        ),
        "leaders",
    )
    matches = skew_safe_join(_explode_words(bags), ranked, ["word"], "inner")
    is_top_k = col("place") <= LEADING_LABELS
    candidates = _explode_words(
        matches.filter(is_top_k).select("_words", "label").distinct()
    )
    best_labels = _select_best_labels(
        skew_safe_join(candidates, counts, ["word", "label"], "inner"), labels
    )
    upper_bound = F.sum(log1p("count")) - size("_words") * log(
        lit(SMOOTHING_VOCABULARY_SIZE)
    )
    upper_bounds = (
        matches.filter(~is_top_k).groupBy("_words").agg(upper_bound.alias("bound"))
    )
    return (
        best_labels.join(upper_bounds, "_words")
        .filter(col("best.score") > col("bound") + 1e-6)
        .drop("bound")
    )


def predict_category(
    labelled: DataFrame,
    unlabelled: DataFrame,
    label_column: str,
    feature_columns: Sequence[str],
) -> DataFrame:
    """Add a ``predicted`` label to the unlabelled rows, or null if there is no training data.

    The model is naive Bayes with its counts kept in DataFrames, so labels may be arbitrary free text. Each
    distinct bag of words is scored against the labels that share a word with it, and against the most
    frequent label, which is the fallback for rows with no known words. Predictions are deterministic.
    With many labels, an exact upper bound prunes all but a few candidates for most bags.
    """
    words = sort_array(array_distinct(concat(*map(_words, feature_columns))))
    training = materialize(
        labelled.select(col(label_column).alias("label"), words.alias("words")),
        "training",
    )
    labels = training.groupBy("label").agg(
        count("*").alias("rows"), total(size("words")).alias("volume")
    )
    labels, label_count = materialize_counting(labels, "labels")
    counts = (
        training.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    # Every bag contains the empty word, so a zero count for it makes the most frequent label a candidate
    # without changing its score.
    most_frequent_label = labels.agg(
        max_by("label", struct("rows", "label")).alias("label")
    ).dropna()
    counts = counts.unionByName(
        most_frequent_label.withColumns({"word": lit(""), "count": lit(0)})
    )

    tokenized = unlabelled.withColumn("_words", words)
    bags = tokenized.select("_words").distinct()
    top_k_results = []
    if label_count > LEADING_LABELS:
        counts = materialize(counts, "word-counts")
        top_k_results = [
            materialize(_settled_by_leaders(bags, counts, labels), "settled")
        ]
        bags = bags.join(top_k_results[0], "_words", "anti")
    best_labels = union_all(
        [
            *top_k_results,
            _select_best_labels(
                skew_safe_join(_explode_words(bags), counts, ["word"], "inner"), labels
            ),
        ]
    )
    return skew_safe_join(
        tokenized,
        best_labels.select("_words", col("best.label").alias("predicted")),
        ["_words"],
    ).drop("_words")
