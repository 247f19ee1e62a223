"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

The mix is a sequence of fixed-size blocks of words, split into shards. Each block is allocated to the source with the
highest quotient ``target / (2 * allocated blocks + 1)``. Every prefix of that order is itself an apportionment, so each
shard gets integer quotas close to the weights. A source fills its blocks from its documents in seeded random order,
and starts a new epoch when they are exhausted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from bronzegate.functions.columns import total
from bronzegate.llm.documents import (
    DOC_KEY,
    key_columns,
    lookup,
    pack_documents,
    unpack_documents,
    text_or_empty,
    words,
)
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.ranking import add_row_numbers
from bronzegate.storage.scratch import materialize

_DOC_SOURCE_KEY = [*DOC_KEY, "source"]
_QUOTIENTS_PER_TASK = 16_384


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, using each document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 8_192
    seed: int = 0


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    sources_df = docs_df.select(
        col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    weight_index = (col("position") - 1) % len(weights)
    return add_row_numbers(
        materialize(sources_df, "sources"), [], ["unnamed", "source"]
    ).select(
        "source",
        lit([float(weight) for weight in weights])[weight_index.cast("int")].alias(
            "weight"
        ),
    )


class MixPlan:
    """Sampling plan for a mix. ``weights_df`` maps ``source`` to ``weight``; sources without a weight are not sampled.

    A null source is treated like any other, and documents with no words are never sampled. Duplicate rows of a document
    within a source are planned as one. Ties between quotients are broken by source, nulls first.
    """

    def __init__(
        self, docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
    ):
        self.docs = docs_df
        self.rules = config
        sizes_df = docs_df.select(
            *key_columns(),
            "source",
            size(words(text_or_empty())).cast("bigint").alias("size"),
        )
        self._sizes = materialize(
            sizes_df.groupBy(*_DOC_SOURCE_KEY, "size").agg(count("*").alias("rows")),
            "sizes",
        )
        self._targets = self._share_out(weights_df)
        self._blocks = self._apportion()

    def _share_out(self, weights_df: DataFrame) -> DataFrame:
        """Compute each source's ``target`` word count by water-filling.

        The words per unit of weight are increased until the uncapped sources fill the rest of the mix.
        """
        weights_df = weights_df.groupBy("source").agg(
            greatest(F.sum("weight"), lit(0.0)).alias("weight")
        )
        sources_df = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        sources_df = materialize(
            skew_safe_join(sources_df, weights_df, ["source"]).fillna(0.0, ["weight"]),
            "sources",
        )
        max_words = col("source_size") * self.rules.max_epochs
        scale = 0.0
        while True:
            is_capped = col("weight") * scale >= max_words
            corpus_words, capped_words, uncapped_weight = sources_df.agg(
                total("source_size"),
                total(when(is_capped, max_words)),
                total(when(~is_capped, col("weight"))),
            ).first()
            new_scale = (
                (self.rules.share * corpus_words - capped_words) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if new_scale <= scale:
                return sources_df.withColumn(
                    "target", least(max_words.cast("double"), col("weight") * scale)
                )
            scale = new_scale

    def _apportion(self) -> DataFrame:
        """Return one row per block of the mix, with its ``shard``, ``source`` and ``block`` index within the source."""
        config = self.rules
        sources_df = self._targets.filter(col("target") > 0)
        total_target, num_sources = sources_df.agg(total("target"), count("*")).first()
        num_blocks = round(total_target / config.block_words)
        # No source is allocated more than its proportional share of ``num_blocks + num_sources``.
        max_blocks = (
            floor(col("target") * ((num_blocks + num_sources) / (total_target or 1)))
            + 1
        )
        available_blocks = ceil(
            col("source_size") * config.max_epochs / config.block_words
        )
        last_block = col("last")
        task_blocks = sequence(
            "first", least(last_block, col("first") + _QUOTIENTS_PER_TASK - 1)
        )
        quotients_df = (
            sources_df.select(
                "source",
                "target",
                (least(max_blocks, available_blocks) - 1).alias("last"),
            )
            .withColumn(
                "first", explode(sequence(lit(0), last_block, lit(_QUOTIENTS_PER_TASK)))
            )
            .repartition("source", "first")
            .withColumn("block", explode(task_blocks))
            .select(
                "source",
                "block",
                (-col("target") / (2 * col("block") + 1)).alias("order"),
            )
        )
        allocated_df = add_row_numbers(quotients_df, [], ["order", "source"]).filter(
            col("position") <= num_blocks
        )
        return allocated_df.select(
            _int_div(col("position") - 1, config.shard_blocks).alias("shard"),
            "source",
            "block",
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self._blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def _laid_out(self) -> DataFrame:
        """Compute each document's ``start`` word offset within its source, in seeded random order.

        A source with n documents is hashed into sqrt(n) buckets (``pile``), so the window partitions of both running
        sums hold only about sqrt(n) rows.
        """
        sources_df = self._targets.select(
            "source", "source_size", ceil(sqrt("documents")).alias("piles")
        )
        bucketed_df = skew_safe_join(
            self._sizes.filter(col("size") > 0), sources_df, ["source"]
        )
        bucketed_df = bucketed_df.withColumn(
            "draw", xxhash64(lit(self.rules.seed), *DOC_KEY)
        )
        bucketed_df = bucketed_df.withColumn("pile", pmod("draw", "piles"))

        def word_offset(partition_cols: list[str], order_cols: list[str]) -> Column:
            return F.sum("size").over(
                Window.partitionBy(*partition_cols).orderBy(*order_cols)
            ) - col("size")

        buckets_df = bucketed_df.groupBy("source", "pile").agg(
            F.sum("size").alias("size")
        )
        buckets_df = buckets_df.select(
            "source", "pile", word_offset(["source"], ["pile"]).alias("pile_start")
        )
        offsets_df = bucketed_df.withColumn(
            "start", word_offset(["source", "pile"], ["draw", *DOC_KEY])
        )
        return skew_safe_join(offsets_df, buckets_df, ["source", "pile"]).withColumn(
            "start", col("start") + col("pile_start")
        )

    def pieces(self) -> DataFrame:
        """Return the document spans in each ``shard``: ``n_words`` from ``first_word``, per zero-based ``epoch``."""
        config = self.rules
        word_quotas_df = (
            self.quotas()
            .groupBy("source")
            .agg((F.sum("blocks") * config.block_words).alias("filled"))
        )
        start = col("start")
        end = col("start") + col("size")
        spanned_blocks = sequence(
            _int_div(start, config.block_words), _int_div(end - 1, config.block_words)
        )
        doc_blocks_df = (
            skew_safe_join(self._laid_out(), word_quotas_df, ["source"], "inner")
            .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
            .withColumn("start", start + col("epoch") * col("source_size"))
            .filter(start < col("filled"))
            .select(
                *_DOC_SOURCE_KEY,
                "epoch",
                "start",
                "size",
                explode(spanned_blocks).alias("block"),
            )
        )
        span_start = greatest(start, col("block") * config.block_words)
        span_end = least(end, (col("block") + 1) * config.block_words)
        return (
            skew_safe_join(doc_blocks_df, self._blocks, ["source", "block"], "inner")
            .groupBy(*_DOC_SOURCE_KEY, "epoch", "shard")
            .agg(
                F.min(span_start - start).alias("first_word"),
                F.sum(span_end - span_start).alias("n_words"),
            )
        )

    def _taken(self) -> DataFrame:
        sampled_df = (
            self.pieces()
            .groupBy(*_DOC_SOURCE_KEY)
            .agg(F.sum("n_words").alias("taken"), F.min("shard").alias("first_shard"))
        )
        return skew_safe_join(self._sizes, sampled_df, _DOC_SOURCE_KEY).fillna(
            0, ["taken"]
        )

    def report(self) -> DataFrame:
        """Return each input row's ``size`` in words, source size and target, and words ``taken`` across all epochs."""
        rows_df = self._taken().withColumn("row", explode(sequence(lit(1), "rows")))
        return skew_safe_join(rows_df, self._targets, ["source"]).select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
        )

    def documents(self) -> DataFrame:
        """Return whole documents, repeated once for each time they are sampled.

        The document in which a source's last block ends is included only if at least half of it fits in the block
        quota. Each source's word count is therefore within half a document of the total in ``report``.
        """
        num_copies = call_function(
            "div", 2 * col("taken") + col("size"), 2 * col("size")
        )
        sampled_df = (
            self._taken()
            .filter(col("taken") > 0)
            .select(*_DOC_SOURCE_KEY, num_copies.alias("copies"))
        )
        sampled_df = lookup(
            sampled_df.filter(col("copies") > 0), "taken", octet_length("source")
        )
        packed_df = skew_safe_join(
            pack_documents(self.docs, col("source")),
            sampled_df,
            _DOC_SOURCE_KEY,
            "inner",
        )
        return unpack_documents(
            packed_df.withColumn("copy", explode(sequence(lit(1), "copies")))
        )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
