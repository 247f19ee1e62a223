"""Pipeline from raw documents to token IDs: quality filtering, line dedup, near-dedup, source mixing and BPE.

Each stage takes a session, the previous stage's output and the input directory. All stages except the last preserve
their input columns. See ``bronzegate.llm`` for how nulls, duplicate rows and extra columns are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from bronzegate.llm.bpe import encode_documents, read_ranks
from bronzegate.llm.line_dedup import remove_duplicate_lines
from bronzegate.llm.mixing import MixPlan, assign_round_robin_weights
from bronzegate.llm.near_dedup import drop_near_duplicates
from bronzegate.llm.quality import QualityRules, apply_quality_rules
from bronzegate.llm.queries import (
    RANKS_FILE,
    SOURCE_WEIGHTS,
    read_documents,
    resolve_tokenizer_file,
)
from bronzegate.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop null, empty, short, repetitive and mostly boilerplate documents.

    Lines and documents exactly at a threshold are kept.
    """
    return apply_quality_rules(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near-duplicate lines, and drop documents left too short by the two stages."""
    return remove_duplicate_lines(docs, min_words=QualityRules().min_words)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words are never clustered.

    Line dedup has already handled duplicates with the same lines. This stage catches those with different line breaks.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their ID; empty texts are dropped.

    When sources tie for a block, it is allocated in source name order, nulls first.
    """
    return MixPlan(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and the checksum of their decoded bytes. Null or empty text yields no tokens."""
    encoded_df = encode_documents(
        docs, read_ranks(resolve_tokenizer_file(RANKS_FILE)), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored under ``spark.checkpoint.dir`` and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
