"""Predefined queries built on the operators. Each takes a SparkSession and the directory of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    exists,
    floor,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from bronzegate.llm.bpe import encode_documents, read_ranks
from bronzegate.llm.licenses import scan_licenses
from bronzegate.llm.line_dedup import report_line_dedup
from bronzegate.llm.mixing import MixPlan, assign_round_robin_weights
from bronzegate.llm.near_dedup import DocumentMatchConfig, find_near_duplicates
from bronzegate.llm.piece_model import PieceModel
from bronzegate.llm.pieces import encode_pieces
from bronzegate.llm.pii import DETECTION_RULES, PiiDetector
from bronzegate.llm.quality import evaluate_documents
from bronzegate.llm.search import LexicalIndex
from bronzegate.llm.token_files import read_token_files, write_token_files
from bronzegate.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCKLIST,
    SiteRule,
    classify_urls,
)
from bronzegate.llm.whitening import MAX_DIMENSIONS, WhiteningModel
from bronzegate.storage.scratch import collect_bounded, materialize, make_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

# Embeddings are quantized to a grid of positive integers, so sums are exact and near-duplicates map to the same point.
GRID_STEPS = 64
GRID_OFFSET = 1_000_000
WHITENED_COMPONENTS = 16

# Brute-force DuckDB equivalent of ``rank_documents`` that scores every document.
RANK_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_query, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_query, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_query GROUP BY ALL
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS holders, sum(tf) OVER (PARTITION BY doc_id) AS length,
        (SELECT count(DISTINCT doc_id) FROM counts) AS documents, (SELECT sum(tf) FROM counts) AS occurrences
    FROM counts
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * holders + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * length * documents) // occurrences))))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_query) JOIN measured USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    return MixPlan(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).report()


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line in the corpus."""
    return report_line_dedup(read_documents(spark, data_dir))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the default blocklist if none matches."""
    return classify_urls(
        spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES + DEFAULT_BLOCKLIST
    )


def pack_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back, and return each document's offset and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_file(WORD_TOKENIZER_FILE)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are too short, too repetitive or mostly source boilerplate."""
    results_df = evaluate_documents(read_documents(spark, data_dir))
    return results_df.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    ).drop("removed_lines")


def round_trip_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return checksums of the ids and the decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_file(RANKS_FILE))
    return _compute_checksums(
        encode_documents(read_documents(spark, data_dir), ranks, decoded=True)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles, and keep the first of each group."""
    return find_near_duplicates(
        read_documents(spark, data_dir), DocumentMatchConfig(percent=85)
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their spans, and the coverage of the best-matching template."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        array_join(array_sort(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def find_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's email, IP, card and phone matches, and list all rule-based and learned PII spans."""
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return (
        PiiDetector(read_documents(spark, data_dir))
        .spans()
        .select(
            "doc_id",
            *map(count_spans, DETECTION_RULES),
            sha2(_format_spans(rule_spans, "kind"), 256).alias("base_sha256"),
            _format_spans(col("spans"), "kind").alias("spans"),
            size("spans").cast("bigint").alias("n_spans"),
            (size("spans") - size(rule_spans)).cast("bigint").alias("n_learned"),
        )
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and return the top 50 documents for each benchmark item, to detect test set contamination."""
    index = LexicalIndex.build(
        read_documents(spark, data_dir), make_scratch_path(spark, "index")
    )
    return index.search(spark.read.parquet(f"{data_dir}/benchmark.parquet"), top=50)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, fitted on the deduplicated quantized vectors.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared; it is null on 64-bit overflow.
    A row is dropped if its vector is null, differs from the most common length, or has an element that can't be
    quantized.
    """

    def quantize(element: Column) -> Column:
        scaled = GRID_STEPS * element.cast("double")
        return when(F.abs(scaled) < 2.0**53, floor(scaled) + GRID_OFFSET)

    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    points_df = embeddings_df.select(
        "vec_id", transform("embedding", quantize).alias("x")
    ).filter(~exists("x", isnull))
    distinct_df = materialize(points_df.select("x").distinct(), "grid-points")
    model = WhiteningModel.fit(distinct_df, "x", WHITENED_COMPONENTS)

    elements_df = distinct_df.filter(size("x") == len(model.origin)).select(
        posexplode("x")
    )
    sums = collect_bounded(
        elements_df.groupBy("pos").agg(try_sum("col")), MAX_DIMENSIONS, "dimensions"
    )
    sums, count = lit([total for _, total in sorted(sums)]).cast("array<bigint>"), lit(
        model.count
    ).cast("bigint")
    diffs = zip_with(
        "x",
        sums,
        lambda element, total: try_subtract(try_multiply(count, element), total),
    )
    deviation = aggregate(
        transform(diffs, lambda diff: try_multiply(diff, diff)),
        lit(0).cast("bigint"),
        try_add,
    )
    whitened_df = model.apply(points_df, "x").select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error(distinct_df, "x")).alias("identity_error"),
    )


def round_trip_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return checksums of the ids and the decoded text."""
    model = PieceModel.read(resolve_tokenizer_file(PIECE_MODEL_FILE))
    return _compute_checksums(
        encode_pieces(read_documents(spark, data_dir), model, decoded=True)
    )


def _compute_checksums(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
