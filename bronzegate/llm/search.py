"""Ranked lexical search: a persisted inverted index with batch top-k retrieval.

The index is partitioned by document into shards of a few megabytes. Each shard is built in the task that reads its
texts, without a shuffle, so very frequent terms cause no skew. A search loads the posting lists of the query terms,
weights them by corpus-wide statistics, and finds each shard's top documents with ``best_position``. A few pilot shards
are searched first; their scores give a threshold that lets the remaining shards terminate early. The result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from bronzegate.functions.columns import total
from bronzegate.llm.best_position import ImpactLists
from bronzegate.llm.documents import lookup
from bronzegate.llm.workers import slice_batches, to_utf8_bytes
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.storage.scratch import (
    materialize,
    write_with_metrics,
    make_scratch_path,
)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Queries are collected and broadcast in blocks whose terms total about this many bytes.
BLOCK_BYTES = 8 << 20
_PILOT_SAMPLE_INTERVAL = 8

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Sentinel term, counted once per real term occurrence. Its posting list stores a shard's document lengths and ids.
_ALL_DOCS_TERM = ""
_POSTINGS_SCHEMA = (
    "shard bigint, term string, documents bigint, occurrences bigint, places binary, counts binary, "
    "doc_ids array<bigint>"
)
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 with integer scores, so that results don't depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_freq: Column, documents: int) -> Column:
        return floor(1000 * ln(lit(2.0 * documents + 2) / (2 * doc_freq + 1)))

    def dampings(
        self, doc_lengths: np.ndarray, documents: int, occurrences: int
    ) -> np.ndarray:
        """Return, per document length, the term frequency (in thousandths) that gives half the maximum impact."""
        relative_lengths = [
            self.b_percent * length * documents // occurrences
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    @staticmethod
    def impacts(
        weights: np.ndarray, counts: np.ndarray, dampings: np.ndarray
    ) -> np.ndarray:
        return weights * (1_000_000_000 * counts // (1000 * counts + dampings))


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` delimited by ``offsets`` into one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_uint32(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64)


def _build_posting_lists(batch: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """Build the posting lists for one shard, numbering its documents in ``doc_id`` order."""
    batch = batch.take(
        pc.sort_indices(batch["doc_id"].fill_null(np.iinfo(np.int64).min))
    )
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in to_utf8_bytes(batch["text"])],
        pa.large_binary(),
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    doc_lengths = np.bincount(doc_indices)
    keys, counts = np.unique(
        (encoded.indices.to_numpy() + np.int64(1)) << 32 | doc_indices,
        return_counts=True,
    )
    keys = np.append(np.flatnonzero(doc_lengths), keys)
    counts = np.append(doc_lengths[doc_lengths > 0], counts)

    terms = pa.concat_arrays(
        [pa.array([_ALL_DOCS_TERM]), encoded.dictionary.cast(pa.string())]
    )
    offsets = np.searchsorted(keys, np.arange(len(terms) + 1) << 32)
    id_offsets = np.append(0, np.full(len(terms), len(batch))).astype(np.int32)
    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard),
            "term": terms,
            "documents": np.diff(offsets),
            "occurrences": np.diff(np.append(0, np.cumsum(counts))[offsets]),
            "places": _pack_uint32(keys, offsets),
            "counts": _pack_uint32(counts, offsets),
            "doc_ids": pa.ListArray.from_arrays(id_offsets, batch["doc_id"]),
        }
    )


@dataclass(frozen=True)
class _RankingContext:
    """Ranking parameters and corpus statistics shared by all shards and queries."""

    top: int
    scoring: Bm25
    documents: int
    occurrences: int

    def search_shard(self, postings: pa.Table, queries: pa.Table) -> pa.Table:
        is_sentinel = pc.equal(postings["term"], _ALL_DOCS_TERM)
        all_docs = postings.filter(is_sentinel)
        postings = postings.filter(pc.invert(is_sentinel))
        doc_ids = all_docs["doc_ids"][0].values
        dampings = np.zeros(len(doc_ids), np.int64)
        dampings[_unpack_uint32(all_docs["places"])] = self.scoring.dampings(
            _unpack_uint32(all_docs["counts"]), self.documents, self.occurrences
        )
        doc_freqs = postings["documents"].to_numpy()
        doc_indices = _unpack_uint32(postings["places"])
        weights = np.repeat(postings["weight"].to_numpy(), doc_freqs)
        impacts = self.scoring.impacts(
            weights, _unpack_uint32(postings["counts"]), dampings[doc_indices]
        )
        index = ImpactLists(doc_freqs, doc_indices, impacts)

        term_ids = (
            pc.index_in(pc.list_flatten(queries["terms"]), postings["term"])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        query_terms = np.split(
            term_ids, np.cumsum(pc.list_value_length(queries["terms"]).to_numpy())[:-1]
        )
        min_scores = queries["floor"].to_pylist()
        results = [
            index.best(terms[terms >= 0], self.top, min_score)
            for terms, min_score in zip(query_terms, min_scores)
        ]
        return pa.table(
            {
                "item_id": queries["item_id"].take(
                    np.repeat(
                        np.arange(len(results)), [len(hits.scores) for hits in results]
                    )
                ),
                "doc_id": doc_ids.take(
                    np.concatenate([hits.documents for hits in results])
                ),
                "score": np.concatenate([hits.scores for hits in results]),
            }
        )

    def search_shards(self, postings: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each shard's top hits for a block of queries, keeping only scores at or above the query's ``floor``."""
        queries_bc = postings.sparkSession.sparkContext.broadcast(queries.toArrow())
        return postings.groupBy("shard").applyInArrow(
            lambda shard: self.search_shard(shard, queries_bc.value), _HITS_SCHEMA
        )

    def ranked(self, hits: DataFrame) -> DataFrame:
        # Spark applies the row_number limit within each task before the shuffle.
        rank = (
            row_number()
            .over(Window.partitionBy("item_id").orderBy(desc("score"), "doc_id"))
            .alias("rank")
        )
        return hits.select("item_id", rank, "doc_id", "score").filter(
            col("rank") <= self.top
        )


def _search_block(
    context: _RankingContext, postings: DataFrame, terms: DataFrame
) -> DataFrame:
    queries = materialize(
        terms.groupBy("item_id").agg(collect_list("term").alias("terms")), "queries"
    )
    weights = lookup(
        terms.select("term", "weight").distinct(), "weights", octet_length("term")
    )
    postings = postings.join(weights, "term", "left").filter(
        col("weight").isNotNull() | (col("term") == _ALL_DOCS_TERM)
    )
    is_pilot = pmod(xxhash64("shard"), lit(_PILOT_SAMPLE_INTERVAL)) == 0

    pilot_hits = context.search_shards(
        postings.filter(is_pilot), queries.withColumn("floor", lit(1))
    )
    pilot_hits = materialize(context.ranked(pilot_hits), "pilot-hits")
    min_scores = pilot_hits.filter(col("rank") == context.top).select(
        "item_id", col("score").alias("floor")
    )
    remaining_hits = context.search_shards(
        postings.filter(~is_pilot),
        skew_safe_join(queries, min_scores, ["item_id"]).fillna(1, "floor"),
    )
    return context.ranked(remaining_hits.unionByName(pilot_hits.drop("rank")))


class LexicalIndex:
    """An inverted index stored in Parquet folders. It holds counts, not scores, so it works with any ``Bm25`` settings.

    This also allows incremental indexing: build a folder for each new crawl and open the folders together. The ranking
    is identical to that of a single index over all their documents.
    """

    def __init__(self, spark: SparkSession, folder: str, *more_folders: str):
        parts = [
            spark.read.schema(_POSTINGS_SCHEMA).parquet(path)
            for path in dict.fromkeys([folder, *more_folders])
        ]
        self._lists = union_all(
            [
                part.withColumn("shard", col("shard") * len(parts) + i)
                for i, part in enumerate(parts)
            ]
        )

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, shard_bytes: int = 16 << 20
    ) -> LexicalIndex:
        """Index the full text of each document into a new folder.

        Each shard covers about ``shard_bytes`` of text, which bounds memory use. Rows are not deduplicated: each is a
        separate document. An empty or null text has no terms and doesn't count towards the corpus size.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard = TaskContext.get().partitionId() << 32
            return (
                _build_posting_lists(batch, shard)
                for shard, batch in enumerate(
                    slice_batches(batches, shard_bytes), first_shard
                )
            )

        docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        ).write.parquet(folder)
        return cls(docs.sparkSession, folder)

    def search(
        self, queries: DataFrame, top: int = 50, scoring: Bm25 = Bm25()
    ) -> DataFrame:
        """Return ``rank``, ``doc_id`` and ``score`` for the ``top`` hits of each query (``item_id``, ``text``).

        Only scores above 0 are returned. Query terms are deduplicated, and rows with the same ``item_id``, including
        null, are merged into one query. Ties are broken by ``doc_id``, nulls first. A query without terms, or an empty
        index, returns no rows.
        """
        if top < 1:
            raise ValueError(f"a search returns at least one document, not {top}")
        spark = queries.sparkSession
        lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
        term_col = explode(
            array_append(
                regexp_extract_all(lowercased, lit(TERM_PATTERN), 0), _ALL_DOCS_TERM
            )
        ).alias("term")
        terms = queries.select(col("item_id").cast("bigint"), term_col).distinct()
        distinct_terms = lookup(
            terms.select("term").distinct(), "terms", octet_length("term")
        )
        postings = materialize(self._lists.join(distinct_terms, "term"), "lists")

        corpus_stats = (
            postings.filter(col("term") == _ALL_DOCS_TERM)
            .agg(total("documents"), total("occurrences"))
            .first()
        )
        context = _RankingContext(top, scoring, *corpus_stats)
        weight = scoring.weight(F.sum("documents"), context.documents).alias("weight")
        weights = (
            postings.filter(col("term") != _ALL_DOCS_TERM)
            .groupBy("term")
            .agg(weight)
            .filter(col("weight") > 0)
        )
        terms, metrics = write_with_metrics(
            skew_safe_join(terms, weights, ["term"], "inner"),
            lambda df: materialize(df, "query-terms"),
            size=total(octet_length("term") + 16),
        )

        folder = make_scratch_path(spark, "hits")
        schema = "item_id bigint, rank int, doc_id bigint, score bigint"
        spark.createDataFrame([], schema).limit(0).write.parquet(folder)
        block_col = pmod(
            xxhash64("item_id"), lit(num_blocks := ceil(metrics["size"] / BLOCK_BYTES))
        )
        for block_id in range(num_blocks):
            if not (block_terms := terms.filter(block_col == block_id)).isEmpty():
                _search_block(context, postings, block_terms).write.mode(
                    "append"
                ).parquet(folder)
        return spark.read.schema(schema).parquet(folder)
