"""Write a tokenized corpus to Simple-8b files and read it back.

A folder contains ``part-<n>.s8b`` files, sorted by ``doc_id`` within and across files, and two Parquet tables:
``about`` records the tokenizer, and ``segments`` is the manifest. Each file is a sequence of segments, and documents
never span segments. The segment layout is little-endian:

- the magic bytes ``S8B1``, then the CRC-32 of the rest of the segment;
- the lengths of eight arrays, then the arrays, all as 64-bit integers: document ids, their non-null flags, token
  counts, and the five arrays of ``PackedIds``.

Each task attempt writes to its own temporary file and renames it on completion. Spark commits ``segments`` last, so
readers never see partial output from a retried task or a failed job.

Tasks access files directly only on a mounted file system or S3. Any other store is accessed through Spark, and the
segments are then stored inline in the ``content`` column of ``segments``.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from tokenizers import Tokenizer

from bronzegate.llm.simple8b import PackedIds
from bronzegate.llm.workers import (
    BoundedCache,
    to_list_array,
    broadcast_per_worker,
    slice_batches,
    to_utf8_bytes,
)
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import is_scratch_path, create_small_df

_MAGIC = b"S8B1"
_NUM_ARRAYS = 8
# Number of words cached per worker, about 100 MB.
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 128
_SEPARATOR = b" ^ "
_PUNCTUATION = ".,;:!?"
_SEGMENTS_SCHEMA = "part int, offset bigint, length bigint, n_documents bigint, n_ids bigint, ids_before bigint, content binary"
_DIRECT_ACCESS_SCHEMES = ("file:", "s3:", "s3a:", "s3n:")
# A row with inline content takes about a megabyte, and Parquet buffers a whole row group in memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before punctuation that follows a letter, so ``Word,`` hits the word cache.

    An uppercase letter before a non-ASCII character is preserved, since an accent may combine with only one case.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_punct = np.logical_or.reduce([data == ord(punct) for punct in _PUNCTUATION])
    punct_positions = np.flatnonzero(is_letter[:-1] & is_punct[1:]) + 1
    is_letter[:-1] &= data[1:] < 0x80
    normalized = np.insert(
        data | is_letter.view(np.uint8) * 0x20, punct_positions, ord(" ")
    )
    offsets = offsets + np.searchsorted(punct_positions, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
    )


class _Encoder:
    """Encodes texts as uint32 token ids. Special token strings in the input are treated as ordinary text."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Each Spark task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._by_word = by_word
        self._known = BoundedCache(
            lambda word: self._encode([word])[0], _WORD_CACHE_SIZE
        )
        self._separator = self._encode([_SEPARATOR])[0]
        probes = pa.array(
            [
                f"{letter}a{letter}{punct}"
                for letter in ascii_letters
                for punct in _PUNCTUATION
            ]
        )
        self._ignores_spelling = self._encode(to_utf8_bytes(probes)) == self._encode(
            to_utf8_bytes(_normalize_texts(probes))
        )

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one joined text and split on the separator, since tokenizer overhead is mostly per text.

        If a word itself contains the separator's ids, the split yields too many pieces and each word is encoded alone.
        """
        pieces = (
            self._encode([_SEPARATOR.join(words)])[0].split(self._separator)
            if self._separator
            else []
        )
        is_valid_split = len(pieces) == len(words) and not any(
            len(piece) % 4 for piece in pieces
        )
        return pieces if is_valid_split else self._encode(words)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encode(to_utf8_bytes(texts))
        texts = texts.fill_null("")
        word_lists = pc.ascii_split_whitespace(
            _normalize_texts(texts) if self._ignores_spelling else texts
        )
        words = word_lists.flatten().dictionary_encode()
        cache = self._known
        distinct_words = to_utf8_bytes(words.dictionary)
        if len(cache) > cache.limit:
            cache.make_room()
        ids = list(map(cache.get, distinct_words))
        cache_misses = [i for i, word_ids in enumerate(ids) if word_ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, word_ids in zip(
                indices, self._encode_words([distinct_words[i] for i in indices])
            ):
                ids[i] = word_ids
                if len(distinct_words[i]) <= cache.LONGEST_KEY:
                    cache[distinct_words[i]] = word_ids
        ids_by_text = pa.LargeListArray.from_arrays(
            word_lists.offsets, pa.array(ids, pa.large_binary()).take(words.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()


def encode_segment(
    doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray
) -> bytes:
    """Serialize document ids, token counts and token ids into a segment."""
    doc_arrays = [
        doc_ids.fill_null(0).to_numpy(),
        np.asarray(doc_ids.is_valid()),
        token_counts,
    ]
    arrays = [*doc_arrays, *vars(PackedIds.of(ids)).values()]
    body = b"".join(
        np.asarray(arr).astype("<u8").tobytes()
        for arr in [[len(arr) for arr in arrays], *arrays]
    )
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little") + body


def decode_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, PackedIds]:
    """Return a segment's document ids, token counts and packed token ids. Raise ``ValueError`` if it is corrupt."""
    if segment[:4] != _MAGIC or zlib.crc32(segment[8:]) != int.from_bytes(
        segment[4:8], "little"
    ):
        raise ValueError("the token file is damaged")
    body = np.frombuffer(segment, "<u8", offset=8)
    array_ends = np.cumsum(body[: _NUM_ARRAYS - 1].astype(np.int64))
    doc_ids, has_id, token_counts, *packed = np.split(body[_NUM_ARRAYS:], array_ends)
    return (
        pa.array(doc_ids.view(np.int64), mask=has_id == 0),
        token_counts.view(np.int64),
        PackedIds(*packed),
    )


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder to the URI that Spark uses, so files written directly by tasks land next to Spark's output."""
    uri = spark.read.parquet(f"{folder}/about").inputFiles()[0].rpartition("/about/")[0]
    is_shared = (
        folder.startswith("file:")
        or is_scratch_path(spark, folder)
        or _runs_locally(spark)
    )
    if uri.startswith("file:") and not is_shared:
        raise ValueError(
            f"{folder} is on each machine's own disk; if all of them mount it, write it as {uri}"
        )
    return uri


def _runs_locally(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _resolve_part_path(folder_uri: str, part: int) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", f"{folder_uri}/part-{part:06d}.s8b")
    )


def _build_manifest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _SEGMENTS_SCHEMA.split(",")]
    types = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
    return pa.record_batch(
        [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)], names
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    segment_bytes: int = 2 << 20,
) -> None:
    """Tokenize each row, append ``eos_id`` and write the ids to a new folder accessible to all executors.

    An empty or null text yields only ``eos_id``. Rows with a duplicate ``doc_id`` are all written, ordered by text
    hash. Each segment covers about ``segment_bytes`` of text, which bounds memory use for both writer and reader.

    Use ``by_word`` only with tokenizers that discard whitespace and never look across it. Each distinct word is then
    tokenized once per worker and cached, which gives the same ids several times faster. If the tokenizer also ignores
    ASCII case and splits on punctuation (probed for each letter and mark), variants of a word share one cache entry.
    """
    spark = docs.sparkSession
    encoder_args = (Path(tokenizer_file).read_text("utf-8"), by_word)
    metadata = create_small_df(
        spark, [(Path(tokenizer_file).name, eos_id)], "tokenizer string, end_id bigint"
    )
    metadata.write.parquet(f"{folder}/about")
    uri = _qualify_uri(spark, folder)
    get_encoder = broadcast_per_worker(
        spark, lambda args: _Encoder(*args), encoder_args
    )
    eos_bytes = array("I", [eos_id]).tobytes()

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        offset = 0
        ids_before = 0
        for batch in slice_batches(batches, segment_bytes):
            encoded = get_encoder()(batch["text"])
            ids = np.frombuffer(eos_bytes.join([*encoded, b""]), np.uint32)
            segment = encode_segment(
                batch["doc_id"], np.array([len(doc) // 4 + 1 for doc in encoded]), ids
            )
            yield part, offset, len(segment), len(batch), len(ids), ids_before, segment
            offset = offset + len(segment)
            ids_before = ids_before + len(ids)

    def write_part_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        fs, path = _resolve_part_path(uri, task.partitionId())
        temp_path = f"{path}.attempt-{task.taskAttemptId()}"
        manifest_rows, sink = [], None
        for *entry, segment in build_segments(batches):
            if sink is None:
                fs.create_dir(path.rpartition("/")[0])
                sink = fs.open_output_stream(temp_path)
            sink.write(segment)
            manifest_rows.append((*entry, None))
        if sink is not None:
            sink.close()
            fs.move(temp_path, path)
            yield _build_manifest_batch(manifest_rows)

    def write_inline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_manifest_batch([row]) for row in build_segments(batches))

    sort_keys = [col("doc_id"), xxhash64("text")]
    partitioned = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        *sort_keys
    )
    write_partition = (
        write_part_file if uri.startswith(_DIRECT_ACCESS_SCHEMES) else write_inline
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _SEGMENTS_SCHEMA
    )
    manifest.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(f"{folder}/segments")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is one binary value of little-endian uint32s, the layout that a trainer memory-maps.
    """
    uri = _qualify_uri(spark, folder)
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    parts = parts.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("part_start"),
    )
    manifest = skew_safe_join(segments, broadcast(parts), ["part"]).select(
        "part",
        "offset",
        "length",
        (col("part_start") + col("ids_before")).alias("start"),
        "content",
    )

    def read_segment(entry: dict) -> bytes:
        if entry["content"] is not None:
            return entry["content"]
        fs, path = _resolve_part_path(uri, entry["part"])
        with fs.open_input_file(path) as source:
            return source.read_at(entry["length"], entry["offset"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, token_counts, packed = decode_segment(read_segment(entry))
            ends = np.cumsum(token_counts)
            ids = packed.read(0, int(ends[-1])).astype("<u4")
            if as_bytes:
                ids_column = pa.array(
                    [doc.tobytes() for doc in np.split(ids, ends[:-1])], pa.binary()
                )
            else:
                ids_column = to_list_array(ids.astype(np.int64), token_counts)
            starts = entry["start"] + ends - token_counts
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": token_counts,
                    "ids": ids_column,
                }
            )

    if uri.startswith(_DIRECT_ACCESS_SCHEMES):
        # Each manifest row points to megabytes of data. Without a repartition, Spark would read it all in one task.
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        manifest = manifest.repartition(num_partitions, "part", "offset")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return manifest.mapInArrow(read_partition, schema)
