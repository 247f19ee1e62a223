"""Utilities for running Python functions over Arrow batches of text with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Built = TypeVar("Built")

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A row is never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Apply ``func``, which maps a batch slice to its output columns, to every slice of ``df``."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in slice_batches(batches)
        ),
        schema,
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string. Nulls become empty byte strings."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.Array:
    """Split a flat array into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), values)


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], model: Any
) -> Callable[[], Built]:
    """Broadcast a fixed-size model and return a getter for ``factory(model)``, built once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"model": model})

    def get_resource() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["model"])
        return state["built"]

    return get_resource


class BoundedCache(dict):
    """Memoization cache that holds at most ``limit`` entries and only stores short keys.

    When full, it evicts the newer half: frequent words tend to appear early, so older entries get more hits.
    """

    LONGEST_KEY = 48

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: Sized) -> Any:
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.limit:
                self.make_room()
            self[key] = value
        return value

    def make_room(self) -> None:
        while len(self) > self.limit // 2:
            self.popitem()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, in O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
