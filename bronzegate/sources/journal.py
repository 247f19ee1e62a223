"""Persistent journal of a run's responses, so that an interrupted fetch can resume where it stopped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.schemas import add_missing_columns
from bronzegate.sources.pages import (
    FETCH_KEY,
    RESPONSE_SCHEMA,
    add_response_summaries,
    with_landing_ids,
)
from bronzegate.storage.scratch import create_small_df

# The date range that a fetch requests.
WINDOW_COLUMNS = ["dt_start", "dt_end"]

_WINDOW_SCHEMA = "dt_start date, dt_end date"
_REQUEST_LOG_SCHEMA = f"{RESPONSE_SCHEMA}, {_WINDOW_SCHEMA}, after_renewal boolean, cause string, error string"
_JOURNAL_SCHEMA = (
    f"{_REQUEST_LOG_SCHEMA}, start_no int, counts_from int, "
    "answer struct<response_id bigint, state string, total_pages bigint, records int, fields array<string>>"
)

# Name prefix of files that may contain any route.
_MIXED_FILE_PREFIX = "part"


def _route_file_prefix(route: str) -> str:
    """Return the name prefix of files containing only this route, which lets readers of other routes skip them."""
    return f"route{crc32(route.encode()):08x}"


@dataclass(frozen=True)
class FetchJournal:
    """A view of a run's append-only journal directory for one run attempt, identified by ``start_no``.

    Each task commits its file as soon as it finishes, even if the job later fails, so a crash loses only the responses
    of running tasks. There is no other state: the pending pages are derived from the stored responses.
    """

    spark: SparkSession
    folder: str
    start_no: int = 1
    # Responses from run attempts before this one are ignored.
    counts_from: int = 1
    routes: Sequence[str] | None = None

    @classmethod
    def start(
        cls, spark: SparkSession, folder: str, reset: bool = False
    ) -> FetchJournal:
        """Start the next run attempt, reusing all successful responses since the last ``reset``."""
        create_small_df(spark, [], _JOURNAL_SCHEMA).write.mode("append").parquet(folder)
        last_start_no, counts_from = (
            cls(spark, folder)
            .read()
            .agg(F.max("start_no"), F.max("counts_from"))
            .first()
        )
        start_no = (last_start_no or 0) + 1
        return cls(spark, folder, start_no, start_no if reset else counts_from or 1)

    @property
    def resumes(self) -> bool:
        return self.counts_from < self.start_no

    def of_routes(self, routes: Sequence[str]) -> FetchJournal:
        return replace(self, routes=routes)

    def add(self, responses: DataFrame) -> None:
        """Append responses with their summaries, so that later request batches and run attempts don't reparse them."""
        schema = StructType.fromDDL(_REQUEST_LOG_SCHEMA)
        metadata_columns = {
            "start_no": lit(self.start_no),
            "counts_from": lit(self.counts_from),
        }
        metadata_columns["response_id"] = xxhash64(
            "response_id", metadata_columns["start_no"]
        )
        typed_df = add_missing_columns(responses, schema).select(
            *[col(field.name).cast(field.dataType) for field in schema]
        )
        writer = add_response_summaries(
            typed_df.withColumns(metadata_columns)
        ).write.mode("append")
        if self.routes is not None and len(self.routes) == 1:
            writer = writer.option(
                "mapreduce.output.basename", _route_file_prefix(*self.routes)
            )
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(
            self.folder
        )

    def read(self) -> DataFrame:
        """Read the requests of all run attempts so far, each with its ``start_no``."""
        reader = self.spark.read.schema(_JOURNAL_SCHEMA)
        if self.routes is None:
            return reader.parquet(self.folder)
        prefixes = ",".join([_MIXED_FILE_PREFIX, *map(_route_file_prefix, self.routes)])
        journal_df = reader.parquet(self.folder, pathGlobFilter=f"{{{prefixes}}}-*")
        return journal_df.filter(col("route").isin(list(self.routes)))

    def standing(self, fetches: DataFrame) -> DataFrame:
        """Return this run attempt's responses, plus earlier successful ones for the same fetches and date ranges."""
        journal_df = with_landing_ids(self.read())
        is_current_attempt = col("start_no") == self.start_no
        if not self.resumes:
            return journal_df.filter(is_current_attempt)
        eligible_df = journal_df.filter(
            is_current_attempt
            | ((col("start_no") >= self.counts_from) & col("answer.state").isNotNull())
        )
        requested_keys = add_missing_columns(
            fetches, StructType.fromDDL(_WINDOW_SCHEMA)
        ).select(*FETCH_KEY, *WINDOW_COLUMNS)
        return skew_safe_join(
            eligible_df, requested_keys, requested_keys.columns, "semi"
        )
