"""Base classes for streaming jobs with checkpointing and idempotent batch writes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayline.session import scoped_settings
from wayline.sources.line_format import LineFormat, split_valid_and_rejected
from wayline.sources.lines import number_lines, with_null_line_ids
from wayline.storage.files import exists, join_path
from wayline.storage.output import write_table
from wayline.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

# State that grows with the input is stored on disk in RocksDB, with changelog checkpointing.
# Row count tracking for progress reports is disabled because it adds a read to every write.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Text file lines are numbered within each batch, offset by the batch ID times this value.
LINE_IDS_PER_BATCH = 2**40


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in ``folder``.

    Spark replays an interrupted batch with the same batch ID and rows. :meth:`store` is idempotent
    because it writes each batch to a path derived from its ID, so a job restarted with the same
    ``folder`` resumes without losing or duplicating rows.
    """

    # State retained between batches: none, a few aggregates, or one entry per distinct row.
    state: Literal["none", "totals", "rows"] = "none"
    # Input columns required by the job.
    reads: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose new and updated rows are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from storage."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops. The number of state
        ``partitions`` defaults to the session's shuffle partitions and is fixed on the first start.
        """
        settings = dict(ROCKSDB_STATE_SETTINGS) if self.state == "rows" else {}
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        with scoped_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.result()

    def path(self, *parts: str) -> str:
        """Return a path under the job directory."""
        return join_path(self.folder, *parts)


class LineStreamJob(StreamJob):
    """A streaming job that parses raw lines and quarantines malformed ones in ``rejected``."""

    line_format: LineFormat
    # Fields required by the job. None selects all fields.
    fields: Sequence[str] | None = None
    needs_line_order = False

    @abstractmethod
    def store_records(self, records_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of valid, typed records to the output tables."""

    def parse(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Parse a batch, returning both valid records and malformed lines."""
        return self.line_format.parse(
            self._with_line_ids(batch_df, batch_id), self.fields
        )

    @scratch_scope()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's malformed lines and store its valid records."""
        parsed_df = self.parse(batch_df, batch_id).persist()
        try:
            valid_df, rejected_df = split_valid_and_rejected(parsed_df)
            self.append(rejected_df, "rejected", batch_id)
            self.store_records(valid_df, batch_id)
        finally:
            parsed_df.unpersist()

    def rejected(self) -> DataFrame:
        """Read the malformed lines rejected so far."""
        schema = "file_name string, line_id bigint, line_text string, reason string"
        return self.appended("rejected", schema)

    def append(self, df: DataFrame, table_name: str, batch_id: int) -> None:
        """Write ``df`` to this batch's partition of a Parquet table, overwriting it on replay."""
        written_table = write_table(df, self.path(table_name), f"batch_id={batch_id}")
        logger.info(
            "batch %d added %d rows to %s",
            batch_id,
            written_table.rows,
            self.path(table_name),
        )

    def appended(self, table_name: str, schema: str) -> DataFrame:
        """Read a table written by :meth:`append`."""
        paths = (
            [self.path(table_name)] if exists(self.spark, self.path(table_name)) else []
        )
        return self.spark.read.schema(schema).parquet(*paths).drop("batch_id")

    def _with_line_ids(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if "line_id" in batch_df.columns:
            return batch_df
        if self.needs_line_order:
            return number_lines(batch_df, first=batch_id * LINE_IDS_PER_BATCH + 1)
        return with_null_line_ids(batch_df)
