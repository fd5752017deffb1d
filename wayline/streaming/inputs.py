"""Streaming file sources, and backfills that replay a stored table as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wayline.session import choose_partition_count
from wayline.sources import schemas
from wayline.sources.lines import is_line_table, with_file_position
from wayline.sources.tables import read_table
from wayline.storage.files import exists, is_complete, mark_complete
from wayline.streaming.job import StreamJob

# Maximum rows per backfill batch, which also limits the work lost when a job is interrupted.
MAX_BATCH_ROWS = 2_000_000_000

# State partition sizing: by upstream tasks for partial aggregates, by row count for per-row state.
TASKS_PER_STATE_PARTITION = 100
ROWS_PER_STATE_PARTITION = 50_000_000


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema declared for ``table_name``."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schemas.to_ddl(schemas.TABLES[table_name]))
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from a directory of text files or from a Parquet line table."""
    reader = _build_stream_reader(spark, files_per_batch)
    if is_line_table(folder):
        return reader.schema(schemas.to_ddl(schemas.LINES)).parquet(folder)
    return with_file_position(reader.text(folder))


def backfill(
    job: StreamJob, path: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay the table at ``path`` through a streaming job and return the job's result.

    The table is processed in roughly ``num_batches`` batches, or more if it is very large. File
    sources read whole files, so a table with enough files is read in place, while one with too few
    is first split and staged under ``arrivals`` in the job directory. Either way, a rerun with the
    same job directory reads the same files and resumes where the previous run stopped.
    """
    spark = job.spark
    source_df = read_table(spark, path, table_name)
    num_rows = max(1, source_df.count())
    num_batches = max(num_batches, math.ceil(num_rows / MAX_BATCH_ROWS))
    num_tasks = choose_partition_count(spark, num_rows // num_batches)
    staging_path = job.path("arrivals")
    has_started = is_complete(spark, staging_path) or exists(
        spark, job.path("checkpoint")
    )
    if not has_started and len(source_df.inputFiles()) < max(num_batches, 2):
        writer = source_df.select(*job.reads).write.mode("overwrite")
        writer.option(
            "maxRecordsPerFile", math.ceil(num_rows / (num_batches * num_tasks))
        ).parquet(staging_path)
        mark_complete(spark, staging_path)
    if is_complete(spark, staging_path):
        path = staging_path
        source_df = read_table(spark, staging_path, table_name)
    stream_df = read_table_stream(
        spark, path, table_name, math.ceil(len(source_df.inputFiles()) / num_batches)
    )

    partitions_by_state_type = {
        "none": num_tasks,
        "totals": math.ceil(num_tasks / TASKS_PER_STATE_PARTITION),
        "rows": max(num_tasks, math.ceil(num_rows / ROWS_PER_STATE_PARTITION)),
    }
    return job.catch_up(stream_df, partitions_by_state_type[job.state])
