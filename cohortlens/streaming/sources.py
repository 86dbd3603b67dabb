"""Streaming Parquet file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import estimate_size_bytes
from cohortlens.sources import schemas, storage
from cohortlens.sources.tables import read_table

MAX_BATCH_BYTES = 16 << 30
MIN_REPLAY_BATCHES = 3
MIN_FILES_PER_BATCH = 4


def read_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using an input table's declared schema.

    A micro-batch reads at most ``files_per_batch`` files if set, or else about ``MAX_BATCH_BYTES``.
    """
    storage.require_path(spark, landing_dir, f"the landing folder for {name}")
    reader = spark.readStream.schema(schemas.ddl(schemas.INPUT_TABLES[name]))
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(landing_dir)


def replay_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    output_dir: str,
    min_batches: int = MIN_REPLAY_BATCHES,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> tuple[str, int]:
    """Stage a table for replay and return the landing directory and the number of files per batch.

    The table is written once under ``output_dir`` with its declared schema, regardless of its
    source file layout and types. Later runs reuse the staged files, so the stream can be resumed.
    The replay takes about ``min_batches`` micro-batches, or more to keep each near ``batch_bytes``.
    """
    landing_dir = storage.join(output_dir, "_landing", name)
    marker_path = storage.join(landing_dir, "_delivered")
    if not storage.exists(spark, marker_path):
        source_df = read_table(spark, input_dir, name)
        rows_per_file = math.ceil(
            source_df.count() / (min_batches * MIN_FILES_PER_BATCH)
        )
        storage.write_parquet(
            source_df, landing_dir, maxRecordsPerFile=str(rows_per_file)
        )
        storage.write_text(spark, marker_path)
    staged_df = spark.read.schema(schemas.ddl(schemas.INPUT_TABLES[name])).parquet(
        landing_dir
    )
    n_batches = max(min_batches, estimate_size_bytes(staged_df) / batch_bytes)
    return landing_dir, math.ceil(len(staged_df.inputFiles()) / n_batches)
