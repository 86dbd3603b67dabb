"""Spark execution helpers for bounded collects, concurrent actions and parallelism."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.errors import TooLargeError

T = TypeVar("T")

# A callable that runs one Spark action, such as a write, over all rows of a DataFrame.
Action = Callable[[DataFrame], object]

MAX_CONCURRENT_ACTIONS = 8

# A Parquet table below this size may be a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

# The optimizer's default estimate for a table of unknown size is far above this threshold.
UNKNOWN_BYTES = 1 << 50


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(
            f"expected at most {max_rows:,} {description}, but there are more"
        )
    return rows


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps the cluster busy while an action waits for straggler tasks. The threads inherit the
    caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_metrics(action: Action, df: DataFrame, *metrics: Column) -> DataFrame:
    """Run the action and return ``df.agg(*metrics)``, observed in the same pass."""
    observation = Observation()
    schema = df.agg(*metrics).schema
    action(df.observe(observation, *metrics))
    summary = pa.Table.from_pylist([observation.get], to_arrow_schema(schema))
    return df.sparkSession.createDataFrame(summary, schema)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-heavy or skewed workloads."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the partition count for ``bytes_per_task``, with ``get_parallelism`` as a minimum."""
    size_bytes = estimate_size_bytes(df)
    n_partitions = (
        math.ceil(size_bytes / bytes_per_task) if size_bytes < UNKNOWN_BYTES else 0
    )
    return max(n_partitions, get_parallelism(df.sparkSession))


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame to parallelize expensive work; return a large one unchanged."""
    if estimate_size_bytes(df) > ROW_GROUP_BYTES:
        return df
    return df.repartition(get_parallelism(df.sparkSession), *partition_cols)
