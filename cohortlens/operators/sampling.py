"""Deterministic splits, folds and samples.

Rows are ordered by a seeded hash of their key instead of a random number generator, so results do
not depend on row order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cohortlens.execution import get_parallelism
from cohortlens.spec import KEY, LABEL, SEED

TEST_SHARE = 0.2
SAMPLE_SIZE = 500


def _seeded_hash(key: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), *key)


def _with_random_rank_in_class(
    df: DataFrame, label: str, key: Sequence[str], seed: int
) -> DataFrame:
    """Add ``_place``, the row's zero-based rank by seeded hash in its class, and ``_class_size``.

    The leading bits of the hash split each class into ordered buckets of similar size. Rows are
    numbered within their bucket and offset by the total size of the preceding buckets.
    """
    bucket_bits = get_parallelism(df.sparkSession).bit_length() + 3
    key_hash = _seeded_hash(key, seed)
    bucket = struct(
        col(label).alias("label"), shiftright(key_hash, 64 - bucket_bits).alias("no")
    )
    bucketed = df.withColumn("_bucket", bucket)
    class_window = Window.partitionBy("_bucket.label")
    bucket_size = col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (
                F.sum(bucket_size).over(class_window.orderBy("_bucket.no"))
                - bucket_size
            ).alias("_before"),
            F.sum(bucket_size).over(class_window).alias("_class_size"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_bucket").orderBy(key_hash, *key)
    )
    return bucketed.join(offsets, "_bucket").select(
        *df.columns,
        (col("_before") + rank_in_bucket - 1).alias("_place"),
        "_class_size",
    )


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    key: Sequence[str] = KEY,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test', stratified by label.

    Each class gets exactly ``test_share`` of its rows as 'test', rounded to the nearest row.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    is_test = col("_place") < F.round(col("_class_size") * test_share)
    split = when(is_test, "test").otherwise("train")
    return _with_random_rank_in_class(df, label, key, seed).select(
        *df.columns, split.alias("split")
    )


def assign_stratified_folds(
    df: DataFrame,
    n_folds: int,
    label: str = LABEL,
    key: Sequence[str] = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes within a class differ by at most one."""
    fold = (col("_place") % n_folds).cast("int")
    return _with_random_rank_in_class(df, label, key, seed).select(
        *df.columns, fold.alias("fold")
    )


def seeded_sample(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED, key: Sequence[str] = KEY
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer.

    The key is hashed twice so that the sample is independent of a split with the same seed.
    """
    return df.orderBy(xxhash64(_seeded_hash(key, seed)), *key).limit(size)
