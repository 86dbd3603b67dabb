"""Skew-aware join of rows with per-key aggregates, where one key may account for most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, isnull, when, xxhash64

HOT_KEYS = 20_000
# Keys with at most this many rows do not cause significant task skew.
HOT_KEY_THRESHOLD = 1000


def join_totals(
    rows: DataFrame,
    totals: DataFrame,
    key: str,
    value_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join ``value_col`` from ``totals`` onto ``rows`` by ``key``, handling skewed keys.

    ``totals`` has one row per non-null long key, with a non-null fixed-size value and the key's row
    count in its ``rows`` column. Values for up to ``HOT_KEYS`` of the most frequent keys are
    broadcast, and their rows are distributed across tasks by hashing the ``spread_by`` columns.
    Other keys use a regular join; each has at most ``HOT_KEY_THRESHOLD`` rows or ``1 / HOT_KEYS``
    of all rows.
    """
    hot_keys = (
        totals.filter(col("rows") > HOT_KEY_THRESHOLD)
        .orderBy(desc("rows"), key)
        .limit(HOT_KEYS)
    )
    with_hot_values = rows.join(
        broadcast(hot_keys.select(key, col(value_col).alias("_hot"))), key, "left"
    )
    join_key = when(isnull("_hot"), col(key)).otherwise(xxhash64(*spread_by))
    return (
        with_hot_values.withColumn("_place", join_key)
        .join(totals.select(col(key).alias("_place"), value_col), "_place", "left")
        .select(*rows.columns, coalesce("_hot", value_col).alias(value_col))
    )
