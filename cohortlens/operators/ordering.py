"""Running totals and top-N rows without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from cohortlens.execution import get_parallelism
from cohortlens.sources import storage


def group_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``by`` (global if empty). Use only on aggregated tables."""
    return Window.partitionBy(*by)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Column, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running total) and ``<col>_total`` per ``by`` group.

    ``order`` must be unique within a group. Rows are range-partitioned evenly, regardless of group
    sizes. Running totals are computed within each partition and offset by the totals of preceding
    partitions, so a group-wide window processes only one row per partition.
    """
    partitioned = storage.checkpoint(
        df.repartitionByRange(*by, order).withColumn("_slice", spark_partition_id())
    )
    full_window = group_window(by)
    prior_window = full_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A struct join key also matches groups with a null in ``by``.
    join_key = struct(*by, "_slice").alias("_place")
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .select(
            join_key,
            *(
                zeroifnull(F.sum(c).over(prior_window)).alias(f"{c}_so_far")
                for c in count_cols
            ),
            *(F.sum(c).over(full_window).alias(f"{c}_total") for c in count_cols),
        )
    )
    local_window = (
        Window.partitionBy("_place")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(local_window)
        for c in count_cols
    }
    joined = partitioned.select("*", join_key).join(offsets, "_place")
    return joined.withColumns(running_totals).drop("_slice", "_place")


def top_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows in a total order, with a 1-based rank as the first column."""
    row_number = F.row_number().over(group_window([]).orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def top_rows_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top ``n`` rows in a total order, with a 1-based rank.

    The top rows are first selected per shard, so a group's final sort handles at most ``n`` rows
    from each shard regardless of group size.
    """

    def keep_top_n(rows: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    sharded = df.withColumn(
        "_shard", spark_partition_id() % get_parallelism(df.sparkSession)
    )
    return keep_top_n(keep_top_n(sharded, *by, "_shard").drop("_shard", rank_col), *by)


def rank_summary(*order: Column | str, by: Sequence[str] = ()) -> Column:
    """Return a 1-based rank column for a summary with one row per module, model or feature."""
    return F.row_number().over(group_window(by).orderBy(*order))
