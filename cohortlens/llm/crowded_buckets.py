"""Find candidate matches in skewed fingerprint buckets without an all-pairs comparison.

A *cell* holds ``probes`` to compare against ``members``. The bits that vary across its fingerprints
are assigned round-robin to ``max_distance + 1`` bands, so two fingerprints within that Hamming
distance match exactly in at least one band. A skewed cell can therefore be split recursively into
one subcell per band and value without losing any matching pair.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage


def _compute_cell_stats(df: DataFrame) -> DataFrame:
    """Compute counts and the ``varying`` bitmask for cells that have both probes and members."""
    stats = df.groupBy("cell").agg(
        count_if("is_probe").alias("n_probes"),
        count_if(~col("is_probe")).alias("n_members"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )
    n_comparisons = col("n_probes").cast("double") * col("n_members")
    return storage.materialize(
        stats.withColumn("work", n_comparisons).filter("work > 0")
    )


def _split_masks(n_bands: int) -> Column:
    """Distribute the ``varying`` bits round-robin across ``n_bands`` bitmasks."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    band_bits = f"filter({varying_bits}, (bit, turn) -> turn % {n_bands} = strand)"
    mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return expr(f"transform(sequence(0, {n_bands - 1}), strand -> {mask})")


def _split_cells(df: DataFrame, skewed_cells: DataFrame, n_bands: int) -> DataFrame:
    """Explode rows of skewed cells into subcells keyed by parent cell, band mask and masked value."""
    masks = storage.materialize(
        skewed_cells.select("cell", _split_masks(n_bands).alias("masks"))
    )
    exploded = join_lookup(df, masks, "cell").withColumn("mask", explode("masks"))
    subcell_key = concat(
        "cell", array("mask", col("fingerprint").bitwiseAND(col("mask")))
    )
    return storage.materialize(
        exploded.withColumn("cell", subcell_key).select(*df.columns)
    )


def _filter_splittable_cells(
    skewed_cells: DataFrame, subcell_stats: DataFrame
) -> DataFrame:
    """Keep cells where splitting at least halves the comparisons, which guarantees termination."""
    split_costs = subcell_stats.groupBy(col("whole").alias("cell")).agg(
        F.sum("work").alias("work_left")
    )
    joined = skewed_cells.join(split_costs, "cell", "left")
    return storage.materialize(joined.filter("2 * zeroifnull(work_left) <= work"))


def _split_skewed_cells(df: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Repeatedly split skewed cells and return the leaf cells' rows joined with their statistics."""
    df = storage.materialize(df)
    stats, leaf_dfs = _compute_cell_stats(df), []
    while not (
        skewed_cells := stats.filter(least("n_probes", "n_members") > block_size)
    ).isEmpty():
        subcell_df = _split_cells(df, skewed_cells, max_distance + 1)
        subcell_stats = _compute_cell_stats(subcell_df).withColumn(
            "whole", F.slice("cell", 1, size("cell") - 2)
        )
        splittable = _filter_splittable_cells(skewed_cells, subcell_stats).select(
            "cell"
        )
        leaf_stats = storage.materialize(stats.join(splittable, "cell", "left_anti"))
        leaf_dfs.append(join_lookup(df, leaf_stats, "cell"))
        subcell_stats = subcell_stats.join(
            splittable.withColumnRenamed("cell", "whole"), "whole", "left_semi"
        )
        df = subcell_df
        stats = storage.materialize(subcell_stats.drop("whole"))
    return reduce(DataFrame.unionByName, leaf_dfs, join_lookup(df, stats, "cell"))


def build_candidate_blocks(
    df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return pairs of ``probes`` and ``members`` arrays to compare, each of about ``block_size``.

    ``df`` has ``cell`` (an array of longs), ``fingerprint`` and ``is_probe``. Any probe and member
    in the same cell within Hamming distance ``max_distance`` share at least one output row.
    """
    n_probe_blocks, n_member_blocks = (
        ceil(col(n) / block_size) for n in ("n_probes", "n_members")
    )
    n_blocks = when(col("is_probe"), n_probe_blocks).otherwise(n_member_blocks)
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    blocks = storage.materialize(
        _split_skewed_cells(df, max_distance, block_size)
        .groupBy(
            "cell", "is_probe", n_member_blocks.alias("blocks"), block_id.alias("block")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    member_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    probes = blocks.filter("is_probe").select(
        "cell", member_block_ids.alias("block"), col("members").alias("probes")
    )
    # The blocks are small but expensive to compare, so a broadcast join would limit parallelism.
    members = blocks.filter("not is_probe").hint("shuffle_hash")
    return probes.join(members, ["cell", "block"]).select("probes", "members")
