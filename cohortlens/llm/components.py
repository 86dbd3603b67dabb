"""Distributed connected components for graphs too large for a single machine.

Alternating large-star and small-star steps (Kiveris et al., 2014) redirect edges towards the
smallest node in each component. The number of steps is logarithmic in the longest path. To avoid
skew, high-degree nodes are only used as keys in a pre-aggregated minimum or a skew-aware join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cohortlens.llm.hot_keys import join_totals
from cohortlens.sources import storage

EDGE_SCHEMA = "node long, parent long"


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract a batch of edges to one edge from each non-root node to its smallest reachable node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield contract_to_stars(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _small_star(edges: DataFrame) -> DataFrame:
    edges_by_node = edges.repartition("node").sortWithinPartitions("node", "parent")
    return storage.materialize(edges_by_node.mapInArrow(_contract_batches, EDGE_SCHEMA))


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    parent_lookup = unconverged.withColumnRenamed("node", "parent")
    joined = join_totals(edges, parent_lookup, "parent", "least_parent", ["node"])
    return joined.select("node", coalesce("least_parent", "parent").alias("parent"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return ``least_parent`` for nodes with multiple parents, or with both a parent and a child."""
    parent_nodes = edges.select("parent", lit(None))
    return storage.materialize(
        edges.union(parent_nodes)
        .groupBy("node")
        .agg(F.min("parent").alias("least_parent"), count("*").alias("rows"))
        .filter(col("least_parent").isNotNull() & (col("rows") > 1))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given non-null long ``(node, parent)`` edges.

    The root is the smallest node in the component and has no row of its own. Edge direction,
    self-loops and duplicate edges are ignored. Every step is materialized to the shared directory.
    """
    forest = _small_star(edges.select("node", "parent"))
    while not (unconverged := _find_unconverged_nodes(forest)).isEmpty():
        forest = _small_star(_large_star(forest, unconverged))
    return forest.withColumnRenamed("parent", "root")
