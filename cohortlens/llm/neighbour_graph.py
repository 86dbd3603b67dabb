"""Build a nearest-neighbour graph of vectors with NN-descent (Dong, Charikar and Li, 2011).

Each node starts with random neighbours. Every iteration self-joins the graph to find neighbours of
neighbours and keeps the nearest for each node, until few links change.

Vectors are clustered into regions by direction, each region is hash-partitioned into shards of
bounded size, and links never cross shards. As a result, the joins shuffle small integers instead of
vectors, hubs and dense clusters cannot skew a task, and graph search recall does not degrade as the
table grows. Duplicate vectors share one node.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from cohortlens.llm import batches
from cohortlens.llm.neighbour_regions import (
    fit_centres,
    nearest_regions,
    normalize_vectors,
)
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

DEGREE = 20
SHARD_NODES = 8192
MAX_STEPS = 10
CONVERGENCE_THRESHOLD = 0.1
MAX_BATCH_ELEMENTS = 1 << 20

SHARD_KEYS = ["region", "shard"]
_GRAPH_SCHEMA = "region long, shard int, node int, nearest array<int>, links array<int>, changed long"


class NeighbourGraph(NamedTuple):
    """A nearest-neighbour index: the region ``centres`` and the tables in shared storage.

    ``shards`` holds the shard count per region, ``nodes`` the distinct vectors, ``members`` the
    mapping from id to vector digest, and ``links`` each node's adjacency list.
    """

    centres: Broadcast
    shards: DataFrame
    nodes: DataFrame
    members: DataFrame
    links: DataFrame


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, the double-precision ``vector`` and its ``length`` for valid embeddings.

    Rows are dropped if the id is null or the ``embedding`` is null, empty, all zeros or has a null
    or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    deduplicated = (
        embeddings.filter(is_valid).groupBy("vec_id").agg(F.max(vector).alias("vector"))
    )
    return deduplicated.withColumn("length", size("vector"))


def count_partitions_per_region(
    vectors: DataFrame, rows_per_partition: int
) -> DataFrame:
    """Return the number of partitions (``parts``) needed for each ``region``."""
    num_partitions = ceil(count("*") / rows_per_partition).cast("int").alias("parts")
    return storage.materialize(vectors.groupBy("region").agg(num_partitions))


def assign_partition(key: str) -> Column:
    """Hash ``key`` to a partition index in ``[0, parts)``, using the row's ``parts`` column."""
    return pmod(F.hash(key), "parts")


def candidate_similarities(
    queries: np.ndarray, vectors: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each query with its candidate rows in ``vectors``."""
    elements_per_row = np.full(len(queries), candidates.shape[1] * queries.shape[1])
    return np.concatenate(
        [
            np.einsum(
                "rd,rcd->rc", queries[rows], vectors.take(candidates[rows], axis=0)
            )
            for rows in batches.slice_by_size(elements_per_row, MAX_BATCH_ELEMENTS)
        ]
    )


def _build_links(nearest: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Link each node to its nearest neighbours, its nearest reverse neighbours and the next node.

    The next-node links form a ring, so every node is reachable. Unused slots hold self-loops.
    """
    nodes = np.arange(len(nearest))
    degree = nearest.shape[1]
    order = np.lexsort((-similarity.ravel(), nearest.ravel()))
    target = nearest.ravel()[order]
    rank = batches.concat_ranges(0, np.bincount(target))
    reverse_links = np.repeat(nodes[:, None], degree, axis=1)
    reverse_links[target[rank < degree], rank[rank < degree]] = (
        order[rank < degree] // degree
    )
    return np.column_stack([nearest, reverse_links, np.roll(nodes, -1)]).astype(
        np.int32
    )


def _update_nearest_neighbours(
    nodes: pa.Table, hops: pa.Table, degree: int
) -> pa.Table:
    nodes = nodes.sort_by("node")
    vectors = normalize_vectors(nodes["vector"]).astype(np.float32)
    source_nodes, offsets = batches.list_values(hops["askers"].combine_chunks())
    hop_indices = batches.parent_indices(np.diff(offsets))[
        np.argsort(source_nodes)
    ].reshape(-1, degree)
    previous = hops["via"].to_numpy()[hop_indices]
    via_links = batches.as_matrix(hops["links"])
    nearest = np.empty_like(previous)
    scores = np.empty(previous.shape, np.float32)
    for rows in batches.slice_by_size(
        np.full(len(vectors), degree * via_links.shape[1]), MAX_BATCH_ELEMENTS
    ):
        node_ids = np.arange(len(vectors))[rows, None]
        candidates = np.sort(
            np.hstack(
                [
                    previous[rows],
                    via_links[hop_indices[rows]].reshape(len(node_ids), -1),
                ]
            )
        )
        similarity = candidate_similarities(vectors[rows], vectors, candidates)
        similarity[
            (np.diff(candidates, prepend=-1) == 0) | (candidates == node_ids)
        ] = -np.inf
        top_indices = np.argpartition(similarity, -degree)[:, -degree:]
        nearest[rows] = np.take_along_axis(candidates, top_indices, axis=1)
        scores[rows] = np.take_along_axis(similarity, top_indices, axis=1)
    is_new = (nearest[:, :, None] != previous[:, None, :]).all(axis=2) & np.isfinite(
        scores
    )
    list_columns = [
        batches.as_lists(nearest),
        batches.as_lists(_build_links(nearest, scores)),
    ]
    keys = nodes.select([*SHARD_KEYS, "node"])
    return pa.table(
        [*keys.columns, *list_columns, is_new.sum(axis=1)],
        [*keys.column_names, "nearest", "links", "changed"],
    )


def _nn_descent_step(nodes: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Run one NN-descent iteration.

    Edges are grouped by target node so that its adjacency list is not duplicated in the shuffle.
    """
    via_links = graph.select(*SHARD_KEYS, col("node").alias("via"), "links")
    edges = graph.select(*SHARD_KEYS, "node", explode("nearest").alias("via"))
    hops = edges.groupBy(*SHARD_KEYS, "via").agg(collect_list("node").alias("askers"))
    hops = hops.join(via_links.hint("shuffle_hash"), [*SHARD_KEYS, "via"])
    vectors = nodes.select(*SHARD_KEYS, "node", "vector")
    shards = vectors.groupBy(*SHARD_KEYS).cogroup(hops.groupBy(*SHARD_KEYS))
    return shards.applyInArrow(
        lambda left, right: _update_nearest_neighbours(left, right, degree),
        _GRAPH_SCHEMA,
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    shard_nodes: int = SHARD_NODES,
    max_steps: int = MAX_STEPS,
) -> NeighbourGraph:
    """Build a cosine similarity index over the vectors returned by ``select_valid_vectors``.

    Only vectors of the same dimension are compared. NN-descent stops once the fraction of links
    changed in an iteration is at most ``CONVERGENCE_THRESHOLD``. Initial neighbours are chosen by
    hash, so the graph does not depend on partitioning.
    """
    if min(degree, shard_nodes, max_steps) < 1:
        raise ValueError("degree, shard size and steps must be at least 1")
    vectors = select_valid_vectors(embeddings).withColumn("digest", xxhash64("vector"))
    vectors = storage.materialize(vectors)
    centres = fit_centres(vectors, shard_nodes)
    region = nearest_regions("vector", centres, 1)[0]
    vectors = storage.materialize(vectors.withColumn("region", region))
    shard_counts = count_partitions_per_region(
        vectors.select("region", "digest").distinct(), shard_nodes
    )
    sharded = join_lookup(vectors, shard_counts, "region").withColumn(
        "shard", assign_partition("vector")
    )
    shard_window = Window.partitionBy(*SHARD_KEYS)
    node_columns = {
        "node": row_number().over(shard_window.orderBy("digest")) - 1,
        "size": count("*").over(shard_window),
    }
    distinct_vectors = sharded.select(*SHARD_KEYS, "digest", "vector").distinct()
    nodes = storage.materialize(distinct_vectors.withColumns(node_columns))

    hash_slot = partial(xxhash64, "digest")
    slots = sequence(lit(1), lit(degree))
    random_links = transform(
        slots, lambda slot: pmod(hash_slot(slot), "size").cast("int")
    )
    initial_graph = nodes.select(
        *SHARD_KEYS, "node", random_links.alias("nearest"), random_links.alias("links")
    )
    graph = storage.materialize(initial_graph)
    for _ in range(max_steps):
        observation = Observation()
        change_rate = coalesce(avg("changed") / degree, lit(0.0)).alias("changed")
        graph = storage.materialize(
            _nn_descent_step(nodes, graph, degree).observe(observation, change_rate)
        )
        if observation.get["changed"] <= CONVERGENCE_THRESHOLD:
            break
    members = sharded.select(*SHARD_KEYS, "digest", "vec_id")
    links = graph.select(*SHARD_KEYS, "node", "links")
    return NeighbourGraph(centres, shard_counts, nodes.drop("size"), members, links)
