"""Greedy search over a neighbour graph, and recall evaluation against an exhaustive search.

Queries are grouped into blocks of bounded size. Each query probes the shards of its nearest regions
and the results are merged. The number of regions to probe is estimated by searching a sample of the
queries exhaustively: clustered vectors need few regions, while unstructured ones need nearly all.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.llm import batches, neighbour_graph
from cohortlens.llm.neighbour_graph import (
    SHARD_KEYS,
    NeighbourGraph,
    candidate_similarities,
)
from cohortlens.llm.neighbour_regions import (
    max_region_count,
    nearest_regions,
    normalize_vectors,
)
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import top_rows_per_group
from cohortlens.sources import storage

DEFAULT_K = 5
BEAM_WIDTH = 128
EXPANSIONS_PER_STEP = 4
QUERY_BLOCK_SIZE = 8192
MAX_BATCH_QUERIES = 256
QUERY_SAMPLE_SIZE = 512
COVERAGE = 0.99

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "visit": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "score": pa.float64(),
    }
)

# Maps (normalized query vectors, normalized shard vectors, shard links) to candidate nodes.
SearchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _beam_search(
    queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's beam of nearest nodes once every node in the beam has been expanded."""
    queries = queries.astype(np.float32)
    vectors = vectors.astype(np.float32)
    row = np.arange(len(queries))[:, None]
    beam = np.tile(np.arange(min(width, len(vectors))), (len(queries), 1))
    scores = candidate_similarities(queries, vectors, beam)
    unexpanded = np.ones(beam.shape, bool)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[row, beam] = True
    while unexpanded.any():
        to_expand = np.argsort(np.where(unexpanded, -scores, np.inf))[
            :, :EXPANSIONS_PER_STEP
        ]
        unexpanded[row, to_expand] = False
        candidates = np.sort(links[beam[row, to_expand]].reshape(len(queries), -1))
        is_new = ~visited[row, candidates] & (np.diff(candidates, prepend=-1) != 0)
        visited[row, candidates] = True
        candidate_scores = np.where(
            is_new, candidate_similarities(queries, vectors, candidates), -np.inf
        )
        merged = list(
            map(
                np.hstack,
                [(beam, candidates), (scores, candidate_scores), (unexpanded, is_new)],
            )
        )
        top_indices = np.argsort(-merged[1], kind="stable")[:, : beam.shape[1]]
        beam, scores, unexpanded = (values[row, top_indices] for values in merged)
    return beam


def _brute_force_search(
    queries: np.ndarray, vectors: np.ndarray, _links: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's nearest nodes by computing its dot product with every vector."""
    width = min(width, len(vectors))
    return np.argpartition(queries @ vectors.T, -width)[:, -width:]


def _answer(
    nodes: pa.Table, queries: pa.Table, search_fn: SearchFunction, k: int
) -> pa.Table:
    """Return the ``k`` nearest nodes found for each query, scored in double precision."""
    results = [_RESULT_SCHEMA.empty_table()]
    if not len(nodes):
        return results[0]
    nodes = nodes.sort_by("node").combine_chunks()
    vectors = normalize_vectors(nodes["vector"])
    links = batches.as_matrix(nodes["links"])
    ids, offsets = batches.list_values(nodes["ids"].chunk(0))
    for start in range(0, len(queries), MAX_BATCH_QUERIES):
        batch = queries.slice(start, MAX_BATCH_QUERIES)
        query_vectors = normalize_vectors(batch["vector"])
        candidates = search_fn(query_vectors, vectors, links)
        scores = candidate_similarities(query_vectors, vectors, candidates)
        top_indices = np.lexsort((ids[offsets[candidates]], -scores))[:, :k]
        row = batches.parent_indices(np.full(len(batch), top_indices.shape[1]))
        selected = row, top_indices.ravel()
        query_keys = batch.select(["query_id", "visit"]).take(row)
        columns = [
            *query_keys.columns,
            nodes["ids"].take(candidates[selected]),
            scores[selected],
        ]
        results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


def _prepare_queries(queries: DataFrame) -> DataFrame:
    vectors = neighbour_graph.select_valid_vectors(queries)
    query_id = col("vec_id").cast("long").alias("query_id")
    return storage.materialize(vectors.select(query_id, "vector"))


def _search_regions(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    regions: int,
    search_fn: SearchFunction,
) -> DataFrame:
    """Return ranked results from each query's nearest regions, with the probe index ``visit``."""
    if min(k, regions) < 1:
        raise ValueError("ask for at least one neighbour, from at least one region")
    probes = posexplode(nearest_regions("vector", graph.centres, regions))
    queries = storage.materialize(queries.select("*", probes.alias("visit", "region")))
    block_counts = neighbour_graph.count_partitions_per_region(
        queries, QUERY_BLOCK_SIZE
    )
    all_partitions = explode(sequence(lit(0), col("parts") - 1))
    queries = join_lookup(queries, block_counts, "region")
    queries = queries.withColumn(
        "block", neighbour_graph.assign_partition("query_id")
    ).drop("parts")
    queries = join_lookup(queries, graph.shards, "region").withColumn(
        "shard", all_partitions
    )

    # Ties go to smaller ids, so keep only k + 1 ids per vector: the top k plus the query itself.
    node_keys = [*SHARD_KEYS, "digest"]
    top_members = top_rows_per_group(
        graph.members, node_keys, ["vec_id"], k + 1, "place"
    ).groupBy(*node_keys)
    ids = top_members.agg(
        sort_array(collect_list(col("vec_id").cast("long"))).alias("ids")
    )
    nodes = graph.nodes.join(ids, node_keys).join(graph.links, [*SHARD_KEYS, "node"])
    nodes = join_lookup(nodes, block_counts, "region").withColumn(
        "block", all_partitions
    )

    group_keys = [*SHARD_KEYS, "block"]
    results = (
        nodes.groupBy(*group_keys)
        .cogroup(queries.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _answer(shard, block, search_fn, k + 1),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        results.withColumn("vec_id", explode("ids"))
        .where("vec_id != query_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score", "visit")
        .where(col("rank") <= k)
    )


def _search_exact(graph: NeighbourGraph, queries: DataFrame, k: int) -> DataFrame:
    search_fn = partial(_brute_force_search, width=max(BEAM_WIDTH, k + 1))
    return _search_regions(
        graph, queries, k, max_region_count(graph.centres), search_fn
    )


def estimate_regions_to_probe(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = DEFAULT_K,
    coverage: float = COVERAGE,
) -> int:
    """Estimate how many regions to probe to reach a ``coverage`` fraction of the true neighbours.

    Samples ``QUERY_SAMPLE_SIZE`` queries by hash and searches them against all indexed vectors.
    """
    if max_region_count(graph.centres) == 1:
        return 1
    sample = (
        _prepare_queries(queries)
        .orderBy(xxhash64("query_id"), "query_id")
        .limit(QUERY_SAMPLE_SIZE)
    )
    last_probe = ceil(percentile("visit", coverage))
    return 1 + (_search_exact(graph, sample, k).agg(last_probe).first()[0] or 0)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = DEFAULT_K,
    beam_width: int = BEAM_WIDTH,
    regions: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    ``queries`` must have ``vec_id`` and ``embedding`` and is filtered by ``select_valid_vectors``.
    A query never matches its own id. Each query probes its nearest ``regions``, which defaults to
    the result of ``estimate_regions_to_probe``. Beam search runs until the best ``beam_width``
    nodes have all been expanded, so a wider beam improves recall but takes longer.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact cosine similarity). Ties go
    to the smaller id. If there are fewer than ``k`` candidates, all are returned.
    """
    if regions is None:
        regions = estimate_regions_to_probe(graph, queries, k)
    valid_queries = _prepare_queries(queries)
    search_fn = partial(_beam_search, width=max(beam_width, k + 1))
    results = _search_regions(graph, valid_queries, k, regions, search_fn).drop("visit")
    if regions >= max_region_count(graph.centres):
        return results

    # Fall back to probing all regions for queries with fewer than k results.
    results = storage.materialize(results)
    complete_ids = results.where(col("rank") == k).select("query_id")
    incomplete = valid_queries.join(complete_ids, "query_id", "left_anti")
    fallback = _search_regions(
        graph, incomplete, k, max_region_count(graph.centres), search_fn
    ).drop("visit")
    return results.join(complete_ids, "query_id", "left_semi").union(fallback)


def exhaustive_search(
    graph: NeighbourGraph, queries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return exact ``search`` results using blocked matrix products with all indexed vectors."""
    return _search_exact(graph, _prepare_queries(queries), k).drop("visit")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
