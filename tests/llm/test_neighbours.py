"""Test the neighbour graph and nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import neighbour_search, queries
from cohortlens.llm.neighbour_graph import SHARD_KEYS, build_graph
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def embeddings(spark, rows):
    records = [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, EMBEDDINGS_SCHEMA))


def brute_force_neighbours(vectors: dict) -> list[tuple]:
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector) for i, vector in vectors.items()
    }
    result = []
    for query_id in sorted(i for i in unit_vectors if i % 50 == 0):
        candidates = [
            i
            for i in unit_vectors
            if i != query_id and len(unit_vectors[i]) == len(unit_vectors[query_id])
        ]
        nearest = sorted(
            (-round(float(unit_vectors[query_id] @ unit_vectors[i]), 13), i)
            for i in candidates
        )[:5]
        result += [
            (query_id, rank, i, pytest.approx(-score, abs=1e-12))
            for rank, (score, i) in enumerate(nearest, 1)
        ]
    return result


def test_recall_with_many_near_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 24))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    df = embeddings(spark, enumerate(vectors))
    graph = build_graph(df, degree=12, shard_nodes=3000)
    query_df = df.where("vec_id % 50 = 0")
    exact = neighbour_search.exhaustive_search(graph, query_df)
    assert collect_sorted(exact) == brute_force_neighbours(dict(enumerate(vectors)))
    assert graph.members.count() == graph.links.count() == len(vectors)
    approximate = neighbour_search.search(graph, query_df, beam_width=48)
    assert neighbour_search.recall(approximate, exact) > 0.95

    shards = (
        graph.nodes.join(graph.links, [*SHARD_KEYS, "node"])
        .toPandas()
        .groupby(SHARD_KEYS)
    )
    shard = shards.get_group(shards.size().idxmax()).sort_values("node")
    unit_vectors = np.stack(shard.vector) / np.linalg.norm(
        np.stack(shard.vector), axis=1, keepdims=True
    )
    nearest = (unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))).argmax(
        axis=1
    )
    assert np.mean([node in links for node, links in zip(nearest, shard.links)]) > 0.8


def test_search_probes_few_regions_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 16))[rng.integers(150, size=6000)]
    vectors += 0.2 * rng.normal(size=vectors.shape)
    df = embeddings(
        spark, [*enumerate(vectors), (6000, [1.0, 2.0]), (6001, [2.0, 1.0])]
    )
    graph = build_graph(df, shard_nodes=200)
    query_df = df.where("vec_id % 50 = 0")
    assert (
        neighbour_search.estimate_regions_to_probe(graph, query_df)
        <= graph.shards.count() / 8
    )

    approximate = set(
        collect_sorted(neighbour_search.search(graph, query_df), "query_id", "vec_id")
    )
    exact = {
        (query_id, i)
        for query_id, _, i, _ in brute_force_neighbours(dict(enumerate(vectors)))
    }
    assert len(approximate & exact) > 0.95 * len(exact) and (6000, 6001) in approximate

    large_k_result = neighbour_search.search(
        graph, query_df.where("vec_id = 0"), 1500, regions=1
    )
    assert len(set(collect_sorted(large_k_result, "vec_id"))) == 1500


def test_handles_duplicates_ties_and_invalid_vectors(spark, folder):
    rng = np.random.default_rng(1)
    valid = {
        i: [1.0, 2.0, 3.0] if i % 2 == 0 else rng.normal(size=3)
        for i in range(-50, 101)
    }
    valid |= {1: [2.0, 4.0, 6.0], 3: [1e300, -1e300, 0], 150: [1e-300, -2e-300, 0]}
    valid |= {200: [1.0, 0.0], 201: [-1.0, 0.0], 202: [0.0, 5.0], 250: [7.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1, None, 3],
        [1, math.nan, 3],
        [1, -math.inf, 3],
    ]
    rows = [*valid.items(), *zip(range(300, 600, 50), invalid)]
    rows += [
        (None, [1.0, 2.0, 3.0]),
        (0, valid[0]),
        (202, valid[202]),
        (202, [-3.0, 1.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, rows), "vector", "shard", "score", "length"
    )
    df.write.parquet(f"{folder}/embeddings.parquet")
    assert collect_sorted(
        queries.nearest_neighbours(spark, folder)
    ) == brute_force_neighbours(valid)


def test_empty_input(spark):
    graph = build_graph(embeddings(spark, []))
    assert (
        neighbour_search.search(graph, embeddings(spark, [(0, [1.0])])).collect() == []
    )
