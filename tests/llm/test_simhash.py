"""Test SimHash fingerprints, multi-index search and clustering against an all-pairs reference."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, expr, shiftleft, sort_array, xxhash64

from cohortlens.llm import queries, simhash
from cohortlens.llm.components import connected_components
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import make_df, get_query_plan, setting, collect_sorted

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, max_distance: int = 4) -> dict[int, set[int]]:
    clusters = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(clusters, 2):
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance and clusters[
            a
        ] is not clusters[b]:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return clusters


@pytest.fixture(scope="module")
def rows():
    base = split(prose(1, 400))
    edits = [
        (i, " ".join([*base[: 7 * i], "edit", *base[7 * i + 1 :]]))
        for i in range(40, 0, -1)
    ]
    duplicates = [
        (50 + i, prose(2, 30).upper() if i % 2 else prose(2, 30)) for i in range(30)
    ]
    return [
        *edits,
        *duplicates,
        (None, prose(2, 30)),
        (90, prose(3, 400)),
        *make_edge_case_rows(100),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    clusters = reference_clusters({fp for _, fp in doc_fingerprints})

    def get_cluster_id(fp):
        ids = {
            doc_id for doc_id, other_fp in doc_fingerprints if other_fp in clusters[fp]
        }
        return min(ids - {None}, default=None)

    return [
        (doc_id, f"{fp:016x}", get_cluster_id(fp)) for doc_id, fp in doc_fingerprints
    ]


def test_clusters_match_all_pairs_reference(spark, folder, rows, expected):
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "salt", "root"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    assert len({fp for _, fp, cluster_id in expected if cluster_id == 1}) > 5
    assert collect_sorted(queries.near_duplicates(spark, folder)) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, rows, expected):
    docs = with_conflicting_columns(documents(spark, rows), "identity", "fingerprint")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduped_df = simhash.drop_near_duplicates(docs)
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*(?:row|first)#", get_query_plan(deduped_df)
                )
            )
            == 1
        )
    assert deduped_df.dtypes == docs.dtypes
    clusters = reference_clusters({int(fp, 16) for _, fp, _ in expected})
    representatives = {
        min(clusters[int(fp, 16)]): cluster_id for _, fp, cluster_id in expected
    }
    assert sort_rows((row.doc_id,) for row in deduped_df.collect()) == sort_rows(
        zip(representatives.values())
    )


@pytest.mark.parametrize("segments", [2, 3])
def test_splitting_skewed_buckets_preserves_components(spark, segments):
    rng = random.Random(segments)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        bits = rng.sample(range(rng.choice([20, 64])), rng.randint(3, 6))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(spark, {"fingerprint": "bigint"}, zip(fingerprints))
    roots = connected_components(
        simhash.find_near_duplicate_edges(df, segments=segments, block_size=4)
    )
    expected_roots = {
        fp: min(cluster) for fp, cluster in reference_clusters(fingerprints).items()
    }
    assert collect_sorted(roots) == sorted(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


def test_single_hot_bucket_avoids_all_pairs_comparison(spark):
    n = 20_000
    base = shiftleft(xxhash64("id"), 22)
    flip_mask = expr(
        " | ".join(f"shiftleft(1L, 22 + pmod(hash(id, {i}), 42))" for i in range(4))
    )
    pairs = spark.range(n).select(
        sort_array(array(base, base.bitwiseXOR(flip_mask))).alias("p")
    )
    df = pairs.select(explode("p").alias("fingerprint"))
    candidate_blocks = simhash.find_candidate_blocks(
        df, max_distance=4, segments=3, block_size=64
    ).toArrow()
    comparisons, matched_pairs = 0, set()
    for probes, members in zip(
        *(column.to_numpy() for column in candidate_blocks.columns)
    ):
        distance = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
        comparisons += distance.size
        left, right = np.nonzero((distance > 0) & (distance <= 4))
        matched_pairs |= set(
            map(frozenset, zip(probes[left].tolist(), members[right].tolist()))
        )
    assert {frozenset(row.p) for row in pairs.collect()} <= matched_pairs
    assert comparisons < (2 * n) ** 2 / 200


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(3, 9))
def test_hamming_balls_cover_all_differences_within_max_distance(bits, segments):
    difference = sum(1 << bit for bit in bits)
    balls = simhash.hamming_balls(len(bits), segments)
    assert any(
        (difference >> offset) % (1 << width) in masks for offset, width, masks in balls
    )


def test_connected_components_of_chain_and_star_across_batches(spark, many_small_tasks):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    roots = connected_components(
        make_df(spark, {"node": "bigint", "parent": "bigint"}, edges)
    )
    chain_roots = [(node, -100) for node in range(-99, 100)]
    assert collect_sorted(roots) == chain_roots + [
        (node, 1000) for node in [*range(1001, 1200), 5000]
    ]


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
