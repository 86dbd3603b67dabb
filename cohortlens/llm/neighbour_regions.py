"""Partition a neighbour graph by vector direction, so that a search need not probe every shard.

A region contains the vectors of one dimension that share a nearest cluster centre. Centres are
fitted with spherical k-means on a bounded sample. They only determine region assignment and probe
order: every vector is indexed, and a region of any size is split into shards.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pmod

from cohortlens.llm import batches

# Approximate limit on the total vector components sampled. The centres are a small fraction of it.
MAX_SAMPLE_ELEMENTS = 1 << 23
SAMPLE_PER_REGION = 32
K_MEANS_ITERATIONS = 8
MAX_BATCH_PRODUCTS = 1 << 20

_SAMPLE_HASH_RANGE = 1 << 52


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of L2-normalized vectors, rescaling first to avoid overflow and underflow."""
    matrix = batches.as_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    nearest = np.empty((len(vectors), min(k, len(centres))), np.int64)
    for batch in batches.slice_by_size(
        np.full(len(vectors), len(centres)), MAX_BATCH_PRODUCTS
    ):
        distance = -(vectors[batch].astype(np.float32) @ centres.T)
        order = distance.argmin(axis=1, keepdims=True) if k == 1 else distance.argsort()
        nearest[batch] = order[:, :k]
    return nearest


def _k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    centres = vectors[:k].astype(np.float32)
    for _ in range(K_MEANS_ITERATIONS):
        # Include each centre in its own mean, so the centre of an empty cluster does not move.
        np.add.at(centres, _nearest_centres(vectors, centres, 1)[:, 0], vectors)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)
    return centres


def fit_centres(vectors: DataFrame, region_size: int) -> Broadcast:
    """Fit and broadcast cluster centres for each vector dimension.

    Fits about one centre per ``region_size`` distinct vectors, subject to the sample size limit.
    ``vectors`` must have the columns ``vector``, ``length`` and ``digest`` (the vector's hash). A
    dimension with too few vectors for two centres gets none and forms a single region.
    """
    total_elements = (
        vectors.select("length", "digest").distinct().agg(F.sum("length")).first()[0]
        or 1
    )
    fraction = min(
        SAMPLE_PER_REGION / region_size, MAX_SAMPLE_ELEMENTS / total_elements
    )
    sampled_vectors = vectors.filter(
        pmod("digest", _SAMPLE_HASH_RANGE) < fraction * _SAMPLE_HASH_RANGE
    )
    sample = (
        sampled_vectors.select("length", "digest", "vector")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    lengths = sample["length"].to_numpy()
    centres = {
        int(length): _k_means(
            normalize_vectors(sample["vector"].filter(lengths == length)),
            -(-count // SAMPLE_PER_REGION),
        )
        for length, count in zip(*np.unique(lengths, return_counts=True))
        if count > SAMPLE_PER_REGION
    }
    return vectors.sparkSession.sparkContext.broadcast(centres)


def max_region_count(centres: Broadcast) -> int:
    """Return the maximum number of regions for any vector dimension."""
    return max(map(len, centres.value.values()), default=1)


def nearest_regions(vector_col: str, centres: Broadcast, k: int) -> Column:
    """Return up to ``k`` region ids, nearest first. Different dimensions never share a region."""

    @arrow_udf("array<long>")
    def find_regions(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        region_lists = []
        for length in np.unique(lengths).tolist():
            normalized = normalize_vectors(vectors.filter(lengths == length))
            matching_centres = centres.value.get(
                length, np.zeros((1, length), np.float32)
            )
            region_lists.append(
                batches.as_lists(
                    (length << 32) + _nearest_centres(normalized, matching_centres, k)
                )
            )
        return pa.concat_arrays(region_lists).take(
            lengths.argsort(kind="stable").argsort()
        )

    return find_regions(vector_col)
