"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints (Charikar, 2002) are split into segments, each with its own hash table. Two
fingerprints within the maximum Hamming distance are within a much smaller radius in at least one
segment (Norouzi, Punjani and Fleet, 2012). Each bucket therefore probes a small Hamming ball around
its value, and candidates are verified on the full fingerprint. There are no false negatives.

Exact duplicates share a fingerprint and are searched once. Oversized buckets are split into blocks
of bounded size, and pairs of such buckets are further indexed by their remaining bits. Tasks reduce
their verified edges to one per fingerprint before the shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortlens.execution import get_parallelism
from cohortlens.llm import batches, corpus, crowded_buckets
from cohortlens.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from cohortlens.llm.word_arrays import Words
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
BLOCK_SIZE = 1024
MAX_BATCH_COMPARISONS = 1 << 19

_BUCKET_KEYS = ["segment", "value"]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts)
    sizes = words.ends - words.starts
    normalized = (
        np.insert(words.data[words.in_word], np.cumsum(sizes), ord(" "))
        .tobytes()
        .lower()
    )
    offsets = batches.sizes_to_offsets(sizes + 1)

    shingle_lengths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_lengths + 1
    text_idx = batches.parent_indices(shingle_counts)
    starts = batches.concat_ranges(words.first[:-1], shingle_counts)
    spans = map(
        slice,
        offsets[starts].tolist(),
        (offsets[starts + shingle_lengths[text_idx]] - 1).tolist(),
    )
    digests = map(
        xxhash.xxh64_intdigest, map(normalized.__getitem__, spans), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # Build a histogram of each hash byte first to avoid unpacking 64 bits per shingle.
    byte_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bit_counts = [
        np.bincount(256 * text_idx + values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_bits
        for values in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long. A bit is 1 if it is set in over half the shingle hashes.

    A shingle is a word n-gram, ASCII-lowercased, joined by single spaces and hashed with XXH64. A
    text shorter than ``shingle_words`` is a single shingle. A null or blank text has fingerprint 0.
    """
    return batches.make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text_col)


def hamming_balls(max_distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """Return the bit offset, width and Hamming ball XOR masks of each searched segment.

    The sum of ``radius + 1`` over the segments exceeds ``max_distance``, so every pair within that
    distance is within the radius of at least one segment.
    """
    if not 2 <= segments <= BITS or max_distance < 0:
        raise ValueError(f"expected 2 to {BITS} segments and a distance of at least 0")
    boundaries = [BITS - BITS * (segments - i) // segments for i in range(segments + 1)]
    balls = []
    for i, (low, high) in enumerate(pairwise(boundaries[: max_distance + 2])):
        radius = (max_distance - i) // segments
        bits = [1 << bit for bit in range(high - low)]
        masks = [
            sum(flips) for n in range(radius + 1) for flips in combinations(bits, n)
        ]
        balls.append((low, high - low, masks))
    return balls


def _build_hash_tables(
    fingerprints: DataFrame, balls: list, block_size: int
) -> DataFrame:
    """Build a hash table per segment.

    Each bucket is stored as ``blocks`` rows, each holding about ``block_size`` ``members``.
    """
    segment_values = [
        shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)
        for low, width, _ in balls
    ]
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*segment_values)).alias(*_BUCKET_KEYS)
    )
    block_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    bucket = struct(*_BUCKET_KEYS).alias("bucket")
    oversized = storage.materialize(
        block_counts.filter("blocks > 1").select(bucket, "blocks")
    )
    return storage.materialize(
        join_lookup(entries.select("*", bucket), oversized, "bucket", "left")
        .fillna({"blocks": 1})
        .groupBy(
            *_BUCKET_KEYS,
            "blocks",
            pmod(xxhash64("fingerprint"), "blocks").alias("block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )


def _build_probes(tables: DataFrame, balls: list) -> DataFrame:
    """Emit each block as ``probes`` for every bucket in its Hamming ball.

    The ``blocks`` column holds the probed bucket's block count.
    """
    masks = from_json(lit(str([masks for _, _, masks in balls])), "array<array<long>>")
    neighbour = col("value").bitwiseXOR(col("mask"))
    is_oversized = (col("blocks") > 1).alias("crowded")
    # Hamming distance is symmetric, so only the bucket with the greater value probes the other.
    probes = (
        tables.withColumn("mask", explode(masks[col("segment")]))
        .filter(neighbour <= col("value"))
        .select(
            "segment",
            neighbour.alias("value"),
            col("members").alias("probes"),
            is_oversized,
        )
    )
    return probes.join(tables.select(*_BUCKET_KEYS, "blocks").distinct(), _BUCKET_KEYS)


def _explode_blocks(blocks: DataFrame, array_col: str) -> DataFrame:
    cell = array(*_BUCKET_KEYS).alias("cell")
    is_probe = lit(array_col == "probes").alias("is_probe")
    return blocks.select(cell, explode(array_col).alias("fingerprint"), is_probe)


def find_candidate_blocks(
    fingerprints: DataFrame, max_distance: int, segments: int, block_size: int
) -> DataFrame:
    """Return bounded ``probes`` and ``members`` lists that cover every near-duplicate pair."""
    balls = hamming_balls(max_distance, segments)
    tables = _build_hash_tables(
        fingerprints.select("fingerprint").distinct(), balls, block_size
    )
    matches = (
        _build_probes(tables, balls)
        .filter("blocks = 1 or not crowded")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .join(tables, [*_BUCKET_KEYS, "block"])
        .select("probes", "members")
    )
    oversized = tables.filter("blocks > 1")
    if oversized.isEmpty():
        return matches
    cells = _explode_blocks(_build_probes(oversized, balls), "probes").union(
        _explode_blocks(oversized, "members")
    )
    return matches.union(
        crowded_buckets.build_candidate_blocks(cells, max_distance, block_size)
    )


def _verify_candidates(
    matches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in matches:
        probes, probe_offsets = batches.list_values(batch["probes"])
        members, member_offsets = batches.list_values(batch["members"])
        row_idx = batches.parent_indices(np.diff(probe_offsets))
        member_starts = member_offsets[row_idx]
        member_counts = np.diff(member_offsets)[row_idx]
        for chunk in batches.slice_by_size(member_counts, MAX_BATCH_COMPARISONS):
            left = np.repeat(probes[chunk], member_counts[chunk])
            right = members[
                batches.concat_ranges(member_starts[chunk], member_counts[chunk])
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield contract_to_stars(left[is_match], right[is_match])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    ``segments`` and ``block_size`` only affect performance. Three segments suit up to a few billion
    distinct fingerprints. Beyond that, use two: the Hamming balls grow but buckets are far smaller.
    """
    matches = find_candidate_blocks(fingerprints, max_distance, segments, block_size)
    # The edges a task emits depend on its batching, so materialize them before any shuffle.
    verify = partial(_verify_candidates, max_distance=max_distance)
    return storage.materialize(matches.mapInArrow(verify, EDGE_SCHEMA))


def _find_component_roots(fingerprints: DataFrame, **search_options: int) -> DataFrame:
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, **search_options)
    )
    return roots.withColumnRenamed("node", "fingerprint")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, **search_options: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component of near duplicates, and
    is null only if all its ids are null. All texts without words form one group. Duplicate rows are
    preserved. ``search_options`` are passed to ``find_near_duplicate_edges``.
    """
    # Salt each fingerprint's rows to avoid join skew, and replicate its group to each salt in use.
    salt = pmod(
        xxhash64("doc_id", spark_partition_id()), get_parallelism(docs.sparkSession)
    )
    fingerprints = storage.materialize(
        docs.select(
            "doc_id",
            fingerprint("text", shingle_words).alias("fingerprint"),
            salt.alias("salt"),
        )
    )
    min_ids = fingerprints.groupBy("fingerprint", "salt").agg(
        F.min("doc_id").alias("least")
    )
    min_ids = storage.materialize(
        _with_root(min_ids, _find_component_roots(fingerprints, **search_options))
    )
    component_ids = storage.materialize(
        min_ids.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    labelled = fingerprints.join(
        min_ids.join(component_ids, "root"), ["fingerprint", "salt"]
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, **search_options: int
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, and any remaining ties arbitrarily.
    """
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprints = storage.materialize(
        docs.select(
            sort_key.alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    min_sort_key = F.min("identity").alias("identity")
    per_fingerprint = fingerprints.groupBy("fingerprint").agg(min_sort_key)
    with_roots = _with_root(
        per_fingerprint, _find_component_roots(fingerprints, **search_options)
    )
    representatives = with_roots.groupBy("root").agg(min_sort_key).select("identity.*")
    join_keys = {"id_hash": xxhash64("doc_id"), "digest": xxhash64("text")}
    representatives = representatives.select(
        join_keys["id_hash"].alias("id_hash"), "digest"
    )
    unique_docs = corpus.nest_columns(docs, **join_keys).dropDuplicates(list(join_keys))
    return corpus.unnest_columns(
        unique_docs.join(representatives, list(join_keys), "left_semi")
    )
