"""URL filtering against an allowlist and blocklist of any size.

The list contains host/path rules and individual canonical URLs. Each URL's candidate entries are
first checked map-side against a blocked Bloom filter (Putze, Sanders and Singler, 2007). Only the
distinct possible matches are then hash-joined with the list to remove false positives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    left,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cohortlens.execution import collect_bounded
from cohortlens.llm import batches, corpus
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

ALLOW, BLOCK = "allow", "block"

BITS_PER_ENTRY = 16
MAX_FILTER_BYTES = 64 << 20
MAX_RULE_SHAPES = 20_000

# An entry sets one bit in each 32-bit word of one block, so a lookup reads a single cache line.
# Five hash bits per word select the bit position, and the remaining bits select the block.
BLOCK_WORDS = 8
_BLOCK_BITS = 32 * BLOCK_WORDS
_BLOCK_SHIFT = 5 * BLOCK_WORDS
# Suffix marking an exact-URL entry. Hosts and paths never contain it, so it can't collide with a rule.
_WHOLE_URL = "#"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_QUERY_PATTERN = r"://[^?#]*\??([^#]*)"
# Parts that don't identify the server: userinfo, a trailing dot and the default HTTP(S) ports.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:(80|443)?)?\z"
# Empty and "." path segments.
_REDUNDANT_SEGMENT_PATTERN = r"/\.?(?=/)|(?<=/)\.\z"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid)(=|\z)"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def canonical_url(url_col: str) -> Column:
    """Normalize a URL to its host, path and optional query, or null if it has no host.

    Drops the scheme, userinfo, default port, trailing dot, fragment, empty and ``.`` path segments,
    and tracking parameters. The remaining query parameters are sorted.
    """
    host, path = host_and_path(url_col)
    host = nullif(regexp_replace(host, _HOST_STRIP_PATTERN, ""), lit(""))
    path = regexp_replace(concat(lit("/"), path), _REDUNDANT_SEGMENT_PATTERN, "")
    parameters = array_remove(
        split(regexp_extract(url_col, _QUERY_PATTERN, 1), "&"), ""
    )
    query = array_join(
        sort_array(F.filter(parameters, lambda p: ~p.rlike(_TRACKING_PARAM_PATTERN))),
        "&",
    )
    return concat(host, concat_ws("?", path, nullif(query, lit(""))))


def build_bloom_filter(
    entries: DataFrame, bits_per_entry: float, max_bytes: int
) -> np.ndarray:
    """Build a blocked Bloom filter over the ``entry`` column, capped at ``max_bytes``.

    Beyond the cap, additional entries only increase the false positive rate.
    """
    target_bits = min(entries.count() * bits_per_entry, 8 * max_bytes)
    blocks = np.zeros((max(int(target_bits // _BLOCK_BITS), 1), BLOCK_WORDS), np.int32)
    entry_hash = xxhash64("entry")
    block_idx = shiftrightunsigned(entry_hash, _BLOCK_SHIFT) % len(blocks)
    bits = [
        shiftright(entry_hash, 5 * n).bitwiseAND(31).cast("int")
        for n in range(BLOCK_WORDS)
    ]
    words = [bit_or(call_function("shiftleft", lit(1), bit)) for bit in bits]
    block_indices, *word_arrays = (
        entries.groupBy(block_idx).agg(*words).toArrow().columns
    )
    blocks[block_indices.to_numpy()] = np.column_stack(
        [word.to_numpy() for word in word_arrays]
    )
    return blocks


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the ``xxhash64`` values that may be in the Bloom filter."""
    block = blocks[(hashes.view(np.uint64) >> _BLOCK_SHIFT) % len(blocks)]
    bits = (hashes[:, None] >> (5 * np.arange(BLOCK_WORDS))) & 31
    return ((block >> bits) & 1).all(axis=1)


def _make_bloom_prefilter(
    entries: DataFrame, bits_per_entry: float, max_bytes: int
) -> Callable[[Column], Column]:
    """Return a column function that filters an array of entries to its Bloom filter hits."""
    sc = entries.sparkSession.sparkContext
    blocks = sc.broadcast(build_bloom_filter(entries, bits_per_entry, max_bytes))

    @arrow_udf("array<boolean>")
    def probe_filter(hashes: pa.Array) -> pa.Array:
        values, offsets = batches.list_values(hashes)
        return pa.ListArray.from_arrays(offsets, might_contain(blocks.value, values))

    def prefilter(candidates: Column) -> Column:
        hit_mask = probe_filter(transform(candidates, lambda entry: xxhash64(entry)))
        return array_compact(
            zip_with(candidates, hit_mask, lambda entry, is_hit: when(is_hit, entry))
        )

    return prefilter


def _rule_candidates(rules: DataFrame) -> Column:
    """Build candidate keys from ``host`` suffixes and ``path`` prefixes of the lengths rules use."""
    shape = array(size(split("host", r"\.")), length("path"))
    shapes = collect_bounded(
        rules.select(shape).distinct(), MAX_RULE_SHAPES, "rule shapes"
    )
    host, path = col("host"), col("path")

    def build_candidate(lengths: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -lengths[0])
        return concat(host_suffix, left(path, lengths[1]))

    shapes_array = from_json(
        lit(str(sorted(row[0] for row in shapes))), "array<array<int>>"
    )
    candidates = transform(
        F.filter(shapes_array, lambda lengths: lengths[1] <= length(path)),
        build_candidate,
    )
    return array_distinct(candidates)


def _url_candidates(canonical_col: str) -> Column:
    """Build the exact-URL candidate keys, with and without the query string."""
    variants = array_compact(
        array(canonical_col, substring_index(canonical_col, "?", 1))
    )
    return transform(variants, lambda variant: concat(variant, lit(_WHOLE_URL)))


def _build_rule_entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Build the ``entry`` to ``decision`` lookup table. Among matches, the max decision applies."""

    def to_entries(
        df: DataFrame, entry: Column, rule: Column, verdict: Column
    ) -> DataFrame:
        decision = struct(
            length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
        )
        return df.select(entry.alias("entry"), decision.alias("decision"))

    rule = concat("host", "path")
    verdict = col("verdict")
    verdict_error = raise_error(
        lit(f"the verdict of a URL rule must be {ALLOW} or {BLOCK}")
    )
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        verdict_error
    )
    entries = to_entries(rules, rule, rule, validated_verdict)
    if blocked_urls is not None:
        url_entry = concat(canonical_url("url"), lit(_WHOLE_URL))
        valid_urls = blocked_urls.filter(url_entry.isNotNull())
        entries = entries.union(
            to_entries(valid_urls, url_entry, lit(None).cast("string"), lit(BLOCK))
        )
    return storage.materialize(
        entries.groupBy("entry").agg(F.max("decision").alias("decision"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: float = BITS_PER_ENTRY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify ``pages`` by ``url``, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null path matches every path, and a
    rule without a host matches nothing. The longest match takes precedence, and block rules win
    ties. If no rule matches, ``rule`` is null and the page is allowed, unless ``blocked_urls`` has
    a ``url`` with the same ``canonical_url``; a blocked URL without a query matches any query. Null
    URLs and URLs without ``://`` are allowed, with an empty host and path. Duplicate rows are kept
    and each is classified. The Bloom filter size never affects the result.
    """
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(col("host").rlike(r"^[^/?#]+\z") & col("path").rlike(r"^(/[^?#]*)?\z"))
    entries = _build_rule_entries(rules, blocked_urls)
    prefilter = _make_bloom_prefilter(entries, bits_per_entry, max_filter_bytes)

    host, path = host_and_path("url")
    df = corpus.nest_columns(pages, host=host, path=path)
    candidates = _rule_candidates(rules)
    if blocked_urls is not None:
        df = df.withColumn("canonical", canonical_url("row.url"))
        candidates = array_union(candidates, _url_candidates("canonical"))
    df = df.withColumn("candidates", candidates)
    df = df.withColumn("hits", prefilter(col("candidates"))).drop("candidates")
    decisions = storage.materialize(
        df.select("hits")
        .distinct()
        .select("hits", explode_outer("hits").alias("entry"))
        .join(entries.hint("shuffle_hash"), "entry")
        .groupBy("hits")
        .agg(F.max("decision").alias("decision"))
    )
    classified_df = join_lookup(
        df, decisions, "hits", "left", spread_by=["host", "path"]
    )
    classified_df = classified_df.withColumn(
        "verdict", coalesce("decision.verdict", lit(ALLOW))
    )
    return corpus.unnest_columns(
        classified_df, "host", "path", "decision.rule", "verdict"
    )
