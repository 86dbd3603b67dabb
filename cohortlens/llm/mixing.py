"""Mix corpus sources to target weights by upsampling and downsampling documents.

Uses only built-in DataFrame operations. Documents are aggregated to one row per source before any
shuffle, then get their source's sampling rate from a lookup join, so large sources cause no skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortlens.llm import corpus
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import with_running_totals
from cohortlens.sources import storage

Weights = Sequence[float] | Mapping[str | None, float]

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_REPEATS = 2.0
SEED = 42


def _source_key() -> Column:
    # Wrap the join key in a struct so that null sources also match.
    return struct(col("source").cast("string").alias("name"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(name.eqNullSafe(source), float(w)) for source, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_running_totals(
        sources.withColumn("n", lit(1)), [], name.asc_nulls_last(), ["n"]
    )
    weight_index = ((col("n_so_far") - 1) % len(weights)).cast("int")
    weight = lit([float(w) for w in weights])[weight_index]
    return ranked.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(
    docs: DataFrame,
    weights: Weights = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Compute ``source_size`` (in words), ``weight``, ``target`` and sampling ``rate`` per source.

    ``weights`` is either a mapping from ``source`` to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code-point order, nulls last. The word budget, ``budget`` times the
    total word count, is allocated by weight. Each target is capped at ``max_repeats`` times the
    source size. Any excess is redistributed by weight, or left unused once all sources are capped.
    A source with no words or zero weight has target and rate 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, budget or repeat limit below zero"
        )
    size = col("source_size")
    weight = col("weight")
    source_sizes = docs.groupBy(_source_key().alias("source")).agg(
        F.sum(corpus.word_count("text")).alias("source_size")
    )
    sources = _with_weights(storage.materialize(source_sizes), weights)
    usable_size = when(weight > 0, size).otherwise(0)
    sources = storage.materialize(sources.withColumn("usable", usable_size))

    # Water-filling: sources reach their caps in order of size / weight. For each source, compute
    # the words left per unit of weight if all earlier sources are capped, then take the maximum.
    saturation_order = struct(try_divide(size, weight).alias("room"), "source")
    totals = with_running_totals(
        sources, [], saturation_order, ["source_size", "usable", "weight"]
    )
    remaining_words = budget * totals.source_size_total - max_repeats * (
        totals.usable_so_far - totals.usable
    )
    remaining_weight = totals.weight_total - totals.weight_so_far + weight
    words_per_weight = (
        totals.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )

    target = least(float(max_repeats) * size, words_per_weight * weight)
    return sources.select(
        col("source.name").alias("source"),
        size,
        weight,
        target.alias("target"),
        coalesce(try_divide(target, size), lit(0.0)).alias("rate"),
    )


def _with_copies(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    nested = corpus.nest_columns(
        docs, source=_source_key(), size=corpus.word_count("text"), draw=uniform_draw
    )
    rates = targets.select(
        _source_key().alias("source"), "source_size", "target", "rate"
    )
    base_copies = floor("rate")
    has_extra_copy = col("draw") < col("rate") - base_copies
    with_rates = join_lookup(nested, rates, "source", spread_by=["draw"])
    return with_rates.withColumn("copies", base_copies + has_extra_copy.cast("long"))


def count_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to every row.

    Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional
    part of its source's rate. Sampling uses a hash of the seed, id and text, so it is deterministic
    across reruns and task retries. Duplicate rows are counted separately and get the same number
    of copies. A null text has size 0.
    """
    with_copies = _with_copies(docs, targets, seed).withColumn(
        "taken", col("size") * col("copies")
    )
    return corpus.unnest_columns(
        with_copies, "size", "source_size", "target", "taken", "copies"
    )


def mix(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to ``count_copies``."""
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return corpus.unnest_columns(
        _with_copies(docs, targets, seed).select("row", exploded_copies)
    )
