"""Quality filtering by outlier detection on text statistics, per language and source.

Two base rules are applied first. For the documents that pass, six log-scaled features are used to
fit a minimum covariance determinant (MCD) profile per language and source. A document is rejected
if its Mahalanobis distance from that profile exceeds a threshold based on a chi-squared quantile.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from cohortlens.llm import batches, corpus, robust_covariance
from cohortlens.llm.word_arrays import Words
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MIN_GROUP_SIZE = 50
FALSE_REJECTION_RATE = 1e-9
# Minimum standard deviation of each log-scaled feature, however uniform a group is. Without it, a
# single digit would make a document an outlier in a group where most texts have none.
NOISE_FLOOR = 0.25

# The characters counted by each statistic.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
}
STATISTICS = [
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
# Ratios profiled alongside mean word length, as (numerator, denominator, scale). The scale is a
# typical value of the ratio in prose and is used to normalize it.
RATIO_FEATURES = [
    ("n_symbols", "word_chars", 0.01),
    ("n_capitals", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
]
DIMENSIONS = 1 + len(RATIO_FEATURES)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    text_bytes = [words.data[start:end] for start, end in pairwise(words.offsets)]
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    text_lines = [
        list(filter(bytes.strip, text.tobytes().split(b"\n"))) for text in text_bytes
    ]
    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    values = {
        "n_words": words.counts,
        "word_chars": words.total(words.ends - words.starts) - continuation_bytes,
        **{
            name: byte_counts[:, list(chars)].sum(axis=1)
            for name, chars in CHARACTER_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in text_lines],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in text_lines],
        "n_repeat_words": words.total(words.in_repeated_window(REPEAT_WINDOW)),
    }
    return pa.StructArray.from_arrays([values[name] for name in STATISTICS], STATISTICS)


def statistics(text_col: str) -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text; all are 0 for null.

    Lines are split on line feeds, and blank lines are ignored. A duplicate line equals an earlier
    one. A repeated word is part of a word trigram that occurs at least twice in the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return batches.make_text_udf(_compute_statistics, schema)(text_col)


def _statistic(name: str) -> Column:
    return col("statistics")[name]


def _fails_base_rules() -> Column:
    n_words = _statistic("n_words")
    is_repetitive = 100 * _statistic("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (n_words < MIN_WORDS) | is_repetitive


def _feature_vector() -> Column:
    """Build the log-scaled feature vector. Word length varies least, so its weight is doubled."""
    word_length = try_divide(_statistic("word_chars"), _statistic("n_words"))
    ratios = [
        try_divide(_statistic(num), scale * _statistic(denom))
        for num, denom, scale in RATIO_FEATURES
    ]
    return array(2 * log(word_length), *map(log1p, ratios))


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Nest the input columns and add ``statistics`` and ``groups`` (source, language, corpus)."""
    keep_nulls = {"ignoreNullFields": "false"}
    groups = [
        to_json(struct(*cols), keep_nulls) for cols in (["lang", "source"], ["lang"])
    ]
    return corpus.nest_columns(
        docs, statistics=statistics("text"), groups=array(*groups, lit("{}"))
    )


def _fit_profiles(doc_stats: DataFrame, min_group_size: int) -> DataFrame:
    """Fit a profile per language and source, using the most specific group that is large enough."""
    passed = doc_stats.filter(~_fails_base_rules())
    # Deduplicate so that a heavily copied text cannot dominate its source's profile.
    distinct = storage.materialize(
        passed.select("groups", _feature_vector().alias("vector")).distinct()
    )
    vectors = distinct.select(explode("groups").alias("group"), "vector")
    estimates = robust_covariance.estimate(vectors, DIMENSIONS, NOISE_FLOOR)
    eligible = estimates.filter((col("n") >= min_group_size) | (col("group") == "{}"))
    candidates = distinct.select("groups").distinct()
    candidates = candidates.select(col("groups")[0].alias("own"), posexplode("groups"))
    most_specific = F.min(struct("pos", "location", "precision")).alias("profile")
    return storage.materialize(
        join_lookup(
            candidates.withColumnRenamed("col", "group"),
            storage.materialize(eligible),
            "group",
        )
        .groupBy("own")
        .agg(most_specific)
        .select("own", "profile.location", "profile.precision")
    )


def _apply_quality_rules(
    doc_stats: DataFrame, profiles: DataFrame, false_rejection_rate: float
) -> DataFrame:
    threshold = (
        robust_covariance.chi_squared_quantile(1 - false_rejection_rate, DIMENSIONS)
        ** 0.5
    )
    keyed_stats = doc_stats.withColumn("own", col("groups")[0])
    distance = sqrt(robust_covariance.squared_distance(DIMENSIONS))
    return (
        join_lookup(keyed_stats, profiles, "own", "left", spread_by=["statistics"])
        .withColumns({"base_failed": _fails_base_rules(), "vector": _feature_vector()})
        .withColumn("distance", when(~col("base_failed"), distance))
        .withColumn("kept", coalesce(col("distance") <= threshold, lit(False)))
    )


def assess_quality(
    docs: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and
    empty texts) or more than ``MAX_REPEAT_PERCENT`` percent repeated words; its distance is then
    null. Other documents are kept if their distance is within the threshold that normally
    distributed data would exceed with probability ``false_rejection_rate``.

    Null is treated as a regular language or source value. A group with fewer than
    ``min_group_size`` distinct documents falls back to the language profile, then to the corpus
    profile. Duplicate rows are preserved. Texts are read once.
    """
    doc_stats = _with_statistics(docs).withColumn("row", struct("row.doc_id"))
    doc_stats = storage.materialize(doc_stats)
    assessed = _apply_quality_rules(
        doc_stats, _fit_profiles(doc_stats, min_group_size), false_rejection_rate
    )
    return corpus.unnest_columns(
        assessed, "statistics.*", "base_failed", "kept", "distance"
    )


def keep_good(
    docs: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged.

    Texts are read twice to avoid shuffling them.
    """
    doc_stats = _with_statistics(docs)
    profiles = _fit_profiles(storage.materialize(doc_stats.drop("row")), min_group_size)
    return corpus.unnest_columns(
        _apply_quality_rules(doc_stats, profiles, false_rejection_rate).filter("kept")
    )
