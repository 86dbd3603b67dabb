"""Rounding, ratios and binning."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles with one ``expr`` call, regardless of length."""
    return expr(f"array({', '.join(map(sql_double, values))})")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` places using double-precision arithmetic.

    Spark's ``round`` and ``bround`` use decimal arithmetic and can give different results near ties.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if undefined, following the convention for precision and recall."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded to three decimal places for dashboards."""
    return round_half_even(try_divide(numerator, denominator), 3)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bin_edge(index: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return edge ``index`` of ``n_bins`` equal-width bins. The last edge is exactly ``high``."""
    return when(index == n_bins, high).otherwise(low + index * ((high - low) / n_bins))


def bin_index(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return the index of the last equal-width bin whose lower ``bin_edge`` is at most the value.

    Dividing by the width can be off by one for a value on an edge (``3 * 0.1`` is just above 0.3),
    so the nearest edge is found first and then compared with the value.
    """
    width = (high - low) / n_bins
    nearest_index = rint((value - low) / width)
    index = nearest_index - (low + nearest_index * width > value).cast("int")
    return least(greatest(index, lit(0)), n_bins - 1).cast("int")
