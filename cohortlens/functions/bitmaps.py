"""Bitmap encoding of integer sets as 64-bit words.

Each value maps to one bit of one word. Grouping by word index and aggregating with ``bit_or``
gives an exact distinct count. The aggregation state is a single long per group, supports
whole-stage codegen, and can be merged across tasks and batches.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

WORD_BITS = 64


def word_index(value: Column) -> Column:
    """Return the index of the word containing the value. Negative values have negative indices."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    position = value.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
