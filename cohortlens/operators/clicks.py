"""Engagement features from the click log, by far the largest input.

The log is scanned once, regardless of the number of cutoffs. Distinct days, resources and resource
types are counted with bitmaps (see ``functions.bitmaps``): every click row sets one bit in a day
bitmap and one in a resource bitmap. Bits are aggregated map-side, and the first shuffle is keyed
by 64-bit bitmap word, so a skewed account with a third of all rows shuffles only a few words and
no set is ever held in memory.

The steps are ``build_activity_bitmaps`` (rows to bitmaps), ``click_totals`` (bitmaps to enrollment
totals) and ``click_features`` (totals to features). Intermediate columns such as ``clicks_by14``
hold a measure up to one cutoff. Bitmaps that are not stored for later can be ``packed`` into far
fewer rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullifzero,
    row_number,
    stack,
    when,
    zeroifnull,
)

from cohortlens.execution import collect_bounded
from cohortlens.functions.bitmaps import WORD_BITS, bit_mask, word_index
from cohortlens.functions.text import string_array
from cohortlens.operators.joins import join_lookup
from cohortlens.spec import KEY

MAX_ACTIVITY_TYPES = 16_384

BITMAP_WORD_KEY = (*KEY, "of_days", "word")

# Resources are renumbered within ranges of this many ids, so no task sorts the whole catalog.
IDS_PER_RANGE = 1 << 16

# Aggregate function used to merge each measure of a bitmap word, keyed by column name prefix.
_MERGE_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "bits": bit_or,
    "recent": bit_or,
    "types": bit_or,
    "clicks": F.sum,
    "first": F.min,
    "last": F.max,
}


def term_click_totals(clicks_df: DataFrame) -> DataFrame:
    """Return total clicks, distinct active days and first and last day per enrollment in the log."""
    day = col("date")
    bitmaps_df = clicks_df.groupBy(*KEY, word_index(day)).agg(
        bit_or(bit_mask(day)).alias("days"),
        F.sum("sum_click").alias("clicks"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
    )
    return bitmaps_df.groupBy(*KEY).agg(
        zeroifnull(F.sum("clicks")).alias("total_clicks"),
        zeroifnull(F.sum(F.bit_count("days"))).alias("active_days"),
        F.min("first").alias("first_activity_day"),
        F.max("last").alias("last_activity_day"),
    )


def resource_types(vle_df: DataFrame) -> DataFrame:
    """Return one row per resource with its distinct ``activity_types``, so joins cannot fan out."""
    return vle_df.groupBy("id_site").agg(
        collect_set("activity_type").alias("activity_types")
    )


def activity_types(vle_df: DataFrame, known_types: Sequence[str] = ()) -> list[str]:
    """Return activity types in bit order: ``known_types`` first, then new ones from the catalog."""
    types_df = vle_df.select("activity_type").dropna().distinct()
    names = {
        name
        for (name,) in collect_bounded(types_df, MAX_ACTIVITY_TYPES, "activity types")
    }
    return [*known_types, *sorted(names.difference(known_types))]


def _resource_type_bitmaps(vle_df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Encode each catalog resource's types as bitmap columns ``types_0``, ``types_1``, ..."""
    words = []
    for start in range(0, max(len(types), 1), WORD_BITS):
        names = string_array(types[start : start + WORD_BITS])
        position = nullifzero(array_position(names, col("activity_type")))
        words.append(bit_or(bit_mask(position)).alias(f"types_{len(words)}"))
    return vle_df.groupBy("id_site").agg(*words)


def term_and_early_totals(
    clicks_df: DataFrame, vle_df: DataFrame, cutoff: int
) -> DataFrame:
    """Compute whole-term clicks and active days plus the ``click_totals`` at a cutoff, in one pass.

    No resource bitmaps are built here, so the distinct resource count is null.
    """
    day, suffix = col("date"), f"_by{cutoff}"
    early_day = when(day <= cutoff, day)
    type_words = _resource_type_bitmaps(vle_df, activity_types(vle_df))
    type_cols = type_words.columns[1:]
    masked_df = clicks_df.withColumn("id_site", when(day <= cutoff, col("id_site")))
    bitmaps_df = (
        join_lookup(masked_df, type_words, "id_site", "left")
        .groupBy(*KEY, word_index(day))
        .agg(
            bit_or(bit_mask(day)).alias("days"),
            bit_or(bit_mask(early_day)).alias("early_days"),
            F.sum("sum_click").alias("clicks"),
            F.sum(when(day <= cutoff, col("sum_click"))).alias("early_clicks"),
            F.min(early_day).alias("first"),
            F.max(early_day).alias("last"),
            *(bit_or(name).alias(name) for name in type_cols),
        )
    )
    return bitmaps_df.groupBy(*KEY).agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum(F.bit_count("days")).alias("active_days"),
        F.sum("early_clicks").alias(f"clicks{suffix}"),
        F.min("first").alias(f"first{suffix}"),
        F.max("last").alias(f"last{suffix}"),
        F.sum(F.bit_count("early_days")).alias(f"days{suffix}"),
        lit(None).cast("long").alias(f"resources{suffix}"),
        sum(zeroifnull(F.bit_count(bit_or(name))) for name in type_cols).alias(
            f"types{suffix}"
        ),
    )


def _build_plain_bitmap_entries(early: DataFrame, type_words: DataFrame) -> DataFrame:
    """Emit two bitmap entries per click row: one for its day and one for its resource id."""
    stacked = stack(lit(2), lit(True), "days_back", lit(False), "id_site")
    joined_df = join_lookup(early, type_words, "id_site", "left")
    return joined_df.select("*", stacked.alias("of_days", "mark")).withColumns(
        {
            "word": word_index(col("mark")),
            "clicks": when(col("of_days"), col("sum_click")),
        }
    )


def _build_packed_bitmap_entries(early: DataFrame, type_words: DataFrame) -> DataFrame:
    """Emit one resource bitmap entry per click row, storing recent days inline in ``recent``.

    Only days beyond the first bitmap word need a separate entry. Catalog resources are renumbered
    densely and use the even words; unlisted resources keep their ids and use the odd words.
    """
    site = col("id_site")
    days_back = col("days_back")
    is_day_entry = col("of_days")
    range_start = site.bitwiseAND(-IDS_PER_RANGE)
    range_offset = row_number().over(Window.partitionBy(range_start).orderBy(site)) - 1
    catalog_df = type_words.withColumn("number", range_start + range_offset)
    is_recent = days_back < WORD_BITS
    is_unlisted = ~is_day_entry & col("number").isNull()
    day_entry_flags = when(is_recent, lit([False])).otherwise(lit([False, True]))
    return (
        join_lookup(early, catalog_df, "id_site", "left")
        .withColumn("of_days", explode(day_entry_flags))
        .withColumn(
            "mark", when(is_day_entry, days_back).otherwise(coalesce("number", site))
        )
        .withColumns(
            {
                "word": 2 * word_index(col("mark")) + is_unlisted.cast("int"),
                "clicks": when(~is_day_entry, col("sum_click")),
                "recent": when(is_recent, bit_mask(days_back)).otherwise(0),
            }
        )
    )


def build_activity_bitmaps(
    clicks_df: DataFrame,
    vle_df: DataFrame,
    cutoffs: Sequence[int],
    types: Sequence[str] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Aggregate the click rows up to each cutoff into one row per ``BITMAP_WORD_KEY``.

    The result is mergeable: given the same cutoffs and order of ``types``, bitmaps built from
    different parts of the log combine through ``merge_activity_bitmaps`` into those of the full
    log. ``packed`` bitmaps give the same totals from fewer rows, but can only be merged if they
    were built from the same catalog.
    """
    day, max_cutoff = col("date"), max(cutoffs)
    type_words = _resource_type_bitmaps(
        vle_df, activity_types(vle_df) if types is None else types
    )
    # Counting back from the cutoff fits a window of up to 64 days into a single bitmap word.
    days_back = (max_cutoff - day.cast("long")).alias("days_back")
    early_df = clicks_df.filter(day <= max_cutoff).select(
        *KEY, "id_site", "date", "sum_click", days_back
    )
    entries_df = (
        _build_packed_bitmap_entries if packed else _build_plain_bitmap_entries
    )(early_df, type_words)
    measures = {
        "bits": bit_mask(col("mark")),
        "clicks": col("clicks"),
        "first": day,
        "last": day,
        **{name: col(name) for name in type_words.columns[1:]},
        **({"recent": col("recent")} if packed else {}),
    }
    cutoff_measures = (
        when(day <= cutoff, measure).alias(f"{name}_by{cutoff}")
        for cutoff in cutoffs
        for name, measure in measures.items()
    )
    return merge_activity_bitmaps(entries_df.select(*BITMAP_WORD_KEY, *cutoff_measures))


def merge_activity_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    """Merge rows that share the same ``BITMAP_WORD_KEY``."""
    measures = [
        column for column in bitmaps_df.columns if column not in BITMAP_WORD_KEY
    ]
    return bitmaps_df.groupBy(*BITMAP_WORD_KEY).agg(
        *(
            _MERGE_AGGREGATES[column.partition("_")[0]](column).alias(column)
            for column in measures
        )
    )


def click_totals(bitmaps_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Aggregate merged bitmaps into the per-enrollment totals used by ``click_features``."""
    is_day_bitmap = col("of_days")
    agg_exprs = []
    for cutoff in cutoffs:
        suffix = f"_by{cutoff}"
        bit_count = F.bit_count(f"bits{suffix}")
        active_days = F.sum(when(is_day_bitmap, bit_count))
        if f"recent{suffix}" in bitmaps_df.columns:
            active_days = zeroifnull(active_days) + F.bit_count(
                bit_or(f"recent{suffix}")
            )
        type_cols = [
            c
            for c in bitmaps_df.columns
            if c.startswith("types_") and c.endswith(suffix)
        ]
        agg_exprs += [
            F.sum(f"clicks{suffix}").alias(f"clicks{suffix}"),
            F.min(f"first{suffix}").alias(f"first{suffix}"),
            F.max(f"last{suffix}").alias(f"last{suffix}"),
            active_days.alias(f"days{suffix}"),
            F.sum(when(~is_day_bitmap, bit_count)).alias(f"resources{suffix}"),
            sum(zeroifnull(F.bit_count(bit_or(c))) for c in type_cols).alias(
                f"types{suffix}"
            ),
        ]
    return bitmaps_df.groupBy(*KEY).agg(*agg_exprs)


def click_features(cutoff: int, leak_free: bool = False) -> list[Column]:
    """Build the seven click features at a cutoff from totals, which are null without click rows.

    By default an enrollment with no click rows has ``days_since_last_login`` 0, which is what
    saved models were trained on. With ``leak_free`` it is treated like one with zero clicks.
    """
    suffix = f"_by{cutoff}"
    clicks = zeroifnull(f"clicks{suffix}")
    first = col(f"first{suffix}")
    last = col(f"last{suffix}")
    has_clicks = clicks != 0
    idle_days = lit(cutoff) if leak_free else when(last.isNull(), 0).otherwise(cutoff)
    return [
        clicks.alias("early_clicks"),
        zeroifnull(f"days{suffix}").alias("early_active_days"),
        when(has_clicks, first).alias("early_first_activity"),
        when(has_clicks, last).alias("early_last_activity"),
        zeroifnull(f"resources{suffix}").alias("early_unique_resources"),
        when(has_clicks, cutoff - last)
        .otherwise(idle_days)
        .alias("days_since_last_login"),
        zeroifnull(f"types{suffix}").cast("long").alias("vle_diversity"),
    ]
