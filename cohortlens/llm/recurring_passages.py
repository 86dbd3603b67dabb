"""Detection of passages duplicated from earlier documents, without exploding to one row per word.

Each sliding window of words has an *anchor*, the minimum hash of its n-grams (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Identical windows share an anchor, and adjacent windows usually do, so a
document splits into *spans* of about twenty windows with the same anchor. Then:

1. Spans whose anchor appears in no other document are dropped. This removes nearly all unique text.
2. If a whole span appears in an earlier document, all of its windows are duplicates.
3. Only the remaining spans that still share an anchor, the boundaries of duplicate passages, are
   exploded and compared window by window.

This finds every duplicate window, barring 64-bit hash collisions. Rows are only ever aggregated,
with partial aggregation, or joined to one row per key; the hot keys of very common passages are
spread across partitions for that join. The text of such a passage is passed from each document that
contains it to the next, which avoids skew on the first document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lag,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cohortlens.execution import get_parallelism
from cohortlens.llm import batches
from cohortlens.llm.hot_keys import join_totals
from cohortlens.llm.word_arrays import Words
from cohortlens.sources import storage

# Shorter anchors produce fewer spans, but more false matches on common phrases.
ANCHOR_WORDS = 16
# Spans and passages are split after this many windows to bound row and pattern sizes.
MAX_WINDOWS = 256

_RUN_SCHEMA = "doc_id long, version int, start int, windows int, digest long"
_PASSAGE_SCHEMA = "doc_id long, origin_id long, wording binary"
_POSITION_KEYS = ["doc_id", "version", "start"]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_run_columns(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    window_counts: np.ndarray,
    window: int,
) -> dict:
    """Build the ``_RUN_SCHEMA`` columns for runs of consecutive windows.

    ``version`` distinguishes different texts with the same id.
    """
    text_idx = np.searchsorted(words.first, starts, side="right") - 1
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "version": batch["version"].take(text_idx),
        "start": (starts - words.first[text_idx]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
        "digest": words.phrase_hashes(starts, window_counts + window - 1).view(
            np.int64
        ),
    }


def _extract_anchor_spans(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = min(ANCHOR_WORDS, window)
    for batch in batches.slice_batches(rows):
        words = Words(batch["text"])
        text_idx, starts = words.windows(window)
        if not len(starts):
            continue
        hashes = words.phrase_hashes(
            np.arange(len(words.starts) - ngram_size + 1), ngram_size
        )
        anchors = _sliding_minimum(hashes, window - ngram_size + 1)[starts].view(
            np.int64
        )
        span_offsets = np.flatnonzero(
            np.append(True, (np.diff(anchors) != 0) | (np.diff(text_idx) != 0))
        )
        chunk_counts = -(-np.diff(span_offsets, append=len(starts)) // MAX_WINDOWS)
        span_offsets = np.repeat(
            span_offsets, chunk_counts
        ) + MAX_WINDOWS * batches.concat_ranges(0, chunk_counts)
        runs = _build_run_columns(
            batch,
            words,
            starts[span_offsets],
            np.diff(span_offsets, append=len(starts)),
            window,
        )
        yield pa.record_batch(runs | {"anchor": anchors[span_offsets]})


def _get_valid_runs(
    batch: pa.RecordBatch, words: Words, window: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``runs`` that fit within their row's text, and each run's first word index."""
    text_idx = batch["runs"].value_parent_indices().to_numpy()
    runs = batch["runs"].flatten()
    starts, window_counts = (
        runs.field(name).to_numpy() for name in ("start", "windows")
    )
    in_bounds = starts + window_counts + window - 1 <= words.counts[text_idx]
    return runs.filter(in_bounds), (words.first[text_idx] + starts)[in_bounds]


def _explode_windows(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        words = Words(batch["text"])
        runs, starts = _get_valid_runs(batch, words, window)
        starts = batches.concat_ranges(starts, runs.field("windows").to_numpy())
        yield pa.record_batch(
            _build_run_columns(batch, words, starts, np.ones_like(starts), window)
        )


def _extract_passage_texts(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        words = Words(batch["text"])
        runs, starts = _get_valid_runs(batch, words, window)
        origin_ids = batch["doc_id"].take(
            np.searchsorted(words.first, starts, side="right") - 1
        )
        byte_starts = words.starts[starts]
        sizes = (
            words.ends[starts + runs.field("windows").to_numpy() + window - 2]
            - byte_starts
        )
        for chunk in batches.slice_by_size(sizes, batches.SLICE_BYTES):
            data = words.data[batches.concat_ranges(byte_starts[chunk], sizes[chunk])]
            passages = batches.binary_array(
                data, batches.sizes_to_offsets(sizes[chunk])
            ).cast(pa.binary())
            columns = [runs.field("doc_id")[chunk], origin_ids[chunk], passages]
            yield pa.record_batch(columns, ["doc_id", "origin_id", "wording"])


def _filter_shared_anchors(spans: DataFrame) -> DataFrame:
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("several")
    totals = spans.groupBy("anchor").agg(is_shared, count("*").alias("rows"))
    shared_anchors = storage.materialize(totals.filter("several"))
    flagged_spans = join_totals(
        spans, shared_anchors, "anchor", "several", _POSITION_KEYS
    )
    return storage.materialize(flagged_spans.filter("several").drop("several"))


def _find_first_occurrences(runs: DataFrame) -> DataFrame:
    """Return the first occurrence and row count of each digest found in multiple documents."""
    origin = F.min(struct(*_POSITION_KEYS)).alias("origin")
    max_doc_id = F.max("doc_id").alias("last")
    row_count = count("*").alias("rows")
    # These filters give both consumers the same partial aggregates, so Spark reuses the shuffle.
    totals = (
        runs.filter("digest is not null")
        .groupBy("digest")
        .agg(origin, max_doc_id, row_count)
    )
    return totals.filter("rows > 1 and origin.doc_id < last")


def _with_origin(runs: DataFrame) -> DataFrame:
    """Replace each run's digest with its ``origin``, or null if no other document contains it."""
    return join_totals(
        runs, _find_first_occurrences(runs), "digest", "origin", _POSITION_KEYS
    ).drop("digest")


def _merge_adjacent_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge runs that are adjacent in both their own document and their origin."""
    start = col("start")
    origin_start = col("origin.start")
    group_keys = ["doc_id", "version", "origin_text", "shift", "stretch"]
    aligned_runs = (
        duplicate_runs.repartition("doc_id")
        .distinct()
        .withColumns(
            {
                "origin_text": col("origin").dropFields("start"),
                "shift": start - origin_start,
                "stretch": floor(origin_start / MAX_WINDOWS),
            }
        )
    )
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(*group_keys).orderBy("start")
    )
    origin = col("origin_text").withField("start", start - col("shift"))
    return (
        aligned_runs.withColumn("skipped", start + col("windows") - cumulative_windows)
        .groupBy(*group_keys, "skipped")
        .agg(F.min(start).alias("start"), F.sum("windows").cast("int").alias("windows"))
        .select(*_POSITION_KEYS, "windows", origin.alias("origin"))
    )


def _with_source_occurrence(passages: DataFrame) -> DataFrame:
    """Add ``lender``, the position in an earlier document to extract each passage's text from.

    A passage's occurrences are hashed into one chain per task slot, where each uses its predecessor
    as its source. The heads of these chains form one more chain, starting at the origin. This
    avoids skew: no occurrence is used as a source more than twice, however many there are.
    """

    def previous_occurrence(chain_key: Column) -> Column:
        window_spec = Window.partitionBy("origin", "windows", chain_key).orderBy(
            *_POSITION_KEYS
        )
        return lag(struct(*_POSITION_KEYS)).over(window_spec)

    salt = pmod(xxhash64("doc_id"), get_parallelism(passages.sparkSession))
    return (
        passages.withColumn("lender", previous_occurrence(salt))
        .withColumn(
            "lender", coalesce("lender", previous_occurrence(col("lender")), "origin")
        )
        .filter("lender.doc_id < doc_id")
    )


def find_recurring_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, origin_id, wording)`` for passages duplicated from earlier documents.

    ``texts`` has ``doc_id``, ``text``, ``version`` (a hash of the text) and a non-null join key
    ``key`` that equals ``doc_id`` when present. Every window that also appears under a smaller id
    is covered by one of the document's passages. ``wording`` is extracted from ``origin_id``, which
    is a smaller id but not necessarily the first occurrence. Every join with ``texts`` is on
    ``key`` and reads all its columns, so Spark shuffles the texts only once per query.
    """
    valid_texts = texts.filter("doc_id is not null").select("doc_id", "version", "text")
    spans = valid_texts.mapInArrow(
        partial(_extract_anchor_spans, window=window), f"{_RUN_SCHEMA}, anchor long"
    )
    spans = _filter_shared_anchors(storage.materialize(spans))
    spans = storage.materialize(_with_origin(spans))
    is_duplicate = coalesce(col("origin.doc_id") < col("doc_id"), lit(False))

    # The collected set is bounded: a text has no more distinct runs than words.
    boundaries = _filter_shared_anchors(spans.filter(~is_duplicate)).groupBy(
        col("doc_id").alias("key")
    )
    boundaries = texts.join(
        boundaries.agg(collect_set(struct("start", "windows")).alias("runs")), "key"
    )
    windows = boundaries.mapInArrow(
        partial(_explode_windows, window=window), _RUN_SCHEMA
    )
    duplicate_runs = (
        spans.drop("anchor").unionByName(_with_origin(windows)).filter(is_duplicate)
    )

    runs_by_source = (
        _with_source_occurrence(_merge_adjacent_runs(duplicate_runs))
        .groupBy(col("lender.doc_id").alias("key"))
        .agg(collect_set(struct("doc_id", "lender.start", "windows")).alias("runs"))
    )
    return texts.join(runs_by_source, "key").mapInArrow(
        partial(_extract_passage_texts, window=window), _PASSAGE_SCHEMA
    )
