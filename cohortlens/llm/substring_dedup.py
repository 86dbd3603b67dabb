"""Substring deduplication across documents using sharded Aho-Corasick automata.

A single automaton of all duplicate passages would not fit in executor memory, and scanning the
corpus against every shard of it would take quadratic time. The automata are therefore sharded with
the documents: each batch builds one from the duplicate passages it contains and matches its
documents against it word by word. Only exact matches are removed, so a hash collision can never
delete a word.
"""

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, struct, xxhash64
from pyspark.sql.types import StructType

from cohortlens.llm import batches, corpus
from cohortlens.llm.recurring_passages import find_recurring_passages
from cohortlens.llm.word_arrays import Words

WINDOW_WORDS = 50

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long, end:long>>"


def _find_occurrences(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and length of passage matches where ``doc_id > origin_id``."""
    passages = batch["passages"].flatten()
    origin_ids = passages.field("origin_id").to_numpy()
    patterns = Words(passages.field("wording"))
    encoded_words = pa.concat_arrays(
        [patterns.strings(), words.strings()]
    ).dictionary_encode()
    pattern_codes, text_codes = np.split(
        encoded_words.indices.to_numpy(), [len(patterns.starts)]
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    # Identical patterns overwrite each other, so insert the one with the smallest origin_id last.
    for pattern_idx in np.argsort(origin_ids)[::-1].tolist():
        pattern = pattern_codes[
            patterns.first[pattern_idx] : patterns.first[pattern_idx + 1]
        ]
        automaton.add_word(tuple(pattern.tolist()), pattern_idx)
    automaton.make_automaton()

    max_lengths = np.zeros(len(text_codes), np.int64)
    for doc_id, (start, end) in zip(
        batch["doc_id"].to_pylist(), pairwise(words.first.tolist())
    ):
        if doc_id is not None and len(automaton):
            for match_end, pattern_idx in automaton.iter(
                tuple(text_codes[start:end].tolist())
            ):
                if origin_ids[pattern_idx] < doc_id:
                    max_lengths[start + match_end] = max(
                        max_lengths[start + match_end], patterns.counts[pattern_idx]
                    )
    match_end = np.flatnonzero(max_lengths)
    return match_end + 1 - max_lengths[match_end], max_lengths[match_end]


def _without(words: Words, remove_mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Remove the masked words and their trailing whitespace; return the texts and removed spans."""
    text_idx = batches.parent_indices(words.counts)
    continues_span = np.zeros(len(remove_mask) + 1, bool)
    continues_span[1:-1] = (
        remove_mask[:-1] & remove_mask[1:] & (text_idx[:-1] == text_idx[1:])
    )
    first = np.flatnonzero(remove_mask & ~continues_span[:-1])
    last = np.flatnonzero(remove_mask & ~continues_span[1:])
    span_text_idx = text_idx[first]
    next_word_starts = np.append(words.starts, len(words.data))[last + 1]
    span_sizes = (
        np.minimum(next_word_starts, words.offsets[span_text_idx + 1])
        - words.starts[first]
    )

    span_offsets = np.searchsorted(span_text_idx, np.arange(len(words.offsets)))
    data = np.delete(words.data, batches.concat_ranges(words.starts[first], span_sizes))
    texts = batches.binary_array(
        data, words.offsets - batches.sizes_to_offsets(span_sizes)[span_offsets]
    )
    bounds = [first - words.first[span_text_idx], last + 1 - words.first[span_text_idx]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return texts.view(pa.large_string()), pa.ListArray.from_arrays(span_offsets, spans)


def _remove_passages(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        words = Words(batch["text"])
        remove_mask = words.covered(*_find_occurrences(batch, words))
        texts, spans = _without(words, remove_mask)
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        texts = texts.cast(batch["text"].type).take(
            pa.array(np.arange(len(batch)), mask=null_mask)
        )
        yield pa.record_batch(
            [batch["row"], texts, words.counts, words.total(remove_mask), spans],
            ["row", "text", "n_words", "n_removed", "removed"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every ``window``-word span that also occurs under a lower ``doc_id``.

    Returns every row with its other columns, the original ``n_words``, ``n_removed``, and the
    ``removed`` word ranges (zero-based, end-exclusive). Spans are matched against the original
    input, ignoring differences in whitespace; whitespace in the remaining text is preserved. Null
    and empty texts are unchanged. Duplicates within a document, or among rows sharing an id, are
    kept. Rows with a null id are neither modified nor used to deduplicate other rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = col("doc_id").cast("long")
    texts = corpus.nest_columns(
        docs,
        key=coalesce(doc_id, xxhash64("text")),
        doc_id=doc_id,
        version=F.hash("text"),
        text=col("text").cast("string"),
    ).withColumn("row", col("row").dropFields("text"))
    passages = (
        find_recurring_passages(texts, window)
        .groupBy(col("doc_id").alias("key"))
        .agg(collect_list(struct("origin_id", "wording")).alias("passages"))
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    deduped_df = texts.join(passages, "key", "left").mapInArrow(
        _remove_passages, schema
    )
    return corpus.unnest_columns(deduped_df, *schema.names[1:])
