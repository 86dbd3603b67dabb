"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed word counts are reduced to a few dimensions by random projection. Documents
are range-sorted by the Hilbert index of that point, then their token ids are concatenated in that
order and split into sequences. Only the last sequence needs padding.

Duplicate rows, such as those produced by source mixing, have the same Hilbert index. Adjacent
duplicates would only teach a model to repeat its context, so each additional copy is deferred to
another pass (``lap``) over the curve.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from cohortlens.llm import batches, tokens
from cohortlens.llm.word_arrays import Words
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

SEQUENCE_TOKENS = 1024
DIMENSIONS = 4
KEY_BITS = 62
MAX_PASSES = 8


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    Uses the transpose algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(reflect, lower_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each bit depends on the previous one.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _hilbert_keys(texts: pa.Array, dimensions: int) -> pa.Array:
    words = Words(texts)
    # Each byte of a word's hash is its random projection coefficient for one dimension.
    coefficients = words.hashes.view(np.uint8).reshape(-1, 8).T[:dimensions]
    points = np.column_stack(
        [words.total(c) - 127.5 * words.counts for c in coefficients]
    )
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    bits = min(KEY_BITS // dimensions, 31)
    return pa.array(hilbert_index(np.rint((points + 1) / 2 * ((1 << bits) - 1)), bits))


def curve_key(text_col: str, dimensions: int = DIMENSIONS) -> Column:
    """Return the Hilbert sort key of a text column as a long.

    Texts with similar relative word frequencies get nearby keys, regardless of their lengths.
    """
    if not 1 <= dimensions <= 8:
        raise ValueError("expected 1 to 8 dimensions")
    return batches.make_text_udf(partial(_hilbert_keys, dimensions=dimensions), "long")(
        text_col
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = tokens.END_ID,
    dimensions: int = DIMENSIONS,
    laps: int = MAX_PASSES,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (zero-based, in curve order), ``offset`` (in the sequence), ``curve_key`` and
    its token ``ids`` as little-endian 32-bit integers. Other input columns are dropped.

    Every document ends with ``end_id``, which is the only token of a null or empty text. All rows
    are packed, including those with a null id. Rows with the same id and text get a zero-based
    ``copy`` index and are assigned round-robin to ``laps`` passes. Ties on the curve key are broken
    by id, so the result does not depend on partitioning.
    """
    if min(sequence_tokens, laps) < 1:
        raise ValueError(
            "packing needs a lap, and room for at least one token in a sequence"
        )
    texts = docs.select("doc_id", col("text").cast("string"))
    keyed = texts.withColumn("curve_key", curve_key("text", dimensions))
    sort_keys = ["curve_key", "doc_id"]
    encoded = storage.materialize(
        tokens.encode_in_order(
            keyed, sort_keys, tokenizer_file, end_id, as_bytes=True, laps=laps
        ),
        compression="zstd",
    ).withColumn("shard", struct("lap", "shard"))
    shard_offsets = storage.materialize(tokens.shard_offsets(encoded))

    doc_start = col("tokens_before") + col("shard_start")
    doc_end = doc_start + col("n_tokens")
    first_seq, last_seq = (
        call_function("div", pos, lit(sequence_tokens))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_tokens
    chunk_start = greatest(doc_start, sequence_start)
    chunk_end = least(doc_end, sequence_start + sequence_tokens)
    offset_in_doc = chunk_start - doc_start
    length = chunk_end - chunk_start
    byte_offset, byte_length = (
        (n * tokens.ID_TYPE.itemsize).cast("int") for n in (offset_in_doc, length)
    )
    return (
        join_lookup(encoded, shard_offsets, "shard", spread_by=["shard_start"])
        .withColumn("sequence_id", explode(sequence(first_seq, last_seq)))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            length.alias("length"),
            col("n_tokens").alias("doc_tokens"),
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            "copy",
            "curve_key",
            substring("ids", byte_offset + 1, byte_length).alias("ids"),
        )
    )


def assemble_sequences(
    chunks: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    padding_id: int = tokens.END_ID,
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one row per sequence.

    Each row has ``sequence_id``, ``doc_ids`` and their ``offsets``, ``length`` and ``ids``. Token
    ids are padded to ``sequence_tokens`` unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(
        sequence_tokens
    )
    padding = lit(np.array(padding_id, tokens.ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "length",
        rpad(ids, (padded_length * tokens.ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )
