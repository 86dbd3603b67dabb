"""Tokenize documents into a single ordered, sharded stream of token ids."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlens.llm import batches

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ID_TYPE = np.dtype("<u4")

SLICE_BYTES = 2 << 20
CACHED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 48
PIECES_PER_CALL = 128
PADDING_BYTES = 4096


def default_tokenizer() -> str:
    """Return the path of the default byte-level tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the tokenizers' folder"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether tokens map directly to input bytes and pre-tokenization is standard."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space", True) or definition.get("normalizer")
        )
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Generic encoder that applies any tokenizer to whole texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        for start, end in pairwise(offsets):
            text = data[start:end].tobytes().decode()
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        encoded = [[*ids, end_id] for ids in self._ids(*batches.text_bytes(texts))]
        return np.fromiter(chain(*encoded), ID_TYPE), batches.sizes_to_offsets(
            list(map(len, encoded))
        )


class WordEncoder(Encoder):
    """Encoder for plain byte-level tokenizers that caches ids per word, with identical output.

    Most words in a corpus are repeats, and a cache lookup is much cheaper than tokenization.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._ends_word = np.isin(
            np.arange(256), [ord(c) for c in punctuation if c not in added_chars]
        )
        self._known: dict[bytes, bytes] = {}

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are token boundaries in any context."""
        is_visible = data - np.uint8(0x21) <= 0x7E - 0x21
        is_space = data == ord(" ")
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        after_letters = (
            np.flatnonzero(is_letter[:-1] & (is_visible & ~is_letter)[1:]) + 1
        )
        is_boundary[after_letters] = self._ends_word[data[after_letters]]
        return is_boundary

    def _encode_anew(self, pieces: pa.Array) -> np.ndarray:
        """Tokenize concatenated pieces, then split the ids back into pieces by byte length."""
        data, offsets = batches.text_bytes(pieces)
        can_concat = self._can_cut(data)[offsets]
        can_concat[::PIECES_PER_CALL] = False
        ids = np.fromiter(
            chain.from_iterable(self._ids(data, offsets[~can_concat])), ID_TYPE
        )
        token_offsets = np.searchsorted(
            batches.sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        encoded = batches.binary_array(ids, token_offsets * ID_TYPE.itemsize)
        return encoded.to_numpy(zero_copy_only=False)

    def _encode_distinct(self, pieces: pa.Array) -> list[bytes]:
        keys = pieces.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, keys))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        # Frequent words tend to be cached first, so evict the newest entries (LIFO).
        while self._known and len(self._known) + len(cache_misses) > CACHED_PIECES:
            self._known.popitem()
        for i, ids in zip(
            cache_misses,
            self._encode_anew(pieces.take(np.array(cache_misses, np.int64))),
        ):
            encoded[i] = ids
            if len(keys[i]) <= MAX_CACHED_PIECE_BYTES:
                self._known[keys[i]] = ids
        return encoded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = batches.text_bytes(texts)
        is_boundary = self._can_cut(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = batches.binary_array(data, bounds).dictionary_encode()
        encoded = [
            *self._encode_distinct(pieces.dictionary),
            np.array(end_id, ID_TYPE).tobytes(),
        ]

        first_piece = np.searchsorted(bounds, offsets)
        piece_codes = np.insert(
            pieces.indices.to_numpy(), first_piece[1:], len(encoded) - 1
        )
        ids, byte_offsets = batches.text_bytes(
            pa.array(encoded, pa.large_binary()).take(piece_codes)
        )
        return (
            ids.view(ID_TYPE),
            byte_offsets[first_piece + np.arange(len(offsets))] // ID_TYPE.itemsize,
        )


def load_encoder(definition: str) -> Encoder:
    """Return the fastest encoder that gives exact results for a tokenizer's JSON definition."""
    return (WordEncoder if _is_plain_byte_level(json.loads(definition)) else Encoder)(
        definition
    )


class _ShardLayout:
    """Assigns contiguous token offsets in a shard, spreading duplicates round-robin over laps."""

    def __init__(self, laps: int):
        self._ends = [0] * laps
        self._digest = None
        self._copy = 0

    def place(self, digest: int, n_tokens: int) -> tuple[int, int, int]:
        """Assign the next document its copy index, lap, and token offset within that lap."""
        self._digest, self._copy = digest, (
            self._copy + 1 if digest == self._digest else 0
        )
        lap = self._copy % len(self._ends)
        self._ends[lap] += n_tokens
        return self._copy, lap, self._ends[lap] - n_tokens


def _encode_shard(
    rows: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    as_bytes: bool,
    laps: int,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = load_encoder(tokenizer.value["definition"])
    layout = _ShardLayout(laps)
    for batch in batches.slice_batches(rows, SLICE_BYTES):
        ids, offsets = tokenizer.value["encoder"].encode(batch["text"], end_id)
        if as_bytes:
            ids_array = batches.binary_array(ids, offsets * ID_TYPE.itemsize).cast(
                pa.binary()
            )
        else:
            ids_array = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        token_counts = np.diff(offsets)
        passthrough = batch.drop_columns(["text", "digest"])
        positions = zip(
            *map(layout.place, batch["digest"].to_pylist(), token_counts.tolist())
        )
        yield pa.record_batch(
            [*passthrough.columns, *map(pa.array, positions), token_counts, ids_array],
            [
                *passthrough.column_names,
                "copy",
                "lap",
                "shard_start",
                "n_tokens",
                "ids",
            ],
        )


def _range_sort(docs: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort into range partitions balanced by text size, adding the partition id as ``shard``.

    Spark balances ranges by row count, so long texts are weighted with temporary padding rows.
    """
    n_padding_rows = floor(zeroifnull(octet_length("text")) / PADDING_BYTES)
    padded_df = (
        docs.withColumn("digest", xxhash64("doc_id", "text"))
        .withColumn("ballast", explode(sequence(lit(0), n_padding_rows)))
        .withColumn("text", when(col("ballast") == 0, col("text")))
    )
    sorted_df = padded_df.repartitionByRange(*sort_keys, "digest").sortWithinPartitions(
        *sort_keys, "digest"
    )
    sharded_df = sorted_df.withColumn("shard", spark_partition_id())
    return sharded_df.filter("ballast = 0").drop("ballast")


def encode_in_order(
    docs: DataFrame,
    sort_keys: Sequence[Column | str],
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    as_bytes: bool = False,
    laps: int = 1,
) -> DataFrame:
    """Range-sort documents into shards, one per partition, and replace ``text`` with token ``ids``.

    Adds ``shard``, ``copy`` (zero-based index among rows with the same ``doc_id`` and text),
    ``lap`` (``copy`` modulo ``laps``), ``shard_start`` (token offset within the shard and lap) and
    ``n_tokens``. The ids end with ``end_id``; a null or empty text yields only that id. They are
    returned as an array, or as little-endian 32-bit integers in a binary column if ``as_bytes`` is
    set. A hash of the text breaks ties in ``sort_keys``. Shard boundaries are nondeterministic, so
    write the result before reading it more than once.
    """
    definition = Path(tokenizer_file or default_tokenizer()).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    sharded_df = _range_sort(docs, sort_keys).withColumn(
        "text", make_valid_utf8("text")
    )
    ids_type = "binary" if as_bytes else "array<int>"
    added_ddl = f"copy long, lap long, shard_start long, n_tokens long, ids {ids_type}"
    schema = StructType(
        [*sharded_df.drop("text", "digest").schema, *StructType.fromDDL(added_ddl)]
    )
    encode = partial(
        _encode_shard, tokenizer=tokenizer, end_id=end_id, as_bytes=as_bytes, laps=laps
    )
    return sharded_df.mapInArrow(encode, schema)


def shard_offsets(encoded_df: DataFrame) -> DataFrame:
    """Count ``documents`` and ``tokens`` per ``shard`` and add its ``tokens_before`` offset."""
    shards = encoded_df.groupBy("shard").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    running_total = F.sum("tokens").over(Window.orderBy("shard"))
    return shards.withColumn("tokens_before", running_total - col("tokens"))
