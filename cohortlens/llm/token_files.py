"""ORC storage for token ids, supporting parallel reads and document lookups during training.

A dataset is a directory containing ``documents`` (ORC files sorted by ascending ``doc_id``) and
``shards`` (each file's offset in the global token stream). ``shards`` is written last, so it also
serves as a completion marker. Integers are run-length encoded. Each stripe can be read by a
separate task. Predicate pushdown on ``doc_id`` skips files and stripes using their statistics, and
row groups using the row index and its Bloom filters.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from cohortlens.llm import batches, tokens
from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

DOCUMENTS, SHARDS = "documents", "shards"
STRIPE_BYTES = 32 << 20
ROW_INDEX_STRIDE = 1000

_DOCUMENT_COLUMNS = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
_SHARD_COLUMNS = "shard int, tokens_before long"


def write_tokens(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = tokens.END_ID,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a new dataset.

    Null text is treated as empty. Rows with a null ``doc_id`` sort last, and rows with duplicate
    ids are all written in a deterministic order. Other columns are dropped. Raises an error if the
    dataset already exists.
    """
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sort_keys = [col("doc_id").asc_nulls_last()]
    encoded_df = tokens.encode_in_order(texts, sort_keys, tokenizer_file, end_id).drop(
        "copy", "lap"
    )
    encoded_df.write.options(**orc_options).orc(storage.join(dataset_dir, DOCUMENTS))
    shards = tokens.shard_offsets(_read_documents(docs.sparkSession, dataset_dir))
    shards.write.orc(storage.join(dataset_dir, SHARDS))


def _read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_COLUMNS).orc(
        storage.join(dataset_dir, DOCUMENTS)
    )


def read_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document."""
    storage.require_path(
        spark, storage.join(dataset_dir, SHARDS), "the list of token shards"
    )
    shards = spark.read.schema(_SHARD_COLUMNS).orc(storage.join(dataset_dir, SHARDS))
    joined_df = join_lookup(
        _read_documents(spark, dataset_dir), shards, "shard", spread_by=["shard_start"]
    )
    start = col("tokens_before") + col("shard_start")
    return joined_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def checksum(ids_col: str) -> Column:
    """Compute the unsigned CRC-32 of an id array serialized as little-endian 32-bit integers."""

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = batches.list_values(id_lists)
        buffers = (
            values[start:end].astype(tokens.ID_TYPE) for start, end in pairwise(offsets)
        )
        return pa.array(map(zlib.crc32, buffers), pa.int64())

    return crc32(ids_col)
