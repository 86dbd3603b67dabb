"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the table directory. All stages except
the last preserve their input columns. See the operators' docstrings for how null, empty and
duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from cohortlens.llm import (
    corpus,
    mixing,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
)
from cohortlens.sources import storage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, dropping documents that lose all their words."""
    # Nest the input columns in a struct to avoid name collisions with the operator's count columns.
    nested_df = docs.select(
        struct("*").dropFields("text").alias("row"), "doc_id", "text"
    )
    deduped_df = substring_dedup.remove_repeated_passages(nested_df)
    result = deduped_df.filter("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        n_chars = when(result.n_removed > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        result = result.withColumn("row", col("row").withField("n_chars", n_chars))
    return result.select(
        *(c if c == "text" else col("row")[c].alias(c) for c in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their id."""
    return mixing.mix(docs, mixing.compute_source_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning a row per chunk with token ids and their CRC-32."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    scratch_dir = storage.scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = storage.write_parquet(
            stage(spark, docs, sf_dir), storage.join(scratch_dir, name)
        )
    return docs
