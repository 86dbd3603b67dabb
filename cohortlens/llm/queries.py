"""Queries that run each corpus operator on a full input table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2

from cohortlens.llm import (
    corpus,
    language_id,
    mixing,
    neighbour_graph,
    neighbour_search,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_files,
    url_filter,
)
from cohortlens.sources import storage

FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_ID_MODULUS = 50

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _fold() -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get null: neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS


def _is_held_out() -> Column:
    return _fold().eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with the kNN quality classifier, holding out one fold's labels."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    labels = corpus.read_table(spark, sf_dir, "labels").filter(_fold() != HELD_OUT_FOLD)
    model = quality_classifier.train(docs, labels.withColumn("label", col("quality")))
    scored = quality_classifier.classify(docs, model)
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return a hash of the remaining words."""
    docs = corpus.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text_hash = sha2(array_join(corpus.words("text"), " "), 256).alias("kept_sha256")
    deduplicated = substring_dedup.remove_repeated_passages(docs)
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding one fold out of training."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    automata = language_id.train(docs.filter(_fold() != HELD_OUT_FOLD))
    return language_id.identify_language(docs, automata).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    copy_counts = mixing.count_copies(docs, mixing.compute_source_targets(docs))
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group's smallest id."""
    groups = simhash.near_duplicate_groups(
        corpus.read_table(spark, sf_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to ORC, read them back and return each document's offset and checksum."""
    output_dir = storage.scratch_folder(spark, "tokens")
    token_files.write_tokens(corpus.read_table(spark, sf_dir, "documents"), output_dir)
    checksum = token_files.checksum("ids").alias("ids_crc32")
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and its base rule and outlier check results."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality_rules.assess_quality(
        corpus.read_table(spark, sf_dir, "documents")
    )
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    embeddings = corpus.read_table(spark, sf_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbour_search.search(
        neighbour_graph.build_graph(embeddings), query_vectors
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents in Hilbert curve order and return each piece's position and checksum."""
    pieces = packing.pack_documents(corpus.read_table(spark, sf_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select("doc_id", "start", "length", checksum, *position_cols)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked according to ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    classified = url_filter.classify_urls(
        corpus.read_table(spark, sf_dir, "pages"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")
