"""Text quality scoring with a k-nearest-neighbours (kNN) classifier.

Each text is represented by hashed term features: words, word shapes and word shape bigrams. Latent
semantic analysis (LSA; Deerwester et al., 1990), fitted on a bounded labelled sample, reduces their
dimensionality. The sample's vectors are broadcast, and each document is compared with all of them
by exact blocked matrix multiplication. Its nearest neighbours vote, weighted by cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, posexplode, xxhash64

from cohortlens.llm import batches, corpus
from cohortlens.llm.word_arrays import Words, mix64
from cohortlens.sources import storage

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 25
THRESHOLD = 0.7

# Words and word shapes each get this many hash buckets.
BUCKETS = 512
TERMS = 2 * BUCKETS
MAX_BATCH_SIMILARITIES = 1 << 20
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnModel:
    """The LSA projection matrix, with the training examples' latent unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first, middle and last byte classes, plus a repeated-trigram flag."""
    byte_classes = np.arange(256)
    for low, high in ("az", "AZ", "09"):
        byte_classes[ord(low) : ord(high) + 1] = ord(low)
    byte_classes[0x80:] = ord("a")
    shapes = words.in_repeated_window(3).astype(np.int64)
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = (shapes << 8) | byte_classes[words.data[positions]]
    return shapes


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized square-root term frequencies per text, or zeros if it has no words."""
    words = Words(texts)
    text_idx = batches.parent_indices(words.counts)
    shapes = _word_shapes(words)
    bigram_text_idx, starts = words.windows(2)
    counts = np.zeros(len(texts) * TERMS)
    for row_idx, bucket_offset, term_hashes in (
        (text_idx, 0, words.hashes),
        (text_idx, BUCKETS, mix64(shapes)),
        (bigram_text_idx, BUCKETS, mix64((shapes[starts] << 32) | shapes[starts + 1])),
    ):
        bucket = bucket_offset + (term_hashes & (BUCKETS - 1)).astype(np.int64)
        counts += np.bincount(TERMS * row_idx + bucket, minlength=len(counts))
    return _normalize_rows(np.sqrt(counts.reshape(-1, TERMS)))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _gram_rows(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in examples:
        weights = batches.as_matrix(batch["weights"]).astype(float)
        products = batches.as_lists(weights.T @ weights)
        yield pa.record_batch({"term": np.arange(TERMS), "products": products})


def _fit_latent_axes(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the term matrix from its Gram matrix."""
    # A partial Gram matrix has a fixed size, so give each task at least as many rows as terms.
    num_partitions = max(examples.count() // (2 * TERMS), 1)
    partials = examples.coalesce(num_partitions).mapInArrow(
        _gram_rows, "term long, products array<double>"
    )
    entries = partials.select("term", posexplode("products")).filter(
        "pos <= term and col != 0"
    )
    rows, columns, sums = entries.groupBy("term", "pos").sum("col").toArrow().columns
    gram = np.zeros((TERMS, TERMS))
    gram[rows.to_numpy(), columns.to_numpy()] = sums.to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    return (eigenvectors * (eigenvalues > 1e-9))[:, ::-1][:, :dimensions].copy()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``weights`` and ``label`` for the training sample. Sampling shuffles only ids."""
    valid_labels = labels.filter(col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = storage.materialize(
        matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    weights_udf = batches.make_text_udf(
        lambda batch: batches.as_lists(term_weights(batch).astype(np.float32)),
        "array<float>",
    )
    return storage.materialize(
        deduplicated.select(weights_udf("text").alias("weights"), "label")
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> KnnModel:
    """Train a model on at most ``max_examples`` documents, sampled by a hash of ``doc_id``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids
    with no matching document are ignored. Duplicate ids use the mean label and the maximum text.
    The data collected to the driver is bounded by ``max_examples`` and ``TERMS``.
    """
    examples = _sample_examples(docs, labels, max_examples)
    projection = _fit_latent_axes(examples, dimensions)

    @arrow_udf("array<double>")
    def project(weights: pa.Array) -> pa.Array:
        return batches.as_lists(
            _normalize_rows(batches.as_matrix(weights) @ projection)
        )

    vectors, example_labels = (
        examples.select(project("weights"), "label").toArrow().columns
    )
    return KnnModel(projection, batches.as_matrix(vectors), example_labels.to_numpy())


def _predict_knn(texts: pa.Array, model: KnnModel, neighbours: int) -> pa.Array:
    n = len(model.labels)
    if not n:
        return pa.array(np.full(len(texts), 0.5))
    scores = np.full(len(texts), model.labels.mean())
    vectors = _normalize_rows(term_weights(texts) @ model.projection)
    kth = max(n - neighbours, 0)
    for block in batches.slice_by_size(np.full(len(texts), n), MAX_BATCH_SIMILARITIES):
        similarity = vectors[block] @ model.vectors.T
        cutoff = np.partition(similarity, kth, axis=1)[:, [kth]]
        text_idx, example_idx = np.divmod(
            np.flatnonzero(
                similarity >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
            ),
            n,
        )
        weights = similarity[text_idx, example_idx]
        total_weight = np.bincount(text_idx, weights, len(similarity))
        weighted_sum = np.bincount(
            text_idx, weights * model.labels[example_idx], len(similarity)
        )
        np.divide(weighted_sum, total_weight, out=scores[block], where=total_weight > 0)
    return pa.array(scores.round(9))


def classify(
    docs: DataFrame,
    model: KnnModel,
    neighbours: int = NEIGHBOURS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, based only on each row's full ``text``.

    The score is the similarity-weighted mean label of the ``neighbours`` nearest examples,
    including ties. ``predicted`` is 1 if the score is at least ``threshold``. A text with no
    similar example, such as a null or empty one, gets the mean label, or 0.5 if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    score_udf = batches.make_text_udf(
        lambda texts: _predict_knn(
            texts, KnnModel(**broadcast_model.value), neighbours
        ),
        "double",
    )
    scored = corpus.nest_columns(docs, score=score_udf("text"))
    predicted = (col("score") >= threshold).cast("int")
    return corpus.unnest_columns(
        scored.withColumn("predicted", predicted), "score", "predicted"
    )
