"""Test the k-NN quality classifier against a reference implementation and on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import corpus, quality_classifier, queries
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, roc_auc, collect_sorted

LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}
ROWS = [
    (i, (prose if i % 4 else junk)(i, 20 + i), "en", "web") for i in range(160)
] + make_edge_case_rows(500)
LABEL_ROWS = [(i, int(i % 4 > 0)) for i in range(120)]
LABEL_ROWS += [
    (1, 1),
    (2, None),
    (3, 7),
    (None, 1),
    (999, 0),
    (500, 0),
    (550, 1),
    (550, 0),
]


def reference_knn_score(
    text: str | None, model: quality_classifier.KnnModel, neighbours: int
) -> float:
    vector = (
        quality_classifier.term_weights(pa.array([text], pa.string()))[0]
        @ model.projection
    )
    if not vector.any():
        return model.labels.mean()
    similarity = model.vectors @ vector / np.linalg.norm(vector)
    nearest = np.argsort(-similarity)[:neighbours]
    return np.average(model.labels[nearest], weights=similarity[nearest].clip(0))


def test_scores_match_reference_knn(spark, many_small_tasks):
    docs = with_conflicting_columns(documents(spark, ROWS), "score", "label", "weights")
    model = quality_classifier.train(docs, make_df(spark, LABELS_SCHEMA, LABEL_ROWS))
    assert sorted(model.labels) == [0] * 31 + [0.5] + [1] * 90
    scored = quality_classifier.classify(docs, model, neighbours=5).collect()
    assert len(scored) == len(ROWS)
    for row in scored:
        assert row.score == pytest.approx(
            reference_knn_score(row.text, model, 5), abs=1e-8
        )
        assert row.predicted == (row.score >= 0.7) and row.label == "mine"
        if row.doc_id in range(120, 160):
            assert row.predicted == (row.doc_id % 4 > 0)


def test_caps_training_sample_and_includes_tied_neighbours(spark):
    docs = documents(spark, [(i, "the same text") for i in range(30)])
    model = quality_classifier.train(
        docs, make_df(spark, LABELS_SCHEMA, LABEL_ROWS), max_examples=20
    )
    assert len(model.labels) == 20
    scores = (
        quality_classifier.classify(docs, model, neighbours=1)
        .select("score")
        .distinct()
    )
    assert collect_sorted(scores) == [(pytest.approx(model.labels.mean()),)]


def test_held_out_accuracy_without_label_leakage(spark, small_dir, folder):
    labels = corpus.read_table(spark, small_dir, "labels").toPandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    # Invert the held-out labels so that any leakage into training lowers the metrics.
    labels.assign(quality=abs(labels.quality - held_out)).to_parquet(
        f"{folder}/labels.parquet"
    )
    corpus.read_table(spark, small_dir, "documents").write.parquet(
        f"{folder}/documents.parquet"
    )
    scored = queries.quality_scores(spark, folder).toPandas().merge(labels[held_out])
    assert scored.held_out.all()
    assert roc_auc(scored.quality, scored.score) > 0.97
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_empty_inputs(spark):
    empty_df = documents(spark, [])
    model = quality_classifier.train(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert quality_classifier.classify(empty_df, model).collect() == []
    assert (
        quality_classifier.classify(documents(spark, ROWS[:1]), model).first().score
        == 0.5
    )
