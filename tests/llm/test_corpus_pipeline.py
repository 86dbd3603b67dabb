"""Test that each stage's changes reach the packed sequences and clean documents are unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from cohortlens.sources import storage
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)

SHARED_PASSAGE = prose(777, 70)
CLEAN_DOCS = {i: prose(i + 10, 600 + i) for i in range(60)}
INJECTED_DOCS = {
    100: junk(1, 200),
    101: CLEAN_DOCS[3],
    102: CLEAN_DOCS[59] + " more",
    103: f"{prose(103, 200)}\n{SHARED_PASSAGE}",
    104: f"{SHARED_PASSAGE}\n{prose(104, 200)}",
    105: SHARED_PASSAGE,
}


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        (i, text, "en", f"source{i % 3}")
        for i, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    docs = documents(spark, rows + make_edge_case_rows(500))
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs = input_df = with_conflicting_columns(
        docs, "n_words", "n_removed", "kept", "copies", "size"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = storage.materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_drops_low_quality_and_duplicate_documents(outputs):
    filtered_ids = ids(outputs["quality_rules"])
    deduped_ids = ids(outputs["simhash_near_dedup"])
    assert set(filtered_ids) == {*CLEAN_DOCS, 101, 102, 103, 104, 105, 550, 551, None}
    assert filtered_ids - deduped_ids == Counter([101, 102, 550])


def test_keeps_repeated_passage_only_in_first_document(outputs):
    rows_by_id = {row.doc_id: row for row in outputs["substring_dedup"]}
    assert all(rows_by_id[i].text == text for i, text in CLEAN_DOCS.items())
    assert (rows_by_id[103].text, rows_by_id[104].text) == (
        INJECTED_DOCS[103],
        prose(104, 200),
    )
    assert 105 not in rows_by_id
    assert all(
        row.n_chars == len(row.text) and row.n_words == "mine"
        for row in rows_by_id.values()
    )


def test_packs_every_copy_from_source_mixing(outputs):
    assert set(Counter(row.text for row in outputs["source_mixing"]).values()) == {1, 2}
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row in outputs["source_mixing"]:
        expected_token_counts[row.doc_id] += len(reference_token_ids(row.text))
    for chunk in outputs["packing"]:
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == expected_token_counts


def test_empty_corpus_produces_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
