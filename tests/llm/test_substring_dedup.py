"""Test substring deduplication against a brute-force comparison of all word windows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlens.llm import corpus, definitions, queries
from cohortlens.llm.recurring_passages import find_recurring_passages
from cohortlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    run_reference_sql,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import setting, collect_sorted


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in get_ngrams(split(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    result = []
    for doc_id, text, *_ in rows:
        words, removed = split(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed.update(range(i, i + window))
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        result.append(
            (doc_id, len(words), len(removed), remaining_words, sorted(removed))
        )
    return sort_rows(result)


def assert_matches_brute_force(spark, rows, window):
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            split(r.text),
            [i for s in r.removed for i in range(*s)],
        )
        for r in remove_repeated_passages(documents(spark, rows), window).collect()
    ]
    assert sort_rows(actual) == brute_force_dedup(rows, window)


def test_handles_duplicates_edits_and_shared_passages(spark):
    base, passage = split(prose(1, 900)), prose(2, 50)
    rows = [(5, " ".join(base)), (3, "\n\t".join(base[100:700])), (9, " ".join(base))]
    for doc_id in range(10, 40):
        edited = list(base)
        edited[random.Random(doc_id).randrange(300)] = "edit"
        rows.append((doc_id, " ".join(edited)))
    rows += [
        (40 + i, f"{prose(40 + i, i)} {passage} {prose(80 + i, 30)}") for i in range(20)
    ]
    rows += [
        (60, " ".join(split(passage)[:49])),
        (61, f"{prose(3, 60)} {prose(3, 60)}"),
    ]
    rows += [
        (None, passage),
        (-(2**63), "same " * 50),
        (2**63 - 1, prose(9003, 30_000)),
    ]
    rows += [(70, " ".join(base[:120])), (70, " ".join(["other"] * 71 + base[71:200]))]
    # Two rows with the same doc_id each contain half of a later document, at the same word offsets.
    full_doc = split(prose(4, 200))
    rows += [
        (80, " ".join(full_doc[:120])),
        (80, " ".join(["else"] * 71 + full_doc[71:])),
    ]
    rows += [(81, " ".join(full_doc))]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(100), 50)


def test_common_passage_fan_out_is_at_most_two_per_origin(spark):
    passage = prose(5, 60)
    rows = [(i, f"before{i} {passage} after{i}") for i in range(1500)]
    docs = documents(spark, rows).withColumns(
        {"key": col("doc_id"), "version": F.hash("text")}
    )
    matches = find_recurring_passages(docs, 50).collect()
    assert sorted(row.doc_id for row in matches) == list(range(1, 1500))
    assert all(
        row.origin_id < row.doc_id and row.wording == passage.encode()
        for row in matches
    )
    assert max(Counter(row.origin_id for row in matches).values()) <= 2


@pytest.mark.parametrize("window", [3, 12])
def test_overlapping_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(120))
    assert_matches_brute_force(
        spark, [(rng.randrange(90), text) for text in texts], window
    )


def test_preserves_whitespace_and_extra_columns_and_scans_text_once(spark, folder):
    rows = [(1, " a b c\n"), (2, "x\ty a  b\nc z\n\nend "), (3, None), (4, "a b c")]
    with_conflicting_columns(documents(spark, rows), "runs", "n_words").write.parquet(
        f"{folder}/docs"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduped_df = remove_repeated_passages(
            spark.read.parquet(f"{folder}/docs"), window=3
        )
        actual = sorted(deduped_df.collect())
    assert [row.text for row in actual] == [" a b c\n", "x\ty z\n\nend ", None, ""]
    assert [row.n_words for row in actual] == [3, 7, 0, 3]
    assert all(
        r.row == r.key == r.runs == r["a.b"] == "mine" and r.tags == {"k": 1}
        for r in actual
    )
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tiny_dir):
    docs = corpus.read_table(spark, tiny_dir, "documents")
    expected = run_reference_sql(definitions.REPEATED_PASSAGES, documents=docs)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert collect_sorted(queries.repeated_passages(spark, tiny_dir)) == expected
