"""Test the suffix automata against substring search and check accuracy on held-out documents."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.errors import TooLargeError
from cohortlens.llm import corpus, language_id, queries
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

LANGUAGES = list(SYLLABLES) * 30
ROWS = [(i, prose(i, 5 + 4 * i, lang), lang, "web") for i, lang in enumerate(LANGUAGES)]


def reference_phrase_count(text: str, reference: str) -> int:
    n_phrases, phrase = 0, "?"
    for char in text:
        phrase += char
        if phrase not in reference:
            n_phrases, phrase = n_phrases + 1, char
    return n_phrases


@given(st.text("abc", max_size=40), st.text("abc", max_size=6))
def test_suffix_automaton_accepts_exactly_the_substrings(reference, phrase):
    transitions = language_id.build_suffix_automaton(reference.encode())
    state = 0
    for symbol in phrase.encode():
        state = None if state is None else transitions[state].get(symbol)
    assert (state is not None) == (phrase in reference)
    assert len(transitions) <= max(2 * len(reference), 1)


def test_entropy_matches_greedy_parse_phrase_count(spark):
    def make_normalized_text(seed, n_words):
        return " ".join(
            word.strip(".,") for word in prose(seed, n_words).lower().split()
        )

    reference = make_normalized_text(0, 25)
    automata = language_id.train(documents(spark, [(0, reference, "en")]))
    texts = [
        reference,
        "zzz",
        *(make_normalized_text(seed, 20 * seed) for seed in range(1, 8)),
    ]
    for row in language_id.identify_language(
        documents(spark, enumerate(texts)), automata
    ).collect():
        blocks = [row.text[i : i + 256] for i in range(0, len(row.text), 256)]
        n_phrases = sum(reference_phrase_count(block, reference) for block in blocks)
        assert row.entropy == pytest.approx(n_phrases * math.log2(256) / len(row.text))


def test_classifies_unseen_mixed_and_edge_case_texts(
    spark, many_small_tasks, monkeypatch
):
    train_rows = ROWS[30:] + make_edge_case_rows(500) + [(900, "12 + 3", "maths", None)]
    automata = language_id.train(documents(spark, train_rows), reference_bytes=5000)
    assert all(
        4000 < size < 5500 for (size,) in collect_sorted(automata, "reference_bytes")
    )
    mixed_row = (99, f"{prose(1, 100, 'ru')} {prose(2, 600, 'en')}", "en", None)
    test_rows = [
        *ROWS[:30],
        mixed_row,
        (98, prose(3, 40, "ru").upper(), "ru", None),
        *train_rows[60:],
    ]
    docs = with_conflicting_columns(documents(spark, test_rows), "score", "found")
    predictions = language_id.identify_language(docs, automata).collect()
    assert len(predictions) == len(test_rows)
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.entropy) == ("und", 0, None)
        else:
            assert row.lang_pred in (
                [row.lang] if row.doc_id in range(100) else SYLLABLES
            )
            assert 0 < row.score <= 1 and row.found == "mine"
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(TooLargeError):
        language_id.identify_language(docs, automata)


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "xx"), (2, "same words", "aa")])
    predictions = language_id.identify_language(docs, language_id.train(docs))
    assert collect_sorted(predictions, "lang_pred", "score") == [("aa", 0.5)] * 2


def test_held_out_accuracy(spark, small_dir):
    labels = corpus.read_table(spark, small_dir, "documents").select("doc_id", "lang")
    predictions = queries.languages(spark, small_dir).join(labels, "doc_id").toPandas()
    assert (
        len(predictions) == labels.count() and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    automata = language_id.train(empty_df)
    assert language_id.identify_language(empty_df, automata).collect() == []
    assert (
        language_id.identify_language(documents(spark, ROWS[:1]), automata)
        .first()
        .lang_pred
        == "und"
    )
