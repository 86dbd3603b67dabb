"""Test flat word arrays against the reference regex word splitter."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortlens.llm import batches
from cohortlens.llm.word_arrays import Words
from tests.llm.support import EDGE_CASE_TEXTS, split

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\x0b ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_splits_and_hashes_words(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_detects_repeated_windows_within_each_text(texts):
    expected = []
    for words in map(split, texts):
        bigrams = list(zip(words, words[1:]))
        repeated = {
            i for i, bigram in enumerate(bigrams) if Counter(bigrams)[bigram] > 1
        }
        expected += [bool({i - 1, i} & repeated) for i in range(len(words))]
    assert (
        Words(pa.array(texts, pa.string())).in_repeated_window(2).tolist() == expected
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_all_items_within_budget(sizes, budget):
    chunks = [
        sizes[span] for span in batches.slice_by_size(np.array(sizes, int), budget)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < budget for chunk in chunks)
