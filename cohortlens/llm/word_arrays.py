"""Vectorized word operations on a batch of texts, using flat arrays instead of per-word objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from cohortlens.llm import batches

# SplitMix64 constants (all odd): the increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])


class Words:
    """Words in a batch of texts, as defined by ``corpus.WORD_PATTERN``, indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``
    and contains ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = batches.text_bytes(texts)
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        prev_in_word = np.append(False, self.in_word)
        next_in_word = np.append(self.in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = batches.sizes_to_offsets(self.ends - self.starts)
        return batches.binary_array(self.data[self.in_word], offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        sizes = self.ends - self.starts
        chunk_counts = (sizes + 7) // 8
        word_idx = batches.parent_indices(chunk_counts)
        chunk_offsets = 8 * batches.concat_ranges(0, chunk_counts)
        remaining = (sizes[word_idx] - chunk_offsets).astype(np.uint64)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = uint64_view[self.starts[word_idx] + chunk_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        sums = _prefix_sums(mix64(chunks + remaining * np.uint64(_GOLDEN)))
        return np.diff(sums[batches.sizes_to_offsets(chunk_counts)])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_GOLDEN, pow(_GOLDEN, -1, 1 << 64))
        )
        return _prefix_sums(self.hashes * powers), inverse_powers

    def phrase_hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the 64-bit rolling hash of the ``length``-word span at each index in ``start``."""
        sums, inverse_powers = self._polynomial
        return (sums[start + length] - sums[start]) * inverse_powers[start]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of each ``length``-word window in a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return batches.parent_indices(window_counts), batches.concat_ranges(
            self.first[:-1], window_counts
        )

    def covered(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by any of the given spans."""
        size = len(self.starts) + 1
        deltas = np.bincount(start, minlength=size) - np.bincount(
            start + length, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def in_repeated_window(self, length: int) -> np.ndarray:
        """Return a mask of the words in any ``length``-word window repeated within its text."""
        text_idx, start = self.windows(length)
        keys = self.phrase_hashes(start, length) + text_idx.astype(
            np.uint64
        ) * np.uint64(_FIRST)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return self.covered(start[counts[inverse] > 1], length)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(batches.sizes_to_offsets(word_values)[self.first])
