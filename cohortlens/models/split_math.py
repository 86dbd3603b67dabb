"""What a task does to grow trees: tally a block of binned rows per node, and choose the splits.

This module travels with the tasks, so executors need not install the package.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cohortlens.models.tree_math import take_unchecked

# A growing tree is an array of these. The children of a node are ``left`` and the node after it.
# A leaf is its own ``left`` and has a ``bin`` that no row exceeds.
NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("bin", "u1"), ("left", "i4"), ("cover", "f8"), ("sum", "f8")]
)
CODES = 256

# Near the root it is cheaper to put every split to all rows than to look up each row's own.
# The turns of this many levels leave room for the label in a byte.
TOP_LEVELS = 7

# This many inputs with two bins share a word per row, and only their set bits are counted.
MAX_FLAGS = 64

# The work arrays of this many rows stay in the CPU's cache.
ROWS_AT_ONCE = 16_000

# Gains this close, as a share of a node's weight, differ only by rounding.
GAIN_TOLERANCE = 1e-14

# How often a row is drawn for a tree is Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(16)])
_NUM_SAMPLING_BUCKETS = 1 << 16
_BUCKET_THRESHOLDS = np.searchsorted(
    (np.arange(_NUM_SAMPLING_BUCKETS) + 0.5) / _NUM_SAMPLING_BUCKETS,
    _POISSON_CDF,
    "right",
)
OUT_OF_BAG_BUCKETS = int(_BUCKET_THRESHOLDS[0])
DRAWS_BY_BUCKET = np.searchsorted(
    _BUCKET_THRESHOLDS, np.arange(_NUM_SAMPLING_BUCKETS), "right"
).astype(np.uint8)


def make_leaves(first: int, n: int) -> np.ndarray:
    """New leaves, numbered from ``first``."""
    nodes = np.zeros(n, NODE_DTYPE)
    nodes["bin"], nodes["left"] = CODES - 1, first + np.arange(n)
    return nodes


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest type that holds them."""
    return np.ascontiguousarray(counts, np.min_scalar_type(counts.max(initial=0)))


def draw_sampling_buckets(seed: Sequence[int], n_rows: int) -> np.ndarray:
    """For each row, one of 65,536 equally likely lots."""
    return (
        np.random.PCG64(seed).random_raw(math.ceil(n_rows / 4)).view(np.uint16)[:n_rows]
    )


def bootstrap_counts(seed: Sequence[int], n_rows: int) -> np.ndarray:
    """How often each row is drawn, as its lot decides."""
    lots = draw_sampling_buckets(seed, n_rows)
    draws = np.zeros(n_rows, np.uint8)
    for first in _BUCKET_THRESHOLDS[
        _BUCKET_THRESHOLDS < _NUM_SAMPLING_BUCKETS
    ].tolist():
        draws += (lots >= first).view(np.uint8)
    return draws


def candidates(seed: Sequence[int], n_nodes: int, n_features: int) -> np.ndarray:
    """For each node, the features that it may split on: a random root of their number."""
    lots = np.random.default_rng(seed).random((n_nodes, n_features))
    return np.argsort(lots, axis=1)[:, : math.ceil(math.sqrt(n_features))]


class _Places(NamedTuple):
    """Where a row's record has each input: its ``bit`` among the flags or 0, ``byte`` and ``mask``.

    A record is the word of flags, a byte for each other input, and at least one byte of zeros.
    """

    bit: np.ndarray
    byte: np.ndarray
    mask: np.ndarray
    zero_byte: int

    @classmethod
    def of(cls, n_bins: np.ndarray) -> "_Places":
        flags = np.flatnonzero(n_bins == 2)[:MAX_FLAGS]
        bit = np.zeros(len(n_bins), np.uint64)
        numbers = np.arange(len(flags), dtype=np.uint64)
        bit[flags] = 1 << numbers
        byte = 7 + np.cumsum(bit == 0)
        mask = np.full(len(bit), CODES - 1, np.uint8)
        byte[flags], mask[flags] = numbers // 8, 1 << numbers % 8
        return cls(bit, byte, mask, 8 + len(bit) - len(flags))


class Bitmaps(NamedTuple):
    """A block's bins in two compact forms, which all trees share.

    ``above`` has a line per input and bin, with a bit for each row that lies above that bin. An
    input's lines run from its ``first_line`` to the next one's. ``records`` has a line per row.
    """

    above: np.ndarray
    first_line: np.ndarray
    records: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, n_bins: np.ndarray) -> "Bitmaps":
        """The bitmaps of bins with a line per input."""
        above, places = [], _Places.of(n_bins)
        records = np.zeros((places.zero_byte // 8 * 8 + 8, bins.shape[1]), np.uint8)
        for line, width, bit, byte, mask in zip(
            bins, n_bins, places.bit, places.byte, places.mask
        ):
            above.append(
                np.packbits(line > np.arange(width, dtype=np.uint8)[:, None], axis=1)
            )
            records[byte] |= line * mask if bit else line
        return cls(np.concatenate(above), np.cumsum([0, *n_bins]), records.T.copy())

    def goes_right(self, nodes: np.ndarray) -> np.ndarray:
        """Per node, a bit for each row that its split would send to the right."""
        first = self.first_line[nodes["feature"]]
        end = self.first_line[nodes["feature"] + 1]
        return take_unchecked(self.above, np.minimum(first + nodes["bin"], end - 1))


def select_path_bits(ways: np.ndarray, taken: Sequence[np.ndarray]) -> np.ndarray:
    """From a bitmap per way, each row's bit in the way that it has ``taken``. Spoils ``ways``."""
    # Each earlier turn rules out half of the ways, until only the row's own is left.
    for turn in taken:
        ways, others = ways[: len(ways) // 2], ways[len(ways) // 2 :]
        others ^= ways
        others &= turn
        ways ^= others
    return ways[0].copy()


def traverse_top_levels(
    nodes: np.ndarray,
    depth: int,
    n_rows: int,
    goes_right: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's first turns as the bits of a number, and the node that each number leads to."""
    turns = np.zeros(n_rows, np.uint8)
    reached = np.zeros(1, np.intp)
    taken = []
    for _ in range(min(depth, TOP_LEVELS)):
        taken.append(select_path_bits(goes_right(nodes[reached]), taken))
        turns += turns
        turns += np.unpackbits(taken[-1], count=n_rows)
        left = nodes["left"][reached].astype(np.intp)
        reached = np.column_stack([left, left + (left != reached)]).ravel()
    return turns, reached


def _iter_sampled_rows(
    nodes: np.ndarray, depth: int, places: _Places, blocks: Iterable[tuple]
) -> Iterator[tuple[np.ndarray, ...]]:
    """In batches: a block's records, where the drawn ones start, their groups and their draws.

    A row's group is its node, plus the number of nodes if its label is 1.
    """
    twice = np.tile(nodes, 2)
    left = twice["left"] + np.repeat([0, len(nodes)], len(nodes))
    last_bin = twice["bin"].copy()
    byte = places.byte[twice["feature"]]
    mask = places.mask[twice["feature"]]
    for bitmaps, labels, draws in blocks:
        cells = bitmaps.records.ravel()
        drawn = np.flatnonzero(draws > 0)
        turns, reached = traverse_top_levels(
            nodes, depth, len(labels), bitmaps.goes_right
        )
        turns += turns + labels
        reached = (reached[:, None] + [0, len(nodes)]).ravel()
        for first in range(0, len(drawn), ROWS_AT_ONCE):
            rows = drawn[first : first + ROWS_AT_ONCE]
            start = rows * bitmaps.records.shape[1]
            group = take_unchecked(reached, take_unchecked(turns, rows))
            for _ in range(TOP_LEVELS, depth):
                own = take_unchecked(
                    cells, take_unchecked(byte, group) + start
                ) & take_unchecked(mask, group)
                group = take_unchecked(left, group) + (
                    own > take_unchecked(last_bin, group)
                )
            yield cells, start, group, take_unchecked(draws, rows).astype(np.int32)


def _accumulate_flag_counts(
    counts: np.ndarray,
    group: np.ndarray,
    flags: np.ndarray,
    wanted: np.ndarray,
    times: np.ndarray,
) -> None:
    """Count the set flags in their group's line: a cell per wanted flag, and a spare one."""
    start, flags = group * counts.shape[1], flags & wanted
    while len(flags):
        below = flags - 1
        flags &= below
        below ^= flags
        below &= wanted
        np.add.at(counts.ravel(), start + np.bitwise_count(below), times)
        (more,) = (flags != 0).nonzero()
        start, flags, wanted, times = (
            take_unchecked(own, more) for own in (start, flags, wanted, times)
        )


def class_counts(
    nodes: np.ndarray,
    depth: int,
    features: np.ndarray,
    n_bins: np.ndarray,
    blocks: Iterable[tuple[np.ndarray | Bitmaps, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Per class, the drawn rows in each bin of the candidate ``features`` of the newest nodes.

    A block holds its rows' bins, with a line per feature or already as ``Bitmaps``, their labels
    and how often each is drawn. Most candidates are indicators that few rows set, so a row is
    counted only for those that it sets, and their first bins get the rest.
    """
    places = _Places.of(n_bins)
    widths = n_bins[features]
    bits = places.bit[features]
    size = widths.sum()
    n_old = len(nodes) - len(features)
    starts = np.cumsum(widths).reshape(widths.shape) - widths

    def per_group(values: np.ndarray, in_old_leaf: int = 0) -> np.ndarray:
        old = np.full((*values.shape[1:], n_old), in_old_leaf, values.dtype)
        return np.ascontiguousarray(np.concatenate([old, values.T] * 2, axis=-1))

    # Candidates that are no flags are looked up in turn. A node without any looks up a zero, which
    # gives its total. Rows that have ended in an older leaf go to a spare cell at the end.
    in_turn = np.arange(len(features))[:, None], np.argsort(
        bits != 0, axis=1, kind="stable"
    )
    own_bytes = np.where(bits, places.zero_byte, places.byte[features])[in_turn]
    looked_up = per_group(own_bytes, places.zero_byte)
    is_needed = per_group(bits[in_turn] == 0)
    counts = np.zeros((2, size + 1), np.int32)
    first_cells = per_group(starts[in_turn], size)
    first_cells[:, len(nodes) :] += size + 1
    wanted = per_group(np.bitwise_or.reduce(bits, axis=1))
    flag_counts = np.zeros((2 * len(nodes), features.shape[1] + 1), np.int32)

    compact = (
        (
            Bitmaps.of(bins, n_bins) if isinstance(bins, np.ndarray) else bins,
            labels,
            draws,
        )
        for bins, labels, draws in blocks
    )
    for cells, start, group, times in _iter_sampled_rows(nodes, depth, places, compact):
        flags = take_unchecked(cells.view("<u8"), start >> 3)
        _accumulate_flag_counts(
            flag_counts, group, flags, take_unchecked(wanted, group), times
        )
        for turn, (byte, first_cell) in enumerate(zip(looked_up, first_cells)):
            if turn:
                (more,) = take_unchecked(is_needed[turn], group).nonzero()
                if not len(more):
                    break
                start = take_unchecked(start, more)
                group = take_unchecked(group, more)
                times = take_unchecked(times, more)
            where = take_unchecked(byte, group)
            cell = take_unchecked(first_cell, group)
            where += start
            cell += take_unchecked(cells, where)
            np.add.at(counts.ravel(), cell, times)

    totals = np.add.reduceat(counts[:, :size], starts.ravel(), axis=1).reshape(
        2, *starts.shape
    )
    node, flag = np.nonzero(bits)
    rank = np.bitwise_count((bits[node, flag] - 1) & wanted[n_old + node])
    are_set = flag_counts.reshape(2, len(nodes), -1)[:, n_old + node, rank]
    counts[:, starts[node, flag]] = totals.max(axis=2)[:, node] - are_set
    counts[:, starts[node, flag] + 1] = are_set
    return counts[:, :size]


def split_frontier_nodes(
    nodes: np.ndarray,
    features: np.ndarray,
    n_bins: np.ndarray,
    tallies: np.ndarray,
    class_weights: np.ndarray,
    unit: float,
    min_rows: int = 1,
) -> np.ndarray:
    """The tree after each of its newest nodes has taken its best split, if any gains something.

    ``tallies`` has whole numbers per bin: the rows of either class first, and last the weighted sum
    of the target in steps of ``unit``. The best split leaves the least squared error, which for a
    target of 0 or 1 is the least Gini impurity.
    """
    widths = n_bins[features].ravel()
    ends = np.cumsum(widths)
    starts = ends - widths
    whole = np.add.reduceat(tallies, starts, axis=1, dtype=np.int64)
    steps = tallies.astype(np.int64)
    steps[:, starts[1:]] -= whole[:, :-1]
    below = np.cumsum(steps, axis=1)
    sides = np.stack([below, np.repeat(whole, widths, axis=1) - below])
    cover = sides[:, 0] * class_weights[0] + sides[:, 1] * class_weights[1]
    sums = sides[:, -1] * unit
    with np.errstate(divide="ignore", invalid="ignore"):
        means = sums / cover
        shares = cover / cover.sum(axis=0)
        gain = shares[0] * shares[1] * (means[0] - means[1]) ** 2
    gain[(sides[:, 0] + sides[:, 1]).min(axis=0) < min_rows] = 0

    firsts = starts[:: features.shape[1]]
    most = np.maximum.reduceat(gain, firsts)
    enough = np.repeat(most - GAIN_TOLERANCE, np.diff(firsts, append=len(gain)))
    as_good = np.flatnonzero(gain >= enough)
    parents = np.flatnonzero(most > 2 * GAIN_TOLERANCE)
    best = as_good[np.searchsorted(as_good, firsts[parents])]
    candidate = np.searchsorted(ends, best, "right")

    nodes, children = nodes.copy(), make_leaves(len(nodes), 2 * len(best))
    children["cover"], children["sum"] = (
        cover[:, best].T.ravel(),
        sums[:, best].T.ravel(),
    )
    newest = nodes[-len(features) :]
    newest["cover"], newest["sum"] = cover[:, firsts].sum(axis=0), sums[:, firsts].sum(
        axis=0
    )
    newest["feature"][parents] = features.ravel()[candidate]
    newest["bin"][parents] = best - starts[candidate]
    newest["left"][parents] = children["left"][::2]
    return np.concatenate([nodes, children])
