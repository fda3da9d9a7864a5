"""Numpy building blocks for the work inside a task: hashing, and many short sequences laid end to end.

``offsets`` always has one entry more than there are sequences; sequence ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator

import numpy as np

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every input bit affects every output bit (SplitMix64)."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """``combine`` over every ``width`` consecutive values, by doubling. The last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """For each unsigned value, a hash of the ``width`` values from it on, reading zeros beyond the end."""
    bits = 8 * values.itemsize

    def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chained = left * (GOLDEN_RATIO >> (64 - bits))
        chained ^= chained >> (bits // 2)
        chained += right
        return chained

    return sliding_reduce(
        np.concatenate([values, np.zeros(width - 1, values.dtype)]), width, chain
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbours that are equal in all the keys."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of keys below 2**32, through numpy's much faster plain sort."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each sequence; zero for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    found = np.add.reduceat(values, offsets[filled])
    totals = np.zeros(len(offsets) - 1, found.dtype)
    totals[filled] = found
    return totals


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the half-open spans cover, in order. Spans that touch form one run."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def uncovered_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions, whether it lies outside all the spans."""
    borders = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(borders) - 1) % 2 == 0, np.diff(borders))


def bounded_groups(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of sequences with at most ``limit`` elements together; a longer sequence stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
            first + 1,
        )
        yield first, last
        first = last
