"""Vectorised DC3 suffix array construction, using the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

_PADDING = 3


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be positive integers below 2**31."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    symbols = np.concatenate([symbols, np.zeros(_PADDING, np.int64)])
    base = int(symbols.max()) + 1
    pairs = symbols[:-1] * base + symbols[1:]
    if base * base * max(base, size + 2) >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return _merge_remaining(
        symbols,
        pairs,
        _sort_sample_suffixes(pairs[:-1] * base + symbols[2:], size),
        size,
    )


def _sort_sample_suffixes(triples: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples, recursing if ranks tie."""
    # The 1 modulo 3 positions end with a padded triple, a sentinel that stops comparisons crossing into the second group.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = triples[sample]
    order = np.argsort(triples)
    ranks = np.empty(len(sample), np.int64)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    if ranks[order[-1]] < len(sample):
        order = suffix_array(ranks)
    return sample[order]


def _merge_remaining(
    symbols: np.ndarray, pairs: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted sample.

    Advancing two compared suffixes by one or two symbols puts both in the sample, where their ranks are known.
    """
    ranks = np.zeros(size + _PADDING, np.int64)
    rank_base = len(sample) + 1
    ranks[sample] = np.arange(1, rank_base)
    sample = sample[sample < size]

    def symbol_rank_key(positions: np.ndarray) -> np.ndarray:
        return symbols[positions] * rank_base + ranks[1:][positions]

    def pair_rank_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * rank_base + ranks[2:][positions]

    remaining = 3 * np.argsort(symbol_rank_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    insertion_points = np.searchsorted(
        symbol_rank_key(sample[is_mod1]), symbol_rank_key(remaining)
    )
    insertion_points += np.searchsorted(
        pair_rank_key(sample[~is_mod1]), pair_rank_key(remaining)
    )
    return np.insert(sample, insertion_points, remaining)
