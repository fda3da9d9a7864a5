"""Edit distance algorithms for verifying candidate matches after filtering."""

import bisect
import collections
import math

import numpy as np

from ticketlake.llm.texts import TextBatch

_RESYNC_CHARS = 12
_COLUMNS_PER_CHECK = 16
_UNREACHABLE = 1 << 20


def within_edits(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. Cheap bounds resolve nearly every pair."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    prefix_len = _common_prefix_length(first, second)
    suffix_len = _common_prefix_length(
        first[prefix_len:][::-1], second[prefix_len:][::-1]
    )
    first = first[prefix_len : len(first) - suffix_len]
    second = second[prefix_len : len(second) - suffix_len]
    return (
        _greedy_edit_upper_bound(first, second, max_edits) <= max_edits
        or levenshtein(first, second, max_edits) <= max_edits
    )


def _common_prefix_length(first: str, second: str) -> int:
    return bisect.bisect(
        range(len(first)), False, key=lambda i: not second.startswith(first[: i + 1])
    )


def _greedy_edit_upper_bound(first: str, second: str, max_edits: int) -> int:
    """Compute an upper bound by greedily matching chunks of ``first`` in ``second`` and replacing the gaps."""
    edits = first_pos = second_pos = 0
    for start in range(0, len(first) - _RESYNC_CHARS + 1, _RESYNC_CHARS):
        gap_len = start - first_pos
        search_end = second_pos + 2 * (gap_len + _RESYNC_CHARS)
        match_pos = second.find(
            first[start : start + _RESYNC_CHARS], second_pos, search_end
        )
        if match_pos >= 0:
            if gap_len or match_pos > second_pos:
                edits += _differing_length(
                    first[first_pos:start], second[second_pos:match_pos]
                )
            first_pos = start + _RESYNC_CHARS
            second_pos = match_pos + _RESYNC_CHARS
        elif edits + gap_len > max_edits + 2 * _RESYNC_CHARS:
            break
    return edits + _differing_length(first[first_pos:], second[second_pos:])


def _differing_length(first: str, second: str) -> int:
    """Return the length of the longer string, excluding the common prefix and suffix."""
    min_len = min(len(first), len(second))
    prefix_len = 0
    suffix_len = 0
    while prefix_len < min_len and first[prefix_len] == second[prefix_len]:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len and first[~suffix_len] == second[~suffix_len]
    ):
        suffix_len += 1
    return max(len(first), len(second)) - prefix_len - suffix_len


def levenshtein(first: str, second: str, limit: float = math.inf) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Each column of the DP matrix is encoded as bit vectors of deltas: ``vp``/``vn`` mark positive/negative
    vertical deltas, ``hp``/``hn`` mark horizontal ones, and ``d0`` marks zero diagonal deltas.

    Values never decrease along the diagonal that ends in the final cell. If one exceeds ``limit``, that
    lower bound may be returned early instead of the exact distance.
    """
    match_masks: dict[str, int] = collections.defaultdict(int)
    for position, character in enumerate(first):
        match_masks[character] |= 1 << position
    column_mask = vp = (1 << len(first)) - 1
    vn = 0
    for column in range(0, len(second), _COLUMNS_PER_CHECK):
        if (row := column + len(first) - len(second)) >= 0:
            prefix_mask = (1 << row) - 1
            if (
                lower_bound := column
                + (vp & prefix_mask).bit_count()
                - (vn & prefix_mask).bit_count()
            ) > limit:
                return lower_bound
        for matches in map(
            match_masks.__getitem__, second[column : column + _COLUMNS_PER_CHECK]
        ):
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = (vn | column_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | column_mask ^ (d0 | hp)) & column_mask
            vn = hp & d0 & column_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def batch_within_edits(
    texts: TextBatch,
    text_indices: np.ndarray,
    candidates: TextBatch,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return whether each byte string in ``candidates`` is within its ``max_edits`` of the paired text.

    ``text_indices`` selects each candidate's text, which must be at least as long as the candidate.

    This vectorizes :func:`levenshtein` across all pairs, with 64 rows per machine word. Each word processes only
    the columns reachable within ``max_edits``, lagging one column behind the previous word to consume its carries.
    Appending the same padding to both strings of a pair does not change their distance.
    """
    length_diffs = texts.lengths[text_indices] - candidates.lengths
    n_columns = int(candidates.lengths.max())
    n_words = -(-(n_columns + int(length_diffs.max())) // 64)
    rows = _zero_pad(texts, 64 * n_words)
    columns = _zero_pad(candidates, n_columns)
    is_used = np.bincount(rows.ravel(), minlength=256) > 0
    n_codes = int(is_used.sum()) + 1
    codes = np.where(is_used, np.cumsum(is_used) - 1, n_codes - 1).astype(np.uint8)
    rows = codes[rows].reshape(-1, n_words, 64)
    columns = np.ascontiguousarray(codes[columns].T[::-1])
    mask_offsets = np.arange(n_words * len(rows)).reshape(n_words, -1) * n_codes
    match_masks = np.zeros(mask_offsets.size * n_codes, np.uint64)
    bits = np.tile(1 << np.arange(64, dtype=np.uint64), len(rows))
    for word, word_offsets in enumerate(mask_offsets):
        np.add.at(match_masks, (word_offsets[:, None] + rows[:, word]).ravel(), bits)
    mask_offsets = mask_offsets.take(text_indices, axis=1)

    word_indices = np.arange(n_words)
    band_margins = np.maximum(max_edits - length_diffs, 0) // 2
    start_steps = word_indices + np.maximum(
        64 * word_indices - (length_diffs + band_margins).max(), 0
    )
    end_steps = word_indices + np.minimum(
        64 * (word_indices + 1) + band_margins.max() + 1, n_columns
    )
    steps = np.arange(end_steps[-1])
    band_starts, band_ends = (
        np.searchsorted(bounds, steps, "right").tolist()
        for bounds in (end_steps, start_steps)
    )
    all_vn = np.zeros(mask_offsets.shape, np.uint64)
    all_vp = ~all_vn
    carries = np.zeros((2, n_words + 1, len(text_indices)), np.uint64)
    carries[0] = 1
    for step, (lo, hi) in enumerate(zip(band_starts, band_ends)):
        vp, vn, (hp_carry, hn_carry) = all_vp[lo:hi], all_vn[lo:hi], carries[:, lo:hi]
        column = n_columns - 1 - step
        matches = (
            match_masks.take(mask_offsets[lo:hi] + columns[column + lo : column + hi])
            | hn_carry
        )
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        shifted_hp = hp << 1 | hp_carry
        shifted_hn = hn << 1 | hn_carry
        hp_carry[0], hn_carry[0] = 1, 0
        np.right_shift(hp, 63, out=carries[0, lo + 1 : hi + 1])
        np.right_shift(hn, 63, out=carries[1, lo + 1 : hi + 1])
        np.bitwise_or(shifted_hn, ~(d0 | shifted_hp), out=vp)
        np.bitwise_and(shifted_hp, d0, out=vn)

    valid_row_masks = (
        1
        << np.clip(n_columns + length_diffs - 64 * word_indices[:, None], 0, 64).astype(
            np.uint64
        )
    ) - 1
    n_positive, n_negative = (
        np.bitwise_count(valid_row_masks & deltas).sum(0, np.int64)
        for deltas in (all_vp, all_vn)
    )
    return n_columns + n_positive - n_negative <= max_edits


def _zero_pad(texts: TextBatch, width: int) -> np.ndarray:
    """Return a matrix with one row per byte string, zero-padded to ``width``."""
    data = np.concatenate([texts.data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[texts.offsets[:-1]]
    return rows * (np.arange(width) < texts.lengths[:, None])


def banded_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the minimum banded edit distance between each row's pattern and any substring of its region.

    A pattern is the first ``lengths`` symbols of its row. Pattern position ``i`` may align with region positions
    ``i`` to ``i + w``, where ``w`` is the width of ``regions`` minus the width of ``patterns``. The alignment
    is vectorized across rows and advances one pattern position at a time.
    """
    band_width = regions.shape[1] - patterns.shape[1] + 1
    insertion_costs = np.arange(band_width, dtype=np.int32)
    costs = np.zeros((len(patterns), band_width + 1), np.int32)
    costs[:, -1] = _UNREACHABLE
    distances = np.zeros(len(patterns), np.int32)
    for position in range(patterns.shape[1]):
        mismatches = (
            regions[:, position : position + band_width] != patterns[:, position, None]
        )
        step_costs = np.minimum(costs[:, :-1] + mismatches, costs[:, 1:] + 1)
        costs[:, :-1] = (
            np.minimum.accumulate(step_costs - insertion_costs, axis=1)
            + insertion_costs
        )
        is_pattern_end = lengths == position + 1
        distances[is_pattern_end] = costs[is_pattern_end].min(axis=1)
    return distances
