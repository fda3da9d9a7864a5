"""Benchmark contamination detection using a q-gram filter over diagonal bands (Rasmussen et al., 2006).

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at least
``m + 1 - q * (k + 1)`` q-grams with the matching text, and they lie on ``k + 1`` adjacent diagonals. Counting shared
q-grams in overlapping bands of diagonals therefore has no false negatives, and leaves few regions to align.

A passage starts at every character of a benchmark item. Consecutive passages are indexed and counted together as
one chunk of the item, called a *stretch*, and are checked individually only in the bands that pass the filter.
"""

import dataclasses
import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.alignment import banded_edit_distances
from ticketlake.llm.arrays import (
    bounded_groups,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_offsets,
    sliding_reduce,
    window_hashes,
)
from ticketlake.llm.corpus import checkpoint, replace_invalid_utf8, select_texts
from ticketlake.llm.texts import (
    SPACE,
    Normaliser,
    TextBatch,
    encode_code_points,
    iter_bounded_batches,
    decode_code_points,
)
from ticketlake.operators.joins import lookup_join

# Limits how much text is collected and broadcast. A larger benchmark is searched in multiple passes.
_CHARS_PER_PASS = 2 << 20
_SLOT_BITS = 22
_HITS_PER_STEP = 1 << 20
_REGIONS_PER_STEP = 1 << 10
_PORTION_BYTES = 1 << 20


@dataclasses.dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark text. Lengths are in characters of the normalised text.

    A passage is any window of ``passage_chars`` characters in an item, with leading and trailing spaces trimmed;
    a shorter item is a single passage. A match allows an edit distance of ``edit_percent`` of the passage length,
    reduced if necessary to guarantee ``q`` shared q-grams. Items shorter than ``min_chars`` never match, because
    such strings are too common to indicate contamination.
    """

    passage_chars: int = 100
    edit_percent: int = 10
    q: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in rising order"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.maximum(
            np.minimum(length * self.edit_percent // 100, (length + 1) // self.q - 2), 0
        )

    def min_shared(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)

    def stretch_starts(self, length: int) -> range:
        n_passages = (
            max(length - self.passage_chars, 0) + 1 if length >= self.min_chars else 0
        )
        return range(0, n_passages, self.passage_chars)

    @property
    def stretch_chars(self) -> int:
        """Maximum stretch length, covering every passage that starts in its first ``passage_chars`` characters."""
        return 2 * self.passage_chars - 1

    @property
    def band_bits(self) -> int:
        """Log2 of the band stride in diagonals. Bands are two strides wide, so any alignment fits within one."""
        return int(self.edit_budget(self.passage_chars)).bit_length()


class _QGramIndex(NamedTuple):
    """Encoded stretches and an inverted index from hash slot to the stretch and position of each q-gram."""

    stretch_ids: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    slot_offsets: np.ndarray
    stretches: np.ndarray
    positions: np.ndarray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain a passage from any ``benchmark`` item (``item_id``, ``text``).

    Both sides are lower-cased before comparison, with punctuation and whitespace collapsed to single spaces.

    Returns one row per document with ``doc_id``, ``contaminated``, the sorted ``item_ids``, ``n_passages``
    (distinct passages matched) and ``min_edits`` (edit distance of the closest match; null if uncontaminated).

    An empty ``docs`` table yields no rows. Null and empty texts on either side match nothing, as does an empty
    benchmark; long texts are not truncated. Tied items are all listed, duplicate items are listed once, and an
    item with a null id flags documents without appearing in ``item_ids``. Rows with a null ``doc_id`` are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """
    texts = select_texts(docs)
    stretches = checkpoint(_chunk_benchmark(benchmark, config))
    n_passes = stretches.count() * config.stretch_chars // _CHARS_PER_PASS + 1
    shards = (
        stretches.filter(f"pmod(xxhash64(text), {n_passes}) = {shard_id}")
        for shard_id in range(n_passes)
    )
    matches = functools.reduce(
        DataFrame.union, (_find_passages(texts, shard, config) for shard in shards)
    )

    item_matches = lookup_join(matches, stretches, ["stretch_id"], ["doc_id"], "inner")
    passage_hash_expr = (
        f"xxhash64(trim(substring(text, start + 1, {config.passage_chars})))"
    )
    match_summary = item_matches.groupBy("doc_id").agg(
        F.expr(
            "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
        F.expr(f"BIGINT(size(collect_set({passage_hash_expr}))) AS n_passages"),
        F.min("edits").alias("min_edits"),
    )
    return texts.join(match_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "min_edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(n_passages, 0) AS n_passages",
        "min_edits",
    )


def _chunk_benchmark(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Split the benchmark into distinct normalised stretches with ``stretch_id``, ``text`` and source ``item_ids``."""

    def chunk_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = Normaliser()
        for rows, text_batch in iter_bounded_batches(batches):
            stretches = [
                [
                    item[start : start + config.stretch_chars]
                    for start in config.stretch_starts(len(item))
                ]
                for item in decode_code_points(normalise(text_batch))
            ]
            yield pa.record_batch(
                {
                    "item_id": rows["item_id"],
                    "stretches": pa.array(stretches, pa.list_(pa.string())),
                }
            )

    items = replace_invalid_utf8(
        benchmark.selectExpr("item_id", "coalesce(STRING(text), '') AS text")
    )
    chunked_items = items.mapInArrow(
        chunk_items,
        items.selectExpr("item_id", "array(STRING(NULL)) AS stretches").schema,
    )
    stretches = chunked_items.selectExpr("item_id", "explode(stretches) AS text")
    distinct_stretches = stretches.groupBy("text").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return distinct_stretches.withColumn("stretch_id", F.monotonically_increasing_id())


def _find_passages(
    texts: DataFrame, stretches: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Broadcast an index of a bounded set of stretches and find their passages in one shuffle-free corpus scan."""
    index = _build_index(stretches.select("stretch_id", "text").toArrow(), config)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(tuple(index))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = Normaliser()
        index = _QGramIndex(*broadcast_index.value)
        is_occupied = np.diff(index.slot_offsets) > 0
        padding = config.stretch_chars + (4 << config.band_bits)
        region_width = config.stretch_chars + (2 << config.band_bits) - 1
        for rows, text_batch in iter_bounded_batches(batches, _PORTION_BYTES):
            code_points, doc_starts = _pad_texts(normalise(text_batch), padding)
            for stretch_indices, diagonals in _find_candidate_bands(
                code_points, index, is_occupied, config
            ):
                regions = sliding_window_view(code_points, region_width)[diagonals]
                patterns = index.patterns[stretch_indices]
                lengths = index.lengths[stretch_indices]
                band_indices, passage_starts, edits = _find_passages_in_bands(
                    patterns, lengths, regions, config
                )
                doc_indices = (
                    np.searchsorted(doc_starts, diagonals + region_width, "right") - 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(doc_indices[band_indices]),
                        "stretch_id": index.stretch_ids[stretch_indices[band_indices]],
                        "start": passage_starts,
                        "edits": edits,
                    }
                )

    matches = checkpoint(
        replace_invalid_utf8(texts).mapInArrow(
            search_partition, "doc_id long, stretch_id long, start long, edits int"
        )
    )
    broadcast_index.unpersist()
    return matches


def _qgram_slots(code_points: np.ndarray, q: int) -> np.ndarray:
    """Return the hash slot of the q-gram at each position. Collisions only inflate counts, so no match is lost."""
    return window_hashes(code_points, q) * 0x85EBCA6B >> (32 - _SLOT_BITS)


def _build_index(stretches: pa.Table, config: OverlapConfig) -> _QGramIndex:
    code_points = encode_code_points(stretches["text"].to_pylist())
    patterns = np.zeros((len(stretches), config.stretch_chars), np.uint32)
    patterns[
        sequence_indices(code_points.offsets), concat_ranges(0, code_points.lengths)
    ] = code_points.data
    n_qgrams = code_points.lengths - config.q + 1
    slots = _qgram_slots(code_points.data, config.q)[
        concat_ranges(code_points.offsets[:-1], n_qgrams)
    ]
    slot_order = np.argsort(slots)
    return _QGramIndex(
        stretches["stretch_id"].to_numpy(),
        patterns,
        code_points.lengths,
        lengths_to_offsets(np.bincount(slots, minlength=1 << _SLOT_BITS)).astype(
            np.int32
        ),
        sequence_indices(lengths_to_offsets(n_qgrams))[slot_order].astype(np.int32),
        concat_ranges(0, n_qgrams)[slot_order].astype(np.int32),
    )


def _pad_texts(texts: TextBatch, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad the texts so that no region spans two of them. Return the padded array and each text's start offset."""
    starts = texts.offsets + padding * np.arange(1, len(texts.offsets) + 1)
    code_points = np.zeros(starts[-1] + padding, np.uint32)
    for start, text in zip(starts.tolist(), np.split(texts.data, texts.offsets[1:-1])):
        code_points[start : start + len(text)] = text
    return code_points, starts[:-1]


def _find_candidate_bands(
    code_points: np.ndarray,
    index: _QGramIndex,
    is_occupied: np.ndarray,
    config: OverlapConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the stretch index and first diagonal of each band with enough shared q-grams, in bounded batches."""
    slots = _qgram_slots(code_points, config.q)
    text_positions = np.flatnonzero(is_occupied.take(slots) & (code_points != 0))
    slot_starts = index.slot_offsets[slots[text_positions]]
    n_hits = index.slot_offsets[slots[text_positions] + 1] - slot_starts
    # Trimming a leading and a trailing space can shorten a passage by up to two characters.
    trimmed_lengths = (
        np.minimum(index.lengths, config.passage_chars) - np.arange(3)[:, None]
    )
    min_hits = config.min_shared(trimmed_lengths).min(axis=0)
    for group_start, group_end in bounded_groups(
        lengths_to_offsets(n_hits), _HITS_PER_STEP
    ):
        # Groups overlap by the length of a match, so that all of its hits are counted in at least one group.
        group = slice(group_start, group_end + 2 * config.passage_chars)
        hits = concat_ranges(slot_starts[group], n_hits[group])
        diagonals = (
            np.repeat(text_positions[group], n_hits[group]) - index.positions[hits]
        )
        half_bands = np.sort(
            index.stretches[hits].astype(np.int64) << 32 | diagonals >> config.band_bits
        )
        boundaries = run_offsets(half_bands)
        half_bands = half_bands[boundaries[:-1]]
        counts = np.diff(boundaries)
        counts[:-1] += counts[1:] * (np.diff(half_bands) == 1)
        # Include the preceding band too: edits before an alignment's first q-gram may lie one half-band below its hits.
        bands = half_bands[counts >= min_hits[half_bands >> 32]]
        bands = np.union1d(bands, bands - 1)
        for start in range(0, len(bands), _REGIONS_PER_STEP):
            batch = bands[start : start + _REGIONS_PER_STEP]
            yield batch >> 32, (batch & 0xFFFFFFFF) << config.band_bits


def _find_passages_in_bands(
    patterns: np.ndarray,
    lengths: np.ndarray,
    regions: np.ndarray,
    config: OverlapConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match each row's stretch against its region. Return the row index, start and edit distance of each passage found."""
    passage_chars = config.passage_chars
    band_width = 2 << config.band_bits
    char_matches = (
        sliding_window_view(regions.T.copy(), band_width, axis=0).transpose(0, 2, 1)
        == patterns.T.copy()[:, None]
    )
    # The q-gram lemma also holds for a smaller q, which prunes more candidates.
    q = (config.q + 1) // 2
    cumulative_hits = np.pad(
        sliding_reduce(char_matches, q, np.logical_and).any(axis=1), ((1, 0), (0, 0))
    ).cumsum(axis=0)

    rows, starts = np.nonzero(
        np.arange(passage_chars) <= np.maximum(lengths - passage_chars, 0)[:, None]
    )
    ends = np.minimum(starts + passage_chars, lengths[rows])
    trimmed_starts = starts + (patterns[rows, starts] == SPACE)
    trimmed_lengths = ends - (patterns[rows, ends - 1] == SPACE) - trimmed_starts
    max_edits = config.edit_budget(trimmed_lengths)
    n_misses = (
        trimmed_lengths
        + 1
        - q
        - (
            cumulative_hits[trimmed_starts + trimmed_lengths + 1 - q, rows]
            - cumulative_hits[trimmed_starts, rows]
        )
    )
    is_candidate = (trimmed_lengths >= config.q) & (n_misses <= q * max_edits)

    edits = np.zeros(len(rows), np.int32)
    is_exact_match = sliding_reduce(char_matches, passage_chars, np.logical_and).any(
        axis=1
    )[starts, rows]
    to_align = np.flatnonzero(is_candidate & ~is_exact_match)
    passages = sliding_window_view(
        np.pad(patterns, ((0, 0), (0, 1))), passage_chars, axis=1
    )
    windows = sliding_window_view(
        np.pad(regions, ((0, 0), (0, 1))), passage_chars + band_width - 1, axis=1
    )
    for start in range(0, len(to_align), _REGIONS_PER_STEP):
        batch = to_align[start : start + _REGIONS_PER_STEP]
        edits[batch] = banded_edit_distances(
            passages[rows[batch], trimmed_starts[batch]],
            trimmed_lengths[batch],
            windows[rows[batch], trimmed_starts[batch]],
        )
    is_match = is_candidate & (edits <= max_edits)
    return rows[is_match], starts[is_match], edits[is_match]
