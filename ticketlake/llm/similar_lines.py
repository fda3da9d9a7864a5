"""Edit-similarity self-join of lines, using a pigeonhole segment filter (Pass-Join).

An edit changes at most one of a line's disjoint segments. Of any ``k + n`` segments, ``n`` therefore occur unchanged
in every line within ``k`` edits, each with no more edits on either side than it has segments there, which bounds
its position shift (Li et al., 2011). Indexing the rarest segments of the longer line gives no false negatives and
leaves few candidate pairs to verify.

Lines of similar length are joined in tiles of bounded size: each task indexes one block of lines (the build side)
and streams the others against it (the probe side). Once lines of similar length exceed one block, the number of
probes grows quadratically.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.alignment import batch_within_edits, within_edits
from ticketlake.llm.arrays import (
    bounded_groups,
    splitmix64,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
    segment_sums,
)
from ticketlake.llm.components import connected_components
from ticketlake.llm.corpus import checkpoint
from ticketlake.llm.texts import TextBatch, from_arrow, iter_bounded_batches
from ticketlake.scratch import delete_materialized

# A line's weight is its length plus this overhead, which bounds a tile's row count as well as its text size.
_LINE_OVERHEAD = 96
_BLOCK_WEIGHT, _BLOCKS_PER_TILE = 96 << 20, 8
_CHARS_PER_STEP = 1 << 17
_HITS_PER_STEP = 1 << 18
_PAIRS_PER_STEP = 1 << 10
# Alignments are buffered within each probe batch because they are much cheaper to run in bulk.
_CHARS_PER_PORTION = 1 << 23
_CHARS_PER_ALIGNMENT = 1 << 21
# With few pairs, aligning individually is faster. With many, batch alignment is faster than q-gram filtering.
_FEW_PAIRS, _MANY_PAIRS = 12, 128
# Lines in a length band share an index, and their lengths differ by less than this factor.
_BAND_RATIO = 1.4
_CROWDED_SLOT = 64
_HASH_MULTIPLIER = 0xBF58476D1CE4E5B9


def similar_components(lines: DataFrame, min_percent: int) -> DataFrame:
    """Return the :func:`connected_components` of ``lines``, which need ``id``, ``text`` and a positive ``length``.

    Two lines share an edge if their Levenshtein similarity, relative to the longer one, is at least ``min_percent``.
    Tiles are processed in waves. Each wave reads a range of lengths and shuffles at most about the size of ``lines``.
    """
    if min_percent <= 0:
        return connected_components(
            lines.selectExpr("id AS a").crossJoin(lines.selectExpr("min(id) AS b"))
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_tile_edges(batches, min_percent)

    edges = lines.selectExpr("id AS a", "id AS b").limit(0)
    wave_edges = []
    for tiles in _schedule_tile_waves(lines, min_percent):
        wave_edges.append(checkpoint(tiles.mapInArrow(find_edges, "a long, b long")))
        edges = edges.union(wave_edges[-1])
    components = connected_components(edges)
    delete_materialized(*wave_edges)
    return components


def _edit_budgets(lengths: np.ndarray, min_percent: int) -> np.ndarray:
    return lengths * (100 - min_percent) // 100


def _schedule_tile_waves(lines: DataFrame, min_percent: int) -> Iterator[DataFrame]:
    """Yield a DataFrame per wave, with one tile per partition and the build-side lines sorted first.

    Lines are ordered by length and split into blocks. A line is on the build side (``is_held``) in every tile of its
    own block, and on the probe side (``is_probe``) in one tile of each block that may contain a similar line of
    equal or greater length.
    """
    length_counts = lines.groupBy("length").count().toArrow().sort_by("length")
    if not len(length_counts):
        return
    lengths = length_counts["length"].to_numpy()
    weights = (lengths + _LINE_OVERHEAD) * length_counts["count"].to_numpy()
    ranks = lengths_to_offsets(weights)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    total_weight = int(ranks[-1])
    block_size = (
        total_weight
        // (cores * max(math.ceil(total_weight / (cores * _BLOCK_WEIGHT)), 2))
        + 1
    )
    min_lengths = lengths - _edit_budgets(lengths, min_percent)
    min_ranks = ranks[np.searchsorted(lengths, min_lengths)]
    min_blocks = min_ranks // block_size
    max_blocks = (
        ranks[np.searchsorted(min_lengths, lengths, "right")] - 1
    ) // block_size
    plan = pa.table(
        {
            "length": lengths,
            "rank": ranks[:-1],
            "weight": weights,
            "lowest": min_blocks,
            "highest": max_blocks,
        }
    )

    ranked = lines.join(F.broadcast(lines.sparkSession.createDataFrame(plan)), "length")
    ranked = ranked.withColumn(
        "home", F.expr(f"(rank + pmod(xxhash64(id), weight)) DIV {block_size}")
    )
    build_tiles_sql = f"transform(sequence(0L, (home - lowest) DIV {_BLOCKS_PER_TILE}), n -> struct(home AS block, n AS part))"
    probe_tiles_sql = f"transform(sequence(home, highest), n -> struct(n AS block, (n - home) DIV {_BLOCKS_PER_TILE} AS part))"
    replicated = ranked.selectExpr(
        "id",
        "length",
        "text",
        "home",
        f"inline(array_union({build_tiles_sql}, {probe_tiles_sql}))",
    )
    tiles = replicated.selectExpr(
        "* EXCEPT (home)",
        "block = home AS is_held",
        "block != home OR part = 0 AS is_probe",
    )

    starts = np.arange(0, total_weight, block_size)
    ends = np.minimum(starts + block_size, total_weight)
    min_length_idx = np.searchsorted(ranks, starts, "right") - 1
    max_length_idx = np.searchsorted(ranks, ends) - 1
    n_tiles = (
        starts // block_size - min_blocks[min_length_idx]
    ) // _BLOCKS_PER_TILE + 1
    for start, stop in _plan_wave_ranges(
        ends - min_ranks[min_length_idx] + (n_tiles - 1) * block_size,
        n_tiles,
        total_weight,
        cores,
    ):
        wave = tiles.filter(
            f"length BETWEEN {min_lengths[min_length_idx[start]]} AND {lengths[max_length_idx[stop - 1]]}"
        )
        wave = wave.filter(f"block BETWEEN {start} AND {stop - 1}")
        partition_id = F.expr(f"INT(part * {stop - start} + block - {start})")
        wave = wave.repartitionById(
            (stop - start) * int(n_tiles[start:stop].max()), partition_id
        )
        yield wave.drop("block", "part").sortWithinPartitions(
            F.desc("is_held"), "length"
        )


def _plan_wave_ranges(
    loads: np.ndarray, n_tiles: np.ndarray, limit: int, cores: int
) -> Iterator[tuple[int, int]]:
    """Yield block ranges with a load within ``limit``, trimmed so that a few trailing tiles do not leave cores idle."""
    start = 0
    loads = lengths_to_offsets(loads)
    n_tiles = lengths_to_offsets(n_tiles)
    while start < len(loads) - 1:
        stop = start + next(bounded_groups(loads[start:], limit))[1]
        aligned_stop = (
            int(
                np.searchsorted(
                    n_tiles,
                    n_tiles[stop] - (n_tiles[stop] - n_tiles[start]) % cores,
                    "right",
                )
            )
            - 1
        )
        if start < aligned_stop and stop < len(loads) - 1:
            stop = aligned_stop
        yield start, stop
        start = stop


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of one tile. Build-side lines must come first, and only they are kept in memory."""
    batches, build_side = iter(batches), []
    for batch in batches:
        if n_build := batch["is_held"].true_count:
            build_side.append(batch.slice(0, n_build))
        if n_build < len(batch):
            batches = itertools.chain([batch.slice(n_build)], batches)
            break
    if build_side:
        build_side = pa.Table.from_batches(build_side).combine_chunks()
        yield from _Tile(build_side, min_percent).links(batches).to_batches()


def _segment_widths(lengths: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Return widths that give each line more segments than edits, preferably 6 to 9 with a few extra segments."""
    return np.minimum(np.clip(lengths // (budgets + 3), 6, 9), lengths // (budgets + 1))


def _to_byte_symbols(texts: pa.Array) -> np.ndarray:
    """Map each character to its last UTF-8 byte. Collisions can only reduce edit distances."""
    data = from_arrow(texts).data
    return data[np.roll(data & 0xC0 != 0x80, -1)]


def _qgram_hashes(
    symbols: np.ndarray, width: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the q-gram (up to nine symbols) at each of ``starts``. Only the high bits are well mixed."""
    padded = np.concatenate([symbols, np.zeros(8, np.uint8)])
    # Shifting the multiplier makes the symbols beyond the width overflow out of the product.
    multiplier = (_HASH_MULTIPLIER << 8 * max(8 - width, 0)) % (1 << 64)
    hashes = np.ndarray(len(symbols), "<u8", padded, strides=1)[starts] * multiplier
    if width > 8:
        hashes ^= padded[8:][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


class _SortedLines:
    """A batch of lines sorted by length."""

    def __init__(self, rows: pa.RecordBatch):
        if (np.diff(rows["length"]) < 0).any():
            rows = rows.sort_by("length")
        self.rows, self.texts = rows, rows["text"]
        self.ids = rows["id"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        self._letter_pairs = np.zeros((len(rows), 256), np.uint8)
        self._is_counted = np.zeros(len(rows), bool)

    def symbols(self, line_idx: np.ndarray) -> TextBatch:
        return TextBatch(
            _to_byte_symbols(self.texts.take(line_idx)),
            lengths_to_offsets(self.lengths[line_idx]),
        )

    def letter_pairs(self, line_idx: np.ndarray) -> np.ndarray:
        """Return a 256-bin character bigram histogram for each given line. An edit removes at most two bigrams.

        Histograms are computed lazily and cached. Counts saturate at 255, which can only reduce differences.
        """
        uncached = np.unique(line_idx[~self._is_counted[line_idx]])
        for start, stop in bounded_groups(
            lengths_to_offsets(self.lengths[uncached]), _CHARS_PER_STEP
        ):
            batch_idx = uncached[start:stop]
            bins = (
                _qgram_hashes(_to_byte_symbols(self.texts.take(batch_idx)), 2) >> 56
            ).view(np.int64)
            bins |= np.repeat(np.arange(len(batch_idx)) << 8, self.lengths[batch_idx])
            counts = np.bincount(bins, minlength=len(batch_idx) << 8)
            counts[bins[np.cumsum(self.lengths[batch_idx]) - 1]] -= 1
            self._letter_pairs[batch_idx] = np.minimum(counts, 255).reshape(-1, 256)
        self._is_counted[uncached] = True
        return self._letter_pairs.take(line_idx, axis=0)

    def placed_grams(
        self,
        line_idx: np.ndarray,
        width: int,
        shifts: np.ndarray | int,
        position_bits: int,
    ) -> np.ndarray:
        """Return sorted positional q-gram keys, packed from high to low bits as line number, hash and position."""
        line_bits = len(line_idx).bit_length()
        lengths = self.lengths[line_idx]
        hashes = (
            _qgram_hashes(_to_byte_symbols(self.texts.take(line_idx)), width)
            >> (1 + line_bits + position_bits)
            << position_bits
        )
        return np.sort(
            hashes.view(np.int64)
            + concat_ranges(
                (np.arange(len(line_idx)) << 63 - line_bits) + shifts, lengths
            )
        )


class _SegmentIndex:
    """An inverted index of the rarest segments of the lines in one length band.

    A segment's hash selects a word of the table and its position selects one of that word's 32 slots, so a single
    lookup covers any range of positions. Each slot's posting list is a contiguous run of ``lines``. A word stores
    a bitmap of its non-empty slots and the number of posting lists that precede them.
    """

    def __init__(self, tile: "_Tile", band: slice):
        self.lengths, self.budgets = lengths, budgets = (
            tile.held.lengths[band],
            tile.budgets[band],
        )
        self.band, self.shortest = band, lengths - budgets
        self.reach = [self.shortest[0], lengths[-1] + 1]
        self.width = int(_segment_widths(lengths, budgets).min())
        self.needed = np.minimum(
            (lengths // self.width - budgets + 1) // 2, 2 + budgets // 32
        )
        self.needs_several = bool(self.needed.min() > 1)
        self.zones = (
            np.arange(n_segments := lengths[-1] // self.width) * 32 // n_segments
        )
        self.word_bits = min(max(int(lengths.sum()).bit_length() - 4, 1), 26)

        entries = self._entries(tile.held.texts[band], lengths, budgets)
        entries.sort()
        self.lines = np.empty(len(entries), np.uint32)
        self.offsets = np.empty(len(entries) + 1, np.int32)
        self.table = np.zeros(1 << self.word_bits, np.int64)
        n_entries = n_lists = 0
        split_points = np.searchsorted(entries, entries[::_HITS_PER_STEP] >> 32 << 32)
        for batch in np.split(entries, np.unique(split_points)[1:]):
            batch = batch[run_offsets(batch)[:-1]]
            starts = run_offsets(batch >> 32)[:-1]
            slots = batch[starts] >> 32
            np.add.at(self.table, slots >> 5, 1 << (slots & 31))
            self.lines[n_entries:][: len(batch)] = batch & 0xFFFFFFFF
            self.offsets[n_lists:][: len(starts)] = n_entries + starts
            n_entries = n_entries + len(batch)
            n_lists = n_lists + len(starts)
        del entries, batch
        self.offsets[n_lists] = n_entries
        self.table.view("<i4")[3::2] = np.bitwise_count(self.table[:-1]).cumsum(
            dtype=np.int32
        )

        self.crowded = np.flatnonzero(
            np.diff(self.offsets[: n_lists + 1]) >= _CROWDED_SLOT
        )
        self.crowds = self.offsets[self.crowded + 1] - self.offsets[self.crowded]
        self.leaders, self.outsiders = (
            np.zeros(len(self.crowded), np.int64),
            self.crowds.copy(),
        )
        self.reads_left = 16 * int(self.crowds.sum())

    def _entries(
        self, texts: pa.Array, lengths: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Return an entry per selected segment, with the slot in the high 32 bits and the line in the low 32."""
        counts = lengths // self.width
        n_selected = budgets + self.needed
        batches = [
            slice(*batch)
            for batch in bounded_groups(lengths_to_offsets(lengths), _CHARS_PER_STEP)
        ]
        segment_offsets = lengths_to_offsets(counts)
        frequencies = np.zeros(1 << self.word_bits, np.int32)
        words = np.empty(segment_offsets[-1], np.int32)
        for batch in batches:
            starts = np.repeat(
                lengths_to_offsets(lengths[batch])[:-1], counts[batch]
            ) + self.width * concat_ranges(0, counts[batch])
            words[segment_offsets[batch.start] : segment_offsets[batch.stop]] = (
                batch_words
            ) = self._words(texts[batch], starts)
            np.add.at(frequencies, batch_words, np.int32(1))

        entries = np.empty(n_selected.sum(), np.int64)
        n_written = 0
        for batch in batches:
            batch_words = words[
                segment_offsets[batch.start] : segment_offsets[batch.stop]
            ].astype(np.int64)
            offsets = lengths_to_offsets(counts[batch])
            line_idx = sequence_indices(offsets)
            by_frequency = stable_argsort(
                line_idx << 14 | np.minimum(frequencies.take(batch_words), 0x3FFF)
            )
            selected = by_frequency[concat_ranges(offsets[:-1], n_selected[batch])]
            line_idx = line_idx[selected]
            slots = (
                batch_words[selected] << 5 | self.zones[selected - offsets[line_idx]]
            )
            entries[n_written:][: len(slots)] = slots << 32 | line_idx + batch.start
            n_written += len(slots)
        return entries

    def find(
        self, texts: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first posting list and number of lists for each q-gram that may match a segment."""
        position_masks = self._zone_masks(lengths[0], lengths[-1])
        length_offsets = run_offsets(lengths)
        length_counts = zip(
            lengths[length_offsets[:-1]].tolist(), np.diff(length_offsets).tolist()
        )
        masks = np.frombuffer(
            b"".join(
                position_masks[:length].tobytes() * count
                for length, count in length_counts
            ),
            np.uint32,
        )
        words = self.table.take(self._words(texts))
        positions = np.flatnonzero(words.astype(np.uint32) & masks != 0)
        words = words.take(positions)
        masks = masks.take(positions)
        bitmaps = words.astype(np.uint32)
        list_idx = (words >> 32) + np.bitwise_count(bitmaps & ~masks & masks - 1)
        return (
            sequence_indices(np.searchsorted(positions, lengths_to_offsets(lengths))),
            list_idx,
            np.bitwise_count(bitmaps & masks),
        )

    def reads(
        self, probe_idx: np.ndarray, list_idx: np.ndarray, n_lists: np.ndarray | int
    ) -> np.ndarray:
        """Return the posting ranges to scan as three rows: probe index, first entry and entry count."""
        starts, ends = self.offsets.take(
            np.column_stack([list_idx, list_idx + n_lists])
        ).T
        return np.stack([probe_idx, starts, ends - starts])

    def _zone_masks(self, min_length: int, max_length: int) -> np.ndarray:
        """Return, for each position in probes of these lengths, a bitmask of the slots whose segments may match there.

        Shifting a segment by ``n`` takes ``n`` edits before it, and the edits after it must cover the remaining
        length difference.
        """
        last = np.searchsorted(self.shortest, max_length, "right") - 1
        length = self.lengths[last]
        budget = self.budgets[last]
        min_diff = max(self.lengths[0] - max_length, 0)
        max_diff = min(length - min_length, budget)
        segment_idx = np.arange(length // self.width)
        left_shift = np.minimum(
            np.minimum(segment_idx, segment_idx[::-1] + max_diff),
            (budget + max_diff) // 2,
        )
        right_shift = np.minimum(
            np.minimum(segment_idx, segment_idx[::-1] - min_diff),
            (budget - min_diff) // 2,
        )
        range_starts = np.searchsorted(
            self.width * segment_idx + right_shift, np.arange(max_length)
        )
        range_ends = np.searchsorted(
            self.width * segment_idx - left_shift, np.arange(max_length), "right"
        )
        bits = 1 << self.zones[segment_idx]
        return (
            np.append(-bits, 0)[range_starts] & np.append(0, 2 * bits - 1)[range_ends]
        ).astype(np.uint32)

    def regroup(self, components: np.ndarray) -> None:
        """Pick a representative for each hot posting list and move entries from other components to the front.

        The representative belongs to the list's majority component, if there is one.
        """
        for start, stop in bounded_groups(
            lengths_to_offsets(self.crowds), _HITS_PER_STEP
        ):
            offsets = lengths_to_offsets(self.crowds[start:stop])
            entries = concat_ranges(
                self.offsets[self.crowded[start:stop]], np.diff(offsets)
            )
            list_idx = sequence_indices(offsets)
            entry_components = components[self.band][self.lines[entries]]
            representatives = (
                np.sort(list_idx << 32 | entry_components)[
                    (offsets[:-1] + offsets[1:]) // 2
                ]
                & 0xFFFFFFFF
            )
            same_component = entry_components == representatives[list_idx]
            self.lines[entries] = self.lines[
                entries[stable_argsort(2 * list_idx + same_component)]
            ]
            self.leaders[start:stop] = representatives
            self.outsiders[start:stop] = np.bincount(
                list_idx[~same_component], minlength=stop - start
            )
        self.reads_left = 16 * int(self.crowds.sum())

    def _words(
        self, texts: pa.Array, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        hashes = _qgram_hashes(_to_byte_symbols(texts), self.width, starts)
        hashes >>= 64 - self.word_bits
        return hashes.view(np.int64)


class _Tile:
    """A tile's build-side lines (``held``) and their connected components, updated as edges are found.

    A probe's anchor is the index of a build-side line in its component. Unmatched probes use the sentinel
    ``adrift``, one past the last index.
    """

    def __init__(self, rows: pa.Table, min_percent: int):
        self.held = _SortedLines(*rows.combine_chunks().to_batches())
        pa.default_memory_pool().release_unused()
        self.budgets = _edit_budgets(self.held.lengths, min_percent)
        self.adrift = len(rows)
        self.components = np.arange(len(rows) + 1, dtype=np.int32)
        self.members: dict[int, list[int]] = {}
        band_offsets = run_offsets(
            np.log(self.held.lengths[-1] / self.held.lengths) // math.log(_BAND_RATIO)
        )
        self.bands = [
            _SegmentIndex(self, slice(*band))
            for band in itertools.pairwise(band_offsets.tolist())
        ]

    def links(self, probe_batches: Iterable[pa.RecordBatch] = ()) -> pa.Table:
        """Return spanning edges ``(a, b)`` connecting each probe to all similar build-side lines at least as long.

        The probes are the build-side lines flagged ``is_probe`` and all rows of ``probe_batches``.
        """
        build_side = self.held
        self_probe_idx = np.flatnonzero(build_side.rows["is_probe"])
        for start, stop in bounded_groups(
            lengths_to_offsets(build_side.lengths[self_probe_idx] + _LINE_OVERHEAD),
            _CHARS_PER_PORTION,
        ):
            batch_idx = self_probe_idx[start:stop]
            self._probe(
                _SortedLines(build_side.rows.take(batch_idx)), batch_idx, batch_idx + 1
            )
        ids = [build_side.ids]
        matched_anchors = [np.arange(self.adrift)]
        for rows, _ in iter_bounded_batches(probe_batches, _CHARS_PER_PORTION):
            probes = _SortedLines(rows)
            anchors = np.full(len(rows), self.adrift)
            self._probe(
                probes, anchors, np.searchsorted(build_side.lengths, probes.lengths)
            )
            ids.append(probes.ids[anchors != self.adrift])
            matched_anchors.append(anchors[anchors != self.adrift])
        a = np.concatenate(ids)
        b = build_side.ids[self.components[np.concatenate(matched_anchors)]]
        return pa.table({"a": a, "b": b}).filter(a != b)

    def _probe(
        self, probes: _SortedLines, anchors: np.ndarray, min_build_idx: np.ndarray
    ) -> None:
        """Connect each probe to the similar build-side lines at or after its ``min_build_idx``."""
        for index in self.bands:
            selected = np.arange(*np.searchsorted(probes.lengths, index.reach))
            deferred = []
            self._verify(
                probes,
                anchors,
                min_build_idx,
                self._candidates(probes, selected, anchors, index, deferred),
            )
            self._verify(
                probes,
                anchors,
                min_build_idx,
                self._candidates(probes, np.array(deferred, int), anchors, index),
            )

    def _candidates(
        self,
        probes: _SortedLines,
        selected: np.ndarray,
        anchors: np.ndarray,
        index: _SegmentIndex,
        deferred: list | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of pairs sharing enough segments: a row of ``selected`` probes and one of build lines.

        If ``deferred`` is given, probes with many entries to scan in hot slots are appended to it and paired with
        only one line per hot slot. This usually connects a probe to its near-duplicate cluster, so in slots that
        the cluster represents, the second pass only needs to scan entries from other components.
        """
        for start, stop in bounded_groups(
            lengths_to_offsets(probes.lengths[selected]), _CHARS_PER_STEP
        ):
            batch_idx = selected[start:stop]
            probe_idx, list_idx, n_lists = index.find(
                probes.texts.take(batch_idx), probes.lengths[batch_idx]
            )
            short_scans = index.reads(probe_idx, list_idx, n_lists)
            long_scan_idx = np.flatnonzero(short_scans[2] >= _CROWDED_SLOT)
            short_scans[2, long_scan_idx] = 0
            list_idx = concat_ranges(list_idx[long_scan_idx], n_lists[long_scan_idx])
            probe_idx, starts, counts = slot_scans = index.reads(
                np.repeat(probe_idx[long_scan_idx], n_lists[long_scan_idx]), list_idx, 1
            )

            # A probe scans a hot slot at most twice. Further occurrences count as hits for all of its candidates.
            hot_scans = np.flatnonzero(counts >= _CROWDED_SLOT)
            by_list = hot_scans[stable_argsort(list_idx[hot_scans])]
            repeats = by_list[2:][
                (list_idx[by_list[2:]] == list_idx[by_list[:-2]])
                & (probe_idx[by_list[2:]] == probe_idx[by_list[:-2]])
            ]
            counts[repeats] = 0
            assumed_hits = np.bincount(probe_idx[repeats], minlength=len(batch_idx))
            hot_scans = hot_scans[counts[hot_scans] > 0]
            scan_costs = np.bincount(
                probe_idx[hot_scans], counts[hot_scans], minlength=len(batch_idx)
            )
            is_expensive = (
                scan_costs > _CROWDED_SLOT * probes.lengths[batch_idx] // index.width
            )
            if deferred is not None and is_expensive.any():
                deferred += batch_idx[is_expensive].tolist()
                deferred_scans = hot_scans[is_expensive[probe_idx[hot_scans]]]
                hot_scans = hot_scans[~is_expensive[probe_idx[hot_scans]]]
                starts[deferred_scans] += counts[deferred_scans] - 1
                short_scans[2, is_expensive[short_scans[0]]] = counts[
                    is_expensive[probe_idx]
                ] = 0
                counts[deferred_scans] = 1

            hot_slots = np.searchsorted(index.crowded, list_idx[hot_scans])
            short_offsets, slot_offsets = (
                np.searchsorted(indices, np.arange(len(batch_idx) + 1))
                for indices in (short_scans[0], probe_idx)
            )
            hit_counts = segment_sums(short_scans[2], short_offsets) + segment_sums(
                counts, slot_offsets
            )
            for low, high in bounded_groups(
                lengths_to_offsets(hit_counts), _HITS_PER_STEP
            ):
                if index.reads_left < 0:
                    index.regroup(self.components)
                hot_range = slice(
                    *np.searchsorted(hot_scans, slot_offsets[[low, high]])
                )
                indices, slots = hot_scans[hot_range], hot_slots[hot_range]
                same_component = (
                    self.components[index.leaders[slots]]
                    == self.components[anchors[batch_idx[probe_idx[indices]]]]
                )
                counts[indices[same_component]] = index.outsiders[slots[same_component]]
                index.reads_left -= int(counts[indices].sum())
                scans = [
                    short_scans[:, short_offsets[low] : short_offsets[high]],
                    slot_scans[:, slot_offsets[low] : slot_offsets[high]],
                ]
                pair_probe_idx, pair_build_idx = self._pairs(
                    index, assumed_hits, *np.hstack(scans)
                )
                yield np.stack([batch_idx[pair_probe_idx], pair_build_idx])

    def _pairs(
        self,
        index: _SegmentIndex,
        assumed_hits: np.ndarray,
        scan_probe_idx: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and build indices of pairs with enough hits in the given ranges, by descending hit count."""
        n_build = len(index.needed)
        offsets = run_offsets(scan_probe_idx)
        pair_keys = (scan_probe_idx[offsets[:-1]] * n_build).astype(
            np.uint32 if len(assumed_hits) * n_build < 1 << 32 else np.int64
        )
        pair_keys = np.repeat(pair_keys, segment_sums(counts, offsets))
        pair_keys += index.lines.take(concat_ranges(starts, counts))
        pair_keys.sort()
        if index.needs_several:
            pair_keys = pair_keys[1:][pair_keys[1:] == pair_keys[:-1]]
        offsets = run_offsets(pair_keys)
        probe_idx, build_idx = np.divmod(
            pair_keys[offsets[:-1]].astype(np.int64), n_build
        )
        hits = np.diff(offsets) + index.needs_several
        candidates = np.flatnonzero(
            hits + assumed_hits[probe_idx] >= index.needed[build_idx]
        )
        candidates = candidates[np.argsort(-hits[candidates])]
        return probe_idx[candidates], build_idx[candidates] + index.band.start

    def _verify(
        self,
        probes: _SortedLines,
        anchors: np.ndarray,
        min_build_idx: np.ndarray,
        candidate_batches: Iterable[np.ndarray],
    ) -> None:
        """Verify candidate pairs and connect the matches, buffering until there are enough for batch alignment."""
        pending, n_chars = [], 0
        for pairs in candidate_batches:
            pending.append(
                self._close(
                    probes,
                    self._apart(anchors, pairs[:, pairs[1] >= min_build_idx[pairs[0]]]),
                )
            )
            n_chars += self.held.lengths[pending[-1][1]].sum()
            if n_chars >= _CHARS_PER_ALIGNMENT // 2:
                self._settle(probes, anchors, np.hstack(pending))
                pending, n_chars = [], 0
        if n_chars:
            self._settle(probes, anchors, np.hstack(pending))

    def _apart(self, anchors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return pairs[:, self.components[anchors[pairs[0]]] != self.components[pairs[1]]]

    def _close(self, probes: _SortedLines, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the length and bigram count filters."""
        pairs = pairs[
            :,
            self.held.lengths[pairs[1]] - probes.lengths[pairs[0]]
            <= self.budgets[pairs[1]],
        ]
        keep_mask = np.zeros(pairs.shape[1], bool)
        for start in range(0, len(keep_mask), _PAIRS_PER_STEP):
            probe_idx, build_idx = pairs[:, start : start + _PAIRS_PER_STEP]
            missing_bigrams = self.held.letter_pairs(build_idx)
            missing_bigrams -= np.minimum(
                missing_bigrams, probes.letter_pairs(probe_idx)
            )
            keep_mask[start:][: len(missing_bigrams)] = (
                missing_bigrams.sum(axis=1, dtype=np.uint16)
                <= 2 * self.budgets[build_idx]
            )
        return pairs[:, keep_mask]

    def _keep_enough_grams(
        self, probes: _SortedLines, probe_idx: np.ndarray, build_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that pass the positional q-gram filter.

        An edit only changes the q-grams that overlap it, so a similar probe must contain enough of the build-side
        line's q-grams at nearby positions.
        """
        keep_mask = np.zeros(len(build_idx), bool)
        for start, stop in bounded_groups(
            lengths_to_offsets(self.held.lengths[build_idx]), _CHARS_PER_STEP
        ):
            probe_batch = probe_idx[start:stop]
            build_batch = build_idx[start:stop]
            lengths = self.held.lengths[build_batch]
            budgets = self.budgets[build_batch]
            # Larger allowed shifts need wider q-grams to avoid chance matches.
            width = min(max(int(budgets.max()).bit_length() // 2 + 1, 3), 8)
            position_bits = int(2 * lengths.max()).bit_length()
            build_grams = self.held.placed_grams(build_batch, width, 0, position_bits)
            probe_grams = probes.placed_grams(
                probe_batch,
                width,
                (budgets + lengths - probes.lengths[probe_batch]) // 2,
                position_bits,
            )
            shifts = (
                probe_grams.take(np.searchsorted(probe_grams, build_grams), mode="clip")
                - build_grams
            )
            is_missing = (shifts < 0) | (shifts > np.repeat(budgets, lengths))
            keep_mask[start:stop] = segment_sums(
                is_missing, lengths_to_offsets(lengths)
            ) < width * (budgets + 1)
        return keep_mask

    def _settle(
        self, probes: _SortedLines, anchors: np.ndarray, pairs: np.ndarray
    ) -> None:
        """Verify buffered pairs and connect the matches.

        When probes have many candidates, the first of each is verified up front, which may make the rest redundant.
        """
        first_pair_idx = np.unique(pairs[0], return_index=True)[1]
        rounds = (
            [pairs[:, first_pair_idx], np.delete(pairs, first_pair_idx, 1)]
            if pairs.shape[1] > 8 * len(first_pair_idx)
            else [pairs]
        )
        for candidates in rounds:
            candidates = self._apart(anchors, candidates)
            for start, stop in bounded_groups(
                lengths_to_offsets(self.held.lengths[candidates[1]]),
                _CHARS_PER_ALIGNMENT,
            ):
                self._join_similar(
                    probes, anchors, self._apart(anchors, candidates[:, start:stop])
                )

    def _join_similar(
        self, probes: _SortedLines, anchors: np.ndarray, pairs: np.ndarray
    ) -> None:
        """Align pairs and merge the components of those within the edit budget.

        Batch alignment compares lossy byte symbols, so non-ASCII matches are rechecked individually.
        """
        build_side = self.held
        components = self.components
        if pairs.shape[1] < _MANY_PAIRS:
            pairs = pairs[:, self._keep_enough_grams(probes, *pairs)]
        if is_batched := pairs.shape[1] > _FEW_PAIRS:
            unique_build_idx, inverse = np.unique(pairs[1], return_inverse=True)
            budgets = self.budgets[pairs[1]]
            pairs = pairs[
                :,
                batch_within_edits(
                    build_side.symbols(unique_build_idx),
                    inverse,
                    probes.symbols(pairs[0]),
                    budgets,
                ),
            ]
        for probe_idx, build_idx in zip(*pairs.tolist()):
            if components[anchors[probe_idx]] == components[build_idx]:
                continue
            texts = probes.texts[probe_idx].as_py(), build_side.texts[build_idx].as_py()
            if not (
                is_batched
                and all(map(str.isascii, texts))
                or within_edits(*texts, int(self.budgets[build_idx]))
            ):
                continue
            if anchors[probe_idx] == self.adrift:
                anchors[probe_idx] = build_idx
            else:
                groups = [
                    self.members.pop(root, [root])
                    for root in components[[anchors[probe_idx], build_idx]].tolist()
                ]
                smaller, larger = sorted(groups, key=len)
                components[smaller] = larger[0]
                larger += smaller
                self.members[larger[0]] = larger
