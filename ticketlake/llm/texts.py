"""Flat-array representation of a batch of texts, for vectorized splitting and hashing within a task."""

import functools
import sys
import unicodedata
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ticketlake.llm.arrays import (
    bounded_groups,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Batch size at which the intermediate arrays still fit in the CPU cache.
CACHE_BYTES = 256 << 10
_REUSED_BYTES = 12 << 20
SPACE, NEWLINE = 0x20, 0x0A
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Index ranges into the data of a :class:`TextBatch`. The spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` spans within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


class TextBatch(NamedTuple):
    """Concatenated sequences with offsets. Elements are UTF-8 bytes, or code points or hashes where stated."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the sequences to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer((self.offsets * self.data.itemsize).astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def from_arrow(column: pa.Array | pa.ChunkedArray) -> TextBatch:
    """Convert an Arrow string or binary column to a :class:`TextBatch`. The column must not contain nulls."""
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    if not len(column):
        return TextBatch(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return TextBatch(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CACHE_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield ``(rows, texts)`` with at most ``max_bytes`` of text each. A longer text is yielded alone, unsplit."""
    # Freeing a block this large raises glibc's mmap threshold, so smaller arrays reuse memory instead of calling mmap.
    np.empty(_REUSED_BYTES, np.uint8)
    for batch in batches:
        pa.default_memory_pool().release_unused()
        data, offsets = from_arrow(batch[column])
        for start, end in bounded_groups(offsets, max_bytes):
            bounds = offsets[start : end + 1]
            yield batch.slice(start, end - start), TextBatch(
                data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data - 0x09 <= 0x0D - 0x09)


def lower_ascii(texts: TextBatch) -> TextBatch:
    is_upper = texts.data - ord("A") < 26
    return TextBatch(
        texts.data + is_upper.view(np.uint8) * (ord("a") - ord("A")), texts.offsets
    )


def word_spans(texts: TextBatch) -> Spans:
    """Return the span of each word, defined as a maximal run of bytes other than ASCII whitespace."""
    is_word_byte = np.zeros(len(texts.data) + 2, bool)
    is_word_byte[1:-1] = ~is_ascii_whitespace(texts.data)
    before = is_word_byte[:-1]
    after = is_word_byte[1:]
    is_boundary = ~(before & after)
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(after & is_boundary)
    return Spans(
        starts,
        np.flatnonzero(before & is_boundary),
        np.searchsorted(starts, texts.offsets),
    )


def extract_words(texts: TextBatch, words: Spans) -> pa.Array:
    """Return the words of ``texts``, given its :func:`word_spans`, as an Arrow binary array."""
    return TextBatch(
        texts.data[~is_ascii_whitespace(texts.data)],
        lengths_to_offsets(words.ends - words.starts),
    ).to_arrow()


def split_at(texts: TextBatch, is_start: np.ndarray) -> Spans:
    """Split the texts into spans, starting a new span wherever ``is_start`` is true."""
    is_boundary = np.append(is_start, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
    )


def line_spans(texts: TextBatch) -> Spans:
    """Return the span of each line, including its newline. A trailing newline does not add an empty line."""
    return split_at(texts, np.roll(texts.data == NEWLINE, 1))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, in 8-byte blocks. Different seeds give independent hashes."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    lengths = ends - starts
    keys = splitmix64(np.arange(lengths.max(initial=0) + 1) + (seed << 32))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ keys[remaining]
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    span_ids = np.repeat(long_spans, n_extra_blocks)
    hashes[long_spans] += segment_sums(
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
        lengths_to_offsets(n_extra_blocks),
    )
    return hashes


class Normaliser:
    """Converts texts to normalised code points for comparison.

    Letters are lowercased. Each run of characters other than letters, marks and digits is collapsed to one space,
    and leading and trailing spaces are trimmed. The input must be valid UTF-8.
    """

    @functools.cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, texts: TextBatch) -> TextBatch:
        code_points = self._fold(
            np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        )
        offsets = texts.offsets - np.searchsorted(
            np.flatnonzero(texts.data & 0xC0 == 0x80), texts.offsets
        )
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        # Keep only the last space of each run, and drop leading and trailing runs entirely.
        is_space = np.append(code_points == SPACE, True)
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
        drop_mask = is_space[:-1] & ~is_last_space
        leading_space_starts = offsets[:-1][
            is_space[offsets[:-1]] & (np.diff(offsets) > 0)
        ]
        if len(leading_space_starts):
            run_ends = np.flatnonzero(is_last_space | is_boundary[1:])
            drop_mask[run_ends[np.searchsorted(run_ends, leading_space_starts)]] = True
        return TextBatch(
            code_points[~drop_mask],
            offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets),
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self._table.take(code_points)
        if folded.all():
            return folded
        for code_point in np.unique(code_points[folded == 0]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
            self._table[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else SPACE
            )
        return self._table.take(code_points)


def decode_code_points(code_points: TextBatch) -> list[str]:
    """Convert code point sequences to Python strings."""
    joined = code_points.data.tobytes().decode("utf-32-le")
    offsets = code_points.offsets.tolist()
    return [joined[start:end] for start, end in zip(offsets, offsets[1:])]


def encode_code_points(strings: Collection[str]) -> TextBatch:
    """Convert Python strings to code point sequences."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return TextBatch(
        np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32),
        lengths_to_offsets(lengths),
    )
