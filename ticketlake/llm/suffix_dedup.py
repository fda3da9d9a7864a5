"""Remove long duplicate byte strings using a bucketed suffix array.

Only suffixes with a long common prefix need to be sorted together, so Spark buckets them by *anchor*: the prefix's
minimizer, i.e. its lowest-hash substring of about a third of its length. Equal prefixes have equal anchors.
Consecutive suffixes usually share an anchor and are shuffled as one *chunk* of text (the ``piece`` column). Each
bucket is sorted with the difference-cover algorithm, and adjacent prefixes are compared byte by byte.

Three optimizations reduce the cost without missing duplicates: chunks with a unique anchor are not shuffled,
identical chunks are counted and sorted once, and skewed buckets are split further.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    bounded_groups,
    merge_spans,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_offsets,
    sliding_reduce,
    uncovered_mask,
    window_hashes,
)
from ticketlake.llm.corpus import (
    checkpoint,
    collect_per_document,
    select_texts,
    total_bytes,
)
from ticketlake.llm.count_min import (
    ItemHashes,
    candidate_positions,
    find_repeat_candidates,
)
from ticketlake.llm.difference_cover import suffix_array
from ticketlake.llm.texts import (
    CACHE_BYTES,
    TextBatch,
    from_arrow,
    iter_bounded_batches,
    span_hashes,
)
from ticketlake.operators.joins import lookup_join
from ticketlake.scratch import delete_materialized

_SPLIT_FACTOR = 4
_COMPARED_BYTES = 4 << 20
_DIGEST = "xxhash64(piece) AS digest"


class _SuffixChunks(NamedTuple):
    """Runs of consecutive suffixes sharing an anchor, with each run's start, suffix count and anchor position."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    offsets: np.ndarray


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matches may be in the same
    document and may overlap. They are detected on the original input and not re-evaluated after removal. All
    occurrences are removed, including the first. ``bucket_bytes`` limits the distinct text per bucket and does not
    affect the result.

    Returns one row per document with ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes`` and ``spans`` (the
    ``start`` and ``end`` of each maximal removed range). Empty input returns no rows. Null text is treated as empty,
    and long texts are not truncated. Rows with a null id are dropped, duplicate ids resolve to the maximum text,
    and other columns are ignored.
    """
    texts = select_texts(docs)
    chunks, bytes_to_sort, checkpoints = _split_skewed_buckets(
        _find_candidate_chunks(texts, min_bytes), min_bytes, bucket_bytes
    )
    duplicates = checkpoint(_find_repeated_spans(chunks, bytes_to_sort, min_bytes))
    locations = chunks.select("doc_id", "start", "bucket", "digest")
    matches = lookup_join(
        locations, duplicates, ["bucket", "digest"], ["doc_id", "start"], "inner"
    )
    doc_span_sql = (
        "struct(start + span.start AS start, start + span.end AS end) AS span"
    )
    spans = matches.withColumn("span", F.explode("spans")).selectExpr(
        "doc_id", doc_span_sql
    )
    spans = checkpoint(collect_per_document(spans, "span", "spans"))
    delete_materialized(duplicates, *checkpoints)
    return _remove_marked_spans(
        texts.join(spans, "doc_id", "left").withColumn(
            "spans", F.expr("coalesce(spans, array())")
        )
    )


def _anchor_bytes(min_bytes: int) -> int:
    return min_bytes // 3 + 1


def _anchor_offset_count(min_bytes: int) -> int:
    """Return the number of possible anchor start offsets within a prefix."""
    return min_bytes - _anchor_bytes(min_bytes) + 1


def _chunk_suffixes(texts: TextBatch, min_bytes: int) -> _SuffixChunks:
    """Group all suffixes of at least ``min_bytes`` into chunks by anchor. Hash ties go to the leftmost substring."""
    hashes = window_hashes(texts.data.astype(np.uint32), _anchor_bytes(min_bytes))
    hash_position_keys = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    suffix_counts = np.maximum(texts.lengths - min_bytes + 1, 0)
    suffixes = concat_ranges(texts.offsets[:-1], suffix_counts)
    anchors = sliding_reduce(
        hash_position_keys, _anchor_offset_count(min_bytes), np.minimum
    ).astype(np.uint32)[suffixes]
    boundaries = run_offsets(anchors)
    offsets = np.searchsorted(boundaries, lengths_to_offsets(suffix_counts))
    return _SuffixChunks(
        suffixes[boundaries[:-1]],
        np.diff(boundaries),
        anchors[boundaries[:-1]].astype(np.int64),
        offsets,
    )


def _find_candidate_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return chunks whose anchor may repeat, with ``doc_id``, ``start``, ``lead`` (anchor offset) and ``bucket``."""

    def compute_bucket_keys(batch: TextBatch, anchors: np.ndarray) -> np.ndarray:
        return span_hashes(batch.data, anchors, anchors + _anchor_bytes(min_bytes))

    def hash_anchors(batch: TextBatch) -> ItemHashes:
        chunks = _chunk_suffixes(batch, min_bytes)
        return ItemHashes(compute_bucket_keys(batch, chunks.anchors), chunks.offsets)

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, batch in iter_bounded_batches(batches):
            chunks = _chunk_suffixes(batch, min_bytes)
            candidate_idx = candidate_positions(rows, chunks.offsets)
            for start, stop in bounded_groups(
                lengths_to_offsets(chunks.counts[candidate_idx] + min_bytes),
                4 * CACHE_BYTES,
            ):
                chunk_idx = candidate_idx[start:stop]
                starts = chunks.starts[chunk_idx]
                anchors = chunks.anchors[chunk_idx]
                lengths = chunks.counts[chunk_idx] + min_bytes - 1
                doc_idx = np.searchsorted(chunks.offsets, chunk_idx, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(doc_idx),
                        "start": (starts - batch.offsets[doc_idx]).astype(np.int32),
                        "lead": (anchors - starts).astype(np.int32),
                        "bucket": compute_bucket_keys(batch, anchors).view(np.int64),
                        "piece": TextBatch(
                            batch.data[concat_ranges(starts, lengths)],
                            lengths_to_offsets(lengths),
                        ).to_arrow(),
                    }
                )

    candidates = find_repeat_candidates(
        texts, hash_anchors, 2 * total_bytes(texts) // _anchor_offset_count(min_bytes)
    )
    schema = "doc_id long, start int, lead int, bucket long, piece binary"
    chunks = checkpoint(
        texts.join(candidates, "doc_id")
        .mapInArrow(extract_chunks, schema)
        .selectExpr("*", _DIGEST)
    )
    delete_materialized(candidates)
    return chunks


def _split_skewed_buckets(
    chunks: DataFrame, min_bytes: int, bucket_bytes: int
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Split oversized buckets and return the chunks, the estimated bytes to sort and the backing checkpoints."""
    finished_chunks = []
    checkpoints = [chunks]
    width = _anchor_offset_count(min_bytes)
    bytes_to_sort = 0
    while True:
        distinct_chunks = chunks.selectExpr(
            "bucket", "digest", "length(piece) AS bytes"
        ).distinct()
        bucket_sizes = checkpoint(
            distinct_chunks.groupBy("bucket").agg(F.sum("bytes").alias("bytes"))
        )
        total_size, max_size = bucket_sizes.selectExpr(
            "coalesce(sum(bytes), 0)", "coalesce(max(bytes), 0)"
        ).first()
        bytes_to_sort += total_size
        if max_size <= bucket_bytes or width == 1:
            return (
                functools.reduce(DataFrame.unionByName, finished_chunks, chunks),
                bytes_to_sort,
                [*checkpoints, bucket_sizes],
            )
        skewed_buckets = checkpoint(
            bucket_sizes.filter(f"bytes > {bucket_bytes:d}").select("bucket")
        )
        finished_chunks.append(
            lookup_join(
                chunks, skewed_buckets, ["bucket"], ["doc_id", "start"], "left_anti"
            )
        )
        width = -(-width // _SPLIT_FACTOR)
        skewed_chunks = lookup_join(
            chunks, skewed_buckets, ["bucket"], ["doc_id", "start"], "left_semi"
        )
        chunks = checkpoint(_split_chunks(skewed_chunks, width, min_bytes))
        checkpoints += [bucket_sizes, skewed_buckets, chunks]


def _split_chunks(chunks: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Split chunks by binning the suffix-to-anchor distance into cells of size ``width``.

    All prefixes in a cell contain the same ``min_bytes - width + 1`` bytes around the anchor, which are hashed into
    the new bucket key. Equal prefixes still share a bucket, and at width 1 each bucket has one distinct prefix.
    """
    min_distance_sql = f"lead - (length(piece) - {min_bytes})"
    cells = chunks.selectExpr(
        "*",
        f"explode(sequence(INT(({min_distance_sql}) DIV {width}), INT(lead DIV {width}))) AS cell",
    )
    cells = cells.selectExpr(
        "*",
        f"least(lead, (cell + 1) * {width} - 1) AS far",
        f"greatest({min_distance_sql}, cell * {width}) AS near",
    )
    return cells.selectExpr(
        "doc_id",
        "start + lead - far AS start",
        "far AS lead",
        f"xxhash64(bucket, cell, substring(piece, lead - cell * {width} + 1, {min_bytes - width + 1})) AS bucket",
        f"substring(piece, lead - far + 1, far - near + {min_bytes}) AS piece",
    ).selectExpr("*", _DIGEST)


def _find_repeated_spans(
    chunks: DataFrame, bytes_to_sort: int, min_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by duplicate prefixes for each distinct chunk that has any."""

    def find_spans(rows: pa.Table) -> pa.Table:
        _, bucket_idx, bucket_sizes = np.unique(
            rows["bucket"].to_numpy(), return_inverse=True, return_counts=True
        )
        texts = from_arrow(rows["piece"])
        shares_bucket = bucket_sizes[bucket_idx] > 1
        suffix_counts = texts.lengths - min_bytes + 1
        chunk_idx = sequence_indices(lengths_to_offsets(suffix_counts))
        starts = concat_ranges(0, suffix_counts)
        is_duplicate = (rows["count"].to_numpy() > 1)[chunk_idx]
        chunks_to_sort = from_arrow(rows["piece"].filter(shares_bucket))
        is_duplicate[shares_bucket[chunk_idx]] |= _has_equal_neighbour(
            chunks_to_sort, min_bytes
        )
        spans = _build_span_lists(
            chunk_idx[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + min_bytes,
            len(rows),
        )
        return rows.select(["bucket", "digest"]).append_column("spans", spans)

    distinct_chunks = chunks.groupBy("bucket", "digest", "piece").count()
    bucket_groups = distinct_chunks.groupBy(
        F.pmod("bucket", F.lit(bytes_to_sort // CACHE_BYTES + 1))
    )
    chunk_spans = bucket_groups.applyInArrow(
        find_spans,
        "bucket long, digest long, spans array<struct<start: long, end: long>>",
    )
    return chunk_spans.filter("size(spans) > 0")


def _has_equal_neighbour(chunks: TextBatch, min_bytes: int) -> np.ndarray:
    """Return whether each suffix shares its first ``min_bytes`` bytes with an adjacent suffix in sorted order.

    Only suffixes with at least ``min_bytes`` left in their chunk are considered.
    """
    suffixes = concat_ranges(chunks.offsets[:-1], chunks.lengths - min_bytes + 1)
    has_full_prefix, has_match = np.zeros((2, len(chunks.data)), bool)
    has_full_prefix[suffixes] = True
    sorted_suffixes = suffix_array(chunks.data.astype(np.int64) + 1)
    sorted_suffixes = sorted_suffixes[has_full_prefix[sorted_suffixes]]
    batch_size = _COMPARED_BYTES // min_bytes + 1
    for start in range(0, len(sorted_suffixes), batch_size):
        batch = sorted_suffixes[start : start + batch_size + 1]
        prefixes = np.lib.stride_tricks.sliding_window_view(chunks.data, min_bytes)[
            batch
        ]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        has_match[batch[1:][matches_next]] = has_match[batch[:-1][matches_next]] = True
    return has_match[suffixes]


def _build_span_lists(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Merge each row's spans into a list of maximal ranges."""
    starts, ends = merge_spans(row_idx << 32 | starts, row_idx << 32 | ends)
    merged_spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, np.arange(n_rows + 1) << 32), merged_spans
    )


def _remove_marked_spans(marked_docs: DataFrame) -> DataFrame:
    def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
        return sequence_indices(spans.offsets.to_numpy()), *(
            field.to_numpy() for field in spans.flatten().flatten()
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_bounded_batches(batches):
            spans = _build_span_lists(*flatten_spans(rows["spans"]), len(rows))
            doc_idx, starts, ends = flatten_spans(spans)
            n_remaining = texts.lengths - np.bincount(
                doc_idx, ends - starts, len(rows)
            ).astype(np.int64)
            keep_mask = uncovered_mask(
                len(texts.data),
                texts.offsets[doc_idx] + starts,
                texts.offsets[doc_idx] + ends,
            )
            remaining_bytes = TextBatch(
                texts.data[keep_mask], lengths_to_offsets(n_remaining)
            ).to_arrow()
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "kept": remaining_bytes,
                    "n_bytes": texts.lengths,
                    "spans": spans,
                }
            )

    schema = "doc_id long, kept binary, n_bytes long, spans array<struct<start: long, end: long>>"
    return marked_docs.mapInArrow(remove_spans, schema)
