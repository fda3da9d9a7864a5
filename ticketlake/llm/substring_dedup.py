"""Deduplicate word windows across documents, using a count-min sketch as a prefilter before exact grouping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    segment_sums,
    uncovered_mask,
    window_hashes,
)
from ticketlake.llm.corpus import (
    checkpoint,
    collect_per_document,
    sort_partitions_by_id,
    select_texts,
    total_bytes,
)
from ticketlake.llm.count_min import (
    ItemHashes,
    candidate_positions,
    find_repeat_candidates,
)
from ticketlake.llm.texts import (
    TextBatch,
    iter_bounded_batches,
    span_hashes,
    word_spans,
    extract_words,
)
from ticketlake.scratch import delete_materialized

_BYTES_PER_WORD = 6
_COMPARED_BYTES = 4 << 20


def remove_repeated_windows(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window_words`` consecutive
    words of one document. Duplicates are detected on the original input and not re-evaluated after removal. The
    first pass sketches the counts of all windows. The second groups only likely duplicates by a 128-bit fingerprint.

    Returns one row per document with ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``
    and ``n_removed``. Empty input returns no rows. Null text has no words, and long texts are not truncated. Repeats
    within a document share its id, so they are kept unless an earlier document contains them. Rows with a null id
    are dropped, duplicate ids resolve to the maximum text, and other columns are ignored.
    """
    texts = select_texts(docs)
    estimated_windows = total_bytes(texts) // _BYTES_PER_WORD
    candidates = find_repeat_candidates(
        texts, lambda batch: _hash_word_windows(batch, window_words), estimated_windows
    )
    windows = _fingerprint_windows(texts.join(candidates, "doc_id"), window_words)
    first_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    duplicates = windows.withColumn("is_later", first_doc_id < F.col("doc_id")).filter(
        "is_later OR low IS NULL"
    )
    duplicates = checkpoint(collect_per_document(duplicates, "number", "numbers"))
    delete_materialized(candidates)
    marked_docs = texts.join(duplicates, "doc_id", "left").withColumn(
        "numbers", F.expr("coalesce(numbers, array())")
    )
    return _remove_marked_windows(marked_docs, window_words)


def _hash_word_windows(
    texts: TextBatch, window_words: int, seed: int = 0
) -> ItemHashes:
    words = word_spans(texts)
    starts, offsets = words.window_starts(window_words)
    return ItemHashes(
        window_hashes(
            span_hashes(texts.data, words.starts, words.ends, seed), window_words
        )[starts],
        offsets,
    )


def _fingerprint_windows(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return one row per candidate window, with the ``high`` and ``low`` halves of its fingerprint.

    Windows are first grouped map-side within each batch. A window that occurs in an earlier document of the batch
    is a known duplicate. It gets its document id as ``high`` and a null ``low``, so that frequent windows do not
    skew the shuffle.
    """

    def hash_candidates(
        rows: pa.RecordBatch, texts: TextBatch
    ) -> tuple[np.ndarray, ...]:
        high = _hash_word_windows(texts, window_words)
        low = _hash_word_windows(texts, window_words, seed=1)
        positions = candidate_positions(rows, high.offsets)
        doc_idx = np.searchsorted(high.offsets, positions, "right") - 1
        return (
            high.hashes[positions],
            low.hashes[positions],
            rows["doc_id"].to_numpy()[doc_idx],
            positions - high.offsets[doc_idx],
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_bounded_batches(batches, _COMPARED_BYTES):
            high, low, doc_ids, window_idx = map(
                np.concatenate,
                zip(
                    *(hash_candidates(*batch) for batch in iter_bounded_batches([rows]))
                ),
            )
            order = np.argsort(high)
            first_doc_ids = np.empty_like(doc_ids)
            group_offsets = run_offsets(high[order], low[order])
            first_doc_ids[order] = np.repeat(
                np.minimum.reduceat(doc_ids[order], group_offsets[:-1]),
                np.diff(group_offsets),
            )
            is_duplicate = first_doc_ids < doc_ids
            yield pa.record_batch(
                {
                    "high": np.where(is_duplicate, doc_ids, high.view(np.int64)),
                    "low": pa.array(low.view(np.int64), mask=is_duplicate),
                    "doc_id": doc_ids,
                    "number": window_idx.astype(np.int32),
                }
            )

    return sort_partitions_by_id(candidates).mapInArrow(
        fingerprint_batches, "high long, low long, doc_id long, number int"
    )


def _remove_marked_windows(marked_docs: DataFrame, window_words: int) -> DataFrame:
    def remove_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_bounded_batches(batches):
            words = word_spans(texts)
            starts = candidate_positions(rows, words.offsets)
            keep_mask = uncovered_mask(len(words.starts), starts, starts + window_words)
            n_remaining = segment_sums(keep_mask, words.offsets)
            remaining_words = pa.ListArray.from_arrays(
                lengths_to_offsets(n_remaining),
                extract_words(texts, words).filter(keep_mask),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text": pc.binary_join(remaining_words, b" ").view(pa.string()),
                    "n_words": words.counts,
                    "n_removed": words.counts - n_remaining,
                }
            )

    return marked_docs.mapInArrow(
        remove_windows, "doc_id long, text string, n_words long, n_removed long"
    )
