"""A corpus-wide count-min sketch (Cormode and Muthukrishnan, 2005) for finding candidate repeated items.

Distinguishing one occurrence from two takes a few counters per item, so the sketch grows with the corpus and
cannot be collected or broadcast. It is sharded by hash instead. Each partition builds sparse sketches of its
texts, these are merged per shard, and the resulting candidates are grouped by document.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlake.llm.arrays import (
    splitmix64,
    sequence_indices,
    run_offsets,
    stable_argsort,
)
from ticketlake.llm.corpus import (
    checkpoint,
    collect_per_document,
    sort_partitions_by_id,
)
from ticketlake.llm.texts import TextBatch, from_arrow, iter_bounded_batches

_DEPTH, _COUNTERS_PER_KEY = 4, 3
_ITEMS_PER_SHARD = 1 << 19
_SKETCHED_BYTES = 4 << 20
_SPARSE_FIELDS = {
    "keys": np.uint32,
    "counts": np.uint8,
    "doc_ids": np.int64,
    "numbers": np.int32,
}


class ItemHashes(NamedTuple):
    """64-bit item hashes for a batch of texts. The hashes of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def find_repeat_candidates(
    texts: DataFrame, hash_items: Callable[[TextBatch], ItemHashes], expected_items: int
) -> DataFrame:
    """Return ``doc_id`` and ``numbers``, the indices of the document's items with an estimated count of at least two.

    The sketch never underestimates, so there are no false negatives; the false positive rate is below 1%.
    ``expected_items`` is only used to choose the number of shards.
    """
    n_shards = max(
        expected_items // _ITEMS_PER_SHARD + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_bounded_batches(batches, _SKETCHED_BYTES):
            hashed_batches = [
                hash_items(text_batch) for _, text_batch in iter_bounded_batches([rows])
            ]
            items_per_doc = np.concatenate(
                [np.diff(batch.offsets) for batch in hashed_batches]
            )
            hashes = np.concatenate(
                [splitmix64(batch.hashes) for batch in hashed_batches]
            )
            yield _build_sparse_sketch(
                hashes, rows["doc_id"].to_numpy(), items_per_doc, n_shards
            )

    def find_shard_candidates(sketches: pa.Table) -> pa.Table:
        fields = (
            from_arrow(sketches[name]).data.view(dtype)
            for name, dtype in _SPARSE_FIELDS.items()
        )
        keys, counts, doc_ids, item_indices = fields
        return pa.table({"doc_id": doc_ids, "number": item_indices}).filter(
            (estimate_counts(keys, counts) > 1) | (counts == 0)
        )

    schema = "shard long, " + ", ".join(f"{name} binary" for name in _SPARSE_FIELDS)
    sketches = sort_partitions_by_id(texts).mapInArrow(sketch_partition, schema)
    candidates = sketches.groupBy("shard").applyInArrow(
        find_shard_candidates, "doc_id long, number int"
    )
    return checkpoint(collect_per_document(candidates, "number", "numbers"))


def candidate_positions(rows: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Convert the per-document ``numbers`` from :func:`find_repeat_candidates` to sorted batch-wide item positions."""
    item_indices = rows["numbers"]
    return np.sort(
        offsets[sequence_indices(item_indices.offsets.to_numpy())]
        + item_indices.flatten().to_numpy()
    )


def estimate_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch from ``keys`` and ``counts``, and return each key's minimum counter."""
    width_bits = (_COUNTERS_PER_KEY * len(keys) + 1).bit_length()
    estimates = np.full(len(keys), np.iinfo(np.int32).max, np.int32)
    counts = counts.astype(np.int32)
    for multiplier in splitmix64(np.arange(_DEPTH)) | 1:
        buckets = (keys * multiplier >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.int32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _build_sparse_sketch(
    hashes: np.ndarray, doc_ids: np.ndarray, items_per_doc: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one row per shard, holding its keys and counts plus the document id and item index of each entry.

    Duplicate items are pre-aggregated: one occurrence carries the count, capped at two. The others are known
    repeats, so they get a count of zero and are sharded by document id to keep hot keys from skewing a shard.
    """
    hash_order = np.argsort(hashes)
    boundaries = run_offsets(hashes[hash_order])
    counts = np.zeros(len(hashes), np.uint8)
    counts[hash_order[boundaries[:-1]]] = np.minimum(np.diff(boundaries), 2)
    doc_indices = np.repeat(np.arange(len(doc_ids), dtype=np.int32), items_per_doc)
    shard_ids = (
        np.where(counts > 0, hashes, splitmix64(doc_ids)[doc_indices]) >> 32
    ) * n_shards >> 32
    order = stable_argsort(shard_ids)
    shard_ids = shard_ids[order]
    doc_indices = doc_indices[order]
    values = (
        hashes[order],
        counts[order],
        doc_ids[doc_indices],
        order - (items_per_doc.cumsum() - items_per_doc)[doc_indices],
    )
    boundaries = run_offsets(shard_ids)
    fields = {
        name: TextBatch(value.astype(dtype, copy=False), boundaries).to_arrow()
        for (name, dtype), value in zip(_SPARSE_FIELDS.items(), values)
    }
    return pa.record_batch(
        {"shard": shard_ids[boundaries[:-1]].view(np.int64), **fields}
    )
