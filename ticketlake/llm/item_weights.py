"""Corpus-wide item counts and per-document sums of item weights.

The weight table grows with the corpus, so it is never broadcast. Documents are hash-partitioned into blocks of
bounded size, and each block's distinct items are joined to the table to fetch only the weights it needs. An item
produces at most one row per block regardless of its frequency, which limits join skew.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import segment_sums
from ticketlake.llm.corpus import checkpoint, total_bytes
from ticketlake.llm.texts import TextBatch, iter_bounded_batches
from ticketlake.scratch import delete_materialized

_BLOCK_BYTES, _PORTION_BYTES = 16 << 20, 2 << 20


class Itemizer(NamedTuple):
    """A tokenizer producing items of Spark type ``item_type``. ``split`` returns the flat items and per-text offsets."""

    split: Callable[[TextBatch], tuple[pa.Array, np.ndarray]]
    item_type: str


def count_items(texts: DataFrame, itemizer: Itemizer) -> DataFrame:
    """Return each distinct ``item`` in the texts with its ``count``."""

    def count_partition_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_bounded_batches(batches, _BLOCK_BYTES):
            yield _count_batch_items([rows], itemizer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition_items, f"item {itemizer.item_type}, count long"
    )
    return (
        partial_counts.repartition("item")
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )


def sum_item_weights(
    texts: DataFrame,
    itemizer: Itemizer,
    lookup_weights: Callable[[DataFrame], DataFrame],
    default: float = 0.0,
) -> DataFrame:
    """Return each document's ``n_items``, ``n_known`` (items that have a weight) and ``total`` weight of all items.

    ``lookup_weights`` receives the required items, which may include duplicates, and must return one row per
    known ``item`` with its ``weight``. Unknown items get the ``default`` weight.
    """

    def extract_distinct_items(block: pa.Table) -> pa.Table:
        items = _count_batch_items(block.to_batches(), itemizer)["item"]
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(items)), "item": items}
        )

    def sum_document_weights(block: pa.Table, block_weights: pa.Table) -> pa.Table:
        weights = np.append(block_weights["weight"].to_numpy(), default)
        totals = []
        for rows, text_batch in iter_bounded_batches(
            block.to_batches(), _PORTION_BYTES
        ):
            items, offsets = itemizer.split(text_batch)
            weight_indices = (
                pc.index_in(items, block_weights["item"])
                .fill_null(len(block_weights))
                .to_numpy()
            )
            n_known = segment_sums(weight_indices < len(block_weights), offsets)
            columns = [
                rows["doc_id"],
                np.diff(offsets),
                n_known,
                segment_sums(weights[weight_indices], offsets),
            ]
            totals.append(
                pa.record_batch(columns, ["doc_id", "n_items", "n_known", "total"])
            )
        return pa.Table.from_batches(totals)

    n_blocks = max(
        total_bytes(texts) // _BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    ).groupBy("block")
    block_items = checkpoint(
        blocks.applyInArrow(
            extract_distinct_items, f"block long, item {itemizer.item_type}"
        )
    )
    weights_by_block = block_items.join(
        lookup_weights(block_items.select("item")), "item"
    ).groupBy("block")
    schema = "doc_id long, n_items long, n_known long, total double"
    totals = checkpoint(
        blocks.cogroup(weights_by_block).applyInArrow(sum_document_weights, schema)
    )
    delete_materialized(block_items)
    return totals


def _count_batch_items(
    batches: Iterable[pa.RecordBatch], itemizer: Itemizer
) -> pa.RecordBatch:
    partial_counts = [
        pc.value_counts(itemizer.split(text_batch)[0])
        for _, text_batch in iter_bounded_batches(batches, _PORTION_BYTES)
    ]
    items, counts = pa.concat_arrays(partial_counts).flatten()
    encoded = items.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    return pa.record_batch({"item": encoded.dictionary, "count": totals})
