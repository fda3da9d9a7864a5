"""Near-duplicate detection with MinHash: LSH banding, signature filtering, exact verification and clustering."""

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    window_hashes,
)
from ticketlake.llm.components import (
    connected_components,
    update_components,
    with_component,
)
from ticketlake.llm.corpus import checkpoint, select_texts
from ticketlake.llm.texts import (
    TextBatch,
    from_arrow,
    lower_ascii,
    iter_bounded_batches,
    span_hashes,
    word_spans,
)
from ticketlake.llm.tiles import assign_final_tiles, assign_initial_tiles
from ticketlake.operators.joins import lookup_join, prefilter_by_keys
from ticketlake.scratch import delete_materialized

# A document's weight is its shingle count plus a constant, which bounds a tile's text size and document count.
_TILE_WEIGHT, _DOCUMENT_WEIGHT = 400_000, 250
# A pair at the threshold fails the signature check only if it falls this many standard deviations below its mean.
_SIGNATURE_TOLERANCE = 5.5
_SET_KEY_COLUMNS = ["n_shingles", "set_sum", "set_digest"]


@dataclasses.dataclass(frozen=True)
class MinHashConfig:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is below one in a million.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 80
    bands: int = 40
    rows_per_band: int = 5

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def min_agreements(self) -> float:
        threshold = self.min_similarity_percent / 100
        return self.n_hashes * threshold - _SIGNATURE_TOLERANCE * math.sqrt(
            self.n_hashes * threshold * (1 - threshold)
        )


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their word shingles.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. Each document becomes a set of 64-bit
    shingle hashes; one with too few words yields a single shingle of all its words. Identical sets are
    deduplicated before the search. Candidates that share an LSH band are filtered by signature, and matches are
    then verified on the full sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` (whether the
    document has that id) for every document, and no rows for empty input. Null, empty or blank text never matches,
    long texts are not truncated, and the threshold is inclusive. Rows with a null id are dropped, duplicate ids
    resolve to the greatest text, and other columns are ignored.
    """
    texts = select_texts(docs)
    sketches = checkpoint(_compute_sketches(texts, config))
    aggregations = [
        F.min("doc_id").alias("id"),
        F.first("bands").alias("bands"),
        F.first("signature").alias("signature"),
    ]
    sets = checkpoint(
        sketches.filter("n_shingles > 0").groupBy(*_SET_KEY_COLUMNS).agg(*aggregations)
    )
    components = _cluster_shingle_sets(texts, sets, config)

    labelled_sets = checkpoint(
        with_component(sets.select(*_SET_KEY_COLUMNS, "id"), components).drop("id")
    )
    labelled_docs = lookup_join(
        sketches.select("doc_id", *_SET_KEY_COLUMNS),
        labelled_sets,
        _SET_KEY_COLUMNS,
        ["doc_id"],
    )
    result = checkpoint(
        labelled_docs.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
    )
    delete_materialized(sketches, sets, labelled_sets)
    return result.withColumn("kept", F.expr("doc_id = component_id"))


def shingle_sets(texts: TextBatch, width: int) -> TextBatch:
    """Return the sorted distinct shingle hashes of each text."""
    texts = lower_ascii(texts)
    words = word_spans(texts)
    # Zero-pad each text so that one with too few words still yields a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = span_hashes(
        texts.data, words.starts, words.ends
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = splitmix64(
        window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = np.zeros(len(shingles) + 1, bool)
    is_run_start[run_offsets(shingles)] = is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return TextBatch(shingles[run_starts[:-1]], np.searchsorted(run_starts, offsets))


def minhash_signatures(sets: TextBatch, n_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature using ``n_hashes`` multiply-add-shift universal hash functions."""
    multipliers, increments = splitmix64(np.arange(2 * n_hashes)).reshape(2, n_hashes)
    keys = sets.data & 0xFFFFFFFF
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.offsets[non_empty]
    hashes = np.empty_like(keys)
    min_hashes = np.zeros((n_hashes, len(sets.lengths)), np.uint64)
    for row, multiplier, increment in zip(min_hashes, multipliers, increments):
        np.multiply(keys, multiplier, out=hashes)
        hashes += increment
        row[non_empty] = np.minimum.reduceat(hashes, starts)
    return np.ascontiguousarray(min_hashes.T >> 32)


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each document's shingle set key, LSH band hashes and ``signature`` (one byte per MinHash value)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_batch in iter_bounded_batches(batches):
            sets = shingle_sets(text_batch, config.shingle_words)
            hash_salts = np.arange(config.n_hashes, dtype=np.uint64) << 32
            signatures = splitmix64(
                minhash_signatures(sets, config.n_hashes) | hash_salts
            )
            bands = (
                signatures.reshape(-1, config.rows_per_band).sum(axis=1).view(np.int64)
            )
            row_numbers = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "set_sum": segment_sums(sets.data, sets.offsets).view(np.int64),
                    "set_digest": segment_sums(
                        splitmix64(sets.data), sets.offsets
                    ).view(np.int64),
                    "bands": pa.ListArray.from_arrays(
                        row_numbers * config.bands, bands
                    ),
                    "signature": TextBatch(
                        signatures.astype(np.uint8).ravel(),
                        row_numbers * config.n_hashes,
                    ).to_arrow(),
                }
            )

    schema = "doc_id long, n_shingles long, set_sum long, set_digest long, bands array<long>, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _cluster_shingle_sets(
    texts: DataFrame, sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct shingle sets.

    Near duplicates share many bands, so band buckets with the same minimum id are merged. Each text is then
    shuffled and compared roughly once instead of once per band.
    """
    banded = sets.selectExpr("id", "explode(bands) AS band")
    shared_bands = (
        banded.groupBy("band")
        .agg(F.min("id").alias("bucket"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    shared_bands = checkpoint(shared_bands.drop("size"))
    merged_buckets = (
        lookup_join(banded, shared_bands, ["band"], ["id"], "inner")
        .select("bucket", "id")
        .distinct()
    )
    members = checkpoint(
        merged_buckets.join(
            sets.selectExpr("id", f"n_shingles + {_DOCUMENT_WEIGHT} AS weight"), "id"
        )
    )
    candidate_signatures = sets.select("id", "signature").join(
        members, "id", "left_semi"
    )
    candidate_texts = prefilter_by_keys(
        texts.withColumnRenamed("doc_id", "id"), members, ["id"]
    )
    candidates = checkpoint(candidate_texts.join(candidate_signatures, "id"))

    tiles = assign_initial_tiles(
        members.withColumn("component", F.col("id")), _TILE_WEIGHT
    )
    components = connected_components(_find_spanning_edges(tiles, candidates, config))
    unresolved = tiles.filter("crowded").select(*members.columns)
    if not unresolved.isEmpty():
        tiles = assign_final_tiles(
            checkpoint(with_component(unresolved.distinct(), components)), _TILE_WEIGHT
        )
        components = update_components(
            components, _find_spanning_edges(tiles, candidates, config)
        )
    delete_materialized(shared_bands, members, candidates)
    return components


def _find_spanning_edges(
    tiles: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return just enough edges ``(a, b)`` between components to connect all similar sets within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(from_arrow(tile["text"]), config.shingle_words)
        signatures = from_arrow(tile["signature"]).data.reshape(
            len(tile), config.n_hashes
        )
        initial_labels = tile["component"].to_numpy()
        labels = _merge_similar(sets, signatures, initial_labels, config)
        return pa.table({"a": initial_labels, "b": labels}).filter(
            initial_labels != labels
        )

    tiled_candidates = tiles.select("tile", "id", "component").join(
        candidates.hint("merge"), "id"
    )
    return tiled_candidates.groupBy("tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _merge_similar(
    sets: TextBatch,
    signatures: np.ndarray,
    components: np.ndarray,
    config: MinHashConfig,
) -> np.ndarray:
    """Return the component labels after merging similar sets, skipping pairs that are already connected."""
    components = components.copy()
    sizes = sets.lengths
    min_percent = config.min_similarity_percent
    _, shingles, doc_freqs = np.unique(
        sets.data, return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot contribute to an intersection.
    is_shared = doc_freqs[shingles] > 1
    n_shared = np.bincount(
        sequence_indices(sets.offsets)[is_shared], minlength=len(sizes)
    )
    shingles = shingles[is_shared]
    offsets = lengths_to_offsets(n_shared)
    in_current = np.zeros(len(doc_freqs), bool)

    def meets_threshold(
        overlap: np.ndarray, current: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[current] + sizes[others] - overlap)

    candidates = np.flatnonzero(100 * n_shared >= min_percent * sizes)
    for i, current in enumerate(candidates[:-1].tolist()):
        others = candidates[i + 1 :]
        others = others[components[others] != components[current]]
        others = others[
            meets_threshold(
                np.minimum(n_shared[others], n_shared[current]), current, others
            )
        ]
        others = others[
            np.count_nonzero(signatures[others] == signatures[current], axis=1)
            >= config.min_agreements
        ]
        if not len(others):
            continue
        current_shingles = shingles[offsets[current] : offsets[current + 1]]
        in_current[current_shingles] = True
        overlap = segment_sums(
            in_current[shingles[concat_ranges(offsets[others], n_shared[others])]],
            lengths_to_offsets(n_shared[others]),
        )
        in_current[current_shingles] = False
        labels_to_merge = np.append(
            components[others[meets_threshold(overlap, current, others)]],
            components[current],
        )
        components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    return components
