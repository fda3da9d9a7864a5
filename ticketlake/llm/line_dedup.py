"""Fuzzy line deduplication: cluster lines by edit similarity and keep one occurrence per connected component."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.columns import let
from ticketlake.llm.alignment import within_edits
from ticketlake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from ticketlake.llm.components import (
    connected_components,
    update_components,
    with_component,
)
from ticketlake.llm.corpus import checkpoint, replace_invalid_utf8, select_texts
from ticketlake.llm.similar_lines import similar_components
from ticketlake.llm.texts import (
    Normaliser,
    TextBatch,
    from_arrow,
    line_spans,
    iter_bounded_batches,
    decode_code_points,
)
from ticketlake.llm.tiles import assign_final_tiles, assign_initial_tiles
from ticketlake.operators.joins import prefilter_by_keys
from ticketlake.scratch import delete_materialized

_FEATURE_CHARS = 5
# Long lines are weighted as several lines, which bounds a tile's text size as well as its line count.
_LINES_PER_TILE, _CHARS_PER_LINE = 1024, 2048
_LINES_PER_BUCKET = 64
_ROWS_PER_CALL = 1 << 15
_SPLIT_LINES = r"split(text, '\n')"


def remove_duplicate_lines(
    docs: DataFrame, min_similarity_percent: int = 90, max_hamming: int | None = None
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

    Text is split on line feeds. Lines are compared after lower-casing and collapsing punctuation and whitespace to
    single spaces. Two lines match if their Levenshtein similarity, relative to the longer line, is at least
    ``min_similarity_percent``. Each connected component keeps only the occurrence with the smallest ``doc_id`` and
    line number, which also removes repeats within a document. Lines without a letter or digit are always kept.

    By default every match is found. If ``max_hamming`` is set, the 64-bit SimHashes of the character 5-grams must
    also be within that Hamming distance. This scales better, but a small value misses most matches at 90%.

    Returns ``doc_id``, the remaining lines as ``text``, ``n_lines`` and ``n_removed`` for every document, and
    no rows for empty input. Null text is treated as empty and counts as one blank line; lines and texts are never
    truncated. Rows with a null id are dropped, duplicate ids resolve to the greatest text, and other columns are
    ignored.
    """
    texts = select_texts(docs)
    if max_hamming is None:
        lines = checkpoint(_distinct_lines(texts, _text_key_columns, "text string"))
        components = similar_components(
            _filter_fuzzy_candidates(lines, min_similarity_percent),
            min_similarity_percent,
        )
    else:
        lines = checkpoint(
            _distinct_lines(texts, _hash_key_columns, "digest long, simhash long").drop(
                "digest"
            )
        )
        components = _simhash_components(
            texts, lines, min_similarity_percent, max_hamming
        )

    members = components.union(components.select("component", "component").distinct())
    earliest_id = F.expr("min_by(id, struct(doc_id, line_no)) AS id")
    representatives = members.join(lines, "id").groupBy("component").agg(earliest_id)
    kept_lines = lines.join(
        members.join(representatives, "id", "left_anti"), "id", "left_anti"
    )
    kept_by_doc = kept_lines.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(line_no)) AS kept")
    )
    kept_by_doc = checkpoint(kept_by_doc)
    delete_materialized(lines)
    return _rebuild_texts(texts, kept_by_doc)


def simhashes(lines: TextBatch) -> np.ndarray:
    """Compute the SimHash of each code point sequence: the bitwise majority of its distinct 5-gram hashes."""
    features = window_hashes(lines.data, _FEATURE_CHARS)
    n_incomplete = np.minimum(lines.lengths, _FEATURE_CHARS - 1)
    features[concat_ranges(lines.offsets[1:] - n_incomplete, n_incomplete)] = 0
    line_keys = np.arange(len(lines.offsets), dtype=np.uint64) << 32
    keyed_features = np.repeat(line_keys[:-1], lines.lengths) | features
    keyed_features.sort()
    keyed_features = keyed_features[run_offsets(keyed_features)[:-1]]
    offsets = np.searchsorted(keyed_features, line_keys)
    hashes = splitmix64(keyed_features.astype(np.uint32))

    # Each addition updates eight packed one-byte counters, so sum in chunks of 255 features to avoid overflow.
    counts = np.diff(offsets)
    n_chunks = -(-counts // 255)
    chunk_starts = np.repeat(offsets[:-1], n_chunks) + 255 * concat_ranges(0, n_chunks)
    packed = np.column_stack(
        [
            np.add.reduceat(hashes >> bit & 0x0101010101010101, chunk_starts)
            for bit in range(8)
        ]
    )
    bit_counts = np.zeros((len(counts), 64), np.int64)
    bit_counts[n_chunks > 0] = np.add.reduceat(
        packed.view(np.uint8),
        lengths_to_offsets(n_chunks)[:-1][n_chunks > 0],
        dtype=np.int64,
    )
    return np.packbits(2 * bit_counts > counts[:, None], axis=1).view(np.int64).ravel()


def _text_key_columns(lines: TextBatch) -> dict[str, pa.Array]:
    return {"text": pa.array(decode_code_points(lines), pa.string())}


def _hash_key_columns(lines: TextBatch) -> dict[str, np.ndarray]:
    digests = map(
        xxhash.xxh3_64_intdigest, lines.to_arrow().to_numpy(zero_copy_only=False)
    )
    return {
        "digest": np.fromiter(digests, np.uint64).view(np.int64),
        "simhash": simhashes(lines),
    }


def _distinct_lines(
    texts: DataFrame, key_fn: Callable[[TextBatch], dict], schema: str
) -> DataFrame:
    """Return each distinct normalised line's ``id``, ``length``, ``key_fn`` columns and first occurrence."""

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = Normaliser()
        for batch, text_batch in iter_bounded_batches(batches):
            spans = line_spans(text_batch)
            lines = normalise(
                TextBatch(
                    text_batch.data, np.append(spans.starts, len(text_batch.data))
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(sequence_indices(spans.offsets)),
                    "line_no": concat_ranges(0, spans.counts).astype(np.int32),
                    "length": lines.lengths,
                    **key_fn(lines),
                }
            )

    terminated_texts = replace_invalid_utf8(texts).withColumn(
        "text", F.concat("text", F.lit("\n"))
    )
    all_lines = terminated_texts.mapInArrow(
        extract_lines, f"doc_id long, line_no int, length long, {schema}"
    )
    keys = all_lines.drop("doc_id", "line_no").columns
    # Key blank lines by position so they are never deduplicated.
    blank_keys = [
        F.expr(f"IF(length = 0, {name}, 0) AS blank_{name}")
        for name in ("doc_id", "line_no")
    ]
    first_occurrences = all_lines.groupBy(*keys, *blank_keys).agg(
        F.expr("min(struct(doc_id, line_no)) AS place")
    )
    return first_occurrences.selectExpr(
        "monotonically_increasing_id() AS id", *keys, "place.*"
    )


def pigeonhole_masks(max_hamming: int, n_lines: int) -> list[int]:
    """Return bit masks such that any two hashes within ``max_hamming`` bits are equal under at least one mask.

    The 64 bits are split into blocks, at most ``max_hamming`` of which can differ, with one mask for each
    combination of the remaining blocks (Manku et al., 2007). Larger inputs use more blocks, and so wider masks, to
    keep buckets small; this does not change which pairs are found.
    """
    min_mask_bits = (n_lines // _LINES_PER_BUCKET).bit_length()
    n_blocks = next(
        n
        for n in itertools.count(max_hamming + 1)
        if 64 - 64 * max_hamming / n >= min_mask_bits
    )
    blocks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return [
        sum(combination)
        for combination in itertools.combinations(blocks, n_blocks - max_hamming)
    ]


def _filter_fuzzy_candidates(lines: DataFrame, min_percent: int) -> DataFrame:
    """Keep the lines that are long enough to have a fuzzy match."""
    return lines.filter(f"length > 0 AND (length + 1) * {100 - min_percent} >= 100")


def _simhash_components(
    texts: DataFrame, lines: DataFrame, min_percent: int, max_hamming: int
) -> DataFrame:
    """Compute connected components over pairs of similar lines whose SimHashes are within ``max_hamming`` bits."""
    n_lines = lines.count()
    masks = (
        np.array(pigeonhole_masks(max_hamming, n_lines), np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = F.array(
        *[F.xxhash64(F.lit(mask), F.col("simhash").bitwiseAND(mask)) for mask in masks]
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        weight = F.expr(f"1 + length DIV {_CHARS_PER_LINE} AS weight")
        return df.select(
            "id", "simhash", "component", F.explode(bucket_keys).alias("bucket"), weight
        )

    eligible_lines = _filter_fuzzy_candidates(lines, min_percent)
    tiles = assign_initial_tiles(
        assign_buckets(eligible_lines.withColumn("component", F.col("id"))),
        _LINES_PER_TILE,
    )
    nearest_pairs = _find_nearest_neighbours(tiles, n_lines * len(masks), max_hamming)
    nearest_pairs = checkpoint(
        nearest_pairs.selectExpr(
            "least(id, partner) AS a", "greatest(id, partner) AS b"
        ).distinct()
    )
    paired_lines = checkpoint(
        lines.join(
            nearest_pairs.selectExpr("explode(array(a, b)) AS id").distinct(), "id"
        )
    )
    candidates = checkpoint(
        _with_line_text(
            paired_lines, prefilter_by_keys(texts, paired_lines, ["doc_id"])
        )
    )
    components = connected_components(
        _verify_pairs(nearest_pairs.filter("a != b"), candidates, min_percent)
    )

    tiles = checkpoint(
        assign_final_tiles(
            assign_buckets(with_component(candidates.drop("text"), components)),
            _LINES_PER_TILE,
        )
    )
    unresolved = _find_nearest_neighbours(
        tiles.withColumn("crowded", F.lit(False)), tiles.count(), max_hamming
    )
    unresolved = unresolved.join(
        candidates.select("id", "simhash", "text").hint("merge"), "id"
    )
    components = update_components(
        components, _find_spanning_edges(unresolved, min_percent, max_hamming)
    )
    delete_materialized(nearest_pairs, paired_lines, candidates, tiles)
    return components


def _find_nearest_neighbours(
    tiles: DataFrame, n_rows: int, max_hamming: int
) -> DataFrame:
    """Find each line's nearest ``partner`` within ``max_hamming`` bits, in the same tile but another component.

    Lines without one are dropped unless their bucket is oversized (``crowded``), as the tile covers only part of it.
    """

    def search_tiles(table: pa.Table) -> pa.Table:
        table = table.take(
            np.lexsort([table["id"].to_numpy(), table["tile"].to_numpy()])
        )
        ids = table["id"].to_numpy()
        components = table["component"].to_numpy()
        hashes = table["simhash"].to_numpy().view(np.uint64)
        tile_offsets = run_offsets(table["tile"].to_numpy())
        active = np.arange(len(ids))
        nearest = np.arange(len(ids))
        min_distances = np.full(len(ids), max_hamming + 1)
        n_following = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - active - 1
        for gap in range(1, n_following.max() + 1):
            active = active[n_following[active] >= gap]
            distances = np.bitwise_count(hashes[active] ^ hashes[gap:][active])
            matches = np.flatnonzero(distances <= max_hamming)
            matches = matches[
                components[active[matches]] != components[active[matches] + gap]
            ]
            left = active[matches]
            right = active[matches] + gap
            distances = distances[matches]
            for src, dst in ((left, right), (right, left)):
                is_better = (distances < min_distances[src]) | (
                    distances == min_distances[src]
                ) & (dst < nearest[src])
                nearest[src[is_better]], min_distances[src[is_better]] = (
                    dst[is_better],
                    distances[is_better],
                )
        neighbours = table.select(["tile", "id", "component"]).append_column(
            "partner", pa.array(ids[nearest])
        )
        return neighbours.filter(
            (min_distances <= max_hamming) | table["crowded"].to_numpy()
        )

    tile_groups = tiles.drop("bucket", "weight").groupBy(
        F.pmod("tile", F.lit(n_rows // _ROWS_PER_CALL + 1))
    )
    return tile_groups.applyInArrow(
        search_tiles, "tile long, id long, component long, partner long"
    )


def _find_spanning_edges(
    tiles: DataFrame, min_percent: int, max_hamming: int
) -> DataFrame:
    """Return just enough edges ``(a, b)`` between components to connect all similar lines within each tile."""
    normalise = Normaliser()

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        lines = decode_code_points(normalise(from_arrow(tile["text"])))
        hashes = tile["simhash"].to_numpy().view(np.uint64)
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        for i, line in enumerate(lines):
            is_close = np.bitwise_count(hashes[:i] ^ hashes[i]) <= max_hamming
            for j in np.flatnonzero(is_close & (labels[:i] != labels[i])).tolist():
                if labels[j] != labels[i] and _is_similar(line, lines[j], min_percent):
                    labels[labels == max(labels[i], labels[j])] = min(
                        labels[i], labels[j]
                    )
        return pa.table({"a": initial_labels, "b": labels}).filter(
            initial_labels != labels
        )

    return tiles.groupBy("tile").applyInArrow(find_tile_edges, "a long, b long")


def _is_similar(first: str, second: str, min_percent: int) -> bool:
    return within_edits(
        first, second, max(len(first), len(second)) * (100 - min_percent) // 100
    )


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each line's ``id``, ``simhash`` and ``length``, with the ``text`` of its first occurrence."""
    lines_by_doc = lines.groupBy("doc_id").agg(
        F.expr("collect_list(struct(id, simhash, length, line_no)) AS wanted")
    )
    lookup_expr = "transform(wanted, line -> struct(line.id, line.simhash, line.length, lines[line.line_no] AS text))"
    return replace_invalid_utf8(
        texts.join(lines_by_doc, "doc_id").selectExpr(
            f"inline_outer({let('lines', _SPLIT_LINES, lookup_expr)})"
        )
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, min_percent: int) -> DataFrame:
    """Keep the pairs whose normalised lines meet the edit similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = Normaliser()
        for batch, a_texts in iter_bounded_batches(batches, column="a_text"):
            text_pairs = zip(
                decode_code_points(normalise(a_texts)),
                decode_code_points(normalise(from_arrow(batch["b_text"]))),
            )
            yield batch.select(["a", "b"]).filter(
                [_is_similar(a, b, min_percent) for a, b in text_pairs]
            )

    pairs_with_text = pairs
    for side in ("a", "b"):
        side_texts = lines.selectExpr(f"id AS {side}", f"text AS {side}_text").hint(
            "merge"
        )
        pairs_with_text = pairs_with_text.join(side_texts, side)
    return pairs_with_text.mapInArrow(verify, "a long, b long")


def _rebuild_texts(texts: DataFrame, kept_by_doc: DataFrame) -> DataFrame:
    joined = texts.join(kept_by_doc, "doc_id", "left").withColumn(
        "kept", F.expr("coalesce(kept, array())")
    )
    text_expr = r"array_join(transform(kept, line_no -> lines[line_no]), '\n')"
    result_expr = (
        f"struct({text_expr}, BIGINT(size(lines)), BIGINT(size(lines) - size(kept)))"
    )
    document_expr = f"transform(array({_SPLIT_LINES}), lines -> {result_expr})"
    return joined.selectExpr(
        "doc_id", f"inline_outer({document_expr}) AS (text, n_lines, n_removed)"
    )
