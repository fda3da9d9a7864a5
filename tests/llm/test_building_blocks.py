"""Test the operators' shared utilities against pure Python reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import edit_distance, brute_force_components, split_words
from tests.support import create_df, rows
from ticketlake.llm import texts as batches
from ticketlake.llm.alignment import banded_edit_distances, levenshtein, within_edits
from ticketlake.llm.components import connected_components
from ticketlake.llm.corpus import deduplicate_documents
from ticketlake.llm.count_min import estimate_counts
from ticketlake.llm.difference_cover import suffix_array
from ticketlake.llm.tiles import assign_final_tiles, assign_initial_tiles

thorough_settings = settings(max_examples=300)
text_lists = st.lists(
    st.text("aB é.\n\t\x00漢😀\u0301", max_size=24), min_size=1, max_size=6
)


def make_batch(texts: list[str]) -> batches.TextBatch:
    return batches.from_arrow(pa.array(["skipped", *texts], pa.string())[1:])


@thorough_settings
@given(text_lists)
def test_word_spans_match_reference_and_hash_consistently(texts):
    spans = batches.word_spans(make_batch(texts))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert batches.extract_words(make_batch(texts), spans).to_pylist() == expected
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = batches.span_hashes(
        make_batch(texts).data, spans.starts, spans.ends
    ).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@thorough_settings
@given(text_lists)
def test_normaliser_keeps_letters_marks_and_digits(texts):
    expected = [
        " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())) for text in texts
    ]
    assert (
        batches.decode_code_points(batches.Normaliser()(make_batch(texts))) == expected
    )


def test_batches_are_bounded_without_splitting_long_texts():
    texts = ["a" * size for size in (3, 3, 50, 0, 4, 4, 4)]
    actual = [
        batch.lengths.tolist()
        for _, batch in batches.iter_bounded_batches(
            [pa.record_batch({"text": texts})], 8
        )
    ]
    assert actual == [[3, 3], [50], [0, 4, 4], [4]]


@thorough_settings
@given(
    st.lists(st.sampled_from([1, 2, 3]), max_size=90), st.sampled_from([1, 700_000_000])
)
def test_suffix_array_matches_sorted_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@thorough_settings
@given(
    st.lists(
        st.tuples(*[st.text("abc", max_size=size) for size in (40, 3, 3)]), max_size=3
    )
)
def test_edit_distances_are_exact(parts):
    first, second = ("".join(part[0] + part[side] for part in parts) for side in (1, 2))
    distance = edit_distance(first, second)
    assert levenshtein(first, second) == distance
    assert within_edits(first, second, distance) and not within_edits(
        first, second, distance - 1
    )


@thorough_settings
@given(st.text("abc", min_size=1, max_size=10), st.text("abc", max_size=20))
def test_full_width_band_finds_best_substring_match(pattern, text):
    def to_code_points(chars: str) -> np.ndarray:
        return np.array([list(map(ord, chars))])

    actual = banded_edit_distances(
        to_code_points(pattern + "??"),
        np.array([len(pattern)]),
        to_code_points("-" * 10 + text + "-" * 12),
    )
    assert actual.tolist() == [edit_distance(pattern, text, anywhere=True)]


def test_count_min_never_underestimates_and_rarely_overestimates_singletons():
    keys = np.random.default_rng(1).integers(0, 2**32, 50_000, np.uint32)
    keys = np.concatenate([keys, keys[:500], keys[:50]])
    counts = Counter(keys.tolist())
    exact = np.array([counts[key] for key in keys.tolist()])
    estimated = estimate_counts(keys, np.ones(len(keys), np.uint8))
    assert (estimated >= exact).all() and (estimated[exact == 1] > 1).mean() < 0.01


def test_connected_components_of_chains_hubs_and_random_edges(large_spark):
    rng = random.Random(2)
    chain = rng.sample(range(-200, 0), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 1400)],
        (7000, 7000),
    ]
    edges += 2 * [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected = brute_force_components(set(itertools.chain(*edges)), edges)
    result_df = connected_components(
        create_df(large_spark, "a long, b long", [*edges, (None, 3)])
    )
    assert rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_are_bounded_and_cover_all_unconnected_pairs(spark):
    members = [(1, i, 1, 0 if i < 150 else i) for i in range(200)] + [
        (2, 7, 1, 0),
        (2, 8, 1, 0),
    ]
    df = create_df(spark, "bucket long, id long, weight long, component long", members)

    def collect_ids_per_tile(tiles_df) -> list[set]:
        return [
            {id for _, id in tile}
            for _, tile in itertools.groupby(
                rows(tiles_df, "tile", "id"), lambda row: row[0]
            )
        ]

    initial_tiles = collect_ids_per_tile(assign_initial_tiles(df, 20))
    final_tiles = collect_ids_per_tile(assign_final_tiles(df, 20))
    assert (
        {7, 8} in initial_tiles
        and sum(map(len, initial_tiles)) == 402
        and max(map(len, initial_tiles)) <= 40
    )
    covered_pairs = {
        pair for tile in final_tiles for pair in itertools.combinations(sorted(tile), 2)
    }
    assert (
        covered_pairs >= {(a, b) for b in range(150, 200) for a in range(b)}
        and max(map(len, final_tiles)) <= 70
    )


def test_deduplicate_documents_keeps_one_row_per_id(spark):
    input_rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, "x"),
        (2, None, "x"),
        (None, "c", "x"),
    ]
    df = create_df(spark, "doc_id long, text string, version string", input_rows)
    assert rows(deduplicate_documents(df)) == [(1, "b", "y"), (2, None, "x")]
