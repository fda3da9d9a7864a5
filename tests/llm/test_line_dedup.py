import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    brute_force_components,
    create_dirty_documents_df,
)
from tests.support import rows
from ticketlake.llm import line_dedup, similar_lines
from ticketlake.llm.alignment import batch_within_edits, levenshtein, within_edits
from ticketlake.llm.arrays import splitmix64, window_hashes
from ticketlake.llm.line_dedup import (
    pigeonhole_masks,
    remove_duplicate_lines,
    simhashes,
)
from ticketlake.llm.texts import Normaliser, from_arrow


def normalised(line: str) -> str:
    return " ".join(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in line))
    )


def simhash(line: str) -> int:
    ngram_hashes = window_hashes(np.array(list(map(ord, line)), np.uint32), 5).tolist()
    hashes = splitmix64(np.array(sorted({0, *ngram_hashes[:-4]}))).tolist()
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_line_dedup(
    texts: dict, percent: int = 90, max_hamming: int = 64
) -> list[tuple]:
    lines_by_doc = {
        doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)
    }
    hashes = {
        line: simhash(line)
        for line in map(normalised, itertools.chain(*lines_by_doc.values()))
        if line
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_hamming
        and 100 * levenshtein(a, b) <= (100 - percent) * max(len(a), len(b))
    ]
    components = brute_force_components(hashes, edges)
    seen = set()
    result = []
    for doc_id, doc_lines in lines_by_doc.items():
        retained_lines = []
        for line in doc_lines:
            component = components.get(normalised(line))
            if component is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return result


def make_corpus(seed: int) -> dict:
    generator = TextGenerator(seed)
    common_lines = [generator.line(size) for size in (3, 12, 40, 80, 3000)]
    hot_line = generator.line(70)
    texts = []
    for _ in range(60):
        line = generator.random.choice(common_lines[:4])
        variants = [
            line.upper() + " !",
            generator.misspelled(line, 1),
            generator.misspelled(hot_line, 2),
            "",
            generator.line(20),
        ]
        texts.append("\n".join(generator.random.sample(variants, 4)))
    return generator.numbered(
        [
            *texts,
            texts[0],
            common_lines[4],
            generator.misspelled(common_lines[4], 5) + "\n",
        ]
    )


def test_matches_brute_force_on_dirty_input(spark):
    texts = make_corpus(1)
    expected = brute_force_line_dedup(texts)
    assert (
        rows(remove_duplicate_lines(create_dirty_documents_df(spark, texts)))
        == expected
    )
    assert (
        sum(row[3] for row in expected)
        > sum(row[3] for row in brute_force_line_dedup(texts, percent=100)) + 20
    )


def test_finds_all_duplicates_with_oversized_buckets_and_false_positive_candidates(
    large_spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE", 6)
    texts = make_corpus(2)
    expected = brute_force_line_dedup(texts, 99, 7)
    assert (
        rows(remove_duplicate_lines(create_documents_df(large_spark, texts), 99, 7))
        == expected
        != brute_force_line_dedup(texts, 0, 7)
    )


def make_borderline_corpus(seed: int) -> dict:
    """Generate synthetic lines and deliberately corrupted copies close to the 90% similarity threshold."""
    generator, lines = TextGenerator(seed), []
    for length in (9, 10, 19, 20, 31, 50, 79, 100, 160, 250, 400):
        for extra_edits in (0, 1):
            line = normalised(generator.line(length)).replace(" ", "c")[:length]
            lines += [line, generator.misspelled(line, length // 10 + extra_edits)]
        for inserted, n_deleted in (("x", 0), ("y", 1), ("", 1)):
            lines.append(
                line := normalised(generator.line(length)).replace(" ", "c")[:length]
            )
            for pos in reversed(range(3, 8 * (length // 10), 8)):
                line = line[:pos] + inserted + line[pos + n_deleted :]
            lines.append(line)
    return generator.numbered(lines)


def test_finds_all_duplicates_at_threshold_regardless_of_simhash_distance(spark):
    texts = make_borderline_corpus(5)
    expected = brute_force_line_dedup(texts)
    assert rows(remove_duplicate_lines(create_documents_df(spark, texts))) == expected
    assert (
        sum(row[3] for row in expected)
        > sum(row[3] for row in brute_force_line_dedup(texts, max_hamming=12)) + 20
    )


@pytest.mark.parametrize("percent", [0, 70, 90, 100])
def test_equal_length_lines_are_compared_across_tiles_and_waves(
    large_spark, monkeypatch, percent
):
    monkeypatch.setattr(similar_lines, "_BLOCK_WEIGHT", 900)
    monkeypatch.setattr(similar_lines, "_BLOCKS_PER_TILE", 2)
    generator = TextGenerator(6)
    lines = [generator.line(30)[:length] for length in (40, 60, 90) for _ in range(12)]
    texts = dict(
        enumerate(
            lines
            + [
                generator.misspelled(line, generator.random.randint(1, 15))
                for line in lines
            ]
        )
    )
    assert rows(
        remove_duplicate_lines(create_documents_df(large_spark, texts), percent)
    ) == brute_force_line_dedup(texts, percent)


@pytest.mark.parametrize("percent", [40, 80, 90, 97])
def test_finds_all_duplicates_with_small_steps_and_oversized_slots(
    monkeypatch, percent
):
    for name, value in (
        ("_CHARS_PER_STEP", 500),
        ("_HITS_PER_STEP", 50),
        ("_CROWDED_SLOT", 2),
    ):
        monkeypatch.setattr(similar_lines, name, value)
    generator = TextGenerator(percent)
    originals = [generator.line(size) for size in (4, 8, 9, 25)] + [
        "ba keli " * 15,
        generator.line(3) + " mo" * 30,
    ]
    lines = sorted(
        {
            generator.misspelled(line, len(line) * edits // 150)
            for line in originals
            for edits in range(30)
        }
    )
    edges = [
        (a, b)
        for (a, first), (b, second) in itertools.combinations(enumerate(lines), 2)
        if 100 * levenshtein(first, second)
        <= (100 - percent) * max(len(first), len(second))
    ]
    ids = range(len(lines))
    role_flags = dict.fromkeys(["is_held", "is_probe"], [True] * len(lines))
    tile = pa.table(
        {"id": ids, "text": lines, "length": list(map(len, lines)), **role_flags}
    )
    actual = similar_lines._Tile(tile, percent).links().to_pydict()
    assert edges and brute_force_components(
        ids, zip(actual["a"], actual["b"])
    ) == brute_force_components(ids, edges)


def make_tile(lines: list[str], n_probe_only: int = 0) -> pa.Table:
    """Build a tile of lines with sequential ids. The last ``n_probe_only`` lines are probes that are not indexed."""
    ids = np.arange(len(lines))
    role_flags = {
        "is_held": ids < len(lines) - n_probe_only,
        "is_probe": [True] * len(lines),
    }
    return pa.table(
        {"id": ids, "text": lines, "length": list(map(len, lines)), **role_flags}
    )


def test_skips_alignment_for_long_lines_sharing_only_a_passage(monkeypatch):
    alignment_calls = []
    monkeypatch.setattr(
        similar_lines,
        "within_edits",
        lambda *args: alignment_calls.append(args) or within_edits(*args),
    )
    # The text is synthetic, and the last line is deliberately corrupted.
    generator = TextGenerator(7)
    passage, *suffixes = (
        "".join(generator.random.choices("abcdefghijkl", k=size))
        for size in [600] + [2400] * 12
    )
    lines = [passage + suffix for suffix in suffixes]
    actual = similar_lines._Tile(
        make_tile([*lines, generator.misspelled(lines[0], 250)]), 90
    ).links()
    assert [{*edge.values()} for edge in actual.to_pylist()] == [{0, 12}] and len(
        alignment_calls
    ) == 1


def apply_random_edits(
    rng: random.Random, line: str, n_edits: int, alphabet: str
) -> str:
    """Corrupt ``line`` with random character deletions, insertions and substitutions, singly or in runs."""
    while n_edits:
        run_length = rng.choice([1, 1, rng.randint(1, n_edits)])
        pos = rng.randint(0, len(line))
        n_deleted, n_inserted = rng.choice(
            [(run_length, 0), (0, run_length), (run_length, run_length)]
        )
        line = (
            line[:pos]
            + "".join(rng.choices(alphabet, k=n_inserted))
            + line[pos + n_deleted :]
        )
        n_edits = n_edits - run_length
    return line


@pytest.mark.parametrize("length", [3, 63, 64, 65, 128, 200, 900])
@pytest.mark.parametrize("n_pairs", [1, 40])
def test_batch_within_edits_matches_exact_edit_distance(length, n_pairs):
    # The text is synthetic.
    rng = random.Random(length)
    for alphabet in ("ab", "\0abc", "abcdefghijkl"):
        lines = [
            "".join(rng.choices(alphabet, k=length + extra)) for extra in range(n_pairs)
        ]
        variants = [
            apply_random_edits(rng, line, rng.randint(0, length // 3), alphabet + "x")
            for line in lines
        ]
        shorter, longer = zip(*(sorted(pair, key=len) for pair in zip(lines, variants)))
        distances = np.array(list(map(levenshtein, shorter, longer)))
        pairs = (
            from_arrow(pa.array(longer[::-1])),
            np.arange(n_pairs)[::-1],
            from_arrow(pa.array(shorter)),
        )
        assert batch_within_edits(*pairs, distances).all()
        assert (
            batch_within_edits(*pairs, np.maximum(distances - 1, 0)).tolist()
            == (distances == 0).tolist()
        )


@pytest.mark.parametrize("letters", ["abcdefghijkl", "abcdefghéĩũ漢"])
def test_near_misses_among_many_variants_are_not_aligned_individually(
    monkeypatch, letters
):
    alignment_calls = []
    monkeypatch.setattr(
        similar_lines,
        "within_edits",
        lambda *args: alignment_calls.append(args) or within_edits(*args),
    )
    # The text is synthetic. Three of the non-ASCII letters share the same final UTF-8 byte.
    rng = random.Random(8)
    original = "".join(rng.choices(letters, k=200))
    lines = sorted({apply_random_edits(rng, original, 15, letters) for _ in range(120)})
    ids = range(len(lines))
    edges = [
        (a, b)
        for a, b in itertools.combinations(ids, 2)
        if 10 * levenshtein(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    actual = similar_lines._Tile(make_tile(lines), 90).links().to_pydict()
    assert edges and brute_force_components(
        ids, zip(actual["a"], actual["b"])
    ) == brute_force_components(ids, edges)
    assert len(alignment_calls) < 2 * len(lines)


@pytest.mark.parametrize("percent", [60, 90])
@pytest.mark.parametrize("length", [10, 29, 70, 279, 640])
def test_probe_matches_regardless_of_offset_shift_from_edits(percent, length):
    # The text is synthetic, and the probe lines are deliberately corrupted.
    line = "".join(random.Random(length).choices("abcdé漢😀", k=length))
    budget = length * (100 - percent) // 100
    probes = []
    for n_edits in (budget, budget + 1):
        half, middle = (n_edits + 1) // 2, length // 2
        probes += [
            line[n_edits:],
            line[:-n_edits],
            line[:middle] + line[middle + n_edits :],
        ]
        probes += [
            "x" * (n_edits - half) + line[:-half],
            line[half:] + "x" * (n_edits - half),
        ]
        for replacement in ("", "x"):
            edit_positions = range(0, length, length // n_edits)[:n_edits]
            probes.append(
                "".join(
                    replacement if pos in edit_positions else char
                    for pos, char in enumerate(line)
                )
            )
    batches = make_tile([line, *probes], len(probes)).to_batches(3)
    actual = pa.Table.from_batches(similar_lines._find_tile_edges(batches, percent))[
        "a"
    ].to_pylist()
    assert sorted(actual) == [
        n for n, probe in enumerate(probes, 1) if levenshtein(line, probe) <= budget
    ]


@pytest.mark.parametrize("percent", [50, 80, 90, 96])
def test_single_probe_matches_at_every_length_difference(percent):
    # The text is synthetic. Each edit corrupts a different segment, and edits of one type add up to a large shift.
    rng = random.Random(percent)
    for _ in range(150):
        length = rng.choice([rng.randint(25, 120), rng.randint(120, 900)])
        line, budget = (
            "".join(rng.choices("abcdefghijklmnop", k=length)),
            length * (100 - percent) // 100,
        )
        width = int(similar_lines._segment_widths(length, budget))
        n_deleted = rng.randint(0, budget)
        n_inserted = rng.choice([0, min(n_deleted, budget - n_deleted)])
        edit_groups = rng.sample(
            [
                [""] * n_deleted,
                ["x{}"] * n_inserted,
                ["x"] * (budget - n_deleted - n_inserted),
            ],
            3,
        )
        midpoints = range(width // 2, length, width)
        edit_positions = rng.choice(
            [
                midpoints[:budget],
                midpoints[-budget:],
                sorted(rng.sample(midpoints, budget)),
            ]
        )
        edits = dict(zip(edit_positions, itertools.chain(*edit_groups)))
        probe = "".join(
            edits.get(pos, "{}").format(char) for pos, char in enumerate(line)
        )
        actual = similar_lines._find_tile_edges(
            make_tile([line, probe], 1).to_batches(), percent
        )
        assert [edge for batch in actual for edge in batch.to_pylist()] == [
            {"a": 1, "b": 0}
        ]


def test_segment_is_indexed_once_regardless_of_allowed_shift():
    # The text is synthetic.
    rng = random.Random(9)
    tile = similar_lines._Tile(
        make_tile(["".join(rng.choices("abcdefgh", k=400)) for _ in range(50)]), 90
    )
    (segments,) = tile.bands
    assert len(segments.lines) == (tile.budgets + segments.needed).sum()


def test_waves_assign_equal_tile_count_per_core(large_spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    lines_df = large_spark.range(6000).selectExpr(
        "id", "100 + id % 300 AS length", "'' AS text"
    )
    waves = similar_lines._schedule_tile_waves(lines_df, 90)
    assert [
        wave.select(F.spark_partition_id()).distinct().count() for wave in waves
    ] == [3, 3]


def test_each_task_indexes_one_block_and_no_wave_exceeds_input_size(
    large_spark, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    lines_df = large_spark.range(6000).selectExpr(
        "id", "100 + id % 60 AS length", "'' AS text"
    )
    tile_stats = [
        rows(
            wave.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.count_if("is_held")
            )
        )
        for wave in similar_lines._schedule_tile_waves(lines_df, 90)
    ]
    indexed_counts = [n_indexed for wave in tile_stats for _, _, n_indexed in wave]
    assert (
        len(indexed_counts) == 6
        and sum(indexed_counts) == 6000
        and max(indexed_counts) < 1250
    )
    assert max(sum(n_rows for _, n_rows, _ in wave) for wave in tile_stats) <= 6000


def test_simhash_distances_match_reference():
    generator = TextGenerator(3)
    lines = [normalised(generator.line(size)) for size in (1, 2, 30, 200)]
    actual = (
        simhashes(Normaliser()(from_arrow(pa.array(lines)))).view(np.uint64).tolist()
    )
    for (a, hash_a), (b, hash_b) in itertools.combinations(zip(lines, actual), 2):
        assert (hash_a ^ hash_b).bit_count() == (simhash(a) ^ simhash(b)).bit_count()


@pytest.mark.parametrize("n_lines", [0, 10**7, 10**12])
def test_hashes_within_hamming_threshold_match_under_at_least_one_mask(n_lines):
    masks = pigeonhole_masks(3, n_lines)
    rng = random.Random(4)
    assert min(mask.bit_count() for mask in masks) >= (n_lines // 256).bit_length()
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)
