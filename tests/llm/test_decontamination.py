import numpy as np
import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    create_dirty_documents_df,
)
from tests.llm.test_line_dedup import normalised
from tests.support import create_df, rows
from ticketlake.llm import decontamination
from ticketlake.llm.decontamination import OverlapConfig, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, computing the full DP table by row."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, 1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def brute_force_contamination(
    texts: dict, items: list[tuple], config: OverlapConfig
) -> list[tuple]:
    passages: dict[str, set] = {}
    for item_id, text in items:
        item = normalised(text or "")
        for start in range(
            max(len(item) - config.passage_chars, 0) + 1
            if len(item) >= config.min_chars
            else 0
        ):
            passages.setdefault(
                item[start : start + config.passage_chars].strip(), set()
            ).add(item_id)
    result = []
    for doc_id in sorted(texts):
        text = normalised(texts[doc_id] or "")
        distances = {passage: min_edit_distance(passage, text) for passage in passages}
        matches = {
            passage: distance
            for passage, distance in distances.items()
            if distance <= config.edit_budget(len(passage))
        }
        item_ids = sorted(
            {item_id for passage in matches for item_id in passages[passage]} - {None}
        )
        result.append(
            (
                doc_id,
                bool(matches),
                item_ids,
                len(matches),
                min(matches.values(), default=None),
            )
        )
    return result


def make_contaminated_corpus(seed: int) -> tuple[dict, list[tuple]]:
    generator = TextGenerator(seed)
    items = [
        (item_id, generator.line(size))
        for item_id, size in enumerate([5, 9, 14, 30, 45])
    ]
    texts = [generator.text(2) for _ in range(5)] + [
        items[3][1].upper(),
        generator.text(150) + " " + items[4][1][40:220],
    ]
    for _, item in items:
        for percent in (0, 4, 8, 10, 12, 16):
            texts.append(
                f"{generator.line(9)} {generator.misspelled(item, len(item) * percent // 100)} {generator.line(9)}"
            )
    texts += [items[2][1][:55], items[2][1][55:], items[2][1][6:-2]]
    edge_case_items = [
        items[0],
        (7, items[1][1]),
        (None, texts[0]),
        (8, None),
        (9, ""),
        (10, "word"),
    ]
    return generator.numbered(texts), items + edge_case_items


def test_matches_brute_force_on_dirty_input(spark):
    texts, items = make_contaminated_corpus(1)
    expected = brute_force_contamination(texts, items, OverlapConfig())
    assert (
        rows(
            find_contamination(
                create_dirty_documents_df(spark, texts),
                create_df(spark, BENCHMARK_SCHEMA, items),
            )
        )
        == expected
    )
    assert {0, 8, None} <= {row[4] for row in expected}


def test_matches_brute_force_with_multiple_passes_and_steps(large_spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_CHARS_PER_PASS", 900)
    monkeypatch.setattr(decontamination, "_HITS_PER_STEP", 40)
    monkeypatch.setattr(decontamination, "_REGIONS_PER_STEP", 7)
    (texts, items), config = make_contaminated_corpus(2), OverlapConfig(
        passage_chars=60, edit_percent=12, q=6
    )
    result_df = find_contamination(
        create_documents_df(large_spark, texts),
        create_df(large_spark, BENCHMARK_SCHEMA, items),
        config,
    )
    assert rows(result_df) == brute_force_contamination(texts, items, config)


def test_detects_excerpt_at_any_offset_in_benchmark_item(spark):
    # The item is synthetic, and the second half of the excerpts is deliberately corrupted.
    item = normalised(TextGenerator(3).line(60))
    excerpts = [item[start : start + 100] for start in range(len(item) - 99)]
    corrupted = [
        "".join("x" if pos % 11 == 5 else char for pos, char in enumerate(text))
        for text in excerpts
    ]
    texts = {
        doc_id: f"0000 {text} 0000" for doc_id, text in enumerate(excerpts + corrupted)
    }
    actual = rows(
        find_contamination(
            create_documents_df(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, [(1, item)]),
        )
    )
    assert [(row[2], row[4]) for row in actual] == [([1], 0)] * len(excerpts) + [
        ([1], 9)
    ] * len(corrupted)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, {1: "any text"}),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert rows(result_df) == [(1, False, [], 0, None)]


def test_config_rejects_q_gram_too_long_for_passages():
    with pytest.raises(ValueError):
        OverlapConfig(q=30)
