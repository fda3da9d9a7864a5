"""Test substring and suffix-array deduplication against brute-force references that index every window."""

import itertools
from collections import Counter

import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    create_dirty_documents_df,
    split_words,
)
from tests.support import rows
from ticketlake.llm import count_min, substring_dedup
from ticketlake.llm.substring_dedup import remove_repeated_windows
from ticketlake.llm.suffix_dedup import remove_repeated_strings


def make_corpus(seed: int) -> dict:
    generator = TextGenerator(seed)
    passage = generator.line(60)
    original = generator.text(8)
    long_text = generator.text(2000)
    texts = [
        original,
        original,
        original.upper(),
        original.replace(" ", " \t"),
        long_text,
        long_text[-900:],
        passage * 2,
    ]
    texts += [generator.reworded(original, n_edits) for n_edits in (1, 3, 6, 12)]
    texts += [f"{generator.line(40)} {passage} {generator.line(40)}" for _ in range(40)]
    for size in (12, 13, 14):
        texts += [
            f"{delimiter} {window} {delimiter}"
            for window in [generator.line(size)]
            for delimiter in "12"
        ]
    for size in (199, 200, 201):
        shared_substring = generator.line(80).encode("ascii", "ignore").decode()[:size]
        texts += [
            f"{generator.line(30)}{delimiter}{shared_substring}{delimiter}{generator.line(30)}"
            for delimiter in "12"
        ]
    # The two slices would reach the minimum match length only if a match crossed the document boundary.
    text_to_split = generator.line(80)
    return generator.numbered(
        [
            *texts,
            text_to_split,
            text_to_split[:150],
            text_to_split[150:300],
            "é" * 100,
            "é" * 101,
        ]
    )


def brute_force_window_dedup(texts: dict, window_size: int) -> list[tuple]:
    first_seen, result = {}, []
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window_size]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, deduped_text, len(words), len(removed_positions)))
    return result


def brute_force_suffix_dedup(texts: dict, min_bytes: int) -> list[tuple]:
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    window_counts = Counter(
        data[start : start + min_bytes]
        for data in encoded.values()
        for start in range(len(data) - min_bytes + 1)
    )
    result = []
    for doc_id, data in encoded.items():
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        removed_spans = [
            list(span)
            for is_kept, span in itertools.groupby(
                range(len(data)), keep_mask.__getitem__
            )
            if not is_kept
        ]
        result.append(
            (
                doc_id,
                bytes(itertools.compress(data, keep_mask)),
                len(data),
                [(span[0], span[-1] + 1) for span in removed_spans],
            )
        )
    return result


def test_window_dedup_matches_brute_force_on_dirty_input(spark):
    texts = make_corpus(1)
    assert rows(
        remove_repeated_windows(create_dirty_documents_df(spark, texts))
    ) == brute_force_window_dedup(texts, 13)


def test_window_dedup_finds_duplicates_visible_only_in_merged_sketches(
    large_spark, monkeypatch
):
    monkeypatch.setattr(count_min, "_SKETCHED_BYTES", 1)
    monkeypatch.setattr(substring_dedup, "_COMPARED_BYTES", 3000)
    texts = make_corpus(2)
    assert rows(
        remove_repeated_windows(create_documents_df(large_spark, texts), 3)
    ) == brute_force_window_dedup(texts, 3)


def test_suffix_dedup_matches_brute_force_on_dirty_input(spark):
    texts = make_corpus(3)
    assert rows(
        remove_repeated_strings(create_dirty_documents_df(spark, texts))
    ) == brute_force_suffix_dedup(texts, 200)


@pytest.mark.parametrize("min_bytes", [14, 200])
def test_suffix_dedup_matches_brute_force_when_oversized_buckets_are_fully_split(
    large_spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(count_min, "_SKETCHED_BYTES", 1)
    texts = {doc_id: text and text[:5000] for doc_id, text in make_corpus(4).items()}
    deduped_df = remove_repeated_strings(
        create_documents_df(large_spark, texts), min_bytes, bucket_bytes=2 * min_bytes
    )
    assert rows(deduped_df) == brute_force_suffix_dedup(texts, min_bytes)
