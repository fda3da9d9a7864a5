import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    lower,
    create_dirty_documents_df,
    split_words,
)
from tests.support import rows
from ticketlake.llm import item_weights
from ticketlake.llm.ppm import ppm_scores, train_ppm
from ticketlake.llm.unigram import unigram_scores


class ReferencePpm:
    """Reference PPM model (escape method C with exclusion) that processes one symbol at a time."""

    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + lower(text).encode() + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.followers[context[backoff:]].items()
                if candidate not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


@pytest.fixture(scope="module")
def texts() -> dict:
    generator = TextGenerator(1)
    return generator.numbered(
        [generator.text(size) for size in (1, 1, 2, 2, 3, 3, 5, 200)]
    )


@pytest.fixture(scope="module")
def training(texts) -> dict:
    return dict(list(texts.items())[::2])


def test_reference_ppm_probabilities_sum_to_one(training):
    model = ReferencePpm(training.values(), 3)
    for context in (b"ba ", b"xyz", b"\xff\xff\xff", b"qqa"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_ppm_matches_reference_on_dirty_input(
    spark, large_spark, texts, training, order, monkeypatch
):
    monkeypatch.setattr(item_weights, "_PORTION_BYTES", 500)
    session = large_spark if order == 4 else spark
    model = ReferencePpm(training.values(), order)
    scores_df = ppm_scores(
        create_dirty_documents_df(session, texts),
        train_ppm(create_dirty_documents_df(session, training), order),
    )
    expected = {doc_id: model.score(text) for doc_id, text in texts.items()}
    assert dict(rows(scores_df, "doc_id", "score")) == pytest.approx(expected)


def test_unigram_scores_match_reference_counts(spark, texts, training):
    counts = Counter(
        token for text in training.values() for token in [*split_words(lower(text)), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    actual = rows(
        unigram_scores(
            create_dirty_documents_df(spark, texts),
            create_dirty_documents_df(spark, training),
        )
    )
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *values in actual:
        tokens = [*split_words(lower(texts[doc_id])), ""]
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert values == pytest.approx(
            [
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                score,
            ]
        )


def test_models_handle_empty_training_set(spark):
    docs = create_documents_df(spark, {1: "abc", 2: None})
    empty_df = create_documents_df(spark, {})
    assert rows(
        ppm_scores(docs, train_ppm(empty_df)), "n_bytes", "round(bits_per_byte, 9)"
    ) == [(0, 8.0), (3, 8.0)]
    assert rows(unigram_scores(docs, empty_df)) == [
        (1, 2, 0, 0, 0.0),
        (2, 1, 0, 0, 0.0),
    ]
