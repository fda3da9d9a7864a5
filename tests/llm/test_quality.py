import math
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.corpora import TextGenerator, create_dirty_documents_df, split_words
from tests.support import create_df, sort_records, rows
from ticketlake.llm.quality import evaluate_quality, measure_fertility
from ticketlake.llm.queries import read_table
from ticketlake.llm.vocabulary import resolve_tokenizer_file

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_and_base_rule_match_reference_on_dirty_input(spark):
    generator = TextGenerator(1)
    unique_words = [f"w{i}" for i in range(80)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "a b\n\na b\na b \n \n \na b",
        "#*$%&|<>!?",
        generator.text(3) * 2,
        generator.text(900),
    ]
    docs_df = create_dirty_documents_df(
        spark, generator.numbered([*texts, "ab" * 1_000_000])
    )
    quality_df = evaluate_quality(docs_df)
    expected = sort_records(
        (doc_id, *reference_counts(text))
        for doc_id, text in rows(docs_df, "doc_id", "text")
    )
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == expected
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_fertility_metrics_match_sentencepiece(spark):
    texts = [TextGenerator(2).text(3), "Привет, мир! 123", "𒀀𒀁 ᚠᚢᚦ and text", "12 34"]
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file("piece_bpe_32k.model"))
    )
    metrics = (
        measure_fertility(
            create_df(spark, "doc_id long, text string", enumerate(texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.population for row in metrics] == [
        "LATIN",
        "CYRILLIC",
        "LATIN",
        "OTHER",
    ]
    for text, row in zip(texts, metrics):
        ids = model.encode(" ".join(split_words(text)))
        entropy = -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )
        expected = (
            len(ids),
            len("".join(split_words(text))) / len(ids),
            sum(map(model.is_byte, ids)) / len(ids),
            entropy,
        )
        assert (
            row.n_tokens,
            row.chars_per_token,
            row.fallback_share,
            row.token_entropy,
        ) == pytest.approx(expected)


def test_thresholds_apply_per_language(large_spark):
    generator = TextGenerator(3)

    def generate_runic_text() -> str:
        return " ".join(
            "".join(generator.random.choices("ᚠᚢᚦᚨᚱᚲᚷᚹᚺᚾ", k=4)) for _ in range(80)
        )

    samples = (
        [(generator.text(6), "one") for _ in range(30)]
        + [(generate_runic_text(), "two") for _ in range(30)]
        + [(generate_runic_text(), "one")]
    )
    docs_df = create_df(
        large_spark,
        "doc_id long, text string, lang string",
        [(n, *sample) for n, sample in enumerate(samples)],
    )
    ((doc_id, reasons),) = rows(
        evaluate_quality(docs_df).filter("NOT kept"), "doc_id", "outside_bands"
    )
    assert doc_id == 60 and {"chars_per_token", "fallback_share"} <= set(reasons)

    schema = "population string, measure string, low double, high double"
    thresholds_df = create_df(
        large_spark, schema, [("two", "fallback_share", None, 0.5)]
    )
    assert rows(
        evaluate_quality(docs_df, limits=thresholds_df).filter("NOT kept"), "doc_id"
    ) == [(n,) for n in range(30, 60)]


def test_quality_filter_agrees_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_df = evaluate_quality(read_table(spark, data_dir)).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.expr("avg(INT(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
