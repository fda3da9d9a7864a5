"""Quality filtering by tokeniser fertility: reject documents whose token metrics are outliers for their language."""

import base64
import dataclasses
import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    splitmix64,
    sequence_indices,
    run_offsets,
    segment_sums,
    window_hashes,
)
from ticketlake.llm.corpus import (
    checkpoint,
    replace_invalid_utf8,
    prepare_for_arrow_udf,
)
from ticketlake.llm.texts import (
    NEWLINE,
    TextBatch,
    line_spans,
    iter_bounded_batches,
    span_hashes,
    word_spans,
    extract_words,
)
from ticketlake.llm.vocabulary import (
    PORTION_BYTES,
    Encoder,
    WordEncoder,
    resolve_tokenizer_file,
)
from ticketlake.operators.joins import lookup_join

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation regex for the byte-level BPE.
_BYTE_RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Scripts, identified by the first word of the Unicode character name.
_SCRIPTS = """OTHER LATIN GREEK CYRILLIC ARMENIAN HEBREW ARABIC DEVANAGARI BENGALI TAMIL TELUGU THAI GEORGIAN
    ETHIOPIC KHMER HANGUL HIRAGANA KATAKANA CJK""".split()
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 3
# Byte-level BPE merging takes quadratic time, so longer words are encoded in chunks of this many characters.
_MERGED_CHARS = 1000
# The entropy of typical text plateaus at about this many tokens.
_ENTROPY_HORIZON = 256
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclasses.dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric from its per-language median.

    The tolerance is ``max(spreads * IQR, share * median + slack)``, where IQR is the interquartile range.
    """

    measure: str
    spreads: float = 3.0
    share: float = 0.12
    slack: float = 0.0
    below: bool = True
    above: bool = True


TOLERANCE_BANDS = (
    ToleranceBand("chars_per_token"),
    ToleranceBand("chars_per_byte_token"),
    ToleranceBand("fallback_share", slack=0.1, below=False),
    ToleranceBand("relative_entropy", above=False),
)


def evaluate_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    limits: DataFrame | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the :func:`measure_fertility` metrics and quality flags for each document.

    ``base_failed`` is true if the text has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them are in repeated n-grams. ``outside_bands`` lists the metrics outside the ``limits`` for the
    row's ``population``. By default, :func:`compute_rejection_thresholds` derives the limits from the input
    documents that pass the base rule. ``kept`` is true if both checks pass. Limits are inclusive, and the band
    check is skipped for populations without limits.

    Rows are evaluated independently, so null ids and duplicate rows are preserved, and empty input returns no
    rows. Null and empty texts fail the base rule, and long texts are not truncated. Other columns are ignored.
    """
    base_failed = f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    metrics = checkpoint(measure_fertility(docs, tokenizer_dir)).withColumn(
        "base_failed", F.expr(base_failed)
    )
    if limits is None:
        limits = compute_rejection_thresholds(metrics.filter("NOT base_failed"))
    grouped_limits = limits.groupBy("population").agg(
        F.expr("collect_list(struct(measure, low, high)) AS limits")
    )
    map_entries = ", ".join(
        f"'{band.measure}', {band.measure}" for band in TOLERANCE_BANDS
    )
    failures = f"filter(limits, band -> map({map_entries})[band.measure] NOT BETWEEN band.low AND band.high)"
    result = lookup_join(
        metrics, checkpoint(grouped_limits), ["population"], ["doc_id"]
    )
    result = result.selectExpr(
        *metrics.columns,
        f"coalesce(array_sort({failures}.measure), array()) AS outside_bands",
    )
    return result.withColumn(
        "kept", F.expr("NOT base_failed AND size(outside_bands) = 0")
    )


def compute_rejection_thresholds(
    metrics: DataFrame, bands: tuple[ToleranceBand, ...] = TOLERANCE_BANDS
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per ``measure`` and ``population``; null means unbounded.

    Quartiles are computed without sampling. Values are first rounded to three decimal places and aggregated into
    a histogram, which bounds the size of each population regardless of its document count.
    """
    metric_structs = [
        F.struct(
            F.bround(F.least(band.measure, F.lit(100.0)), 3).alias("value"),
            *[
                F.lit(value).alias(name)
                for name, value in dataclasses.asdict(band).items()
            ],
        )
        for band in bands
    ]
    group_keys = [
        "population",
        *[field.name for field in dataclasses.fields(ToleranceBand)],
    ]
    values = metrics.filter("n_words > 0").select(
        "population", F.inline(F.array(*metric_structs))
    )
    histogram = values.groupBy(*group_keys, "value").count()
    quartiles = histogram.groupBy(*group_keys).agg(
        F.expr("percentile(value, array(0.25, 0.5, 0.75), count) AS q")
    )
    margin = "greatest(spreads * (q[2] - q[0]), share * q[1] + slack)"
    return quartiles.selectExpr(
        "population",
        "measure",
        f"IF(below, q[1] - {margin}, NULL) AS low",
        f"IF(above, q[1] + {margin}, NULL) AS high",
    )


def measure_fertility(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute word counts and tokeniser metrics for each document. Words are split on ASCII whitespace.

    - ``n_words`` counts words, ``word_chars`` their code points, and ``n_symbols`` the characters in ``#*$%&|<>``.
      ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
      covered by a 3-gram that occurs more than once in the text.
    - ``population`` is ``lang``, falling back to the text's dominant script if that is null or missing.
    - Encoding each word with SentencePiece gives ``n_tokens``, ``chars_per_token``, ``fallback_share`` (the fraction
      of byte-fallback tokens), ``token_entropy`` in bits, and ``relative_entropy`` (normalised by the maximum for
      the text's length). ``chars_per_byte_token`` uses a multilingual byte-level BPE.

    Ratios are null for texts with no words.
    """
    tokenizer_files = [
        resolve_tokenizer_file(name, tokenizer_dir)
        for name in (PIECE_MODEL, BYTE_RANKS)
    ]
    encode = WordEncoder(docs.sparkSession, tokenizer_files, _build_word_encoder)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for outer_batch, outer_texts in iter_bounded_batches(batches, PORTION_BYTES):
            encoded = encode(extract_words(outer_texts, word_spans(outer_texts)))
            for batch, texts in iter_bounded_batches([outer_batch]):
                counts = _text_counts(texts)
                batch_words = encoded[: counts["n_words"].sum()]
                encoded = encoded[counts["n_words"].sum() :]
                token_stats = _token_counts(
                    batch_words, np.append(0, counts["n_words"].cumsum())
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang": batch["lang"],
                        **counts,
                        **token_stats,
                    }
                )

    lang = "STRING(lang)" if "lang" in docs.columns else "STRING(NULL)"
    input_df = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id",
        f"{lang} AS lang",
        "coalesce(STRING(text), '') AS text",
    )
    schema = """doc_id long, lang string, n_words long, n_symbols long, n_dup_lines long, n_repeat_words long,
        word_chars long, n_tokens long, n_fallback long, n_byte_tokens long, token_entropy double, script string"""
    return (
        replace_invalid_utf8(prepare_for_arrow_udf(input_df))
        .mapInArrow(compute_metrics, schema)
        .selectExpr(
            "doc_id",
            *_COUNT_COLUMNS,
            "coalesce(lang, script) AS population",
            "n_tokens",
            "try_divide(word_chars, n_tokens) AS chars_per_token",
            "try_divide(word_chars, n_byte_tokens) AS chars_per_byte_token",
            "try_divide(n_fallback, n_tokens) AS fallback_share",
            "token_entropy",
            f"try_divide(token_entropy, log2(least(n_tokens + 1, {_ENTROPY_HORIZON}))) AS relative_entropy",
        )
    )


def _build_word_encoder(piece_model: bytes, byte_ranks: bytes) -> Encoder:
    sp_model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    is_fallback = np.array(
        [sp_model.is_byte(token_id) for token_id in range(len(sp_model))]
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, byte_ranks.splitlines())
    }
    byte_bpe = tiktoken.Encoding(
        "bytes", pat_str=_BYTE_RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    @functools.cache
    def get_script_index(character: str) -> int:
        name = unicodedata.name(character, "").partition(" ")[0]
        return _SCRIPTS.index(name) if name in _SCRIPTS else 0

    def count_byte_tokens(text: str) -> int:
        if len(text) <= _MERGED_CHARS:
            return len(byte_bpe.encode_ordinary(text))
        return sum(
            count_byte_tokens(text[i : i + _MERGED_CHARS])
            for i in range(0, len(text), _MERGED_CHARS)
        )

    def encode(words: list[str]) -> pa.Array:
        ids = pa.array(
            sp_model.encode(words, num_threads=1) if words else [], pa.list_(pa.int32())
        )
        word_stats = {
            "chars": list(map(len, words)),
            "n_fallback": segment_sums(
                is_fallback[ids.values.to_numpy()], ids.offsets.to_numpy()
            ),
            "n_byte_tokens": [count_byte_tokens(" " + word) for word in words],
            "script": [get_script_index(word[len(word) // 2]) for word in words],
        }
        fields = [
            ids,
            *[pa.array(values, pa.int32()) for values in word_stats.values()],
        ]
        return pa.StructArray.from_arrays(fields, ["ids", *word_stats])

    return encode


def _text_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    words = word_spans(texts)
    lines = line_spans(texts)
    n_texts = len(texts.lengths)
    salts = splitmix64(np.arange(n_texts))
    symbol_positions = np.flatnonzero(
        functools.reduce(np.logical_or, (texts.data == symbol for symbol in _SYMBOLS))
    )

    non_blank = np.flatnonzero(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    ends = lines.ends[non_blank]
    line_doc_indices = sequence_indices(lines.offsets)[non_blank]
    line_hashes = span_hashes(
        texts.data, lines.starts[non_blank], ends - (texts.data[ends - 1] == NEWLINE)
    )
    _, first_indices = np.unique(
        line_hashes + salts[line_doc_indices], return_index=True
    )

    starts, offsets = words.window_starts(_REPEAT_WORDS)
    ngrams = window_hashes(
        span_hashes(texts.data, words.starts, words.ends), _REPEAT_WORDS
    )[starts]
    _, inverse, counts = np.unique(
        ngrams + salts[sequence_indices(offsets)],
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WORDS)] = True
    return {
        "n_words": words.counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_dup_lines": np.bincount(
            np.delete(line_doc_indices, first_indices), minlength=n_texts
        ),
        "n_repeat_words": segment_sums(is_repeated, words.offsets),
    }


def _token_counts(
    words: pa.StructArray, offsets: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    ids = words.field("ids")
    word_lengths = words.field("chars").to_numpy()
    n_texts = len(offsets) - 1
    n_tokens = np.diff(ids.offsets.to_numpy()[offsets]).astype(np.int64)
    doc_token_keys = np.sort(
        np.repeat(np.arange(n_texts) << 32, n_tokens) | ids.flatten().to_numpy()
    )
    run_boundaries = run_offsets(doc_token_keys)
    doc_indices = doc_token_keys[run_boundaries[:-1]] >> 32
    token_probs = np.diff(run_boundaries) / n_tokens[doc_indices]
    script_bins = (
        sequence_indices(offsets) * len(_SCRIPTS) + words.field("script").to_numpy()
    )
    chars_by_script = np.bincount(
        script_bins, word_lengths, n_texts * len(_SCRIPTS)
    ).reshape(n_texts, -1)
    # Select OTHER (e.g. digits and symbols) only when the text has no recognised script.
    chars_by_script[:, 0] = 0.5
    return {
        "word_chars": segment_sums(word_lengths, offsets),
        "n_tokens": n_tokens,
        "n_fallback": segment_sums(words.field("n_fallback").to_numpy(), offsets),
        "n_byte_tokens": segment_sums(words.field("n_byte_tokens").to_numpy(), offsets),
        "token_entropy": np.bincount(
            doc_indices, token_probs * np.log2(1 / token_probs), n_texts
        ).astype(np.float64),
        "script": pa.array(_SCRIPTS).take(chars_by_script.argmax(axis=1)),
    }
