"""Word unigram model with additive smoothing, used as the baseline for other language models."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlake.llm.arrays import lengths_to_offsets
from ticketlake.llm.corpus import checkpoint, select_texts
from ticketlake.llm.item_weights import Itemizer, count_items, sum_item_weights
from ticketlake.llm.texts import TextBatch, is_ascii_whitespace, lower_ascii, word_spans
from ticketlake.scratch import delete_materialized


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Score ``docs`` with a unigram model trained on ``train_docs``.

    Tokens are the words, with A-Z lowercased, plus one end-of-text token. Given ``N`` training tokens and vocabulary
    size ``V``, a token seen ``c`` times has probability ``(c + smoothing) / (N + smoothing * (V + 1))``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``score`` (the log10 probability) for every
    document. A null or empty text has only the end-of-text token, and an empty training set gives every text a score
    of 0. Rows with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    tokenizer = Itemizer(_tokenize, "binary")
    counts = checkpoint(count_items(select_texts(train_docs), tokenizer))
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    denominator = total_tokens + smoothing * (vocab_size + 1)
    weights = counts.selectExpr(
        "item", f"log10((count + {smoothing}D) / {denominator}D) AS weight"
    )
    scored = sum_item_weights(
        select_texts(docs),
        tokenizer,
        lambda _: weights,
        math.log10(smoothing / denominator),
    )
    delete_materialized(counts)
    return scored.selectExpr(
        "doc_id",
        "n_items AS n_tokens",
        "n_known",
        f"{total_tokens}L AS train_tokens",
        "total AS score",
    )


def _tokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty string as the end-of-text token."""
    texts = lower_ascii(texts)
    words = word_spans(texts)
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    return TextBatch(
        texts.data[~is_ascii_whitespace(texts.data)], lengths_to_offsets(lengths)
    ).to_arrow(), lengths_to_offsets(words.counts + 1)
