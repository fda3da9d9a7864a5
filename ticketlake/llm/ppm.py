"""Score documents with byte-level prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is coded in the longest context it appeared in during training. Every longer observed context costs an
escape, whose count is that context's number of distinct symbols (method C of Moffat, 1990). Those symbols are then
excluded from shorter contexts. Below the empty context, all bytes not yet excluded are equally likely.

A context's symbols are a subset of its parent's (the next shorter context). The exclusion set therefore depends only
on the node, so the whole trie can be stored as a table that Spark builds and queries with joins.
"""

import dataclasses
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.arrays import lengths_to_offsets, uncovered_mask
from ticketlake.llm.corpus import checkpoint, select_texts
from ticketlake.llm.item_weights import Itemizer, count_items, sum_item_weights
from ticketlake.llm.texts import TextBatch, lower_ascii
from ticketlake.operators.joins import lookup_join
from ticketlake.scratch import delete_materialized

# This byte never occurs in valid UTF-8. It left-pads the initial contexts and serves as the end-of-text symbol.
BOUNDARY = 0xFF
# A context and its symbol are packed into one positive BIGINT, with the symbol in the lowest byte.
MAX_ORDER = 6


@dataclasses.dataclass(frozen=True)
class PpmModel:
    """A trained PPM model that can be stored as a table.

    ``trie`` has one row per context: its ``depth``, its bytes as ``context``, the ``counts`` of the symbols that
    followed it, their ``total`` and ``n_symbols``, and their total count in the parent context as ``in_parent``.
    """

    trie: DataFrame
    order: int
    lower_case: bool


def train_ppm(docs: DataFrame, order: int = 4, lower_case: bool = True) -> PpmModel:
    """Train a model by counting every byte of ``docs`` in each context of up to ``order`` bytes, without pruning."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    ngram_counts = count_items(
        select_texts(docs), _build_ngram_itemizer(order, lower_case)
    )
    by_depth = _with_context(ngram_counts, f"explode(sequence(0, {order}))")
    edges = checkpoint(
        by_depth.groupBy("depth", "context", "symbol").agg(
            F.sum("count").alias("count")
        )
    )
    parents = edges.selectExpr(
        "depth + 1 AS depth", "context AS shorter", "symbol", "count AS in_parent"
    )
    children = edges.withColumn("shorter", F.expr(_last_bytes("context", "depth - 1")))
    nodes = children.join(parents, ["depth", "shorter", "symbol"], "left").groupBy(
        "depth", "context"
    )
    trie = nodes.agg(
        F.expr("map_from_entries(collect_list(struct(symbol, count))) AS counts"),
        F.sum("count").alias("total"),
        F.count("*").alias("n_symbols"),
        F.sum("in_parent").alias("in_parent"),
    )
    model = PpmModel(checkpoint(trie), order, lower_case)
    delete_materialized(edges)
    return model


def ppm_scores(docs: DataFrame, model: PpmModel) -> DataFrame:
    """Compute the code length of each full text, including its end-of-text symbol, under a pretrained model.

    Returns ``doc_id``, ``n_bytes``, ``score`` (the log10 probability) and ``bits_per_byte`` for every document, and
    no rows for empty input. Null or empty text is scored on the end-of-text symbol alone, identical texts get the
    same score, and an empty model yields eight bits per symbol. Rows with a null id are dropped, duplicate ids
    resolve to the greatest text, and other columns are ignored.
    """
    weight_fn = functools.partial(_log_probabilities, model=model)
    return sum_item_weights(
        select_texts(docs),
        _build_ngram_itemizer(model.order, model.lower_case),
        weight_fn,
    ).selectExpr(
        "doc_id",
        "n_items - 1 AS n_bytes",
        "total AS score",
        "-total * log2(10) / n_items AS bits_per_byte",
    )


def _build_ngram_itemizer(order: int, lower_case: bool) -> Itemizer:
    def extract_ngrams(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Pack each symbol and its longest context into one integer."""
        texts = lower_ascii(texts) if lower_case else texts
        padded = np.insert(texts.data, np.repeat(texts.offsets, 8), BOUNDARY)
        windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1).astype(
            np.int64
        )[1:]
        offsets = lengths_to_offsets(texts.lengths + 1)
        pad_starts = offsets[1:] + 7 * np.arange(len(texts.lengths))
        return (
            pa.array(
                windows[uncovered_mask(len(windows), pad_starts, pad_starts + 7)]
                & (1 << 8 * (order + 1)) - 1
            ),
            offsets,
        )

    return Itemizer(extract_ngrams, "long")


def _last_bytes(value: str, n_bytes: str) -> str:
    return f"{value} & (shiftleft(1L, 8 * ({n_bytes})) - 1)"


def _with_context(ngrams: DataFrame, depth_expr: str) -> DataFrame:
    context_expr = _last_bytes("shiftright(item, 8)", "depth") + " AS context"
    return ngrams.withColumn("depth", F.expr(depth_expr)).selectExpr(
        "*", context_expr, "INT(item & 255) AS symbol"
    )


def _log_probabilities(ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Compute the log10 probability of each distinct n-gram's symbol given its context."""

    def lookup_nodes(items: DataFrame, depth_expr: str) -> DataFrame:
        joined = lookup_join(
            _with_context(items, depth_expr), model.trie, ["depth", "context"], ["item"]
        )
        return joined.withColumn("count", F.expr("counts[symbol]")).drop(
            "counts", "context", "symbol"
        )

    distinct_ngrams = checkpoint(ngrams.repartition("item").distinct())
    no_escape_expr = "log10(count / (total + n_symbols)) AS weight"
    max_order_weights = checkpoint(
        lookup_nodes(distinct_ngrams, str(model.order)).selectExpr(
            "item", no_escape_expr
        )
    )
    delete_materialized(distinct_ngrams)

    # Back off from the longest context to the uniform distribution at depth -1.
    backoff_window = Window.partitionBy("item").orderBy(F.desc("depth"))
    backoff_steps = lookup_nodes(
        max_order_weights.filter("weight IS NULL").select("item"),
        f"explode(sequence(-1, {model.order}))",
    ).withColumns(
        {
            "is_coded": F.lag("count").over(backoff_window).isNotNull(),
            "n_excluded": F.coalesce(F.lag("n_symbols").over(backoff_window), F.lit(0)),
            "excluded_total": F.coalesce(
                F.lag("in_parent").over(backoff_window), F.lit(0)
            ),
        }
    )
    probability_expr = """CASE
        WHEN depth = -1 THEN 1 / (256 - n_excluded)
        WHEN n_symbols > n_excluded
        THEN coalesce(count, n_symbols - n_excluded) / (total - excluded_total + n_symbols - n_excluded)
        ELSE 1 END"""
    backoff_weights = (
        backoff_steps.filter("NOT is_coded")
        .groupBy("item")
        .agg(F.expr(f"sum(log10({probability_expr})) AS weight"))
    )
    return checkpoint(
        max_order_weights.filter("weight IS NOT NULL").union(backoff_weights)
    )
