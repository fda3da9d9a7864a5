"""Tokenize documents and pack them into training sequences using bounded-space online best-fit bin packing."""

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketlake.functions.columns import quote
from ticketlake.llm.arrays import lengths_to_offsets, sequence_indices, concat_ranges
from ticketlake.llm.corpus import replace_invalid_utf8, select_texts
from ticketlake.llm.texts import (
    SPACE,
    Spans,
    TextBatch,
    split_at,
    from_arrow,
    is_ascii_whitespace,
    iter_bounded_batches,
)
from ticketlake.llm.vocabulary import PORTION_BYTES, Encoder, WordEncoder

SEQUENCE_TOKENS = 1024
# Each lane (an independently packed shard) ends with a few partly filled sequences; at this size the waste is small.
DOCUMENTS_PER_LANE = 4096
_RUN_CHARS = 400
_TASKS_PER_CORE = 16


class OpenBins:
    """Online best-fit bin packing with at most ``limit`` open bins (Csirik and Johnson, 2001).

    Bit ``n`` of a bitset is set when an open bin has ``n`` free slots. The best fit is the lowest set bit at or above
    the item's size. The lowest set bit overall is the fullest bin, which is closed to stay within the limit.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._n_open = self._n_bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset in it."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece of {size} tokens does not fit sequences of {self._capacity}"
            )
        if candidate_bits := self._bitset >> size << size:
            bin_id, free_space = self._take_fullest(candidate_bits)
        else:
            bin_id, free_space = self._n_bins, self._capacity
            self._n_bins += 1
        if free_space > size:
            if self._n_open == self._limit:
                self._take_fullest(self._bitset)
            self._by_free[free_space - size].append(bin_id)
            self._bitset |= 1 << (free_space - size)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, bitset: int) -> tuple[int, int]:
        free_space = (bitset & -bitset).bit_length() - 1
        bin_id = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: Path, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the token ids into chunks that fit in a sequence.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Only documents longer than ``capacity`` are
    split: the first chunk holds the remainder and all later chunks are full.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32), and no rows for empty input. Null or empty text yields only ``eos_id``, and long
    texts are not truncated. Rows with a null id are dropped, duplicate ids resolve to the greatest text, and other
    columns are ignored.
    """
    encode = WordEncoder(docs.sparkSession, [tokenizer_path], _build_byte_level_encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_batch in iter_bounded_batches(batches, PORTION_BYTES):
            words = _whitespace_prefixed_word_spans(text_batch)
            encoded = encode(
                TextBatch(
                    text_batch.data, np.append(words.starts, len(text_batch.data))
                ).to_arrow()
            )
            offsets = encoded.offsets.to_numpy()[words.offsets]
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + np.int64(1)
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = sequence_indices(lengths_to_offsets(n_chunks))
            chunk_idx = concat_ranges(0, n_chunks)
            ends = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": TextBatch(
                        ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ).to_arrow(),
                }
            )

    return replace_invalid_utf8(select_texts(docs)).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 1024,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    ``chunks`` is the output of :func:`tokenize_into_chunks`, or any DataFrame that has its first four columns.
    Chunks are hash-partitioned into lanes, each packed by its own :class:`OpenBins`. A lane is processed in batches
    (``wave``) of about ``open_bins`` documents, longest chunk first, so that short chunks fill the space left by
    long ones while those bins are still open. The result is independent of the input partitioning and deterministic
    across task retries. The lane count scales with ``n_documents``, but the task count is capped by cluster size:
    each task packs its lanes sequentially. Ties go to the most recently used bin. Existing ``sequence_id`` or
    ``offset`` columns are replaced.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = bins = None
        for batch in batches:
            placements = np.zeros((2, len(batch)), np.int64)
            for row, (lane, size) in enumerate(
                zip(batch["lane"].tolist(), batch["size"].tolist())
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins)
                placements[:, row] = bins.place(size)
            sequence_ids = batch["lane"].to_numpy() << 32 | placements[0]
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "sequence_id": sequence_ids,
                    "offset": placements[1],
                }
            )

    passthrough_columns = [
        quote(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    n_lanes = n_documents // DOCUMENTS_PER_LANE + 1
    wave_expr = f"pmod(xxhash64(doc_id, piece), {n_lanes * (n_documents // n_lanes // open_bins + 1)}) AS wave"
    items = chunks.selectExpr(
        f"struct({', '.join(passthrough_columns)}) AS item", "length AS size", wave_expr
    )
    n_tasks = min(n_lanes, _most_tasks(chunks.sparkSession))
    partitioned = items.withColumn("lane", F.col("wave") % n_lanes).repartitionById(
        n_tasks, F.col("lane").cast("int")
    )
    partitioned = partitioned.sortWithinPartitions(
        "lane", "wave", F.desc("size"), "item.doc_id", "item.piece"
    )
    packed = partitioned.mapInArrow(
        pack_partition,
        items.selectExpr("item", "0L AS sequence_id", "0L AS offset").schema,
    )
    return packed.select("item.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its ``ids``, its ``length`` and the start ``offsets`` of its chunks."""
    chunks_by_sequence = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, ids))) AS parts")
    )
    concat_expr = "aggregate(parts.ids, X'', (head, part) -> concat(head, part)) AS ids"
    sequences = chunks_by_sequence.selectExpr(
        "sequence_id", concat_expr, "parts.offset AS offsets"
    )
    return sequences.withColumn("length", F.expr("octet_length(ids) DIV 4"))


def _most_tasks(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def _build_byte_level_encoder(tokenizer_json: bytes) -> Encoder:
    # Disable tokenizer parallelism by default, since each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not getattr(pre_tokenizer, "use_regex", False)
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without a normalizer or a prefix space"
        )
    # Byte-level tokens have one character per byte, but added tokens are plain text.
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )

    def encode(words: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            _concatenate_words(words), add_special_tokens=False
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )
        word_offsets = from_arrow(pa.array(words, pa.string())).offsets
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), word_offsets),
            ids,
        )

    return encode


def _concatenate_words(words: list[str]) -> list[str]:
    """Concatenate words wherever no token can span the boundary, to reduce per-text tokenizer overhead."""
    runs: list[str] = []
    for word in words:
        if (
            runs
            and word[0] == " "
            and len(runs[-1]) < _RUN_CHARS
            and not runs[-1][-1].isspace()
        ):
            runs[-1] += word
        else:
            runs.append(word)
    return runs


def _whitespace_prefixed_word_spans(texts: TextBatch) -> Spans:
    """Words with the white space before them. A byte-level BPE encodes each as it would in the whole text.

    No token reaches from a word into following white space. There is no cut behind a character that might
    itself be white space: those of Unicode begin with the byte C2, or with E1 to E3.
    """
    prev1, prev2, prev3 = (np.roll(texts.data, shift) for shift in (1, 2, 3))
    may_follow_space = (prev1 <= SPACE) | (prev2 == 0xC2) | (prev3 - 0xE1 <= 2)
    return split_at(texts, is_ascii_whitespace(texts.data) & ~may_follow_space)
