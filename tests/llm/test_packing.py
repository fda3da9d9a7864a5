import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    create_dirty_documents_df,
)
from tests.support import rows
from ticketlake.llm import packing, vocabulary
from ticketlake.llm.packing import (
    OpenBins,
    pack_chunks,
    assemble_sequences,
    tokenize_into_chunks,
)
from ticketlake.llm.vocabulary import resolve_tokenizer_file

EOS_ID = 2


def decode_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_match_brute_force_best_fit(sizes, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    free_space = {}
    n_bins = 0
    for size in sizes:
        candidates = [
            bin_id for bin_id in reversed(free_space) if free_space[bin_id] >= size
        ]
        bin_id = min(candidates, key=free_space.get, default=n_bins)
        n_bins = max(n_bins, bin_id + 1)
        remaining = free_space.pop(bin_id, 20)
        assert bins.place(size) == (bin_id, 20 - remaining)
        if remaining > size:
            if len(free_space) == max_open_bins:
                del free_space[min(reversed(free_space), key=free_space.get)]
            free_space[bin_id] = remaining - size


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError):
        OpenBins(8, 2).place(9)


def test_packed_sequences_round_trip_token_ids_of_dirty_documents(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_WORDS", 500)
    monkeypatch.setattr(packing, "PORTION_BYTES", 600)
    generator = TextGenerator(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\u2009",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "é",
        "→",
        "7",
    ]
    random_texts = [
        "".join(
            generator.random.choices([*fragments, "a", "b.", "<|endoftext|>"], k=40)
        )
        for _ in range(150)
    ]
    texts = generator.numbered(
        [
            *random_texts,
            *[generator.line(size) for size in range(1, 60)],
            generator.text(300),
        ]
    )
    tokenizer_path = resolve_tokenizer_file("byte_bpe_50k.json")
    packed_df = pack_chunks(
        tokenize_into_chunks(
            create_dirty_documents_df(spark, texts), tokenizer_path, EOS_ID, capacity=64
        ),
        len(texts),
        capacity=64,
        open_bins=8,
    )
    chunks = rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    sequences = {
        sequence_id: decode_token_ids(ids)
        for sequence_id, ids in rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }

    restored_ids = {}
    for doc_id, doc_chunks in itertools.groupby(chunks, lambda chunk: chunk[0]):
        ids = restored_ids[doc_id] = []
        for expected_index, (
            _,
            chunk_index,
            start,
            length,
            sequence_id,
            offset,
        ) in enumerate(doc_chunks):
            assert (chunk_index, start) == (expected_index, len(ids)) and (
                length == 64 or chunk_index == 0
            )
            ids += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert restored_ids == {
        doc_id: [*ids, EOS_ID] for doc_id, ids in expected_ids.items()
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored_ids.values()))


def test_packing_is_space_efficient_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_LANE", 4000)
    chunks_df = spark.range(6000).selectExpr(
        "id doc_id", "0 piece", "pmod(hash(id), 1024) + 1 AS length", "1 offset"
    )
    actual = rows(pack_chunks(chunks_df, 6000), "sequence_id", "offset", "length")
    assert actual == rows(
        pack_chunks(chunks_df.repartition(5), 6000), "sequence_id", "offset", "length"
    )
    assert len({row[0] for row in actual}) < 1.02 * sum(row[2] for row in actual) / 1024


def test_partition_count_is_capped_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_LANE", 50)
    chunks_df = spark.range(500).selectExpr(
        "id doc_id", "0 piece", "pmod(hash(id), 1024) + 1 AS length"
    )
    assert (
        pack_chunks(chunks_df, 10**10).rdd.getNumPartitions()
        <= 16 * spark.sparkContext.defaultParallelism
    )
    uncapped_rows = rows(pack_chunks(chunks_df, 500))
    monkeypatch.setattr(packing, "_most_tasks", lambda _: 2)
    assert rows(pack_chunks(chunks_df, 500)) == uncapped_rows


def test_rejects_tokenizer_that_is_not_byte_level_bpe(spark):
    with pytest.raises(Exception, match="byte-level BPE"):
        tokenize_into_chunks(
            create_documents_df(spark, {1: "text"}),
            resolve_tokenizer_file("word_bpe_49k.json"),
            EOS_ID,
        ).collect()
