from collections import Counter

import pytest

from tests.llm.corpora import TextGenerator, create_dirty_documents_df
from tests.support import get_executed_plan, rows
from ticketlake.llm.sharding import assign_shards, rendezvous_shard, write_shards

WEIGHTS = {0: 1.0, 1: 2.0, 5: 1.0, 9: 4.0}


def test_shard_distribution_matches_weights_and_rebalancing_is_minimal(spark):
    weight_configs = [
        WEIGHTS,
        WEIGHTS | {10: 2.0},
        {shard: WEIGHTS[shard] for shard in (0, 5, 9)},
        WEIGHTS | {5: 3.0},
    ]
    assignments = rows(
        spark.range(20_000).select(
            *[rendezvous_shard("id", weights) for weights in weight_configs]
        )
    )
    for column_index, weights in enumerate(weight_configs):
        fractions = {
            shard: count / len(assignments)
            for shard, count in Counter(
                row[column_index] for row in assignments
            ).items()
        }
        assert fractions == pytest.approx(
            {shard: weights[shard] / sum(weights.values()) for shard in weights},
            abs=0.012,
        )
    for original, after_add, after_remove, after_reweight in assignments:
        assert (
            after_add in (original, 10)
            and original in (after_remove, 1)
            and after_reweight in (original, 5)
        )


def test_dirty_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    docs_df = create_dirty_documents_df(
        spark, TextGenerator(1).numbered(f"text {i}" for i in range(400))
    )
    sharded_df = assign_shards(docs_df, WEIGHTS)
    assignments = rows(sharded_df, "shard", "slot", "doc_id", "text", "lane")
    assert sorted(sharded_df.columns) == sorted(
        docs_df.columns
    ) and "Python" not in get_executed_plan(sharded_df)
    assert Counter(row[2:] for row in assignments) == Counter(
        rows(docs_df, "doc_id", "text", "lane")
    )
    for shard, size in Counter(row[0] for row in assignments).items():
        assert [row[1] for row in assignments if row[0] == shard] == list(range(size))
    assert len({(row[0], row[2]) for row in assignments}) == len(
        {row[2] for row in assignments}
    )
    assert (
        rows(
            assign_shards(docs_df.repartition(7), WEIGHTS),
            "shard",
            "slot",
            "doc_id",
            "text",
            "lane",
        )
        == assignments
    )


def test_shard_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        spark.range(500), str(tmp_path / "shards"), WEIGHTS, "id", rows_per_file=50
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    files = set(rows(written_df, "input_file_name()", "shard", "slot DIV 50"))
    assert rows(written_df, "id") == [(i,) for i in range(500)]
    assert (
        len(files)
        == len({name for name, _, _ in files})
        == len({file[1:] for file in files})
    )


@pytest.mark.parametrize("weights", [{}, {0: 1.0, 1: 0.0}])
def test_weights_must_be_positive(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)
