import itertools
import random
import re
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, sort_records, get_executed_plan, rows
from ticketlake.operators import constraints, filters, merge, normalize, ordered, pairs
from ticketlake.operators.joins import lookup_join, prefilter_by_keys
from ticketlake.operators.skew import tasks_sized_for

TARGET_SCHEMA = "id long, title string, status long"


def test_sliced_scan_matches_sequential_scan_per_key(large_spark):
    rng = random.Random(3)
    records = [
        (
            rng.choice([1, 1, None, rng.randrange(200)]),
            i,
            rng.choice([None, None, i % 17]),
        )
        for i in range(600)
    ]
    df = create_df(large_spark, "key long, at long, value long", records)
    value_col = F.col("value")
    scanned_df = ordered.SlicedWindow(df, ["key"], F.col("at")).scan(
        df,
        ["at"],
        last=ordered.last_before(value_col),
        most=ordered.max_before(value_col),
        total=ordered.sum_before(value_col),
        following=ordered.next_value(F.col("at")),
    )

    expected = []
    for key, position, value in records:
        preceding = [
            v for k, p, v in records if k == key and p < position and v is not None
        ]
        following = [p for k, p, _ in records if k == key and p > position]
        last = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                position,
                value,
                last,
                max(preceding, default=None),
                sum(preceding),
                min(following, default=None),
            )
        )
    assert rows(scanned_df.drop("_slice")) == sort_records(expected)
    assert max(rows(scanned_df.groupBy("key", "_slice").count(), "count")) < (
        len(records) / 20,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_is_salted_when_dimension_exceeds_broadcast_threshold(
    large_spark, how
):
    fact_df = create_df(
        large_spark,
        "key long, id long",
        [([7, None, i % 50][i % 3], i) for i in range(300)],
    )
    dim_df = create_df(
        large_spark,
        "key long, label string",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")],
    )
    joined_df = lookup_join(fact_df, dim_df, ["key"], ["id"], how)
    assert "_salt" in get_executed_plan(
        joined_df
    ) and "Broadcast" not in get_executed_plan(joined_df)
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key", how))


_ROW_VALUES = st.tuples(
    st.integers(1, 4), st.sampled_from([None, "", "x"]), st.sampled_from([None, 1, 2])
)


@given(
    st.lists(_ROW_VALUES, max_size=12),
    st.sampled_from([["title", "status"], ["status"]]),
)
@example([(1, None, 1), (3, "x", 1), (3, "y", 2)], ["title", "status"])
@example([(1, "x", 5), (3, "x", 5)], ["status"])
@example([(1, "x", 5), (3, "x", 5)], [])
def test_upsert_matches_sequential_row_updates(spark, updates, columns):
    expected = {1: {"title": "a", "status": 1}, 2: {"title": "b", "status": 1}}
    target_df = create_df(
        spark,
        TARGET_SCHEMA,
        [{"id": key, **values} for key, values in expected.items()],
    )
    batch_df = create_df(
        spark,
        f"{TARGET_SCHEMA}, arrival long",
        [(*row, i) for i, row in enumerate(updates)],
    )
    for key, title, status in updates:
        new_values = {"title": title, "status": status}
        expected.setdefault(key, dict.fromkeys(new_values)).update(
            {name: new_values[name] for name in columns}
        )

    result_df = merge.upsert(
        target_df, batch_df.select("id", "arrival", *columns), ["id"], ["arrival"]
    )
    assert rows(result_df) == sort_records(
        (key, *values.values()) for key, values in expected.items()
    )


def test_prefilter_prunes_rows_when_batch_exceeds_broadcast_threshold(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    target_df = spark.range(-5000, 5000)
    batch_df = spark.range(-600, 600, 2)
    filtered_df = prefilter_by_keys(target_df, batch_df, ["id"])
    assert "bit_or" in get_executed_plan(filtered_df)
    assert set(rows(batch_df)) <= set(rows(filtered_df)) and filtered_df.count() < 800


def test_batch_is_partially_aggregated_before_shuffle(spark):
    batch_df = spark.range(100).selectExpr("id % 3 AS key", "id AS arrival")
    plan = get_executed_plan(merge.get_latest_per_key(batch_df, ["key"], ["arrival"]))
    assert plan.index("Exchange") < plan.index("partial_max_by")


def get_shuffle_partitions(spark) -> int:
    plan = get_executed_plan(
        spark.range(9, numPartitions=2).groupBy(F.expr("id % 2")).count()
    )
    return int(re.search(r"hashpartitioning\(\S+, (\d+)\)", plan)[1])


@pytest.mark.parametrize(
    "setting, value, expected",
    [
        ("spark.sql.adaptive.enabled", "true", 40),
        ("spark.sql.adaptive.enabled", "false", 40),
        ("spark.sql.adaptive.coalescePartitions.enabled", "false", 40),
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "3", 40),
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "90", 90),
        ("spark.sql.shuffle.partitions", "90", 90),
    ],
)
def test_shuffle_partitions_only_increase_and_are_restored_after_failure(
    cramped_spark, setting, value, expected
):
    cramped_spark.conf.set(setting, value)
    original_conf = cramped_spark.conf.getAll
    with pytest.raises(InterruptedError), tasks_sized_for(cramped_spark.range(64_000)):
        assert get_shuffle_partitions(cramped_spark) == expected
        raise InterruptedError
    assert cramped_spark.conf.getAll == original_conf


def test_joins_and_inputs_of_unknown_size_do_not_increase_shuffle_partitions(
    cramped_spark,
):
    unknown_size_df = cramped_spark.createDataFrame(
        cramped_spark.sparkContext.parallelize([(1,)]), "id long"
    )
    with tasks_sized_for(
        unknown_size_df,
        cramped_spark.range(1_000).join(cramped_spark.range(1_000), "id"),
    ):
        assert get_shuffle_partitions(cramped_spark) == 2


def test_conform_to_schema_rejects_unknown_columns_and_does_not_add_missing_ones(spark):
    target_schema = StructType.fromDDL("id long, code string, title string")
    assert rows(
        constraints.conform_to_schema(
            create_df(spark, "code long, id long", [(5, 1)]), target_schema
        )
    ) == [(1, "5")]
    with pytest.raises(constraints.ConstraintError, match="channel"):
        constraints.conform_to_schema(
            create_df(spark, "id long, channel string", []), target_schema
        )


def test_constraint_limits_are_inclusive(spark):
    df = create_df(
        spark,
        "id long, code long, title string",
        [(1, 2**31 - 1, "éé"), (None, -(2**31) - 1, "ééx"), (2, None, None)],
    )
    violations_col = constraints.find_violations(
        df.schema, StructType.fromDDL("id long, code int, title string"), ["id"], 4
    )
    expected_violations = [
        ("id", "null_key", None),
        ("code", "overflow", -(2**31) - 1),
        ("title", "too_long", 5),
    ]
    assert [row[0] for row in df.select(violations_col).collect()] == [
        None,
        expected_violations,
        None,
    ]


def test_duplicate_and_null_keys_are_violations(spark):
    df = create_df(spark, "id long", [(1,), (2,), (2,), (None,)])
    assert rows(constraints.find_key_violations(df, ["id"])) == [(None, 1), (2, 2)]


def test_flattens_nested_structs_and_coercion_skips_missing_columns(spark):
    df = create_df(
        spark,
        "a struct<b: struct<`c.d`: string>>, list array<int>",
        [({"b": {"c.d": "3.0"}}, [1]), (None, None)],
    )
    flattened_df = normalize.coerce_integers(
        normalize.flatten_structs(df), ["a_b_c.d", "absent"]
    )
    assert flattened_df.columns == ["a_b_c.d", "list"]
    assert rows(flattened_df) == [(None, None), (3, [1])]


def test_exclusion_filters_differ_only_in_null_handling(spark):
    df = create_df(spark, "id long", [(None,), (0,), (1,)])
    assert rows(filters.exclude_ids(df, ["id"], [1])) == [(0,)]
    assert rows(filters.exclude_ids(df, ["id"], [])) == [(0,), (1,)]
    assert rows(filters.exclude_ids_keep_null(df, "id", [0, 1])) == [(None,)]


def test_co_occurrences_include_all_pairs_from_large_arrays(spark):
    teams = [list(range(50, 0, -1)), list(range(17)), [3, 2], [2, 3], [9], [], None]
    df = create_df(spark, "team array<long>, n long", [(team, 1) for team in teams])
    expected = Counter(
        pair for team in teams for pair in itertools.combinations(sorted(team or []), 2)
    )
    assert rows(pairs.aggregate_co_occurrences(df, "team", n=F.sum)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_one_edit_pairs_match_brute_force(spark):
    strings = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("ab😀", repeat=length)
    ]

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = sorted(
        tuple(sorted(pair))
        for pair in itertools.combinations(strings, 2)
        if is_one_edit_apart(*pair)
    )
    assert (
        rows(
            pairs.find_one_edit_pairs(
                create_df(spark, "name string", [(s,) for s in strings]), "name"
            )
        )
        == expected
    )
