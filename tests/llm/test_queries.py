"""Test query output schemas, parity with the DuckDB reference SQL, and handling of empty tables."""

import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.outages import ShuffleLossSimulator
from tests.support import sort_records, rows
from ticketlake.llm import corpus, queries
from ticketlake.scratch import materialize
from ticketlake.sources.tables import table_path

TABLES = ("documents", "benchmark", "pages")
EXPECTED_SCHEMAS = {
    "line_dedup": "doc_id bigint, text string, n_lines bigint, n_removed bigint",
    "near_dedup": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "decontamination": "doc_id bigint, contaminated boolean, item_ids array<bigint>",
    "sharding": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "packing": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    "quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "lm_scoring": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double",
    "url_filtering": "page_id bigint, host string, path string, rule string, verdict string",
    "substring_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "suffix_dedup": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
}
REFERENCE_SQL_NAMES = {
    name: name
    for name in ("near_dedup", "url_filtering", "substring_dedup", "suffix_dedup")
}
REFERENCE_SQL_NAMES |= {"quality_rules": "word_counts", "lm_scoring": "unigram_scores"}


def run_all_queries(
    spark,
    data_dir: str,
    spark_conf: dict | None = None,
    before_collect: Callable = lambda df: df,
) -> dict[str, tuple[str, pa.Table]]:
    """Return each query's schema and rows. Queries run concurrently because each mostly waits on planning."""

    def run_query(name: str) -> tuple[str, pa.Table]:
        session = spark.newSession()
        for setting in (spark_conf or {}).items():
            session.conf.set(*setting)
        result_df = getattr(queries, name)(session, data_dir)
        return (
            ", ".join(map(" ".join, result_df.dtypes)),
            before_collect(result_df).toArrow(),
        )

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_all_queries(spark, data_dir)


@pytest.fixture(scope="module")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    return connection


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_schema_starts_with_expected_columns(results, name):
    assert f"{results[name][0]},".startswith(f"{EXPECTED_SCHEMAS[name]},")


@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(results, duck, name):
    expected = duck.sql(queries.get_reference_sql(REFERENCE_SQL_NAMES[name]))
    actual = sort_records(
        tuple(row.values())
        for row in results[name][1].select(expected.columns).to_pylist()
    )
    assert actual == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_records(expected.fetchall())
    ]


def test_decontamination_flags_documents_containing_benchmark_items(results, duck):
    exact_matches = duck.sql(
        "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    ).fetchall()
    flagged_rows = [
        row for row in results["decontamination"][1].to_pylist() if row["contaminated"]
    ]
    assert exact_matches and {doc_id for doc_id, in exact_matches} <= {
        row["doc_id"] for row in flagged_rows
    }
    assert len(flagged_rows) <= 1.1 * len(exact_matches)


def test_held_out_bits_per_byte_is_lower_for_high_quality_text(results, data_dir):
    scores_pdf = (
        results["lm_scoring"][1]
        .join(pq.read_table(table_path(data_dir, "labels")), "doc_id")
        .to_pandas()
    )
    median_bits_per_byte = (
        scores_pdf[scores_pdf.held_out].groupby("quality").bits_per_byte.median()
    )
    assert median_bits_per_byte[1] < min(median_bits_per_byte[0], 3)


def test_results_are_independent_of_batch_size_and_partitioning(
    spark, data_dir, results
):
    spark_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "30k",
        "spark.sql.shuffle.partitions": "3",
    }
    for name, (_, actual) in run_all_queries(spark, data_dir, spark_conf).items():
        assert sorted(map(str, actual.to_pylist())) == sorted(
            map(str, results[name][1].to_pylist())
        ), name


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, results, monkeypatch
):
    loss_simulator = ShuffleLossSimulator()
    monkeypatch.setattr(
        corpus, "materialize", lambda df: materialize(loss_simulator(df))
    )
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    for name, (_, actual) in run_all_queries(
        spark, data_dir, spark_conf, loss_simulator
    ).items():
        assert sorted(map(str, actual.to_pylist())) == sorted(
            map(str, results[name][1].to_pylist())
        ), name
    assert loss_simulator.lost > len(EXPECTED_SCHEMAS)


def test_sharding_treats_null_text_as_empty(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": [None, "é"]}),
        table_path(str(tmp_path), "documents"),
    )
    sharded_df = queries.sharding(spark, str(tmp_path))
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (1, 16, 0),
        (2, 18, zlib.crc32("é".encode())),
    ]


def test_empty_input_returns_no_rows_and_preserves_schema(
    spark, data_dir, tmp_path, results
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(data_dir, name)).empty_table(),
            table_path(str(tmp_path), name),
        )
    for name, (schema, actual) in run_all_queries(spark, str(tmp_path)).items():
        assert (schema, actual.num_rows) == (results[name][0], 0)
