import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from ticketlake.operators.skew import MIN_ROWS_SETTING
from ticketlake.session import build_session
from ticketlake.sinks.table import Table
from ticketlake.warehouse import Warehouse

# Each example is a whole table and triggers Spark jobs, so run few examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A zone with historical daylight saving time exposes conversions through the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            # Tiny tables don't benefit from the optimizing JIT, and many tests share generated code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that treats every table as large: automatic broadcast joins are off and hot keys are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_ROWS_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cramped_spark(spark):
    """Return a session with too few shuffle partitions for a batch of a few thousand rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture
def bronze_shares(monkeypatch) -> list[list[int]]:
    """Record the per-task row counts of each write to the bronze table."""
    row_counts, original_write = [], Table._write

    def write_and_record_counts(table, *args):
        output_dir, count = original_write(table, *args)
        if table.path.endswith("bronze"):
            file_counts_df = (
                table.spark.read.parquet(output_dir)
                .groupBy("_metadata.file_path")
                .count()
            )
            row_counts.append([n_rows for _, n_rows in file_counts_df.collect()])
        return output_dir, count

    monkeypatch.setattr(Table, "_write", write_and_record_counts)
    return row_counts
