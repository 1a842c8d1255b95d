"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from slotcast.operators.lookup import BROADCAST_SETTING
from slotcast.queries.standard import TABLE_SCHEMAS
from slotcast.session import build_session, session_setting, shuffle_partitions
from tests.odd_rows import EDGE_CASE_ROWS
from tests.rows import arrow_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has daylight saving and a 45-minute offset, to expose time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    """Return a data directory with enough history to train models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a copy of the small dataset with handwritten edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, schema in TABLE_SCHEMAS.items():
        edge_cases = arrow_table(EDGE_CASE_ROWS[name], schema)
        base_table = (
            pq.read_table(f"{small_dir}/{name}.parquet")
            .select(schema.names)
            .cast(edge_cases.schema)
        )
        pq.write_table(
            pa.concat_tables([edge_cases, base_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset with the zone map, geofences and models, but no bookings, requests, demand or forecasts."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        is_reference_table = name in ("zone_centres", "service_areas", "model_nodes")
        pq.write_table(
            table if is_reference_table else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    auto_broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    with session_setting(spark, BROADCAST_SETTING, "-1"), session_setting(
        spark, auto_broadcast_key, "-1"
    ):
        yield


@pytest.fixture
def fixed_partitions(spark: SparkSession) -> Iterator[int]:
    """Disable AQE partition coalescing and yield the number of shuffle partitions."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield shuffle_partitions(spark)
