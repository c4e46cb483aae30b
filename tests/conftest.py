"""Shared fixtures for the Spark session and test data directories."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from staymart.operators.skew import MAX_GROUP_ROWS
from staymart.session import build_session
from tests import awkward_data
from tests.helpers import read_records, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # These settings reduce codegen compilation, which dominates runtime on small tables.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated tables with realistic sizes and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with many nulls, ties, duplicates, unusual strings and invalid months."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def loadable_dir(tmp_path_factory) -> str:
    """Write tables like `awkward_dir`, without the invalid months that fail a warehouse load."""
    tables = awkward_data.tables(invalid_months=False)
    return write_tables(tmp_path_factory.mktemp("loadable"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write every input table with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def hot_dir(sample_dir, tmp_path_factory) -> str:
    """Write skewed sample rental and station tables, each with a hot key too large for one task."""

    def read_with_hot_key(
        table_name: str, key_column: str, **overrides: str
    ) -> list[dict]:
        records = read_records(sample_dir, table_name)
        hot_rows = [
            records[n % len(records)] | {key_column: 1}
            for n in range(2 * MAX_GROUP_ROWS)
        ]
        for n, row in enumerate(hot_rows[::2]):
            row.update(overrides)
            if "delivered_at" in row:
                row["delivered_at"] += timedelta(seconds=n % 7)
        return records + hot_rows

    return write_tables(
        tmp_path_factory.mktemp("hot"),
        listings_data=read_with_hot_key("listings_data", "listing_id"),
        monthly_data=read_with_hot_key("monthly_data", "listing_id", date="2023-05"),
        station_normals=read_with_hot_key("station_normals", "station_id"),
        weather_data=read_records(sample_dir, "weather_data"),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
