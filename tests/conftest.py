"""Shared fixtures: a local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from milepost.session import local_session
from milepost.sources.schemas import SCHEMAS
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="milepost-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "sf0.001")
    return path


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_views(odd_dir)


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture()
def made_tables(spark, tmp_path):
    """Builder of a small tables folder from Python rows (see ``helpers.write_tables``)."""
    def build(**rows):
        folder = str(tmp_path / f"tables-{len(list(tmp_path.iterdir()))}")
        write_tables(spark, folder, **rows)
        return folder
    return build
