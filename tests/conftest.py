"""Fixtures for the shared SparkSession and the datasets used to test the named queries."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_rows, plain
from trackatlas.operators.joins import BROADCAST_LIMIT_SETTING
from trackatlas.queries import catalogue
from trackatlas.session import get_session
from trackatlas.sources.scratch import get_shared_folder

pytest.register_assert_rewrite("tests.helpers")


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="edges",
        help=(
            "comma-separated data to check the queries on: folders under TEST_DATA_DIR, "
            "'edges' (sf0.001 plus hand-made odd rows) or 'empty' (tables without rows)"
        ),
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets", "edges").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use a large, fractional-hour UTC offset to expose results that depend on the time zone.
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    get_shared_folder(session)
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcasting so that joins use the large-table code path."""
    config_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> plain.ReferenceTables:
    data_root = os.environ["TEST_DATA_DIR"]
    if request.param not in ("edges", "empty"):
        return plain.ReferenceTables(f"{data_root}/{request.param}")
    dataset_dir = tmp_path_factory.mktemp(request.param)
    for name, make_rows in odd_rows.ROW_FACTORIES.items():
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        edge_case_rows = [
            dict(zip(table.column_names, row, strict=True)) for row in make_rows()
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(
            combined if request.param == "edges" else combined[:0],
            dataset_dir / f"{name}.parquet",
        )
    return plain.ReferenceTables(str(dataset_dir))


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a named query on the dataset under test."""
    return lambda name: catalogue()[name](spark, tables.folder)
