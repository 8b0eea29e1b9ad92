"""Fixtures for the sample corpus and vocabulary files."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
