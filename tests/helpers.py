"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests import plain
from trackatlas.sources.keyed_table import KeyedTable
from trackatlas.sources.tables import SCHEMAS


def create_df(
    spark: SparkSession, table_name_or_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using the schema of a named input table or a DDL string."""
    return spark.createDataFrame(
        list(rows), SCHEMAS.get(table_name_or_ddl, table_name_or_ddl)
    )


def collect_rows(df: DataFrame, schema: str | None = None) -> list[tuple]:
    """Collect rows as tuples, first checking column names and types against ``schema`` if given."""
    if schema is not None:
        assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _row_sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in non_floats
        ]
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], schema: str | None = None
) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key) for rows in (collect_rows(df, schema), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(*pair) for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def read_stored_pixels(table: KeyedTable) -> dict:
    """Return a tile table's pixels keyed by tile address, using the reference decoder."""
    rows = collect_rows(table.read().select("row_key", "payload"))
    assert len(dict(rows)) == len(rows), "a key is stored twice"
    return {
        plain.parse_row_key(key): plain.decode_payload(payload)[1]
        for key, payload in rows
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
