"""Test each query that has a SQL equivalent against the result of that SQL in DuckDB."""

from importlib import resources

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import assert_rows_equal
from trackatlas.queries import catalogue, equivalent_sql
from trackatlas.sources.tables import SCHEMAS

SQL_FOLDER = resources.files("trackatlas.queries") / "sql"


@pytest.mark.parametrize(
    "name", [n for n in catalogue() if (SQL_FOLDER / f"{n}.sql").is_file()]
)
def test_query_matches_equivalent_sql(run, tables, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{tables.folder}/{table}.parquet'"
            )
        expected = conn.sql(equivalent_sql(name)).to_arrow_table()
    rows = [tuple(row.values()) for row in expected.to_pylist()]
    assert_rows_equal(
        run(name), rows, from_arrow_schema(expected.schema).simpleString()
    )
