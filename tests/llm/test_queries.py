"""Test corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import assert_rows_equal
from trackatlas.llm import queries


@pytest.mark.parametrize(
    "name", ["repeated_passages", "nearest_embeddings", "exact_copies"]
)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(queries.equivalent_sql(name)).to_arrow_table()
    expected_rows = [tuple(row.values()) for row in expected.to_pylist()]
    result_df = getattr(queries, name)(spark, data_dir)
    assert_rows_equal(
        result_df, expected_rows, from_arrow_schema(expected.schema).simpleString()
    )
