"""Compare queries with their reference SQL on tables with duplicates, near-duplicates and nulls."""

import duckdb
import pyarrow as pa
import pytest

from chargelake.llm import queries, sql
from tests.compare import assert_same_rows, collect_tuples

# Synthetic rows appended to each input table.
EXTRA_ROWS_SQL = {
    "pages": "SELECT page_id + 5000, url, CASE WHEN page_id % 7 > 0 THEN html END FROM given",
    "embeddings": """
        SELECT vec_id + 5000,
            CASE WHEN vec_id % 7 > 0 THEN [x + (vec_id % 3) * 0.02 FOR x IN embedding] END::FLOAT[],
            nullif(label, 3)
        FROM given""",
}


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "embedding_duplicates", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, small_data, tmp_path, name):
    connection = duckdb.connect()
    for table, extra_sql in EXTRA_ROWS_SQL.items():
        union_sql = f"WITH given AS (FROM '{small_data}/{table}.parquet') FROM given UNION ALL {extra_sql}"
        connection.execute(f"CREATE TABLE {table} AS {union_sql}")
        connection.execute(f"COPY {table} TO '{tmp_path}/{table}.parquet'")
    actual = getattr(queries, name)(spark, str(tmp_path)).toArrow()
    expected = pa.table(connection.sql(getattr(sql, name.upper())))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_tuples(expected))
