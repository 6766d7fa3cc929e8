"""Check corpus queries that have a SQL definition against that SQL run in DuckDB."""

import duckdb
import pytest

from hearthwatch.llm import queries
from hearthwatch.llm.definitions import list_sql_queries, load_sql_definition
from tests.llm.corpus import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("query", list_sql_queries())
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(load_sql_definition(query))
    actual_df = getattr(queries, query)(spark, str(data_dir))
    assert actual_df.columns == expected.columns
    assert collect_sorted_rows(actual_df) == sort_rows(expected.fetchall())
