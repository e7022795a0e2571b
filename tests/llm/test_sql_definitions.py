"""Check that corpus queries with a reference SQL definition return the same rows as that SQL."""

import duckdb
import pytest

from larder.llm import queries, queries_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["near copies", "passages", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, definition):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_tables}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_tables), connection.sql(definition).to_arrow_table()
        )
