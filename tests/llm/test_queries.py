"""Test that the queries match their reference SQL."""

import duckdb
import numpy as np
import pytest
from gigsheet.llm import queries, query_sql
from tests.llm.samples import documents, make_edge_case_rows
from tests.llm.test_packing import reference_token_ids
from tests.support.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    "search_embeddings": query_sql.TOP_INNER_PRODUCTS_SQL,
    "group_near_duplicates": query_sql.NEAR_DUPLICATE_CLASSES_SQL,
    "rate_quality": query_sql.QUALITY_COUNTS_SQL,
    "filter_urls": query_sql.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    columns, expected_rows = run_sql(connection, REFERENCE_SQL[query])
    result_df = getattr(queries, query)(spark, sample_dir)
    assert result_df.dtypes[: len(columns)] == columns
    assert_same_rows(
        [row[: len(columns)] for row in result_df.collect()], expected_rows
    )
