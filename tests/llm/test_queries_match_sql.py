"""Tests that queries with a SQL equivalent match their reference SQL results."""

import pytest

from tests.support import assert_matches_sql
from wardlake.llm import queries, sql

REFERENCE_SQL = {
    queries.benchmark_contamination: sql.CONTAMINATED_DOCUMENTS,
    queries.warc_round_trip: sql.ARCHIVED_PAGES,
    queries.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, extract, query):
    assert_matches_sql(query(spark, extract), REFERENCE_SQL[query], extract)
