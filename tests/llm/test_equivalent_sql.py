"""Check that queries expressible in SQL match their equivalent SQL run on DuckDB."""

import pytest

from fleetlens.llm.queries import (
    archived_pages,
    document_contamination,
    document_near_duplicates,
    nearest_vectors,
)
from fleetlens.registry import load_equivalent_sql
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [archived_pages, document_contamination, document_near_duplicates, nearest_vectors],
)
def test_query_matches_equivalent_sql(spark, sample_data, query):
    assert_same_rows(
        query(spark, sample_data), run_sql(load_equivalent_sql(query), sample_data)
    )
