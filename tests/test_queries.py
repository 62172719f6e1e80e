"""Check that every catalog query returns the expected row count on empty input tables."""

import pytest
from tickvol.plans import sql
from tickvol.plans.catalog import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

EMPTY_INPUT_ROW_COUNTS = {
    "numeric_profile": 22,
    "distinct_value_profile": 12,
    "downcast_numeric": 12,
    "footprint_report": 4,
    "stream_linear_refit": 1,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, run_ahead, request, name):
    rows = run_ahead(request.node, lambda name: QUERIES[name](spark, empty).collect())
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
