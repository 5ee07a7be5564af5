"""Test that every query expressible in SQL matches its SQL definition."""

import pytest

from flightmart.catalog import QUERIES
from flightmart.sql_definitions import SQL_FILES, load_sql_definition
from tests.comparison import assert_matches_sql
from tests.conftest import SALT

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_FILES]


def assert_query_matches_definition(spark, name, data_dir):
    is_ordered = "\nORDER BY" in SQL_FILES[name].read_text()
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        load_sql_definition(name, SALT),
        data_dir,
        ordered=is_ordered,
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "audited_run_from_workbooks": 13,
        "approx_distinct_profile": 24,
        "approx_route_passengers": 1,
        "stream_anomaly_counts": 4,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
