"""Test that each query with reference SQL returns the same columns, types and rows as that SQL."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, read_reference_sql
from wardlake import catalog

QUERY_NAMES_WITH_SQL = {
    file.stem for file in Path(catalog.__file__).parent.glob("*/sql/*.sql")
}
QUERIES = [
    query
    for name, query in (catalog.REPORTS | catalog.JOBS | catalog.STREAMS).items()
    if name in QUERY_NAMES_WITH_SQL
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, data, query):
    assert_matches_sql(query(spark, data), read_reference_sql(query), data)
