"""Check each query that has a SQL equivalent against DuckDB's result for that SQL."""

from starworks.plain_sql import has_plain_sql, get_plain_sql
from tests.helpers import assert_same_table, run_sql
from tests.queries.cases import WAREHOUSE_QUERIES, QUERIES, parametrize_queries


@parametrize_queries([query for query in QUERIES if has_plain_sql(query)])
def test_query_matches_plain_sql(query, result, data_dir):
    assert_same_table(result, run_sql(data_dir, get_plain_sql(query)))


@parametrize_queries(
    [query for query in WAREHOUSE_QUERIES if has_plain_sql(query)], ["warehouse_dir"]
)
def test_warehouse_query_matches_plain_sql_on_source_exports(query, result, odd_dir):
    assert_same_table(result, run_sql(odd_dir, get_plain_sql(query)))
