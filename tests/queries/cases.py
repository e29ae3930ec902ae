"""Helpers for parametrizing tests by query and input data directory."""

import pytest

from starworks.queries import all_queries

QUERIES = list(all_queries().values())
# Exclude replays, which start from raw exports, and two queries that read exports
# not stored in the warehouse.
WAREHOUSE_QUERIES = [
    query
    for name, query in all_queries().items()
    if "replays" not in query.__module__
    and name not in ("customer_key_audit", "schema_drift_report")
]
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")


def parametrize_queries(queries, dir_fixtures=DATA_DIR_FIXTURES):
    """Parametrize a test over every combination of query and data directory fixture.

    The test can request the ``result``, ``plan`` and ``data_dir`` fixtures.
    """
    cases = [(query, folder) for folder in dir_fixtures for query in queries]
    case_ids = [f"{query.__name__}-{folder}" for query, folder in cases]
    return pytest.mark.parametrize(("query", "folder"), cases, ids=case_ids)
