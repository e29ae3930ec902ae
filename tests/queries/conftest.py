"""Fixtures that run each query once per data directory and share the result across tests."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrameWriter

from starworks.replays.deliveries import create_loaded_warehouse
from tests.helpers import get_physical_plan


@pytest.fixture(scope="package")
def recorded_plans(spark):
    """Record the physical plans of writes and checkpoints, which a result's plan omits."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def recording_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def recording_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording_write)
        patch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
        yield plans


@pytest.fixture
def write_plans(started, recorded_plans):
    """Wait for the selected queries and return the physical plans of all their writes."""
    wait(started.values())
    return recorded_plans


@pytest.fixture(scope="package")
def warehouse_dir(spark, odd_dir):
    """Return the path of a warehouse loaded from the edge-case exports."""
    return create_loaded_warehouse(spark, odd_dir).path


@pytest.fixture(scope="package")
def started(request, spark, recorded_plans):
    """Run the selected queries concurrently, since each leaves most cores idle on small data."""

    def run_query(query, data_dir):
        df = query(spark, data_dir)
        return df.toArrow(), get_physical_plan(df)

    futures = {}
    pool = ThreadPoolExecutor(8)
    for item in request.session.items:
        if "started" in item.fixturenames and request.node in item.listchain():
            query, folder = (
                item.callspec.params["query"],
                item.callspec.params["folder"],
            )
            if (query, folder) not in futures:
                futures[query, folder] = pool.submit(
                    run_query, query, request.getfixturevalue(folder)
                )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query, folder):
    """Return the query result as an Arrow table."""
    return started[query, folder].result()[0]


@pytest.fixture
def plan(started, query, folder):
    """Return the physical plan that produced the result."""
    return started[query, folder].result()[1]


@pytest.fixture
def data_dir(request, folder):
    """Return the query's input data directory."""
    return request.getfixturevalue(folder)
