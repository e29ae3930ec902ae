"""Tests that streaming from a table reads each row exactly once or raises an error."""

import shutil

import pytest
from pyspark.sql.functions import expr

from starworks.sources.tables import Table
from starworks.streaming.batches import following, run_batches


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def source(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "source"), partition_by=request.param)


@pytest.fixture
def copy_of(spark, tmp_path):
    """Provide a function that streams new rows to a named sink and returns all of its IDs."""

    def sync_sink(source, sink_name):
        sink = Table(spark, str(tmp_path / sink_name))
        with following(source, sink) as stream:
            run_batches(stream, sink, sink.append)
        return sorted(row.id for row in sink.read().collect())

    return sync_sink


def ids(spark, start, end):
    return spark.range(start, end, numPartitions=2).withColumn(
        "part", expr("int(id % 2)")
    )


def delete_unused_folders(table):
    for folder in table.unused_folders(table.snapshot().version):
        shutil.rmtree(folder.removeprefix("file:"))


def test_existing_and_new_readers_get_all_rows_after_compaction_and_cleanup(
    spark, source, copy_of
):
    source.append(ids(spark, 0, 10))
    assert copy_of(source, "old") == list(range(10))
    source.snapshot().compact()
    delete_unused_folders(source)
    for end in (15, 20):
        source.append(ids(spark, end - 5, end)).compact()
        assert copy_of(source, "new") == copy_of(source, "old") == list(range(end))
        delete_unused_folders(source)


def test_new_reader_starts_from_latest_overwrite(spark, source, copy_of):
    source.overwrite(ids(spark, 50, 60))
    source.overwrite(ids(spark, 0, 5))
    source.append(ids(spark, 5, 8))
    assert copy_of(source, "new") == list(range(8))


def test_lagging_reader_fails_when_unread_files_are_deleted(spark, source, copy_of):
    source.append(ids(spark, 0, 5))
    copy_of(source, "slow")
    source.append(ids(spark, 5, 10)).compact()
    delete_unused_folders(source)
    with pytest.raises(FileNotFoundError, match="has not read"):
        copy_of(source, "slow")
