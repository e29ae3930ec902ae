"""Tests for versioned tables: atomic writes, commit markers, catalog names and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from starworks.sources.tables import ConcurrentWriteError, CommitMarker, Table
from tests.helpers import (
    multiset,
    make_failing_df,
    make_df,
    get_physical_plan,
    collect_rows,
    unique_name,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), unique_name())


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_does_not_exist_until_created(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(0).schema)
    assert ids(table.read()) == ids(spark.table(table.name)) == []
    table.append(spark.range(2))
    assert ids(table.create(spark.range(0).schema).read()) == [0, 1]


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    table.overwrite(spark.range(3))
    path_df = table.read()
    catalog_df = spark.table(table.name)
    table.overwrite(path_df.filter("id > 0"))
    assert ids(path_df) == ids(catalog_df) == ids(table.read(version=1)) == [0, 1, 2]
    assert ids(table.read()) == ids(spark.table(table.name)) == [1, 2]


def test_failed_write_leaves_no_partial_output(spark, table):
    table.overwrite(spark.range(3))
    with pytest.raises(PySparkException, match="made-up outage"):
        table.overwrite(make_failing_df(spark.range(9, numPartitions=1)))
    assert ids(spark.table(table.name)) == [0, 1, 2]
    assert table.folder.children() == ["_version=1"]


def test_write_from_stale_snapshot_raises_conflict(spark, table):
    snapshot = table.overwrite(spark.range(1))
    snapshot.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        snapshot.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1]


def test_commit_marker_is_applied_once_per_source(spark, table):
    markers = [
        CommitMarker("a", 0),
        CommitMarker("a", 0),
        CommitMarker("a", 1),
        CommitMarker("a", 0),
        CommitMarker("b", 0),
    ]
    for index, marker in enumerate(markers):
        table.append(spark.range(index, index + 1), marker)
    assert ids(table.read()) == [0, 2, 4]


def test_read_appended_excludes_rows_written_by_overwrite(spark, table):
    table.overwrite(spark.range(1))
    table.append(spark.range(1, 2))
    table.overwrite(spark.range(50, 52))
    snapshot = table.append(spark.range(2, 3))
    assert [
        ids(snapshot.read_appended(after_version)) for after_version in (0, 2, 4)
    ] == [[0, 1, 2], [2], []]


def test_append_allows_schema_widening_but_rejects_incompatible_types(spark, table):
    table.append(make_df(spark, "id int", [(1,)]))
    table.append(make_df(spark, "id long, note string", [(2**40, "new")]))
    assert collect_rows(spark.table(table.name)) == multiset((1, None), (2**40, "new"))
    with pytest.raises(ValueError, match="Cannot add"):
        table.append(make_df(spark, "id string, note string", []))


def test_partitions_are_overwritten_selectively_and_pruned_in_catalog_reads(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), unique_name(), partition_by="year")
    schema = "year int, id int"
    initial = table.overwrite(make_df(spark, schema, [(None, 1), (2023, 2), (2024, 3)]))
    retained_folders = [
        folder for folder in initial.folders if folder.endswith("year=2024")
    ]
    initial.rewrite(make_df(spark, schema, [(None, 4)]), retained_folders)
    assert (
        collect_rows(spark.table(table.name))
        == collect_rows(table.read())
        == multiset((None, 4), (2024, 3))
    )
    assert "DataFilters: []" in get_physical_plan(
        spark.table(table.name).filter("year = 2024")
    )
    with pytest.raises(ValueError, match="partition_by='year'"):
        Table(spark, str(tmp_path)).read()


def test_catalog_name_can_be_reregistered_and_pointed_to_new_location(
    spark, table, tmp_path
):
    table.overwrite(spark.range(1)).register()
    Table(spark, str(tmp_path / "elsewhere"), table.name).overwrite(spark.range(5, 6))
    assert ids(spark.table(table.name)) == [5]


def test_compaction_reduces_file_count_and_preserves_duplicates_and_commit_markers(
    spark, table
):
    for batch_id in range(3):
        table.append(
            spark.range(0, 20, 1, 4).withColumn("tag", lit("x")),
            CommitMarker("feed", batch_id),
        )
    before = table.snapshot()
    after = before.compact()
    assert (len(before.read().inputFiles()), len(after.read().inputFiles())) == (12, 1)
    assert collect_rows(after.read()) == collect_rows(before.read())
    assert after.has_applied(CommitMarker("feed", 2))
    assert after.compact().version == after.version


def test_compaction_skips_large_files(spark, table):
    large_files = table.append(spark.range(0, 20_000, 1, 1)).read().inputFiles()
    compacted_df = (
        table.append(spark.range(0, 20, 1, 4)).compact(file_bytes=100_000).read()
    )
    assert len(compacted_df.inputFiles()) == 2
    assert set(large_files) < set(compacted_df.inputFiles())
    assert compacted_df.count() == 20_020
