"""Tests for DataFrame merges, table upserts and the ledger used instead of a merge for totals."""

from pathlib import Path

import pytest

from starworks.operators.ledger import apply_delta_to_totals, post_to_ledger
from starworks.operators.merge import merge_rows, upsert
from starworks.sources.merged import MergedTable
from starworks.sources.tables import CommitMarker, Table
from starworks.streaming.batches import following, run_batches
from tests.helpers import (
    Outage,
    multiset,
    fail_next_write,
    make_df,
    get_physical_plan,
    collect_rows,
    unique_name,
)

ROW_SCHEMA = "id long, seq int, year int, value string"


def test_merge_rows_labels_each_action(spark):
    schema = "id int, seq int, value string"
    target = make_df(
        spark, schema, [(1, 5, "a"), (2, 5, "b"), (3, 5, None), (4, None, "d")]
    )
    batch = make_df(
        spark, schema, [(2, None, "B"), (3, 6, None), (4, 1, None), (5, 1, "E")]
    )
    assert collect_rows(merge_rows(target, batch, ["id"], ["seq"])) == multiset(
        (1, 5, "a", "absent"),
        (2, 5, "b", "stale"),
        (3, 6, None, "same"),
        (4, 1, None, "update"),
        (5, 1, "E", "insert"),
    )


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_upsert_updates_inserts_keeps_and_moves_rows(spark, tmp_path, partition_by):
    table = MergedTable(spark, str(tmp_path), unique_name(), partition_by)
    initial = [
        (1, 5, 2022, "kept"),
        (2, 5, None, "old"),
        (3, 5, 2023, "kept"),
        (4, 5, None, "kept"),
    ]
    batch = [(2, 6, 2023, "moved"), (3, 4, 2023, "stale"), (9, 1, 2024, "new")]
    for rows in (initial, batch, batch):
        upsert(table.snapshot(), make_df(spark, ROW_SCHEMA, rows), ["id"], ["seq"])
    expected = multiset(initial[0], batch[0], initial[2], initial[3], batch[2])
    assert (
        collect_rows(table.read()) == collect_rows(spark.table(table.name)) == expected
    )
    compacted = table.snapshot().compact().read()
    assert collect_rows(compacted) == collect_rows(spark.table(table.name)) == expected
    assert "Join" not in get_physical_plan(compacted)


def test_failed_upsert_does_not_affect_existing_or_later_versions(
    spark, monkeypatch, tmp_path
):
    table = MergedTable(spark, str(tmp_path))

    def upsert_rows(*rows):
        return upsert(
            table.snapshot(), make_df(spark, "id long, value string", rows), ["id"]
        )

    upsert_rows((1, "a"), (2, "a"), (3, "a"))
    before_failure = upsert_rows((1, "b"))
    fail_next_write(monkeypatch, table)
    with pytest.raises(Outage):
        upsert_rows((2, "lost"))
    assert collect_rows(upsert_rows((3, "c")).read()) == multiset(
        (1, "b"), (2, "a"), (3, "c")
    )
    assert collect_rows(table.read(before_failure.version)) == multiset(
        (1, "b"), (2, "a"), (3, "a")
    )


def test_reads_that_would_expose_superseded_rows_are_rejected(spark, tmp_path):
    table = MergedTable(spark, f"{tmp_path}/merged")
    sink = Table(spark, f"{tmp_path}/reader")
    merged = upsert(table.overwrite(spark.range(3)), spark.range(2), ["id"])
    with pytest.raises(ValueError, match="as a MergedTable"):
        Table(spark, table.path).read()
    with pytest.raises(ValueError, match="Compact"), following(table, sink):
        pass
    merged.compact()
    with following(table, sink) as stream:
        assert run_batches(stream, sink, sink.append).read().count() == 3


def test_upsert_without_ordering_columns_overwrites_existing_row(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    for row in [(1, 5, 2022, "first"), (1, 4, 2022, "second")]:
        upsert(table.snapshot(), make_df(spark, ROW_SCHEMA, [row]), ["id"])
    assert collect_rows(table.read(), "value") == multiset(("second",))


def test_rewrite_is_deferred_to_fold_and_limited_to_partitions_with_superseded_rows(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path), partition_by="year")
    initial = table.overwrite(
        make_df(spark, ROW_SCHEMA, [(1, 5, 1, "a"), (2, 5, 2, "b"), (3, 5, 3, "c")])
    )
    batch = make_df(
        spark, ROW_SCHEMA, [(1, 4, 1, "stale"), (7, 1, 2, "new"), (3, 6, 3, "changed")]
    )
    merged = upsert(initial, batch, ["id"], ["seq"])
    assert set(initial.folders) < set(merged.folders)
    assert [
        folder[-6:] for folder in set(initial.folders) - set(merged.fold().folders)
    ] == ["year=3"]


@pytest.mark.parametrize("ids", [[1, 1], [None]], ids=["repeated", "null"])
def test_upsert_rejects_duplicate_or_null_keys(spark, tmp_path, ids):
    table = MergedTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="null or repeated key"):
        upsert(table.snapshot(), make_df(spark, "id int", zip(ids)), ["id"])
    assert not table.snapshot().exists


def test_empty_batch_only_records_commit_marker(spark, tmp_path):
    initial = MergedTable(spark, str(tmp_path)).overwrite(
        make_df(spark, ROW_SCHEMA, [(1, 1, 1, "a")])
    )
    merged = upsert(
        initial, make_df(spark, ROW_SCHEMA, []), ["id"], mark=CommitMarker("feed", 3)
    )
    assert merged.folders == initial.folders
    assert merged.has_applied(CommitMarker("feed", 3))


def test_upsert_cleans_up_staging_files(spark, tmp_path):
    df = make_df(spark, ROW_SCHEMA, [(1, 1, 1, "a")])
    upsert(MergedTable(spark, str(tmp_path)).overwrite(df), df, ["id"])
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("_draft-*"))


def test_ledger_reverses_only_the_previously_posted_row(spark, tmp_path):
    ledger = Table(spark, str(tmp_path))
    for seq in (1, 3, 2, 3, 4):
        post_to_ledger(
            ledger.snapshot(),
            make_df(spark, "id long, seq int", [(1, seq)]),
            ["id"],
            ["seq"],
        )
    assert collect_rows(ledger.read(), "seq", "sign") == multiset(
        (1, 1), (1, -1), (3, 1), (3, -1), (4, 1)
    )


def test_group_is_dropped_when_count_reaches_zero(spark, tmp_path):
    schema = "day int, lines long, units long"
    totals = Table(spark, str(tmp_path)).overwrite(
        make_df(spark, schema, [(1, 1, 4), (None, 1, 2)])
    )
    delta = make_df(spark, schema, [(1, -1, -4), (None, 1, -2)])
    assert collect_rows(
        apply_delta_to_totals(totals, delta, ["day"], "lines")
    ) == multiset((None, 2, 0))
