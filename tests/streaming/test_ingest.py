"""Tests for bronze ingestion: exactly-once file processing and schema drift handling."""

import json
import os
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from starworks.sources.tables import Table
from starworks.streaming.ingest import ingest, ingest_into
from tests.helpers import multiset, write_landing_file, fail_next_write, collect_rows


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source files" / "orders"


@pytest.fixture
def bronze(spark, tmp_path):
    return Table(spark, str(tmp_path / "bronze"))


@pytest.mark.parametrize("drift", ["rescue", "ignore"])
def test_each_run_ingests_only_new_files(spark, tmp_path, source, drift):
    def run_ingest():
        return ingest(
            spark, "orders", str(source.parent), str(tmp_path / "bronze"), drift
        )

    assert not run_ingest().exists
    source.mkdir(parents=True)
    assert not run_ingest().exists
    write_landing_file(source, pa.table({"id": [1, 1]}))
    run_ingest()
    write_landing_file(source / "night [2]", pa.table({"id": [2]}))
    second_snapshot = run_ingest()
    assert run_ingest().version == second_snapshot.version
    assert collect_rows(second_snapshot.read(), "id", "run_no") == multiset(
        (1, 1), (1, 1), (2, 2)
    )


def test_ingests_late_arriving_file_with_old_timestamp(source, bronze):
    write_landing_file(source, pa.table({"id": [1]}))
    ingest_into(bronze, str(source))
    os.utime(write_landing_file(source, pa.table({"id": [2]})), (10**9, 10**9))
    assert collect_rows(ingest_into(bronze, str(source)).read(), "id") == multiset(
        (1,), (2,)
    )


def test_retries_failed_batch_on_next_run(monkeypatch, source, bronze):
    write_landing_file(source, pa.table({"id": [0]}))
    ingest_into(bronze, str(source))
    for order_id in (1, 2, 3):
        write_landing_file(source, pa.table({"id": [order_id]}))
    fail_next_write(monkeypatch, bronze)
    with pytest.raises(StreamingQueryException, match="Outage"):
        ingest_into(bronze, str(source), max_files_per_batch=2)
    recovered_snapshot = ingest_into(bronze, str(source), max_files_per_batch=2)
    assert collect_rows(recovered_snapshot.read(), "id") == multiset(*zip(range(4)))


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    tmp_path, source, bronze
):
    write_landing_file(source, pa.table({"id": [1]}))
    ingest_into(bronze, str(source))
    for commit_file in (tmp_path / "bronze" / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_landing_file(source, pa.table({"id": [2]}))
    assert collect_rows(ingest_into(bronze, str(source)).read(), "id") == multiset(
        (1,), (2,)
    )


def test_conforms_interleaved_files_with_conflicting_types_to_target_schema(
    source, bronze
):
    write_landing_file(source, pa.table({"id": [1]}))
    target_schema = ingest_into(bronze, str(source)).schema
    for _ in range(2):
        write_landing_file(source, pa.table({"id": ["3", "x3"]}))
        write_landing_file(source, pa.table({"id": [2], "extra": [9]}))
    snapshot = ingest_into(bronze, str(source))
    assert snapshot.schema == target_schema
    assert collect_rows(snapshot.read(), "id", "_rescued_data") == multiset(
        (1, None), *[(3, None), (None, '{"id":"x3"}'), (2, '{"extra":9}')] * 2
    )


def test_type_mismatch_fails_in_ignore_mode_and_recovers_in_rescue_mode(source, bronze):
    write_landing_file(source, pa.table({"id": [1]}))
    ingest_into(bronze, str(source), drift="ignore")
    write_landing_file(source, pa.table({"id": ["2"]}))
    with pytest.raises(StreamingQueryException, match="DATA_TYPE_MISMATCH"):
        ingest_into(bronze, str(source), drift="ignore")
    assert collect_rows(
        ingest_into(bronze, str(source), drift="rescue").read(), "id"
    ) == multiset((1,), (2,))


def test_evolve_mode_widens_schema_and_rescues_type_conflicts(source, bronze):
    write_landing_file(source, pa.table({"id": pa.array([1], pa.int32())}))
    ingest_into(bronze, str(source))
    write_landing_file(source, pa.table({"id": [2**40], "codes": [["A"]]}))
    write_landing_file(source, pa.table({"id": ["x"]}))
    bronze_df = ingest_into(bronze, str(source), drift="evolve").read()
    assert collect_rows(
        bronze_df.selectExpr("id", "codes[0]", "_rescued_data")
    ) == multiset((1, None, None), (2**40, "A", None), (None, None, '{"id":"x"}'))


def test_ingest_continues_after_compaction(source, bronze):
    for order_id in range(3):
        write_landing_file(source, pa.table({"id": [order_id]}))
    ingest_into(bronze, str(source)).compact()
    write_landing_file(source, pa.table({"id": [3]}))
    assert collect_rows(ingest_into(bronze, str(source)).read(), "id") == multiset(
        *zip(range(4))
    )


@pytest.mark.parametrize("drift", ["rescue", "ignore"])
def test_inferred_schema_includes_column_from_last_batch(source, bronze, drift):
    for extra_columns in {}, {}, {"channel": ["web"]}:
        write_landing_file(source, pa.table({"id": [1], **extra_columns}))
    bronze_df = ingest_into(bronze, str(source), drift, max_files_per_batch=2).read()
    assert collect_rows(bronze_df, "channel") == multiset((None,), (None,), ("web",))


@pytest.mark.parametrize("files_per_batch", [1, 100])
@pytest.mark.parametrize("drift", ["rescue", "evolve"])
def test_new_nested_field_causes_no_data_loss(source, bronze, drift, files_per_batch):
    def order(id, **extra_fields):
        address = {"city": f"c{id}", **extra_fields}
        return pa.table(
            {"id": [id, -id], "ship_to": [address, None], "stops": [[address], None]}
        )

    write_landing_file(source, order(1))
    ingest_into(bronze, str(source))
    write_landing_file(source, order(2))
    write_landing_file(source, order(3, zip="z"))
    bronze_df = ingest_into(
        bronze, str(source), drift, max_files_per_batch=files_per_batch
    ).read()
    assert collect_rows(bronze_df.filter("ship_to IS NULL"), "id") == multiset(
        (-1,), (-2,), (-3,)
    )
    cities_df = bronze_df.filter("id > 0").selectExpr("ship_to.city", "stops[0].city")
    assert collect_rows(cities_df) == multiset(("c1", "c1"), ("c2", "c2"), ("c3", "c3"))

    rescued_records = [
        json.loads(rescued_json)
        for (rescued_json,) in bronze_df.select("_rescued_data").dropna().collect()
    ]
    drifted_record = (
        rescued_records.pop()
        if drift == "rescue"
        else bronze_df.filter("id = 3").first().asDict(True)
    )
    assert (
        [drifted_record["ship_to"]]
        == drifted_record["stops"]
        == [{"city": "c3", "zip": "z"}]
    )
    assert not rescued_records


@pytest.mark.parametrize("drift", ["rescue", "ignore"])
def test_preserves_source_columns_that_collide_with_metadata_columns(
    source, bronze, drift
):
    source_data = {
        "source_file": ["erp.csv"],
        "sent_source_file": ["x"],
        "RUN_NO": [77],
        "_metadata": [5],
    }
    write_landing_file(source, pa.table(source_data))
    bronze_df = ingest_into(bronze, str(source), drift).read()
    expected_columns = (
        "sent_source_file",
        "sent_sent_source_file",
        "sent_RUN_NO",
        "_metadata",
        "run_no",
    )
    assert collect_rows(bronze_df, *expected_columns) == multiset(
        ("erp.csv", "x", 77, 5, 1)
    )


def test_rescues_colliding_column_missing_from_schema(source, bronze):
    write_landing_file(source, pa.table({"id": [1], "run_no": [77]}))
    bronze_df = ingest_into(
        bronze, str(source), schema=StructType.fromDDL("id long")
    ).read()
    assert collect_rows(bronze_df, "run_no", "_rescued_data") == multiset(
        (1, '{"sent_run_no":77}')
    )


@pytest.mark.parametrize("drift", ["rescue", "ignore"])
def test_discovers_partition_columns_and_ignores_non_data_files(
    tmp_path, bronze, drift
):
    source = tmp_path / "stage=outer" / "orders"
    data_file = write_landing_file(
        source / "shop=7" / "zip=007 a+b%2Fé", pa.table({"id": [1]})
    )
    write_landing_file(
        source / "shop=__HIVE_DEFAULT_PARTITION__", pa.table({"id": [2]})
    )
    write_landing_file(
        source / "shop=8" / "late", pa.table({"id": [3], "zip": ["own"]})
    )
    (source / "manifest.json").write_text("{}")
    data_file.with_suffix(".tmp").write_bytes(data_file.read_bytes())
    bronze_df = ingest_into(bronze, str(source), drift).read()
    assert "stage" not in bronze_df.columns
    assert collect_rows(bronze_df, "id", "shop", "zip") == multiset(
        (1, 7, "007 a+b/é"), (2, None, None), (3, 8, "own")
    )


def test_conforms_partition_values_to_explicit_schema_with_custom_file_filter(
    source, bronze
):
    for order_date in "2024-01-05", "soon":
        data_file = write_landing_file(
            source / f"order_date={order_date}", pa.table({"id": [1]})
        )
        data_file.with_suffix(".pq").write_bytes(data_file.read_bytes())
    schema = StructType.fromDDL("id long, order_date date")
    bronze_df = ingest_into(
        bronze, str(source), schema=schema, file_filter="*.pq"
    ).read()
    assert collect_rows(bronze_df, "order_date", "_rescued_data") == multiset(
        (date(2024, 1, 5), None), (None, '{"order_date":"soon"}')
    )
