"""Helpers for building test inputs and comparing results."""

import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starworks.plans.silver import CLEANERS
from starworks.schemas import ENTITY_SCHEMAS

_LANDED = datetime(2023, 6, 1)

# Synthetic defaults for columns that a test does not set.
_DEFAULTS = {
    "orders": {
        "landed_at": _LANDED,
        "product_id": 1,
        "customer_id": 1,
        "order_date": "2023-05-01",
        "quantity": 1,
        "unit_price": Decimal(10),
        "total_amount": Decimal(10),
    },
    "customers": {
        "landed_at": _LANDED,
        "first_name": "Ada",
        "last_name": "Test",
        "email": "ada@mail.example",
        "changed_at": datetime(2023, 1, 1),
    },
    "products": {
        "landed_at": _LANDED,
        "product_name": "Lamp",
        "price": 10.0,
        "changed_at": datetime(2023, 1, 1),
    },
    "regions": {},
}


class Outage(Exception):
    """Simulated failure injected by a test."""


def make_df(spark, schema_ddl, rows):
    """Build a DataFrame from tuples and a DDL schema such as 'id long, name string'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def feed(entity, *records):
    """Build an Arrow table of raw entity rows from dictionaries that override the defaults."""
    rows = [{**_DEFAULTS[entity], **record} for record in records]
    return pa.Table.from_pylist(rows, to_arrow_schema(ENTITY_SCHEMAS[entity]))


def bronze(spark, entity, *records):
    """Build a DataFrame of raw rows."""
    return spark.createDataFrame(feed(entity, *records), ENTITY_SCHEMAS[entity])


def silver(spark, entity, *records):
    """Build a DataFrame of cleaned rows."""
    return CLEANERS[entity](bronze(spark, entity, *records))


def write_landing_file(folder, table):
    """Write an Arrow table to a new Parquet file in ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"drop-{len(list(folder.iterdir())):04}.parquet"
    pq.write_table(table, path)
    return path


def unique_name():
    """Return a SQL identifier that is unique across tests."""
    return f"t{uuid.uuid4().hex[:10]}_"


def collect_rows(df, *columns):
    """Collect all or selected columns as a multiset of tuples, to compare with :func:`multiset`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*rows):
    """Return the given tuples as a multiset for order-insensitive comparison."""
    return Counter(rows)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_failing_df(df):
    """Return a DataFrame whose tasks fail, so that a write starts but does not complete."""
    return df.where(assert_true(spark_partition_id() < 0, "made-up outage").isNull())


def fail_next_write(monkeypatch, table):
    """Make the table's next write fail at commit time, after its data files have been written."""
    original_claim = table.folder.claim

    def fail_once(*_):
        monkeypatch.setattr(table.folder, "claim", original_claim)
        raise Outage

    monkeypatch.setattr(table.folder, "claim", fail_once)


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    nullable_schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = actual.sort_by(sort_keys), expected.cast(
        nullable_schema
    ).sort_by(sort_keys)
    for name in actual.column_names:
        actual_values = actual[name].combine_chunks()
        expected_values = expected[name].combine_chunks()
        if name in float_columns:
            assert actual_values.is_null().equals(expected_values.is_null()), name
            np.testing.assert_allclose(
                actual_values.fill_null(0), expected_values.fill_null(0), 1e-9, 1e-12
            )
        else:
            assert actual_values.equals(
                expected_values
            ), f"{name}:{expected_values.diff(actual_values)[:500]}"
