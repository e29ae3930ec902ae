"""Test schema drift handling: conforming rows to a saved schema and widening that schema."""

import json
from decimal import Decimal

from pyspark.sql.types import StructType

from starworks.operators.conform import conform_to_schema
from starworks.schemas import widened
from tests.helpers import multiset, make_df, collect_rows


def test_matches_columns_by_name_and_rescues_extra_columns(spark):
    df = make_df(spark, "`odd.name` string, ID int", [("x", 1), (None, 2)])
    conformed_df = conform_to_schema(df, StructType.fromDDL("id long, missing string"))
    assert conformed_df.columns == ["id", "missing", "_rescued_data"]
    assert collect_rows(conformed_df) == multiset(
        (1, None, '{"odd.name":"x"}'), (2, None, None)
    )


def test_rescues_numbers_instead_of_rounding(spark):
    rows = [(2.0, Decimal("1.5")), (2.5, Decimal("1.505"))]
    df = make_df(spark, "n double, d decimal(9,3)", rows)
    assert collect_rows(
        conform_to_schema(df, StructType.fromDDL("n int, d decimal(4,2)"))
    ) == multiset((2, Decimal("1.50"), None), (None, None, '{"n":2.5,"d":1.505}'))


def test_preserves_existing_rescued_data(spark):
    df = make_df(
        spark, "id string, _rescued_data string", [("1", "{cut"), ("x", "{cut")]
    )
    rescued_by_id = dict(conform_to_schema(df, StructType.fromDDL("id int")).collect())
    assert rescued_by_id[1] == "{cut"
    assert json.loads(rescued_by_id[None]) == {"_rescued_data": "{cut", "id": "x"}


def test_schema_evolution_only_widens_types_and_adds_columns(spark):
    saved_schema = StructType.fromDDL(
        "a int, b long, c decimal(5,2), d float, e int, f date"
    )
    incoming_schema = StructType.fromDDL(
        "A long, b int, c decimal(5,4), d double, e string, g array<int>"
    )
    assert widened(saved_schema, incoming_schema) == StructType.fromDDL(
        "a long, b long, c decimal(7,4), d double, e int, f date, g array<int>"
    )
