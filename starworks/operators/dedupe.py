"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, desc, lit, max_by, row_number, struct
from pyspark.sql.types import IntegralType, StringType


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest record per key by ``order_by``, plus any per-key ``aggregates``.

    Nulls sort first and ties are broken arbitrarily. Each task reduces a key to one row before the
    shuffle, and unused columns are pruned from the scan.
    """
    has_integer_order = len(order_by) == 1 and isinstance(
        rows.schema[order_by[0]].dataType, IntegralType
    )
    value_types = (field.dataType for field in rows.schema if field.name not in keys)
    needs_sort = not has_integer_order or any(
        isinstance(dtype, StringType) for dtype in value_types
    )
    if order_by and needs_sort and not aggregates:
        # An aggregation would also sort, and would shuffle a copy of the sort key for each column.
        window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
        latest = rows.withColumn("_place", row_number().over(window)).filter(
            "_place = 1"
        )
        return latest.select(
            *keys, *(name for name in rows.columns if name not in keys)
        )
    sort_key = struct(*order_by)
    if has_integer_order:
        # An integer sort key allows hash aggregation; a struct forces sort-based aggregation.
        sort_key = coalesce(order_by[0], lit(-(2**63)))
    latest_cols = [
        max_by(name, sort_key).alias(name) for name in rows.columns if name not in keys
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.groupBy(*keys).agg(*latest_cols, *extra_aggs)
