"""Bronze table profiling: column statistics, schema drift and hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType

from starworks.functions.amounts import sum_units
from starworks.functions.text import quoted
from starworks.operators.joins import union_by_name
from starworks.operators.sketches import limit_sketch_partitions
from starworks.schemas import to_storage_schema


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null, distinct, top-value and string statistics for each entity's columns."""
    return union_by_name(
        _profile_table(df).select(lit(entity).alias("entity"), "*")
        for entity, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Compute value counts for all columns in one scan, then aggregate them into statistics."""
    quoted_names = [quoted(name) for name in df.columns]
    value_counts = df.groupingSets(
        [[name] for name in quoted_names], *quoted_names
    ).agg(count("*").alias("_rows"))
    frequency = col("_rows")
    row_count = expr(f"coalesce(sum(_rows), 0) div {len(quoted_names)}")

    # A column is null in every other grouping set, so its statistics need no extra filter.
    def build_column_stats(name: str, is_string: bool) -> Column:
        value = col(quoted(name))
        non_null_frequency = when(value.isNotNull(), frequency)
        blank_count = (
            sum_units(when(trim(value) == "", frequency)) if is_string else lit(None)
        )
        max_length = F.max(length(value)) if is_string else lit(None)
        return struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - sum_units(non_null_frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            coalesce(F.max(non_null_frequency), lit(0)).alias("top_count"),
            blank_count.cast("bigint").alias("blank_count"),
            max_length.cast("int").alias("max_length"),
        )

    column_stats = [
        build_column_stats(field.name, isinstance(field.dataType, StringType))
        for field in df.schema
    ]
    return value_counts.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def build_schema_drift_report(
    expected_schema: StructType, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Classify source columns as 'added', 'missing', 'retyped' or 'same', with non-null counts."""
    return union_by_name(
        _detect_schema_drift(expected_schema, df).select(
            lit(source).alias("source"), "*"
        )
        for source, df in sources.items()
    )


def _detect_schema_drift(expected_schema: StructType, df: DataFrame) -> DataFrame:
    expected_types = {
        field.name: field.dataType for field in to_storage_schema(expected_schema)
    }
    actual_types = {
        field.name: field.dataType for field in to_storage_schema(df.schema)
    }

    def compare_column(name: str) -> Column:
        if name not in actual_types:
            change = "missing"
        elif name not in expected_types:
            change = "added"
        else:
            change = "same" if actual_types[name] == expected_types[name] else "retyped"
        is_not_null = (
            col(quoted(name)).isNotNull() if name in actual_types else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(change).alias("change"),
            count_if(is_not_null).alias("filled_rows"),
            F.min(when(is_not_null, col("landed_at"))).alias("first_seen"),
        )

    findings = array(*map(compare_column, expected_types | actual_types))
    return df.agg(findings.alias("findings")).select(inline("findings"))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of all rows, in one scan with fixed memory.

    Uses one frequent-items sketch per column, with an error below 10% of ``min_share``. Every value
    at or above the threshold is reported, and none below 80% of it.
    """
    max_items_tracked = math.ceil(50 / min_share)
    top_k = math.ceil(1 / (0.8 * min_share)) + 1
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        for name in columns
    ]
    estimates = inline("frequent").alias("key_value", "row_estimate")
    return (
        limit_sketch_partitions(df)
        .agg(array(*sketches).alias("sketches"), count("*").alias("total_rows"))
        .select(inline("sketches"), "total_rows")
        .select("column_name", estimates, "total_rows")
        .filter(col("key_value").isNotNull())
        .filter(col("row_estimate") >= col("total_rows") * 0.9 * min_share)
    )
