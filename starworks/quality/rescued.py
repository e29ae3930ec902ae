"""Profile rescued data and recover values from it before the silver jobs drop it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    regexp_substr,
    trim,
    when,
)

from starworks.functions.amounts import ratio
from starworks.functions.json_text import extract_object_keys, extract_string_field
from starworks.operators.joins import union_by_name
from starworks.schemas import RESCUED_DATA_COLUMN

_FILE_PATH = "_file_path"

# Patterns for strings that can be safely cast to each order column's type.
_RECOVERY_PATTERNS = {
    "quantity": r"\A-?[0-9]{1,9}\z",
    "total_amount": r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z",
}


def count_rescued_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per entity and rescued field; anything but a JSON object gets a null field name."""
    keys = array_remove(extract_object_keys(col(RESCUED_DATA_COLUMN)), _FILE_PATH)
    field_name = explode(coalesce(keys, array(lit(None)))).alias("field_name")

    def profile_entity(entity: str, df: DataFrame) -> DataFrame:
        fields = df.filter(col(RESCUED_DATA_COLUMN).isNotNull()).select(field_name)
        share = ratio(col("count"), df.agg(count("*")).scalar())
        return (
            fields.groupBy("field_name")
            .count()
            .select(
                lit(entity).alias("entity"),
                "field_name",
                col("count").alias("row_count"),
                share.alias("share"),
            )
        )

    return union_by_name(profile_entity(entity, df) for entity, df in tables.items())


def recover_order_values(bronze: DataFrame) -> DataFrame:
    """Fill null quantities and totals from rescued data, counting the fills in ``recovered``."""
    recovered_count = lit(0)
    for name, pattern in _RECOVERY_PATTERNS.items():
        needs_recovery = col(name).isNull() & col(RESCUED_DATA_COLUMN).isNotNull()
        numeric_text = regexp_substr(
            trim(extract_string_field(col(RESCUED_DATA_COLUMN), name)), lit(pattern)
        )
        recovered_value = when(
            needs_recovery, numeric_text.cast(bronze.schema[name].dataType)
        )
        bronze = bronze.withColumn(f"_found_{name}", recovered_value)
        recovered_count += isnotnull(f"_found_{name}").cast("int")
    filled_columns = {
        name: coalesce(name, f"_found_{name}") for name in _RECOVERY_PATTERNS
    }
    return bronze.withColumns({**filled_columns, "recovered": recovered_count}).drop(
        *(f"_found_{name}" for name in _RECOVERY_PATTERNS)
    )
