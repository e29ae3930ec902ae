"""Strict parsing of JSON objects in string columns, such as rescued data."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    schema_of_variant,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_as_array(json_col: Column, suffix: str) -> Column:
    wrapped = concat(lit("["), json_col, lit(suffix))
    return from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def extract_object_keys(json_col: Column) -> Column:
    """Return the distinct top-level keys if the input is exactly one JSON object, else null.

    Spark ignores trailing content after the first JSON value, so the input is parsed as a
    single-element array. A second parse appends a sentinel element to detect input that closes
    the array early, which would cause the sentinel to be dropped.
    """
    parsed = _parse_as_array(json_col, "]")
    with_sentinel = _parse_as_array(json_col, ",{}]")
    is_single_object = (array_size(parsed) == 1) & (array_size(with_sentinel) == 2)
    return when(is_single_object, array_distinct(map_keys(get(parsed, 0))))


def extract_string_field(json_col: Column, key: str) -> Column:
    """Return a top-level value of a JSON object if it is a JSON string, else null."""
    value = from_json(
        json_col, StructType([StructField(key, VariantType())]), _STRICT_JSON_OPTIONS
    )[key]
    is_string = schema_of_variant(value) == "STRING"
    return when(
        is_string & extract_object_keys(json_col).isNotNull(), value.cast("string")
    )
