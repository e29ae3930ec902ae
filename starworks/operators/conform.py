"""Schema drift handling: conform rows to a stored schema without data loss."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    exists,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from starworks.functions.text import quoted
from starworks.schemas import RESCUED_DATA_COLUMN


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return exactly the columns of ``schema`` plus ``_rescued_data``, without data loss.

    Columns are matched by case-insensitive name, and missing ones are null. Values in extra
    columns, and values that cannot be cast losslessly, move into the JSON object ``_rescued_data``.
    An array or struct keeps the parts that can be cast, and is rescued in full if any cannot. When
    a row has values rescued, any rescued data it already had is nested in the new object.
    """
    unmatched = {field.name.lower(): field for field in df.schema}
    existing_rescued = lit(None).cast("string")
    if (
        RESCUED_DATA_COLUMN in unmatched
        and unmatched[RESCUED_DATA_COLUMN].dataType == StringType()
    ):
        existing_rescued = col(unmatched.pop(RESCUED_DATA_COLUMN).name)

    columns, rescued = {}, {}
    for target in schema:
        source = (
            None
            if target.name == RESCUED_DATA_COLUMN
            else unmatched.pop(target.name.lower(), None)
        )
        if source is None:
            columns[target.name] = lit(None).cast(target.dataType)
            continue
        value = col(quoted(source.name))
        columns[target.name], is_lossy = _cast_value(
            value, source.dataType, target.dataType
        )
        if source.dataType != target.dataType:
            rescued[source.name] = when(is_lossy, value)
    rescued.update(
        {field.name: col(quoted(field.name)) for field in unmatched.values()}
    )

    columns[RESCUED_DATA_COLUMN] = _build_rescued_data(rescued, existing_rescued)
    return df.select(*(value.alias(name) for name, value in columns.items()))


class _CastResult(NamedTuple):
    value: Column
    is_lossy: Column


def _cast_value(value: Column, source: DataType, target: DataType) -> _CastResult:
    if source == target:
        return _CastResult(value, lit(False))
    if isinstance(source, StructType) and isinstance(target, StructType):
        return _cast_struct(value, source, target)
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _cast_array(value, source.elementType, target.elementType)
    if type(source) is type(target) is MapType and source.keyType == target.keyType:
        result = _cast_array(map_values(value), source.valueType, target.valueType)
        return _CastResult(
            map_from_arrays(map_keys(value), result.value), result.is_lossy
        )
    converted = _cast_lossless(value, source, target)
    return _CastResult(converted, value.isNotNull() & converted.isNull())


def _cast_array(values: Column, source: DataType, target: DataType) -> _CastResult:
    return _CastResult(
        transform(values, lambda element: _cast_value(element, source, target).value),
        exists(values, lambda element: _cast_value(element, source, target).is_lossy),
    )


def _cast_struct(value: Column, source: StructType, target: StructType) -> _CastResult:
    unmatched = {field.name.lower(): field for field in source}
    fields, lossy_flags = [], []
    for target_field in target:
        source_field = unmatched.pop(target_field.name.lower(), None)
        if source_field is None:
            result = _CastResult(lit(None).cast(target_field.dataType), lit(False))
        else:
            result = _cast_value(
                value[source_field.name], source_field.dataType, target_field.dataType
            )
        fields.append(result.value.alias(target_field.name))
        lossy_flags.append(result.is_lossy)
    lossy_flags += [value[extra.name].isNotNull() for extra in unmatched.values()]
    return _CastResult(
        when(value.isNotNull(), struct(*fields)), reduce(or_, lossy_flags)
    )


def _cast_lossless(value: Column, source: DataType, target: DataType) -> Column:
    """Cast to ``target`` without trimming or rounding; lossy or unsupported casts return null."""
    if isinstance(source, StringType) and isinstance(target, (DateType, BooleanType)):
        return when(
            value.try_cast(target).cast(source) == value, value.try_cast(target)
        )
    if isinstance(target, NumericType):
        converted = value.try_cast(target)
        if isinstance(source, NumericType):
            return when(converted.try_cast(source) == value, converted)
        if isinstance(source, StringType):
            return when(value.rlike(_number_pattern(target)), converted)
    return lit(None).cast(target)


def _number_pattern(target: NumericType) -> str:
    if isinstance(target, DecimalType) and target.scale > 0:
        fraction = rf"(\.[0-9]{{1,{target.scale}}})?"
    elif isinstance(target, (DecimalType, IntegralType)):
        fraction = ""
    else:
        fraction = r"(\.[0-9]+)?"
    return rf"\A-?[0-9]+{fraction}\z"


def _build_rescued_data(rescued: dict[str, Column], existing_rescued: Column) -> Column:
    if not rescued:
        return existing_rescued
    has_rescued = array_contains(
        array(*(value.isNotNull() for value in rescued.values())), True
    )
    entries = [
        value.alias(name)
        for name, value in {RESCUED_DATA_COLUMN: existing_rescued, **rescued}.items()
    ]
    rescued_json = to_json(
        struct(*entries), {"ignoreNullFields": "true", "timeZone": "UTC"}
    )
    return when(has_rescued, rescued_json).otherwise(existing_rescued)
