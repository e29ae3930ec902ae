"""Schema definitions and schema evolution rules for the warehouse's source feeds."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RESCUED_DATA_COLUMN = "_rescued_data"

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(12, 2)

# Ingestion metadata added to each bronze row: run number, source file details and row position.
INGEST_METADATA_COLUMNS = {
    "run_no": IntegerType(),
    "source_file": _TEXT,
    "source_time": TimestampType(),
    "source_row": LongType(),
}

# Type promotions that do not require rewriting Parquet files, from narrowest to widest.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
_MAX_PRECISION = 38


def _build_feed_schema(**columns: DataType) -> StructType:
    fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*fields, StructField(RESCUED_DATA_COLUMN, _TEXT)])


ENTITY_SCHEMAS = {
    "orders": _build_feed_schema(
        record_id=_ID,
        landed_at=_TIME,
        order_id=_ID,
        customer_id=_ID,
        product_id=_ID,
        order_date=_TEXT,
        quantity=IntegerType(),
        unit_price=_AMOUNT,
        total_amount=_AMOUNT,
    ),
    "customers": _build_feed_schema(
        record_id=_ID,
        landed_at=_TIME,
        customer_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        city=_TEXT,
        state=_TEXT,
        changed_at=_TIME,
    ),
    "products": _build_feed_schema(
        record_id=_ID,
        landed_at=_TIME,
        product_id=_ID,
        product_name=_TEXT,
        category=_TEXT,
        brand=_TEXT,
        price=DoubleType(),
        changed_at=_TIME,
    ),
    "regions": _build_feed_schema(region_id=_ID, region_name=_TEXT, state=_TEXT),
}


def to_storage_schema(schema: StructType) -> StructType:
    """Return the schema as read back from Parquet: nullable, without column metadata."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toNullable()


def bronze_schema(feed_schema: StructType) -> StructType:
    """Return the feed schema with the ingestion metadata columns appended."""
    return widened(feed_schema, _build_feed_schema(**INGEST_METADATA_COLUMNS))


def widened(saved: StructType, incoming: StructType) -> StructType:
    """Return ``saved`` merged with the new columns, nested fields and wider types of ``incoming``.

    A column with incompatible types, such as a number arriving as a string, keeps its saved type.
    """
    fields = {field.name.lower(): field for field in saved}
    for field in incoming:
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, _widen_type(existing.dataType, field.dataType)
        )
    return StructType(list(fields.values()))


def _widen_type(saved: DataType, incoming: DataType) -> DataType:
    if isinstance(saved, StructType) and isinstance(incoming, StructType):
        return widened(saved, incoming)
    if isinstance(saved, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_widen_type(saved.elementType, incoming.elementType))
    if isinstance(saved, MapType) and isinstance(incoming, MapType):
        return MapType(saved.keyType, _widen_type(saved.valueType, incoming.valueType))
    if isinstance(saved, DecimalType) and isinstance(incoming, DecimalType):
        scale = max(saved.scale, incoming.scale)
        integer_digits = max(
            saved.precision - saved.scale, incoming.precision - incoming.scale
        )
        return (
            DecimalType(integer_digits + scale, scale)
            if integer_digits + scale <= _MAX_PRECISION
            else saved
        )
    for chain in _TYPE_WIDENING_CHAINS:
        if saved in chain and incoming in chain:
            return max(saved, incoming, key=chain.index)
    return saved
