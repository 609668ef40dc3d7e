"""Row conversion to and from the message wire format: dates as epoch days, timestamps as epoch microseconds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import unix_date
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    TimestampNTZType,
)

from wardlake.functions.temporal import epoch_micros, from_epoch_days, from_epoch_micros
from wardlake.functions.values import finite_or_null

_WIRE_TYPES = {DateType(): IntegerType(), TimestampNTZType(): LongType()}
_ENCODERS = {DateType(): unix_date, TimestampNTZType(): epoch_micros}

# JSON cannot represent infinity, so an infinite parsed value indicates overflow.
_DECODERS = {
    DateType(): from_epoch_days,
    TimestampNTZType(): from_epoch_micros,
    DoubleType(): finite_or_null,
}


def wire_type(data_type: DataType) -> DataType:
    return _WIRE_TYPES.get(data_type, data_type)


def to_wire(row: Column, fields: Iterable[StructField]) -> list[Column]:
    """Encode the fields of a struct in the wire format."""
    return _convert_fields(row, fields, _ENCODERS)


def from_wire(row: Column, fields: Iterable[StructField]) -> list[Column]:
    """Decode the fields of a wire-format struct to their table types. Out-of-range values become null."""
    return _convert_fields(row, fields, _DECODERS)


def _convert_fields(
    row: Column, fields: Iterable[StructField], converters: dict
) -> list[Column]:
    def convert_field(field: StructField) -> Column:
        converter = converters.get(field.dataType)
        return converter(row[field.name]) if converter else row[field.name]

    return [convert_field(field).alias(field.name) for field in fields]
