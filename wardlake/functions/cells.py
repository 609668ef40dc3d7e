"""Parse and format CSV cells, using one canonical text format per data type.

Spark's casts are far more lenient (padding, ``yes``, ``1e3``, a date for a timestamp), so each cell is validated
against its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    overlay,
    printf,
    repeat,
    rpad,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from wardlake.functions.values import is_finite

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"-?[0-9]+(\.[0-9]+)?",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    BooleanType(): "True|False",
}


def is_missing(cell: Column) -> Column:
    return cell.isNull() | (cell == "")


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is missing or malformed."""
    if data_type == StringType():
        return when(cell != "", cell)
    return when(
        cell.rlike(rf"\A(?:{_PATTERNS_BY_TYPE[data_type]})\z"), cell.try_cast(data_type)
    )


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format ``value`` so that it round-trips through ``parse_cell``, truncating fractional seconds."""
    if data_type == BooleanType():
        return when(value, "True").when(~value, "False")
    if data_type == DoubleType():
        return plain_decimal(value)
    if data_type == TimestampNTZType():
        return substring_index(value.cast("string"), ".", 1)
    return value.cast("string")


def plain_decimal(number: Column) -> Column:
    """Format ``number`` as the shortest round-trip decimal without an exponent, or null if it is not finite."""
    text = number.cast("string")
    unsigned_text = transform(
        array(_format_shortest_scientific(F.abs(number))), _scientific_to_decimal
    )[0]
    decimal_text = concat(when(number < 0, "-").otherwise(""), unsigned_text)
    return when(
        is_finite(number), when(text.contains("E"), decimal_text).otherwise(text)
    )


def _format_shortest_scientific(number: Column) -> Column:
    """Return the shortest scientific notation that round-trips to ``number``.

    Java prints some doubles with an extra digit, so precisions are tried in increasing order.
    """
    candidates = transform(
        sequence(lit(0), lit(17)),
        lambda precision: printf(
            concat(lit("%."), precision.cast("string"), lit("e")), number
        ),
    )
    return get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == number), 0
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), ".", "")
    point_position = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            point_position <= 0,
            concat(lit("0."), repeat(lit("0"), -point_position), digits),
        )
        .when(
            point_position >= length(digits),
            concat(rpad(digits, point_position, "0"), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), point_position + 1, 0))
    )
