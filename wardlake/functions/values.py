"""Column expressions for comparing values and rows."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnan, lit, when


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting dots and other special characters."""
    return col("`" + name.replace("`", "``") + "`")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite, or null for null. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity in double columns with null, for sinks that do not support them."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def outside_range(value: Column, low: Column, high: Column) -> Column:
    """Return whether a value is outside an inclusive range, or null if any argument is null or NaN."""
    is_valid = [number.isNotNull() & ~isnan(number) for number in (value, low, high)]
    return when(is_valid[0] & is_valid[1] & is_valid[2], ~value.between(low, high))


def is_true(flag: Column) -> Column:
    """Return whether the flag is true, treating null as false."""
    return flag.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, lit(False))


def differing_columns(left: Column, right: Column, columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~left[name].eqNullSafe(right[name]), name) for name in columns)
    )


def switch(selector: Column, cases: Mapping[str, Column | str]) -> Column:
    """Build a CASE expression that maps ``selector`` to its value in ``cases``, or null if no key matches."""
    (first_key, value), *remaining_cases = cases.items()
    case_expr = when(selector == first_key, value)
    for key, value in remaining_cases:
        case_expr = case_expr.when(selector == key, value)
    return case_expr
