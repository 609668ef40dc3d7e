"""Building blocks for operators that are written in SQL functions alone."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    greatest,
    lit,
    size,
    transform,
    zip_with,
)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """A nested literal built in one call to the JVM. The optimizer parses it once, when the query is planned."""
    return from_json(lit(json.dumps(value)), data_type)


def map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """``combine`` applied to each element of an array and the next one."""
    count = greatest(size(items) - 1, lit(0))
    return zip_with(F.slice(items, 1, count), F.slice(items, 2, count), combine)
