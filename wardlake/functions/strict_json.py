"""Typed JSON parsing that rejects malformed JSON but tolerates field-level type mismatches."""

from __future__ import annotations

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from wardlake.spec import record

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Randomized so that input text cannot spoof the end marker or inject a second wrapper array.
_END_MARKER = secrets.randbits(48)
_VALUES_FIELD = f"_values{_END_MARKER:x}"


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct column ``name``, which is null unless the text is exactly one JSON object.

    A field with a type mismatch becomes null without affecting the other fields.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
    wrapped in an array whose second element must be an end marker. Valid input is parsed once.
    Input flagged as corrupt is parsed again without field types to distinguish syntax errors from
    type mismatches.
    """
    wrapped = concat(
        lit(f'{{"{_VALUES_FIELD}":['), text, lit(f',{{"_end":{_END_MARKER}}}]}}')
    )
    item_type = StructType([*schema, *record(_end=LongType())])
    typed = from_json(
        wrapped,
        record(**{_VALUES_FIELD: ArrayType(item_type)}, _error=StringType()),
        _OPTIONS,
    )
    untyped = from_json(wrapped, record(_error=StringType()), _OPTIONS)

    def extract_object(parsed: Column) -> Column:
        is_single_value = get(parsed[_VALUES_FIELD], 1)["_end"] == _END_MARKER
        is_well_formed = parsed["_error"].isNull() | untyped["_error"].isNull()
        return when(
            is_single_value & is_well_formed,
            parsed[_VALUES_FIELD][0].dropFields("_end"),
        )

    # Exploding a one-element array keeps the optimizer from duplicating the parse in downstream filters.
    return df.withColumn(name, transform(array(typed), extract_object)).withColumn(
        name, explode_outer(name)
    )


def may_contain_value(text: Column, value: str | bool) -> Column:
    """Build a pre-filter that is false only if no field of the JSON text can equal the string or boolean ``value``.

    Searching is much cheaper than parsing, so selective jobs do it first (Palkar et al., "Filter
    Before You Parse", 2018). Unicode escapes can encode any string, so text containing one passes every string check.
    """
    if isinstance(value, bool):
        literal = json.dumps(value)
        return text.contains(literal) & text.rlike(f'{literal}[^"]')
    return (
        text.contains(value) | text.contains("\\u")
        if value.isidentifier()
        else lit(True)
    )
