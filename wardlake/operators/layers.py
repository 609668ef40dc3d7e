"""Build rows for the lake's append-only layers, in both batch and streaming.

Raw keeps every message. Bronze has one row per after image, regardless of operation, and silver has the
bronze rows that pass the table's rule. All three are append-only logs: rows are never updated or retracted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from wardlake.functions.temporal import date_or_today, month_start
from wardlake.functions.values import finite_or_null
from wardlake.functions.wire import wire_type
from wardlake.operators.envelopes import (
    filter_subscribed_topics,
    image_schema,
    key_text,
    prefilter_messages,
    value_text,
    with_envelope,
)
from wardlake.sources.lake import BRONZE
from wardlake.sources.logs import MESSAGE_ID
from wardlake.spec import TableSpec, record

ARRIVAL_DAY = "arrival_day"
ARRIVAL_MONTH = "arrival_month"


def with_arrival_partitions(messages: DataFrame) -> DataFrame:
    """Add arrival day and month columns. A layer can be partitioned by either."""
    msg_time = col("msg_time")
    return messages.withColumns(
        {ARRIVAL_DAY: msg_time.cast("date"), ARRIVAL_MONTH: month_start(msg_time)}
    )


def build_raw_rows(
    messages: DataFrame, tables: Sequence[TableSpec], extra: Sequence[str] = ()
) -> DataFrame:
    """Return every message on the subscribed topics as text, with its operation if present."""
    return with_envelope(
        filter_subscribed_topics(with_arrival_partitions(messages), tables)
    ).select(
        *MESSAGE_ID,
        "msg_time",
        "envelope.op",
        key_text().alias("raw_key"),
        value_text().alias("raw_value"),
        *extra,
    )


def raw_to_messages(raw: DataFrame) -> DataFrame:
    """Convert a raw table back to messages, so other tables can be rebuilt after broker retention expires."""
    binary_columns = [
        col(f"raw_{part}").cast("binary").alias(f"msg_{part}")
        for part in ("key", "value")
    ]
    return raw.select(*binary_columns, *MESSAGE_ID, "msg_time")


def extract_after_images(
    messages: DataFrame, table: TableSpec, columns: Collection[str]
) -> DataFrame:
    """Return the table's messages that have an after image, with ``op``, ``image`` and the arrival day and month."""
    return extract_all_after_images(messages, [table], columns)


def extract_all_after_images(
    messages: DataFrame, tables: Sequence[TableSpec], columns: Collection[str]
) -> DataFrame:
    """Extract the after images of several tables in one pass. ``table_name`` identifies the source table."""
    parsed = with_envelope(
        filter_subscribed_topics(messages, tables), after=image_schema(tables, columns)
    )
    images = parsed.where(col("envelope.after").isNotNull())
    return with_arrival_partitions(images).withColumns(
        {"op": col("envelope.op"), "image": col("envelope.after")}
    )


def bronze_schema(table: TableSpec) -> StructType:
    """Return the bronze schema: ``op`` and the table's columns in wire format, with doubles narrowed to floats."""
    type_overrides = {DoubleType(): FloatType()}
    types = {
        field.name: type_overrides.get(field.dataType, wire_type(field.dataType))
        for field in table.schema
    }
    return record(op=StringType(), **types)


def bronze_columns(
    image: Column | DataFrame, table: TableSpec, columns: Sequence[str]
) -> list[Column]:
    """Return the given image fields with the types of ``bronze_schema``."""

    def cast_to_bronze_type(name: str) -> Column:
        is_double = table.schema[name].dataType == DoubleType()
        return finite_or_null(image[name].cast("float")) if is_double else image[name]

    return [cast_to_bronze_type(name).alias(name) for name in columns]


def build_bronze_rows(
    messages: DataFrame,
    table: TableSpec,
    extra: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build one row per after image. ``extra`` lists additional message or arrival columns to include."""
    columns = columns or table.columns
    return extract_after_images(messages, table, columns).select(
        "op", *bronze_columns(col("image"), table, columns), *extra
    )


def silver_rule_columns(
    row: DataFrame | Column, table: TableSpec, as_of_date: Column
) -> list[Column]:
    """Return the silver column expressions for a bronze row."""
    derived = table.rule.derived
    return [
        (derived[name](row, as_of_date) if name in derived else row[name]).alias(name)
        for name in table.rule.columns
    ]


def apply_silver_rule(
    bronze: DataFrame,
    table: TableSpec,
    run_date: date | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Filter and project bronze rows into silver rows. Ages are computed as of ``run_date``, today by default."""
    as_of_date = date_or_today(run_date)
    return bronze.where(table.rule.keep(bronze, as_of_date)).select(
        *silver_rule_columns(bronze, table, as_of_date), *extra
    )


def build_silver_rows(
    messages: DataFrame,
    table: TableSpec,
    run_date: date | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build silver rows directly from messages, parsing only the messages and fields that the rule needs."""
    candidates = prefilter_messages(
        filter_subscribed_topics(messages, [table]), table.rule.marker
    )
    return apply_silver_rule(
        build_bronze_rows(candidates, table, extra, table.rule.inputs),
        table,
        run_date,
        extra,
    )


def build_layer_rows(
    messages: DataFrame,
    table: TableSpec,
    layer: str,
    run_date: date | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    return (
        build_bronze_rows(messages, table, extra)
        if layer == BRONZE
        else build_silver_rows(messages, table, run_date, extra)
    )
