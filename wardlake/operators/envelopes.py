"""Parse CDC messages into rows. These operators are stateless and work in both batch and streaming.

A message whose value is null is a *tombstone*. A value that is exactly one JSON object is an
*envelope*, with an operation ``op``, the row *images* ``before`` and ``after``, and a ``source`` that
holds its position in the database log. An *event* is an envelope with all fields required to apply it to a table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, json_object_keys, when
from pyspark.sql.types import DataType, LongType, MapType, StringType, StructType

from wardlake.functions.strict_json import may_contain_value, with_json_object
from wardlake.functions.values import switch
from wardlake.functions.wire import wire_type
from wardlake.runtime import repartition_small_input
from wardlake.spec import TableSpec, record, get_topics

READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"
OPERATIONS = (READ, CREATE, UPDATE, DELETE)

# A schemaless row image: strings are stored unquoted, other values as JSON text.
UNTYPED_IMAGE = MapType(StringType(), StringType())

_SOURCE_SCHEMA = record(lsn=LongType(), ts_ms=LongType(), txId=LongType())


def key_text() -> Column:
    return col("msg_key").cast("string")


def value_text() -> Column:
    return col("msg_value").cast("string")


def prefilter_messages(messages: DataFrame, marker: str | bool | None) -> DataFrame:
    """Drop messages that cannot contain the string or boolean ``marker``, without parsing them."""
    return (
        messages
        if marker is None
        else messages.where(may_contain_value(value_text(), marker))
    )


def with_envelope(messages: DataFrame, **fields: DataType) -> DataFrame:
    """Add an ``envelope`` struct with ``op`` and the given fields; null for tombstones and malformed values."""
    repartitioned = repartition_small_input(messages, "partition_no", "offset_no")
    return with_json_object(
        repartitioned, "envelope", value_text(), record(op=StringType(), **fields)
    )


def has_op_key() -> Column:
    """Return whether ``envelope`` has the key ``op``, even if its value is null. The result is never null."""
    op_key_present = array_contains(json_object_keys(value_text()), "op")
    return col("envelope").isNotNull() & (
        col("envelope.op").isNotNull() | op_key_present
    )


def filter_subscribed_topics(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Filter messages to the given tables' topics and add ``table_name``."""
    table_name = switch(col("topic"), {table.topic: table.name for table in tables})
    return messages.where(col("topic").isin(get_topics(tables))).withColumn(
        "table_name", table_name
    )


def image_schema(tables: Sequence[TableSpec], columns: Collection[str]) -> StructType:
    """Build a merged wire schema for ``columns`` across tables, so that all topics are parsed in one pass."""
    types: dict[str, DataType] = {}
    for field in (
        field for table in tables for field in table.schema if field.name in columns
    ):
        if types.setdefault(field.name, wire_type(field.dataType)) != wire_type(
            field.dataType
        ):
            raise ValueError(
                f"The tables disagree on the type of {field.name}; read them one at a time"
            )
    return record(**types)


def classify_messages(
    messages: DataFrame, tables: Sequence[TableSpec], columns: Collection[str] = ()
) -> DataFrame:
    """Parse and validate messages on subscribed topics; ``fault`` is the rejection reason, or null for valid events.

    ``image`` is ``before`` for a delete and ``after`` otherwise. Only the primary keys and ``columns``
    are parsed, and they stay in wire format.
    """
    schema = image_schema(tables, {*columns, *(table.key for table in tables)})
    parsed = with_envelope(
        filter_subscribed_topics(messages, tables),
        before=schema,
        after=schema,
        source=_SOURCE_SCHEMA,
    )

    envelope, op = col("envelope"), col("op")
    fault = (
        when(col("msg_value").isNull(), "tombstone")
        .when(envelope.isNull(), "malformed")
        .when(op.isNull(), "no_op")
        .when(~op.isin(*OPERATIONS), "unknown_op")
        .when(col("row_id").isNull(), "no_row_id")
        .when(col("lsn").isNull() | col("commit_ms").isNull(), "no_position")
    )
    fields = {
        "op": envelope["op"],
        "lsn": col("envelope.source.lsn"),
        "commit_ms": col("envelope.source.ts_ms"),
        "tx_id": col("envelope.source.txId"),
        "image": when(envelope["op"] == DELETE, envelope["before"]).otherwise(
            envelope["after"]
        ),
    }
    return (
        parsed.withColumns(fields)
        .withColumn("row_id", image_primary_key(col("image"), tables))
        .withColumn("fault", fault)
    )


def image_primary_key(image: Column, tables: Sequence[TableSpec]) -> Column:
    """Extract the primary key from a row image, using ``table_name`` to select the key column."""
    return switch(
        col("table_name"),
        {table.name: image[table.key].cast("bigint") for table in tables},
    )


def parse_events(
    messages: DataFrame, tables: Sequence[TableSpec], columns: Collection[str] = ()
) -> DataFrame:
    """Return valid events, including redeliveries, with the event columns added by ``classify_messages``."""
    return (
        classify_messages(messages, tables, columns)
        .where(col("fault").isNull())
        .drop("fault", "envelope")
    )


def parse_table_events(
    messages: DataFrame, table: TableSpec, columns: Collection[str] | None = None
) -> DataFrame:
    """Parse one table's events, with all columns by default. ``row_id`` alone identifies the source row."""
    return parse_events(messages, [table], columns or table.columns).drop("table_name")


def find_dead_letters(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return invalid messages on subscribed topics, excluding tombstones, with the rejection reason and raw value."""
    return (
        classify_messages(messages, tables)
        .where(col("fault") != "tombstone")
        .select(
            "topic",
            "partition_no",
            "offset_no",
            "msg_time",
            col("fault").alias("reason"),
            value_text().alias("raw_value"),
        )
    )


def unwrap_payloads(messages: DataFrame) -> DataFrame:
    """Return only messages whose envelope is nested in ``payload``, with the unwrapped envelope as their value.

    Producers add this wrapper when configured to include the schema in each message.
    """
    parsed = with_envelope(
        prefilter_messages(messages, "payload"), payload=StringType()
    )
    wrapped = parsed.where("envelope.op IS NULL AND envelope.payload IS NOT NULL")
    return wrapped.withColumn("msg_value", col("envelope.payload").cast("binary")).drop(
        "envelope"
    )
