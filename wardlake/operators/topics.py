"""Message-level topic diagnostics: volume, gaps, hot keys, envelope validity and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    map_entries,
    min_by,
    pmod,
    rlike,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    VariantType,
)

from wardlake.functions.values import switch
from wardlake.functions.wire import wire_type
from wardlake.operators.envelopes import (
    CREATE,
    DELETE,
    READ,
    UNTYPED_IMAGE,
    UPDATE,
    filter_subscribed_topics,
    has_op_key,
    key_text,
    value_text,
    with_envelope,
)
from wardlake.runtime import create_literal_df, stage
from wardlake.sources.logs import MESSAGE_ID
from wardlake.spec import TableSpec, get_topics

# Display label for each operation.
OPERATION_LABELS = {
    READ: "READ (snapshot)",
    CREATE: "CREATE",
    UPDATE: "UPDATE",
    DELETE: "DELETE",
}

KEY_BUCKETS = 4096

_OPERATION_COUNTS = {
    READ: "n_read",
    CREATE: "n_create",
    UPDATE: "n_update",
    DELETE: "n_delete",
}

# JSON types compatible with each wire type, as regexes over the type names from ``schema_of_variant``.
_JSON_INTEGER = r"BIGINT|DECIMAL\((19|[23][0-9]),0\)"
_JSON_TYPES = {
    IntegerType(): _JSON_INTEGER,
    LongType(): _JSON_INTEGER,
    DoubleType(): "BIGINT|DOUBLE|DECIMAL.*",
    BooleanType(): "BOOLEAN",
    StringType(): "STRING",
}


def _build_topics_df(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    rows = [(topic, True) for topic in get_topics(tables)]
    return create_literal_df(
        messages.sparkSession, rows, "topic string, followed boolean"
    )


def count_messages_by_topic(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return the message count and time range per topic, including subscribed topics with no messages."""
    topic_stats = messages.groupBy("topic").agg(
        count("*").alias("n_messages"),
        count_distinct("partition_no").alias("n_partitions"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )
    return (
        topic_stats.join(_build_topics_df(messages, tables), "topic", "full")
        .withColumn("missing", col("n_messages").isNull())
        .fillna({"followed": False, "n_messages": 0, "n_partitions": 0})
        .select(
            "topic",
            "followed",
            "missing",
            "n_messages",
            "n_partitions",
            "first_time",
            "last_time",
        )
    )


def get_first_messages(messages: DataFrame) -> DataFrame:
    """Return each topic's first message (lowest offset in the lowest partition) and its ``n_messages``.

    The first offsets are computed from the metadata columns alone. Their maximum is then used to filter
    the scan of message values, which skips most files.
    """
    partition_stats = messages.groupBy("topic", "partition_no").agg(
        F.min("offset_no").alias("offset_no"), count("*").alias("n_messages")
    )
    first_offsets = partition_stats.groupBy("topic").agg(
        F.min("partition_no").alias("partition_no"),
        min_by("offset_no", "partition_no").alias("offset_no"),
        F.sum("n_messages").alias("n_messages"),
    )
    first_offsets = stage(first_offsets, "first-positions")
    candidates = messages.where(
        col("offset_no") <= first_offsets.select(F.max("offset_no")).scalar()
    )
    return with_envelope(candidates.join(first_offsets, MESSAGE_ID)).select(
        *MESSAGE_ID,
        "msg_time",
        value_text().alias("raw_value"),
        has_op_key().alias("has_op"),
        "n_messages",
    )


def audit_envelopes(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Assign each message in the subscribed topics to one category and count messages by topic and category.

    A topic passes if it has at least one envelope and every non-tombstone message is an envelope with an ``op`` key.
    """
    category = (
        when(col("msg_value").isNull(), "n_tombstones")
        .when(col("envelope").isNull(), "n_malformed")
        .when(~has_op_key(), "n_without_op")
        .otherwise(
            switch(col("envelope.op"), _OPERATION_COUNTS).otherwise("n_other_op")
        )
    )
    categories = [
        "n_tombstones",
        "n_malformed",
        "n_without_op",
        *_OPERATION_COUNTS.values(),
        "n_other_op",
    ]
    counts = (
        with_envelope(filter_subscribed_topics(messages, tables))
        .groupBy("topic", category.alias("kind"))
        .count()
        .unionByName(
            _build_topics_df(messages, tables).select("topic"), allowMissingColumns=True
        )
        .groupBy("topic")
        .agg(
            F.sum("count").alias("n_messages"),
            *(
                F.sum(when(col("kind") == name, col("count"))).alias(name)
                for name in categories
            ),
        )
        .fillna(0)
    )
    return counts.withColumn(
        "passed", expr("n_messages > n_tombstones AND n_malformed + n_without_op = 0")
    )


def summarize_messages(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return one row per envelope with its operation label and the table's summary columns as strings.

    Values come from ``after``, falling back to ``before`` if it is null or empty, so deletes still show their key.
    """
    op = col("envelope.op")
    after = col("envelope.after")
    row_image = when(size(after) > 0, after).otherwise(col("envelope.before"))

    def get_summary_value(index: int) -> Column:
        columns = {
            table.name: table.summary_columns[index]
            for table in tables
            if index < len(table.summary_columns)
        }
        return try_element_at("shown", switch(col("table_name"), columns)).alias(
            f"value_{index + 1}"
        )

    return (
        with_envelope(
            filter_subscribed_topics(messages, tables),
            before=UNTYPED_IMAGE,
            after=UNTYPED_IMAGE,
        )
        .where(col("envelope").isNotNull())
        .withColumn("shown", row_image)
        .select(
            "table_name",
            "partition_no",
            "offset_no",
            coalesce(switch(op, OPERATION_LABELS), op, lit("?")).alias("op_label"),
            *map(
                get_summary_value,
                range(max(len(table.summary_columns) for table in tables)),
            ),
        )
    )


def _filter_keyed_messages(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    return (
        filter_subscribed_topics(messages, tables)
        .where(col("msg_key").isNotNull())
        .withColumn("key_text", key_text())
    )


def find_hot_keys(
    messages: DataFrame, tables: Sequence[TableSpec], threshold: float = 0.01
) -> DataFrame:
    """Return keys whose share of their topic's keyed messages exceeds ``threshold``, with exact counts.

    The first pass counts messages in a fixed number of hash buckets. A hot key's bucket must also exceed the
    threshold, so the second pass counts only the keys in those buckets (at most ``1 / threshold`` buckets per topic).
    """
    keyed_df = _filter_keyed_messages(messages, tables).withColumn(
        "bucket", pmod(xxhash64("msg_key"), KEY_BUCKETS)
    )
    is_hot = col("count") > threshold * col("topic_messages")
    hot_buckets = (
        keyed_df.groupBy("topic", "bucket")
        .count()
        .withColumn("topic_messages", F.sum("count").over(Window.partitionBy("topic")))
        .where(is_hot)
        .drop("count")
    )
    return (
        keyed_df.join(broadcast(hot_buckets), ["topic", "bucket"])
        .groupBy("topic", "key_text", "topic_messages")
        .count()
        .where(is_hot)
        .select(
            "topic", "key_text", col("count").alias("count_estimate"), "topic_messages"
        )
    )


def find_multi_partition_keys(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return keys that appear in multiple partitions of a topic and so have no ordering guarantee from the broker.

    ``last_moved_at`` is the most recent time the key appeared in a new partition.
    """
    return (
        _filter_keyed_messages(messages, tables)
        .groupBy("topic", "key_text", "partition_no")
        .agg(count("*").alias("n_messages"), F.min("msg_time").alias("entered_at"))
        .groupBy("topic", "key_text")
        .agg(
            count("*").alias("n_partitions"),
            F.sum("n_messages").alias("n_messages"),
            F.max("entered_at").alias("last_moved_at"),
        )
        .where(col("n_partitions") > 1)
    )


def detect_schema_drift(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Find unknown, missing or mistyped after-image fields, which a fixed schema would drop or read as null.

    Messages are first grouped by inferred schema (field names and JSON types), so only the few
    distinct schemas need to be checked field by field.
    """
    after = col("envelope.after")
    inferred_schema = map_entries(
        transform_values(after, lambda _, value: schema_of_variant(value))
    )
    schema_counts = (
        with_envelope(
            filter_subscribed_topics(messages, tables),
            after=MapType(StringType(), VariantType()),
        )
        .where(after.isNotNull())
        .groupBy("table_name", inferred_schema.alias("shape"))
        .agg(
            count("*").alias("n"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )
    problems = switch(
        col("table_name"),
        {table.name: _schema_mismatches(col("shape"), table) for table in tables},
    )
    return (
        schema_counts.select("*", inline(problems))
        .where(col("problem").isNotNull())
        .groupBy("table_name", "field_name", "problem")
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _schema_mismatches(inferred_schema: Column, table: TableSpec) -> Column:
    """Return an array of ``(field_name, problem)`` structs, where ``problem`` is null for valid fields."""
    patterns = {
        field.name: f"^(VOID|{_JSON_TYPES[wire_type(field.dataType)]})$"
        for field in table.schema
    }

    def build_result(name: Column, problem: Column) -> Column:
        return struct(name.alias("field_name"), problem.alias("problem"))

    def validate_field(field: Column) -> Column:
        pattern = switch(field["key"], patterns)
        has_wrong_type = ~rlike(field["value"], pattern)
        return build_result(
            field["key"],
            when(pattern.isNull(), "unknown_field").when(has_wrong_type, "wrong_type"),
        )

    missing_fields = array_except(lit(table.columns), inferred_schema["key"])
    missing_results = transform(
        missing_fields, lambda name: build_result(name, lit("missing_field"))
    )
    return array_union(transform(inferred_schema, validate_field), missing_results)
