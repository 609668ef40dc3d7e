"""Jobs that publish source table snapshots and version diffs as change events."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, when
from pyspark.sql.types import DataType

from wardlake.functions.values import differing_columns, switch
from wardlake.functions.wire import to_wire, wire_type
from wardlake.hospital import (
    APPOINTMENTS,
    DATE,
    TABLES,
    TABLES_BY_NAME,
    TIME,
    TOPIC_PREFIX,
)
from wardlake.operators.capture import (
    change_primary_key,
    diff_versions,
    publish_changes,
    publish_snapshot,
)
from wardlake.operators.envelopes import (
    UNTYPED_IMAGE,
    UPDATE,
    filter_subscribed_topics,
    image_primary_key,
    with_envelope,
)
from wardlake.plans.inputs import open_output_lake, open_output_log, read_input
from wardlake.runtime import stage
from wardlake.spec import with_topic_prefix


def snapshot_to_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
    include: Collection[str] = tuple(TABLES_BY_NAME),
) -> DataFrame:
    """Publish every row of the included tables as a read event, and return the messages as stored.

    This bootstraps a new consumer with the rows that existed before change capture started. ``n_fields``,
    ``wire_date`` and ``wire_time`` are read back from each message to verify its encoding.
    """
    tables = [with_topic_prefix(TABLES, topic_prefix)[name] for name in include]
    log = open_output_log(open_output_lake(spark, output))
    publish_snapshot(
        log, {table: read_input(spark, data_dir, table.name) for table in tables}
    )

    after = col("envelope.after")

    def get_wire_value(data_type: DataType) -> Column:
        fields = {
            table.name: after[f.name]
            for table in TABLES
            for f in table.schema
            if f.dataType == data_type
        }
        return switch(col("table_name"), fields).cast(wire_type(data_type))

    return with_envelope(
        filter_subscribed_topics(log.read(), tables), after=UNTYPED_IMAGE
    ).select(
        "topic",
        image_primary_key(after, tables).alias("row_id"),
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "envelope.op",
        size(after).alias("n_fields"),
        get_wire_value(DATE).alias("wire_date"),
        get_wire_value(TIME).alias("wire_time"),
    )


def snapshot_diff_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the change events that turn the appointments backup into the current table.

    This captures changes when no database log is available. Updates list their changed columns, and values
    are returned in wire format.
    """
    backup_df, current_df = (
        read_input(spark, data_dir, name)
        for name in ("appointments_backup", "appointments")
    )
    changes = stage(diff_versions(backup_df, current_df, APPOINTMENTS), "differences")
    publish_changes(
        open_output_log(open_output_lake(spark, output)), {APPOINTMENTS: changes}
    )

    before, after = col("before"), col("after")
    return changes.select(
        "op",
        when(
            col("op") == UPDATE, differing_columns(before, after, APPOINTMENTS.columns)
        ).alias("changed_columns"),
        change_primary_key(APPOINTMENTS),
        *to_wire(
            after, [APPOINTMENTS.schema[name] for name in APPOINTMENTS.value_columns]
        ),
    )
