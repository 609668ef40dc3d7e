"""Convert table rows into change data capture (CDC) messages.

*Row changes* are DataFrames with an ``op`` column and typed ``before`` and ``after`` row structs. They come
from a snapshot, a diff of two table versions, or the operators in ``mutations``.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from wardlake.functions.wire import to_wire
from wardlake.operators.envelopes import CREATE, DELETE, READ, UPDATE
from wardlake.runtime import run_concurrently, repartition_small_input
from wardlake.sources.logs import MessageLog
from wardlake.spec import TableSpec

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def to_row_changes(
    df: DataFrame, table: TableSpec, op: str, *extra_columns: str
) -> DataFrame:
    """Convert each row into a read, create or delete change, passing ``extra_columns`` through."""
    row = struct(*table.columns)
    null_row = lit(None).cast(table.schema)
    before, after = (row, null_row) if op == DELETE else (null_row, row)
    return df.select(
        lit(op).alias("op"),
        before.alias("before"),
        after.alias("after"),
        *extra_columns,
    )


def change_primary_key(table: TableSpec) -> Column:
    """Return the primary key of a row change."""
    return coalesce(col("after")[table.key], col("before")[table.key]).alias(table.key)


def diff_versions(old_df: DataFrame, new_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the row changes from ``old_df`` to ``new_df``, using null-safe comparison."""
    before, after = col("before"), col("after")
    op = when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    return (
        old_df.select(table.key, struct(*table.columns).alias("before"))
        .join(
            new_df.select(table.key, struct(*table.columns).alias("after")),
            table.key,
            "full",
        )
        .where(~before.eqNullSafe(after))
        .select(op.alias("op"), "before", "after")
    )


def apply_changes(df: DataFrame, changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the table with upserts and deletes applied. Expects at most one row change per key."""
    unchanged_df = df.join(
        changes.select(change_primary_key(table)), table.key, "left_anti"
    )
    return unchanged_df.select(table.columns).unionByName(
        changes.where("after IS NOT NULL").select("after.*")
    )


def encode_changes(
    changes: DataFrame, table: TableSpec, position: int, commit_ms: int
) -> DataFrame:
    """Serialize row changes to ``msg_key`` and ``msg_value`` as UTF-8 JSON, with row images in wire format.

    The changes form one transaction, whose log ``position`` also serves as its id.
    """

    def encode_image(name: str) -> Column:
        return when(
            col(name).isNotNull(), struct(*to_wire(col(name), table.schema))
        ).alias(name)

    source = {
        "name": table.topic_prefix,
        "db": table.topic_prefix,
        "schema": table.namespace,
        "table": table.name,
        "snapshot": (col("op") == READ).cast("string"),
        "txId": position,
        "lsn": position,
        "ts_ms": commit_ms,
    }
    envelope = struct(
        encode_image("before"),
        encode_image("after"),
        struct(*(lit(value).alias(name) for name, value in source.items())).alias(
            "source"
        ),
        "op",
        lit(commit_ms).alias("ts_ms"),
    )
    return changes.select(
        to_json(struct(change_primary_key(table)), _KEEP_NULLS_OPTIONS)
        .cast("binary")
        .alias("msg_key"),
        to_json(envelope, _KEEP_NULLS_OPTIONS).cast("binary").alias("msg_value"),
    )


def encode_transaction(
    changes: Mapping[TableSpec, DataFrame], position: int | None = None
) -> dict[str, DataFrame]:
    """Return the messages per topic for one transaction committed at the current time.

    The log position defaults to the current time in epoch microseconds, so it sorts after earlier transactions.
    """
    now_micros = time.time_ns() // 1000
    position = now_micros if position is None else position
    return {
        table.topic: encode_changes(df, table, position, now_micros // 1000)
        for table, df in changes.items()
    }


def publish_changes(
    log: MessageLog, changes: Mapping[TableSpec, DataFrame], position: int | None = None
) -> None:
    """Publish each table's row changes to its topic, as one transaction."""
    run_concurrently(
        log.spark,
        lambda encoded: log.publish(*encoded),
        encode_transaction(changes, position).items(),
    )


def publish_snapshot(
    log: MessageLog, tables: Mapping[TableSpec, DataFrame], position: int | None = None
) -> None:
    """Publish every row of the tables as a read event.

    If a database connector writes to the same topics, ``position`` must be the database's own log position
    from just before the tables were read, or the snapshot would override the connector's later changes.
    """
    snapshots = {
        table: to_row_changes(repartition_small_input(df, table.key), table, READ)
        for table, df in tables.items()
    }
    publish_changes(log, snapshots, position)
