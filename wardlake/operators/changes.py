"""Rebuild table state from CDC events.

Brokers deliver at least once and not always in order. Among events with the same table, row and log
position (``lsn``), the first to arrive is the *change* and the rest are redeliveries. A row's changes
are ordered by ``lsn`` only. Deduplication and latest-change selection both use aggregates, so hot keys
and heavily duplicated messages are reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, min_by, struct, when

from wardlake.functions.temporal import from_epoch_millis, to_epoch_millis
from wardlake.functions.values import differing_columns, nullify_non_finite
from wardlake.functions.wire import from_wire
from wardlake.operators.capture import diff_versions, publish_changes
from wardlake.operators.envelopes import (
    DELETE,
    parse_events,
    filter_subscribed_topics,
    parse_table_events,
)
from wardlake.operators.offsets import select_messages_by_id
from wardlake.runtime import run_concurrently, stage
from wardlake.sources.logs import MESSAGE_ID, MessageLog
from wardlake.spec import TableSpec

ROW_ID_COLUMNS = ["table_name", "row_id"]
# The same columns ordered for grouping: Spark sorts fastest when the leading key has high cardinality.
ROW_KEY = ["row_id", "table_name"]
ARRIVAL_ORDER = ["msg_time", "partition_no", "offset_no"]


def is_live() -> Column:
    """Return whether the row exists after the change, i.e. the change is not a delete."""
    return col("op") != DELETE


def committed_at() -> Column:
    return from_epoch_millis(col("commit_ms")).alias("committed_at")


def decode_image_columns(
    table: TableSpec, columns: Sequence[str] | None = None
) -> list[Column]:
    """Decode the columns of a change's row image to the source table's types."""
    return from_wire(
        col("image"), [table.schema[name] for name in columns or table.columns]
    )


def latest_change_sort_key() -> Column:
    """Return a sort key that is lowest for the first delivery of a row's latest change."""
    return struct(bitwise_not("lsn"), *ARRIVAL_ORDER)


def min_by_group(
    df: DataFrame, keys: Sequence[str], sort_key: Column, columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the row with the lowest ``sort_key`` in each group."""
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*columns), sort_key).alias("_chosen"))
        .select(*keys, "_chosen.*")
    )


def deduplicate_changes(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per change: ``ROW_ID_COLUMNS``, ``lsn``, ``op`` and ``columns`` from its first delivery."""
    return min_by_group(
        events,
        [*_row_key_columns(events), "lsn"],
        struct(*ARRIVAL_ORDER),
        ["op", *columns],
    )


def get_latest_changes(events: DataFrame, *columns: str) -> DataFrame:
    """Return each row's latest change, which may be a delete, with the same columns as ``deduplicate_changes``."""
    return min_by_group(
        events,
        _row_key_columns(events),
        latest_change_sort_key(),
        ["lsn", "op", *columns],
    )


def _row_key_columns(events: DataFrame) -> list[str]:
    """Return the grouping keys. Single-table events use only ``row_id``, so joining on it needs no extra shuffle."""
    return [name for name in ROW_KEY if name in events.columns]


def _filter_by_commit_time(events: DataFrame, condition: Column) -> DataFrame:
    """Filter on the commit time of each change's first delivery, so a redelivery cannot match in its place.

    Events that fail the condition are needed only for deduplication, so their images are nulled before the shuffle.
    """
    pruned_events = events.withColumn("image", when(condition, col("image")))
    return deduplicate_changes(
        pruned_events, "commit_ms", "image", *ARRIVAL_ORDER
    ).where(condition)


def build_change_feed(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return every change with typed columns. Unlike bronze, this includes deletes and excludes redeliveries."""
    changes = deduplicate_changes(
        parse_table_events(messages, table), "commit_ms", "image"
    )
    return changes.select("op", "lsn", committed_at(), *decode_image_columns(table))


def rebuild_table_state(
    messages: DataFrame, table: TableSpec, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild a table from its log, optionally as of a commit time, with each row's ``lsn`` and ``committed_at``."""
    events = parse_table_events(messages, table)
    if as_of is not None:
        events = _filter_by_commit_time(
            events, col("commit_ms") <= to_epoch_millis(as_of)
        )
    return (
        get_latest_changes(events, "commit_ms", "image")
        .where(is_live())
        .select(*decode_image_columns(table), "lsn", committed_at())
    )


def roll_forward(
    backup_df: DataFrame, messages: DataFrame, table: TableSpec, since: datetime
) -> DataFrame:
    """Apply changes committed at or after ``since`` to a backup. ``action`` is kept, updated or inserted."""
    new_changes = _filter_by_commit_time(
        parse_table_events(messages, table), col("commit_ms") >= to_epoch_millis(since)
    )
    is_unchanged = col("op").isNull()
    action = (
        when(is_unchanged, "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        _join_latest_changes(backup_df, new_changes, table)
        .where(is_unchanged | is_live())
        .select(coalesce("logged", "stored").alias("merged"), action.alias("action"))
        .select("merged.*", "action")
    )


def reconcile(source_df: DataFrame, messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows that differ between a source table and the state rebuilt from its log."""
    stored, logged = col("stored"), col("logged")
    in_both = stored.isNotNull() & logged.isNotNull()
    mismatch_kind = (
        when(in_both, "different")
        .when(logged.isNull(), "missing_in_log")
        .otherwise("extra_in_log")
    )
    return (
        _join_latest_changes(source_df, parse_table_events(messages, table), table)
        .where(~stored.eqNullSafe(logged))
        .select(
            lit(table.name).alias("table_name"),
            "row_id",
            mismatch_kind.alias("kind"),
            when(in_both, differing_columns(stored, logged, table.columns)).alias(
                "differing_columns"
            ),
            col("lsn").alias("last_lsn"),
        )
    )


def repair_log(
    sources: Mapping[TableSpec, DataFrame], messages: DataFrame, log: MessageLog
) -> dict[TableSpec, DataFrame]:
    """Publish to ``log`` and return the row changes that sync the state in ``messages`` with the source tables.

    Repairs use the highest log position in ``messages`` plus one, so they override existing changes but are
    superseded by later database changes. NaN and infinity become null because JSON cannot represent them.
    """

    def compute_repairs(table: TableSpec) -> tuple[DataFrame, int]:
        latest_df = stage(
            get_latest_changes(parse_table_events(messages, table), "image"),
            "last-changes",
        )
        diff_df = diff_versions(
            latest_df.where(is_live()).select(decode_image_columns(table)),
            nullify_non_finite(sources[table]),
            table,
        )
        return stage(diff_df, "repairs"), latest_df.select(F.max("lsn")).first()[0] or 0

    diffs, max_positions = zip(*run_concurrently(log.spark, compute_repairs, sources))
    repairs = dict(zip(sources, diffs))
    publish_changes(log, repairs, position=max(max_positions) + 1)
    return repairs


def _join_latest_changes(
    df: DataFrame, events: DataFrame, table: TableSpec
) -> DataFrame:
    """Full outer join each ``stored`` row with its latest change, whose ``logged`` row is null for a delete."""
    logged = when(is_live(), struct(*decode_image_columns(table))).alias("logged")
    latest_df = get_latest_changes(events, "image").select(
        "row_id", "op", "lsn", logged
    )
    stored_df = df.select(
        col(table.key).alias("row_id"), struct(*table.columns).alias("stored")
    )
    return stored_df.join(latest_df, "row_id", "full")


def compact_log(
    messages: DataFrame, tables: Sequence[TableSpec], cutoff: datetime
) -> DataFrame:
    """Retain all changes at or after ``cutoff``, plus each row's latest earlier change unless it is a delete.

    The messages to retain are selected from a narrow projection that excludes the payloads.
    """
    is_recent = col("commit_ms") >= to_epoch_millis(cutoff)
    changes = deduplicate_changes(
        parse_events(messages, tables), "commit_ms", *MESSAGE_ID
    )
    # Each recent change gets its own group; a row's older changes share one, so only the latest is retained.
    keyed_changes = changes.withColumn("recent_lsn", when(is_recent, col("lsn")))
    latest_df = min_by_group(
        keyed_changes, [*ROW_KEY, "recent_lsn"], bitwise_not("lsn"), ["op", *MESSAGE_ID]
    )
    retained_df = latest_df.where(col("recent_lsn").isNotNull() | is_live())
    return select_messages_by_id(
        filter_subscribed_topics(messages, tables), retained_df
    ).select(messages.columns)
