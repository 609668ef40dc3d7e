"""Streaming jobs that monitor CDC traffic: dead letters, deduplicated changes, hourly volume and bursts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, try_subtract, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampNTZType

from wardlake.functions.temporal import (
    MILLIS_PER_HOUR,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    from_epoch_millis,
    duration_to_micros,
)
from wardlake.operators.changes import (
    ARRIVAL_ORDER,
    ROW_ID_COLUMNS,
    deduplicate_changes,
    committed_at,
)
from wardlake.operators.envelopes import find_dead_letters, parse_events, key_text
from wardlake.runtime import persisted
from wardlake.sources.lake import Lake, LakeTable
from wardlake.sources.logs import empty_messages
from wardlake.sources.ranges import (
    build_key_pruning_filter,
    range_number,
    collect_key_ranges,
)
from wardlake.sources.store import Batch
from wardlake.spec import TableSpec, record, get_topics
from wardlake.streaming.runner import StreamRunner

MONITORING = "monitoring"
_LSN_RANGE = "lsn_range"
_TEXT = StringType()
_COUNT = LongType()
_TIME = TimestampNTZType()


@dataclass(frozen=True)
class DeadLetterQueue:
    """Quarantines incoming messages that cannot be applied as change events."""

    tables: Sequence[TableSpec]

    PLACE = (MONITORING, "dead_letters")

    def start(self, runner: StreamRunner) -> StreamingQuery:
        dead_letters = find_dead_letters(
            runner.log.stream(get_topics(self.tables)), self.tables
        )
        return runner.start_appending(dead_letters, *self.PLACE)

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(*self.PLACE).read(
            find_dead_letters(empty_messages(lake.spark), self.tables).schema
        )


@dataclass(frozen=True)
class ChangeDeduplicator:
    """Appends the first occurrence of each change, turning at-least-once topics into an exactly-once feed.

    Each batch is anti-joined against the target table, so duplicates are detected however late they arrive and no
    other state is needed. The table is partitioned by ``lsn`` range. A batch reads only the partitions its events
    fall in, and prunes files within them by ``lsn`` and ``row_id``.
    """

    tables: Sequence[TableSpec]

    PLACE = ("changes", "distinct")
    SCHEMA = record(
        table_name=_TEXT, row_id=_COUNT, lsn=_COUNT, op=_TEXT, committed_at=_TIME
    )

    # Each partition covers 64 GiB of the database's write-ahead log; LSN pruning uses 1 GiB blocks.
    RANGE_BITS, BLOCK_BITS = 36, 30

    def start(self, runner: StreamRunner) -> StreamingQuery:
        table = runner.lake.table(*self.PLACE)
        checkpoint = runner.lake.checkpoint(*self.PLACE)
        events = parse_events(runner.log.stream(get_topics(self.tables)), self.tables)
        projected = events.select(
            *ROW_ID_COLUMNS, "lsn", "op", "commit_ms", *ARRIVAL_ORDER
        )
        return runner.start(
            projected,
            "_".join(self.PLACE),
            checkpoint,
            lambda *args: self._append(table, *args),
            [table],
        )

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(*self.PLACE).read(self.SCHEMA).drop(_LSN_RANGE)

    def _append(self, table: LakeTable, events: DataFrame, batch: Batch) -> None:
        with persisted(
            deduplicate_changes(events, "commit_ms").select(
                *ROW_ID_COLUMNS, "lsn", "op", committed_at()
            )
        ) as deduped:
            if table.exists():
                existing = table.read_partitions(
                    _LSN_RANGE,
                    collect_key_ranges(deduped, "lsn", self.RANGE_BITS),
                    self.SCHEMA,
                )
                candidates = existing.where(
                    build_key_pruning_filter(deduped, "lsn", self.BLOCK_BITS)
                    & build_key_pruning_filter(deduped, "row_id")
                )
                deduped = deduped.join(
                    candidates, [*ROW_ID_COLUMNS, "lsn"], "left_anti"
                )
            table.append(
                deduped.withColumn(_LSN_RANGE, range_number("lsn", self.RANGE_BITS)),
                batch,
                _LSN_RANGE,
            )


@dataclass(frozen=True)
class HourlyCounts:
    """Counts total and late events (arriving over an hour after commit) per table, operation and commit hour.

    Each batch's counts are added to the stored totals. No watermark is needed, so an event is counted in
    its commit hour however late it arrives, and the table grows with time rather than with traffic.
    """

    tables: Sequence[TableSpec]

    PLACE = (MONITORING, "hourly_counts")
    SCHEMA = record(
        table_name=_TEXT, op=_TEXT, hour_start=_TIME, n_events=_COUNT, n_late=_COUNT
    )

    def start(self, runner: StreamRunner) -> StreamingQuery:
        commit_ms = col("commit_ms")
        increments = parse_events(
            runner.log.stream(get_topics(self.tables)), self.tables
        ).select(
            "table_name",
            "op",
            from_epoch_millis(
                try_subtract(commit_ms, pmod(commit_ms, MILLIS_PER_HOUR))
            ).alias("hour_start"),
            lit(1).alias("n_events"),
            when(col("msg_time") > committed_at() + expr("INTERVAL 1 HOUR"), 1)
            .otherwise(0)
            .alias("n_late"),
        )
        table = runner.lake.table(*self.PLACE)

        def merge_counts(batch_df: DataFrame, batch: Batch) -> None:
            grouped = batch_df.unionByName(table.read(self.SCHEMA)).groupBy(
                "table_name", "op", "hour_start"
            )
            table.replace(
                grouped.sum("n_events", "n_late").toDF(*self.SCHEMA.fieldNames()),
                batch=batch,
            )

        return runner.start(
            increments,
            "_".join(self.PLACE),
            runner.lake.checkpoint(*self.PLACE),
            merge_counts,
        )

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(*self.PLACE).read(self.SCHEMA)


@dataclass(frozen=True)
class BurstDetector:
    """Detects bursts: per-key sessions of at least ``min_messages`` messages, each within ``gap`` of the previous one.

    Messages are pre-aggregated by key and ``gap``-sized time bucket, so even a hot key with a third of all traffic
    reaches the window sort as a few dozen rows per day. All sessions within each ``period`` are stored, including
    short ones, and a batch recomputes only the periods its messages fall in, so late messages always join their
    burst. Reading merges sessions across period boundaries and includes sessions that are still open.
    """

    tables: Sequence[TableSpec]
    gap: timedelta = timedelta(minutes=30)
    min_messages: int = 3
    period: timedelta = timedelta(hours=6)

    PLACE = (MONITORING, "bursts")
    SCHEMA = record(
        topic=_TEXT,
        msg_key=BinaryType(),
        first=_COUNT,
        last=_COUNT,
        n_messages=_COUNT,
        period=_COUNT,
    )

    def start(self, runner: StreamRunner) -> StreamingQuery:
        keyed_messages = runner.log.stream(get_topics(self.tables)).where(
            col("msg_key").isNotNull()
        )
        message_times = keyed_messages.select(
            "topic", "msg_key", epoch_micros(col("msg_time")).alias("time")
        )
        table = runner.lake.table(*self.PLACE)
        checkpoint = runner.lake.checkpoint(*self.PLACE)
        return runner.start(
            message_times,
            "_".join(self.PLACE),
            checkpoint,
            lambda *args: self._extend(table, *args),
        )

    def read(self, lake: Lake) -> DataFrame:
        sessions = lake.table(*self.PLACE).read(self.SCHEMA)
        period_micros = duration_to_micros(self.period)
        gap_micros = duration_to_micros(self.gap)
        is_burst = col("n_messages") >= self.min_messages
        near_boundary = (pmod("first", lit(period_micros)) <= gap_micros) | (
            pmod("last", lit(period_micros)) >= period_micros - gap_micros
        )
        candidates = self._join_up(sessions.where(near_boundary)).unionByName(
            sessions.where(~near_boundary & is_burst).drop("period")
        )
        return candidates.where(is_burst).select(
            "topic",
            key_text().alias("key_text"),
            from_epoch_micros(col("first")).alias("first_time"),
            from_epoch_micros(col("last")).alias("last_time"),
            "n_messages",
        )

    def _extend(self, table: LakeTable, message_times: DataFrame, batch: Batch) -> None:
        time = col("time")
        buckets = (
            message_times.withColumn(
                "period", floor_div(time, duration_to_micros(self.period))
            )
            .groupBy(
                "topic",
                "msg_key",
                "period",
                floor_div(time, duration_to_micros(self.gap)),
            )
            .agg(
                F.min(time).alias("first"),
                F.max(time).alias("last"),
                count("*").alias("n_messages"),
            )
            .select(self.SCHEMA.fieldNames())
        )
        with persisted(buckets):
            periods = [
                str(period)
                for (period,) in buckets.select("period").distinct().collect()
            ]
            intervals = buckets.unionByName(
                table.read_partitions("period", periods, self.SCHEMA)
            )
            table.replace_partitions(
                self._join_up(intervals, "period"), "period", periods, batch
            )

    def _join_up(self, intervals: DataFrame, *partition_cols: str) -> DataFrame:
        """Merge each key's time intervals into sessions where they overlap or are at most ``gap`` apart."""
        window = Window.partitionBy("topic", "msg_key", *partition_cols).orderBy(
            "first"
        )
        previous_max_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_burst = when(
            col("first") - previous_max_end <= duration_to_micros(self.gap), 0
        ).otherwise(1)
        return (
            intervals.withColumn("starts_burst", starts_burst)
            .withColumn("burst_no", F.sum("starts_burst").over(window))
            .groupBy("topic", "msg_key", *partition_cols, "burst_no")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("n_messages").alias("n_messages"),
            )
            .drop("burst_no")
        )
