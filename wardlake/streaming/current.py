"""Current-state tables, maintained by merging micro-batches of CDC events that may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.temporal import date_or_today
from wardlake.operators.changes import (
    ARRIVAL_ORDER,
    decode_image_columns,
    is_live,
    min_by_group,
    latest_change_sort_key,
)
from wardlake.operators.envelopes import parse_events
from wardlake.operators.layers import bronze_columns, silver_rule_columns
from wardlake.runtime import run_concurrently, persisted, stage
from wardlake.sources.lake import Lake, LakeTable
from wardlake.sources.logs import empty_messages
from wardlake.sources.ranges import (
    KEY_RANGE,
    partition_by_key_range,
    range_number,
    collect_key_ranges,
)
from wardlake.sources.store import Batch
from wardlake.spec import TableSpec
from wardlake.streaming.runner import StreamRunner

CURRENT = "current"
_POSITION = ["lsn", *ARRIVAL_ORDER]


@dataclass(frozen=True)
class View:
    """A filtered projection of a table. ``build`` maps an event's row image to a struct, or null to exclude the row."""

    table: TableSpec
    reads: Sequence[str]
    build: Callable[[], Column]

    @classmethod
    def of_columns(cls, table: TableSpec, columns: Sequence[str] | None = None) -> View:
        """Create a view of the primary key and the given columns (all columns by default)."""
        columns = (
            list(dict.fromkeys([table.key, *columns])) if columns else table.columns
        )
        return cls(
            table, columns, lambda: struct(*decode_image_columns(table, columns))
        )

    @classmethod
    def of_rule(cls, table: TableSpec, run_date: date | None = None) -> View:
        """Create a view of the silver columns for rows whose latest change satisfies the table's rule.

        The silver columns must include the primary key.
        """

        def build_row() -> Column:
            row = struct(*bronze_columns(col("image"), table, table.rule.inputs))
            run_date_col = date_or_today(run_date)
            return when(
                table.rule.keep(row, run_date_col),
                struct(*silver_rule_columns(row, table, run_date_col)),
            )

        return cls(table, table.rule.inputs, build_row)


class PendingMerge(NamedTuple):
    """A micro-batch's uncommitted changes to a current-state table.

    ``moves`` holds each changed key with its previous value (``old``), its new value (``row``) and the change's
    log position. ``ranges`` lists the affected partitions of the main table, and ``removed_ranges`` those of
    the tombstone table.
    """

    moves: DataFrame
    ranges: list[str]
    removed_ranges: list[str]

    def signed_rows(self) -> DataFrame:
        """Return the changes as deltas, with ``sign`` -1 for retracted rows and 1 for added rows."""
        deltas_df = self.moves.selectExpr("stack(2, old, -1L, row, 1L) AS (row, sign)")
        return deltas_df.where("row IS NOT NULL").select("row.*", "sign")


class CurrentTable:
    """The lake table ``current/<name>``, which holds a view's current rows and their log positions.

    The table is partitioned by key range, and each batch reads and overwrites only the affected partitions. Rows
    that were deleted or no longer match the view get a tombstone in ``current/<name>_removed``, so that a
    late-arriving older change cannot reinsert them.
    """

    def __init__(self, lake: Lake, name: str, view: View):
        self.name = name
        self.view = view
        self.key = view.table.key
        self.rows = lake.table(CURRENT, name)
        self.removed = lake.table(CURRENT, f"{name}_removed")
        self._nothing = self.entries(empty_messages(lake.spark))
        self._rows_schema, self._removed_schema = (
            _select_active_rows(self._nothing).schema,
            self._gone(self._nothing).schema,
        )

    @classmethod
    def of(cls, lake: Lake, table: TableSpec) -> CurrentTable:
        """Return the current-state table that mirrors all rows and columns of ``table``."""
        return cls(lake, table.name, View.of_columns(table))

    def start(self, runner: StreamRunner) -> StreamingQuery:
        events_df = self.entries(runner.log.stream([self.view.table.topic]))
        return runner.start(
            events_df,
            f"{CURRENT}_{self.name}",
            runner.lake.checkpoint(CURRENT, self.name),
            self.merge,
        )

    def entries(self, messages_df: DataFrame) -> DataFrame:
        """Parse messages into change events with the key, log position and resulting ``row``."""
        row = when(is_live(), self.view.build()).alias("row")
        events_df = parse_events(messages_df, [self.view.table], self.view.reads)
        return events_df.select(col("row_id").alias(self.key), *_POSITION, row)

    def read(self, ranges: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows with the ``lsn`` of their latest change, optionally limited to the given key ranges."""
        df = (
            self.rows.read(self._rows_schema)
            if ranges is None
            else self._stored_rows(ranges)
        )
        return df.drop(*ARRIVAL_ORDER)

    def merge(self, events_df: DataFrame, batch: Batch) -> None:
        """Merge one micro-batch into the table. This operation is idempotent."""
        self.store(self.compare(events_df), batch)

    def compare(self, events_df: DataFrame) -> PendingMerge:
        """Find the events that supersede the stored state for their key."""
        with persisted(self._newest(events_df)) as incoming_df:
            ranges = collect_key_ranges(incoming_df, self.key)
            sort_key = latest_change_sort_key()
            row = struct(*self._nothing.schema["row"].dataType.names).alias("row")
            existing_df = self._stored_rows(ranges).select(self.key, *_POSITION, row)
            existing_df = existing_df.unionByName(
                self._removed_keys(ranges), allowMissingColumns=True
            )
            matched_df = existing_df.join(incoming_df, self.key, "left_semi")
            previous_df = matched_df.groupBy(self.key).agg(
                min_by("row", sort_key).alias("old"),
                F.min(sort_key).alias("old_rank"),
                bool_or(col("row").isNotNull()).alias("was_live"),
                bool_or(col("row").isNull()).alias("was_removed"),
            )
            # A crash between the main and tombstone writes can leave a key in both tables, so reapply its event.
            is_partial_write = expr("was_live AND was_removed") & (
                sort_key == col("old_rank")
            )
            should_apply = (
                col("old_rank").isNull()
                | (sort_key < col("old_rank"))
                | is_partial_write
            )
            changes_df = stage(
                incoming_df.join(previous_df, self.key, "left").where(should_apply),
                "moves",
            )
        range_id = range_number(self.key).cast("string")
        predicates = "was_live OR row IS NOT NULL", "was_removed OR row IS NULL"
        return PendingMerge(
            changes_df,
            *changes_df.select(
                [
                    collect_set(when(expr(predicate), range_id))
                    for predicate in predicates
                ]
            ).first(),
        )

    def store(self, pending: PendingMerge, batch: Batch) -> None:
        """Overwrite the key-range partitions affected by the merge."""

        def rewrite_partitions(
            table: LakeTable,
            ranges: list[str],
            existing_df: DataFrame,
            upserts_df: DataFrame,
        ) -> None:
            merged_df = (
                existing_df.join(pending.moves, self.key, "left_anti")
                .select(upserts_df.columns)
                .union(upserts_df)
            )
            table.replace_partitions(
                partition_by_key_range(merged_df, self.key), KEY_RANGE, ranges, batch
            )

        rewrites = [
            (
                self.rows,
                pending.ranges,
                self._stored_rows(pending.ranges),
                _select_active_rows(pending.moves),
            ),
            (
                self.removed,
                pending.removed_ranges,
                self._removed_keys(pending.removed_ranges),
                self._gone(pending.moves),
            ),
        ]
        run_concurrently(
            pending.moves.sparkSession, lambda args: rewrite_partitions(*args), rewrites
        )

    def _stored_rows(self, ranges: Sequence[str]) -> DataFrame:
        return self.rows.read_partitions(KEY_RANGE, ranges, self._rows_schema)

    def _removed_keys(self, ranges: Sequence[str]) -> DataFrame:
        return self.removed.read_partitions(KEY_RANGE, ranges, self._removed_schema)

    def _newest(self, events_df: DataFrame) -> DataFrame:
        return min_by_group(
            events_df, [self.key], latest_change_sort_key(), [*_POSITION, "row"]
        )

    def _gone(self, events_df: DataFrame) -> DataFrame:
        return events_df.where("row IS NULL").select(self.key, *_POSITION)


class CurrentCounts(CurrentTable):
    """A current-state table that also maintains row counts by the view's non-key columns in ``current/<name>_counts``.

    Counts are updated incrementally: each changed row decrements its old group and increments its new one. They are
    committed first, with the batch number, while the main table still holds the previous group values.
    """

    def __init__(self, lake: Lake, name: str, view: View):
        super().__init__(lake, name, view)
        self._counts = lake.table(CURRENT, f"{name}_counts")

    def counts(self) -> DataFrame:
        """Return the grouping columns and ``n_rows`` for each non-empty group."""
        empty_df = self._nothing.select("row.*", col("lsn").alias("n_rows")).drop(
            self.key
        )
        return self._counts.read(empty_df.schema)

    def store(self, pending: PendingMerge, batch: Batch) -> None:
        if pending.ranges:
            combined_df = self.counts().union(pending.signed_rows().drop(self.key))
            counts_df = combined_df.groupBy(combined_df.columns[:-1]).agg(
                F.sum("n_rows").alias("n_rows")
            )
            self._counts.replace(counts_df.where("n_rows > 0"), batch=batch)
        super().store(pending, batch)


def _select_active_rows(events_df: DataFrame) -> DataFrame:
    return events_df.where("row IS NOT NULL").select("row.*", *_POSITION)
