"""Transactions that commit source table changes to a file-based store or a database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardlake.functions.values import switch
from wardlake.operators.capture import (
    apply_changes,
    change_primary_key,
    encode_transaction,
    to_row_changes,
)
from wardlake.operators.envelopes import CREATE, DELETE, UPDATE
from wardlake.runtime import run_concurrently, stage
from wardlake.sources.database import EDIT, Database, Edit
from wardlake.sources.logs import MessageLog
from wardlake.sources.ranges import (
    KEY_RANGE,
    partition_by_key_range,
    collect_key_ranges,
)
from wardlake.sources.store import FileSwap, TableStore
from wardlake.spec import TableSpec

# A topic's unpublished events are stored in an outbox table named with this prefix plus the topic name.
OUTBOX_PREFIX = "outbox."

_EDIT_BY_OPERATION = {CREATE: Edit.INSERT, UPDATE: Edit.UPDATE, DELETE: Edit.DELETE}


class Transaction(Protocol):
    """A single-use, atomic transaction on the source tables."""

    def read(self, table: TableSpec) -> DataFrame:
        """Return the table as it was before the transaction."""

    def commit(self, changes: Mapping[TableSpec, DataFrame]) -> None:
        """Apply staged row changes, at most one per key. No-op changes are skipped."""

    def commit_inserts(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append rows that have new keys and return them as stored, along with any extra input columns."""


def _drop_noop_changes(
    changes: Mapping[TableSpec, DataFrame],
) -> dict[TableSpec, DataFrame]:
    return {
        table: df.where(~col("before").eqNullSafe(col("after")))
        for table, df in changes.items()
    }


@dataclass(frozen=True)
class DatabaseTransaction:
    """A database transaction. Publishing change events is left to the database's CDC connector."""

    database: Database

    def read(self, table: TableSpec) -> DataFrame:
        return self.database.read(table)

    def commit(self, changes: Mapping[TableSpec, DataFrame]) -> None:
        edit_type = switch(
            col("op"), {op: lit(edit.value) for op, edit in _EDIT_BY_OPERATION.items()}
        )
        row = coalesce("after", "before").withField(EDIT, edit_type).alias("row")
        self.database.edit(
            {
                table: df.select(row).select("row.*")
                for table, df in _drop_noop_changes(changes).items()
            }
        )

    def commit_inserts(self, table: TableSpec, df: DataFrame) -> DataFrame:
        staged_df = stage(df, "inserts")
        self.commit({table: to_row_changes(staged_df, table, CREATE)})
        return staged_df


class StoreTransaction:
    """A table store transaction that publishes an event per changed row and fails on concurrent modification.

    Uses a transactional outbox: events are committed atomically with the tables, then published. A failed commit
    publishes nothing, and events left pending by a crash are flushed before the next transaction. Events use the
    log ``position`` if given; it is required when a database connector writes to the same topics.
    """

    def __init__(self, store: TableStore, log: MessageLog, position: int | None = None):
        self.store = store
        self.log = log
        self.position = position
        flush_outbox(store, log)
        self._start = store.latest()

    def read(self, table: TableSpec) -> DataFrame:
        return self.store.read(table.name)

    def commit_inserts(self, table: TableSpec, df: DataFrame) -> DataFrame:
        staged_df = stage(df, "inserts")
        new_df = staged_df.select(table.columns)
        partition_by = self.store.layout(table.name).partition_by
        pending = self.store.write(
            partition_by_key_range(new_df, table.key) if partition_by else new_df,
            partition_by,
        )
        self.commit_swaps(
            {table.name: FileSwap(pending, retired=())},
            {table: to_row_changes(staged_df, table, CREATE)},
        )
        return staged_df

    def commit(self, changes: Mapping[TableSpec, DataFrame]) -> None:
        effective_changes = _drop_noop_changes(changes)
        swaps = run_concurrently(
            self.store.spark,
            lambda table: (table.name, self._rewrite(table, effective_changes[table])),
            effective_changes,
        )
        self.commit_swaps(dict(swaps), effective_changes)

    def commit_swaps(
        self, swaps: Mapping[str, FileSwap], changes: Mapping[TableSpec, DataFrame]
    ) -> None:
        """Atomically commit the written table files and their change events, then flush the outbox."""
        messages = {
            OUTBOX_PREFIX + topic: df
            for topic, df in encode_transaction(changes, self.position).items()
        }
        outbox_swaps = {
            name: FileSwap(pending)
            for name, pending in self.store.write_all(messages).items()
        }
        self.store.commit({**swaps, **outbox_swaps}, based_on=self._start)
        flush_outbox(self.store, self.log)

    def _rewrite(self, table: TableSpec, changes: DataFrame) -> FileSwap:
        """Rewrite the key ranges with changed rows, or the whole table if it is not yet partitioned by key range."""
        files = None
        if self.store.layout(table.name).partition_by == KEY_RANGE:
            files = self.store.files(
                table.name,
                collect_key_ranges(
                    changes.select(change_primary_key(table)), table.key
                ),
            )
        merged_df = apply_changes(
            self.store.read(table.name, files=files), changes, table
        )
        return FileSwap(
            self.store.write(partition_by_key_range(merged_df, table.key), KEY_RANGE),
            files,
        )


def flush_outbox(store: TableStore, log: MessageLog) -> None:
    """Publish pending outbox events. Each outbox's first file is its delivery ID, so retries reuse the same ID."""
    outbox_files = {
        name: store.files(name)
        for name in store.latest().layouts
        if name.startswith(OUTBOX_PREFIX)
    }

    def publish_outbox(name: str) -> None:
        log.publish(
            name.removeprefix(OUTBOX_PREFIX),
            store.read(name),
            delivery_id=outbox_files[name][0],
        )

    if pending_outboxes := [name for name, files in outbox_files.items() if files]:
        run_concurrently(store.spark, publish_outbox, pending_outboxes)
        store.clear(pending_outboxes)
