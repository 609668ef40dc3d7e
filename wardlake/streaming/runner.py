"""Start streaming queries and await their termination."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.maintenance import compact
from wardlake.sources.lake import FileTable, Lake, LakeTable
from wardlake.sources.logs import MessageLog
from wardlake.sources.store import Batch

TRIGGER_SECONDS = 15

# One hour of batches at the standard trigger interval.
COMPACT_EVERY_BATCHES = 240

BatchWriter = Callable[[DataFrame, Batch], object]
MaintenanceTask = Callable[[Sequence[StreamingQuery]], object]


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a shared source log, target lake and trigger interval.

    If ``trigger_seconds`` is None, a query processes all available data and stops. Every ``compact_every``
    batches, it compacts the small files of the tables it appends to.
    """

    log: MessageLog
    lake: Lake
    trigger_seconds: float | None = None
    compact_every: int | None = COMPACT_EVERY_BATCHES

    def start(
        self,
        df: DataFrame,
        name: str,
        checkpoint: str,
        write_fn: BatchWriter,
        tables_to_compact: Sequence[LakeTable] = (),
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` to ``write_fn``, which must be idempotent.

        The query is named ``<name>@<lake root>``, so one session can run the same job for several lakes.
        """
        spark = self.lake.spark

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_fn(
                batch_df,
                Batch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                for table in tables_to_compact:
                    if isinstance(table, FileTable) and table.exists():
                        compact(table)

        writer = df.writeStream.queryName(f"{name}@{self.lake.root}").foreachBatch(
            write_batch
        )
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        return writer.start(checkpointLocation=checkpoint)

    def start_appending(
        self, df: DataFrame, layer: str, name: str, partition_by: str | None = None
    ) -> StreamingQuery:
        """Start a query that appends ``df`` to a lake table with exactly-once semantics."""
        table = self.lake.table(layer, name)
        checkpoint = self.lake.checkpoint(layer, name)
        return self.start(
            df,
            f"{layer}_{name}",
            checkpoint,
            lambda *args: table.append(*args, partition_by),
            [table],
        )


class StreamJob(Protocol):
    """A streaming job that writes to a fixed lake table, identified by ``PLACE`` as (layer, table name)."""

    PLACE: tuple[str, str]

    def start(self, runner: StreamRunner) -> StreamingQuery: ...

    def read(self, lake: Lake) -> DataFrame: ...


def every(interval_seconds: float, task: MaintenanceTask) -> MaintenanceTask:
    """Throttle ``task`` to run at most once per interval, plus a final run after all queries have terminated."""
    last_run_at = time.monotonic()

    def run_if_due(queries: Sequence[StreamingQuery]) -> None:
        nonlocal last_run_at
        if time.monotonic() - last_run_at >= interval_seconds or not any(
            query.isActive for query in queries
        ):
            task(queries)
            last_run_at = time.monotonic()

    return run_if_due


def await_streams(
    queries: Iterable[StreamingQuery], *maintenance_tasks: MaintenanceTask
) -> list[StreamingQuery]:
    """Wait for all queries to terminate and return them, running the maintenance tasks on each poll.

    If a query fails, or fails to start, the others are stopped and its error is raised.
    """
    started: list[StreamingQuery] = []
    try:
        for query in queries:
            started.append(query)
        running, start_time = started, time.monotonic()
        while running:
            # Back off gradually: short runs are detected quickly, while long-running jobs are polled once a second.
            time.sleep(min(1, 0.005 + (time.monotonic() - start_time) / 100))
            running = [query for query in running if not query.awaitTermination(0.001)]
            for task in maintenance_tasks:
                task(started)
        return started
    finally:
        for query in started:
            query.stop()
