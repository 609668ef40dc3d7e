"""Replay an archived log in bounded micro-batches instead of a single large batch."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wardlake.runtime import estimated_bytes, file_count, task_slots, target_task_count
from wardlake.sources.lake import FileTable, Lake
from wardlake.sources.location import Location
from wardlake.sources.logs import MESSAGE_ID, FileLog
from wardlake.sources.store import Batch, FileSwap
from wardlake.spec import TableSpec, get_topics
from wardlake.streaming.runner import StreamRunner, await_streams

# Target input size per task slot in each batch, which bounds the cost of a retry.
BATCH_BYTES_PER_SLOT = 128 << 20
INBOX = "inbox"


def rate_limit_archive(archive: FileLog, min_batches: int = 1) -> FileLog:
    """Return a log that reads the archive in place, oldest files first, with a limit on files per batch."""
    messages = archive.read()
    batch_bytes = BATCH_BYTES_PER_SLOT * task_slots(archive.spark)
    n_batches = max(min_batches, math.ceil(estimated_bytes(messages) / batch_bytes))
    n_files = file_count(messages)
    n_tasks = target_task_count(messages)
    files_per_batch = max(1, n_files // n_batches)
    return replace(
        archive,
        files_per_batch=files_per_batch,
        tasks_per_batch=n_tasks if files_per_batch == 1 else None,
    )


def split_into_batches(
    archive: FileLog, tables: Sequence[TableSpec], lake: Lake, min_batches: int
) -> FileLog:
    """Return a log that yields the tables' messages in at least ``min_batches`` batches in a single streaming run.

    Spark cannot split a file across batches, so an archive with fewer than ``min_batches`` files is first copied to
    the lake's inbox, range-partitioned by arrival time. Other archives are read in place. Once the inbox exists it is
    always used, because a stream resuming from its checkpoint must see the same files.
    """
    inbox_name = "-".join(table.name for table in tables)
    checkpoint = lake.checkpoint(INBOX, inbox_name)
    messages = archive.read()
    if (
        file_count(messages) >= min_batches
        and not Location(lake.spark, checkpoint).exists()
    ):
        return rate_limit_archive(archive, min_batches)

    inbox = FileTable(lake.spark, lake.path(INBOX, inbox_name))
    files_per_batch = math.ceil((target_task_count(messages) or 1) / 2)
    n_files = max(
        min_batches * files_per_batch,
        math.ceil(estimated_bytes(messages) / BATCH_BYTES_PER_SLOT),
    )

    def write_to_inbox(batch_df: DataFrame, batch: Batch) -> None:
        if not inbox.contains(batch):
            staged = inbox.store.write(
                batch_df.repartitionByRange(n_files, "msg_time", *MESSAGE_ID)
            )
            # Spark's file source processes files in modification-time order.
            for mtime_ms, file in enumerate(
                inbox.store.draft_files(staged),
                start=time.time_ns() // 1_000_000 - n_files,
            ):
                file.set_modified(mtime_ms)
            inbox.store.commit({inbox_name: FileSwap(staged, retired=())}, batch)

    await_streams(
        [
            StreamRunner(archive, lake).start(
                archive.stream(get_topics(tables)), INBOX, checkpoint, write_to_inbox
            )
        ]
    )
    return rate_limit_archive(FileLog(lake.spark, inbox.location.path), min_batches)
