"""Lake table maintenance: audits, backfills and compaction."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    input_file_name,
    regexp_extract,
    xxhash64,
)

from wardlake.functions.temporal import timestamp_ntz_literal
from wardlake.operators.envelopes import filter_subscribed_topics
from wardlake.operators.layers import ARRIVAL_DAY, build_layer_rows
from wardlake.runtime import run_concurrently, has_rows, create_literal_df
from wardlake.sources.lake import LAYERS, FileTable, Lake, LakeTable
from wardlake.sources.store import FILE, FileSwap
from wardlake.spec import TableSpec

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
FILES_PER_PASS = 100_000

# Commit markers written by Spark's batch writer and its streaming file sink.
_SPARK_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")


class TableHealth(NamedTuple):
    """Health check result. ``problem`` is no_data_files, no_commit_marker or unreadable, or None if healthy."""

    problem: str | None
    n_rows: int | None
    n_files: int | None


def inspect_table(table: LakeTable) -> TableHealth:
    """Count a table's rows and files without modifying it."""
    try:
        if (df := _read_committed_rows(table)) is None:
            n_files = _count_data_files(table)
            return TableHealth(
                "no_commit_marker" if n_files else "no_data_files", None, n_files
            )
        rows_per_file_df = (
            df.select(input_file_name().alias("file")).groupBy("file").count()
        )
        n_rows, n_files = rows_per_file_df.select(F.sum("count"), count("*")).first()
        return TableHealth(None if n_files else "no_data_files", n_rows, n_files)
    except Exception:
        logger.exception("Could not read %s", table.location.path)
        return TableHealth("unreadable", None, None)


def _read_committed_rows(table: LakeTable) -> DataFrame | None:
    """Return the rows visible to any reader of the folder, or None if they are uncommitted or partly written."""
    if not isinstance(table, FileTable):
        return table.read() if table.exists() else None
    folder = table.location
    is_committed = (
        any((folder / marker).exists() for marker in _SPARK_COMMIT_MARKERS)
        and table.store.is_settled()
    )
    if is_committed and table.exists():
        return table.read()
    return (
        folder.spark.read.load(folder.path, table.file_format)
        if is_committed and _count_data_files(table)
        else None
    )


def _count_data_files(table: LakeTable) -> int:
    return _list_data_files(table).count() if table.location.exists() else 0


def _list_data_files(table: LakeTable) -> DataFrame:
    reader = table.location.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{table.file_format}"
    )
    return reader.load(table.location.path, "binaryFile")


def audit_lake(lake: Lake, tables: Sequence[TableSpec]) -> DataFrame:
    """Report the health of every bronze and silver table. The audit is read-only and continues past failures."""
    targets = [(layer, table.name) for layer in LAYERS for table in tables]
    results = run_concurrently(
        lake.spark, lambda target: inspect_table(lake.table(*target)), targets
    )
    rows = [
        (*target, health.problem is None, *health)
        for target, health in zip(targets, results)
    ]
    schema = "layer string, table_name string, passed boolean, problem string, n_rows bigint, n_files bigint"
    return create_literal_df(lake.spark, rows, schema)


def profile_partitions(table: LakeTable, partition_by: str, key: str) -> DataFrame:
    """Count the rows, distinct keys and data files in each partition."""
    return (
        table.read()
        .select(partition_by, key, xxhash64(input_file_name()).alias("file"))
        .groupBy(partition_by)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(key).alias("n_ids"),
            count_distinct("file").alias("n_files"),
        )
    )


def backfill_days(
    lake: Lake,
    layer: str,
    table: TableSpec,
    messages_df: DataFrame,
    first_day: date,
    last_day: date,
    run_date: date | None = None,
) -> None:
    """Rebuild a date range of a table partitioned by arrival day, leaving other partitions untouched.

    Any stream writing to the table must already be past those days, or it would append duplicates. Raises
    ``ValueError`` rather than deleting stored rows that are older than the log's retained messages.
    """
    if last_day < first_day:
        raise ValueError(f"The range from {first_day} to {last_day} has no days")
    target = lake.table(layer, table.name)

    def get_messages_through(day: date) -> DataFrame:
        return filter_subscribed_topics(messages_df, [table]).where(
            col("msg_time") < timestamp_ntz_literal(day + timedelta(days=1))
        )

    days = [
        str(first_day + timedelta(days=i))
        for i in range((last_day - first_day).days + 1)
    ]
    stored_days = target.stored_partitions(ARRIVAL_DAY, days)
    if stored_days and not has_rows(
        get_messages_through(date.fromisoformat(min(stored_days)))
    ):
        raise ValueError(
            f"The log of {table.topic} does not reach back to {min(stored_days)}"
        )
    backfill_df = get_messages_through(last_day).where(
        col("msg_time") >= timestamp_ntz_literal(first_day)
    )
    target.replace_partitions(
        build_layer_rows(backfill_df, table, layer, run_date, [ARRIVAL_DAY]),
        ARRIVAL_DAY,
        days,
    )


def compact(table: FileTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into files of up to the target size.

    Only files that can be merged are read. They are replaced in a single commit that preserves concurrent
    streaming appends. File listing runs in Spark tasks, and each pass is capped by ``FILES_PER_PASS``.
    """
    store = table.store
    partition_by = table.store.layout(table.name).partition_by
    while groups := _plan_compaction_groups(table, target_bytes):
        assignments = [
            (file, group_id) for group_id, group in enumerate(groups) for file in group
        ]
        files = [file for file, _ in assignments]
        compacted_df = (
            store.read_for_rewrite(table.name, files)
            .join(
                broadcast(
                    create_literal_df(
                        store.spark, assignments, f"{FILE} string, _group int"
                    )
                ),
                FILE,
                "left",
            )
            .repartitionById(len(groups), "_group")
            .drop(FILE, "_group")
        )
        store.commit(
            {table.name: FileSwap(store.write(compacted_df, partition_by), files)}
        )
        if len(files) < FILES_PER_PASS:
            return


def _plan_compaction_groups(table: FileTable, target_bytes: int) -> list[list[str]]:
    """Bin-pack each partition's files, smallest first, into groups of two or more that fit the target size."""
    files_df = _list_data_files(table).select(
        table.store.file_name(table.name, col("path")).alias("file"), "length"
    )
    small_df = files_df.where(col("length") < target_bytes).withColumn(
        "folder", regexp_extract("file", "(.*)/", 1)
    )
    sorted_files = small_df.orderBy("folder", "length").toLocalIterator()
    groups, n_files = [], 0
    for _, files in itertools.groupby(sorted_files, lambda row: row.folder):
        for group in _bin_pack_files(files, target_bytes):
            if len(group) > 1:
                groups.append(group)
                if (n_files := n_files + len(group)) >= FILES_PER_PASS:
                    return groups
    return groups


def _bin_pack_files(files: Iterable[Row], target_bytes: int) -> Iterator[list[str]]:
    group, group_bytes = [], 0
    for row in files:
        if group_bytes + row.length > target_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(row.file)
        group_bytes += row.length
    yield group
