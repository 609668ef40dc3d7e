"""Helpers for running on a cluster: shared scratch space, size checks and concurrent actions."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.sources.location import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Spark's minimum file split is 4 MB, but about 256 KB of input is enough to justify a parsing task.
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 256 << 10

_scratch_lock = threading.Lock()
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM. False for ``local-cluster``, which has separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path in this application's own folder under ``spark.checkpoint.dir``."""
    with _scratch_lock:
        root = _get_application_folder(spark, _get_checkpoint_dir(spark))
    return f"{root}/{label}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return Location(spark, shared).make_temporary_child("wardlake").path


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch space and read them back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics.
    """
    staging_path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


@contextlib.contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context, allowing AQE to coalesce the cached partitions."""
    try:
        with session_defaults(
            rows.sparkSession,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        ):
            yield rows.persist()
    finally:
        rows.unpersist()


@contextlib.contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, reference-counted across threads."""
    with _settings_lock:
        applied_keys = [
            key
            for key in defaults
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    spark.conf.unset(key)


def has_rows(rows: DataFrame) -> bool:
    """Check for rows, stopping at the first non-empty partition. ``isEmpty`` can launch a task for every partition."""
    return rows.select(lit(True)).first() is not None


def file_count(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a very large value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def stage_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` to get accurate size statistics, unless they are already estimated to fit a broadcast.

    Intended for small subsets of a large table: if the result can be broadcast, the other join side is not shuffled.
    """
    return rows if fits_broadcast(rows) else stage(rows, label)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to run in a wide stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def target_task_count(rows: DataFrame) -> int | None:
    """Return a target task count if the input has too few splits to use the available cores, otherwise None."""
    size_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    return num_tasks if num_tasks >= 2 * num_splits else None


def repartition_small_input(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small batch input to increase parallelism. Larger inputs are not shuffled."""
    num_tasks = None if rows.isStreaming else target_task_count(rows)
    return rows.repartition(num_tasks, *partition_cols) if num_tasks else rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. It has known size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
