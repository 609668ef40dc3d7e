"""Record micro-batch progress metrics and warn when a batch overruns its trigger interval."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.runtime import create_literal_df
from wardlake.sources.lake import Lake
from wardlake.streaming.runner import TRIGGER_SECONDS

logger = logging.getLogger(__name__)

RECORD_EVERY_SECONDS = 60

_READ, _WRITTEN = "read", "written"
_SCHEMA = (
    "stream_name string, batch_no bigint, started_at timestamp_ntz, rows_read bigint, rows_written bigint,"
    " duration_ms bigint, backlog bigint, overran boolean"
)


class BatchReport(NamedTuple):
    """Metrics for one micro-batch. ``backlog`` is the offset lag in messages, for sources that report it (Kafka)."""

    stream_name: str
    batch_no: int
    started_at: datetime
    rows_read: int
    rows_written: int | None
    duration_ms: int
    backlog: int | None
    overran: bool


def with_row_count_metrics(
    messages: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``messages``, recording input and output row counts as observed metrics.

    Spark's own input count would include other topics' messages in the same files.
    """
    return transform(messages.observe(_READ, count("*").alias("n"))).observe(
        _WRITTEN, count("*").alias("n")
    )


def batch_reports(
    query: StreamingQuery, budget_seconds: float = TRIGGER_SECONDS
) -> list[BatchReport]:
    """Return reports for the query's recently completed batches, excluding triggers with no input."""
    progress_updates = [json.loads(progress.json) for progress in query.recentProgress]
    return [
        build_batch_report(progress, budget_seconds)
        for progress in progress_updates
        if "addBatch" in progress["durationMs"]
    ]


def build_batch_report(progress: dict, budget_seconds: float) -> BatchReport:
    duration_ms = progress["durationMs"]["triggerExecution"]
    row_counts = {
        name: metric["n"]
        for name, metric in progress.get("observedMetrics", {}).items()
    }
    return BatchReport(
        stream_name=progress["name"].partition("@")[0],
        batch_no=progress["batchId"],
        started_at=datetime.fromisoformat(progress["timestamp"]).replace(tzinfo=None),
        rows_read=row_counts.get(
            _READ, sum(source["numInputRows"] for source in progress["sources"])
        ),
        rows_written=row_counts.get(_WRITTEN),
        duration_ms=duration_ms,
        backlog=_offset_lag(progress["sources"]),
        overran=duration_ms > 1000 * budget_seconds,
    )


def _offset_lag(sources: Sequence[dict]) -> int | None:
    if not all(
        source["description"].startswith("Kafka") and source.get("latestOffset")
        for source in sources
    ):
        return None
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in sources
        for topic, partition_offsets in source["latestOffset"].items()
        for partition, latest_offset in partition_offsets.items()
    )


class ProgressRecorder:
    """Writes batch reports to the lake table ``monitoring/progress``."""

    def __init__(self, lake: Lake, budget_seconds: float = TRIGGER_SECONDS):
        self.table = lake.table("monitoring", "progress")
        self._spark = lake.spark
        self._budget_seconds = budget_seconds
        self._last_batch: dict[str, int] = {}

    def record(self, queries: Sequence[StreamingQuery]) -> None:
        """Append reports for batches completed since the last call. Spark retains only the last 100 per query."""
        reports = [
            report
            for query in queries
            for report in batch_reports(query, self._budget_seconds)
        ]
        new_reports = [
            report
            for report in reports
            if report.batch_no > self._last_batch.get(report.stream_name, -1)
        ]
        for report in new_reports:
            self._last_batch[report.stream_name] = report.batch_no
            if report.overran:
                message = "Batch %d of %s took %d ms, longer than its %s-second trigger"
                logger.warning(
                    message,
                    report.batch_no,
                    report.stream_name,
                    report.duration_ms,
                    self._budget_seconds,
                )
        if new_reports:
            self.table.append(
                create_literal_df(self._spark, new_reports, _SCHEMA).hint("rebalance")
            )

    def read(self) -> DataFrame:
        return self.table.read(StructType.fromDDL(_SCHEMA))
