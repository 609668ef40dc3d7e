"""Streaming jobs that run until an archived change log is fully consumed.

Each job returns the data it wrote and resumes from its checkpoint when rerun with the same ``output``.
An archive is replayed in at least ``batches`` micro-batches, or more if its size requires it.
The raw, bronze and silver tables are partitioned by arrival month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS, REPORT_DATE, TABLES
from wardlake.operators.layers import ARRIVAL_MONTH
from wardlake.plans.inputs import change_log, open_output_lake, read_input
from wardlake.runtime import create_literal_df, union_all
from wardlake.sources.lake import BRONZE, LAYERS, RAW, SILVER
from wardlake.spec import TableSpec
from wardlake.streaming import replay
from wardlake.streaming.alerts import AbnormalAlerts
from wardlake.streaming.current import CurrentCounts, CurrentTable, View
from wardlake.streaming.evolution import added_column_fill_counts, start_evolving_bronze
from wardlake.streaming.layers import (
    output_name,
    read_layer,
    run_layers,
    start_layer,
    start_raw,
)
from wardlake.streaming.monitors import (
    BurstDetector,
    DeadLetterQueue,
    ChangeDeduplicator,
    HourlyCounts,
)
from wardlake.streaming.pairs import LabVisitPairs
from wardlake.streaming.progress import RECORD_EVERY_SECONDS, ProgressRecorder
from wardlake.streaming.runner import StreamJob, StreamRunner, await_streams, every
from wardlake.streaming.visits import GoldVisits

REPLAY_BATCHES = 3

# An archive micro-batch spans weeks rather than seconds, so its output uses coarser partitions.
ARCHIVE_PERIOD = timedelta(weeks=1)


def _create_archive_streams(
    spark: SparkSession, data_dir: str, output: str | None
) -> StreamRunner:
    return StreamRunner(
        replay.rate_limit_archive(change_log(spark, data_dir)),
        open_output_lake(spark, output),
    )


def _create_replay_streams(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    tables: Sequence[TableSpec],
    batches: int,
) -> StreamRunner:
    """Create a runner that replays the change log in micro-batches.

    Jobs that stream the same tables into one lake share an input directory but have separate checkpoints.
    """
    lake = open_output_lake(spark, output)
    return StreamRunner(
        replay.split_into_batches(change_log(spark, data_dir), tables, lake, batches),
        lake,
    )


def _run_and_read(job: StreamJob, runner: StreamRunner) -> DataFrame:
    await_streams([job.start(runner)])
    return job.read(runner.lake)


def _run_layer(
    runner: StreamRunner, table: TableSpec, layer: str, run_date: date | None = None
) -> DataFrame:
    await_streams([start_layer(runner, table, layer, run_date, ARRIVAL_MONTH)])
    return read_layer(runner.lake, layer, table).drop(ARRIVAL_MONTH)


def stream_bronze_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every patient row image to ``bronze/patients``.

    Nothing is filtered or converted: birth dates remain epoch days and registration times epoch microseconds.
    """
    return _run_layer(
        _create_archive_streams(spark, data_dir, output), PATIENTS, BRONZE
    )


def stream_bronze_appointments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every appointment row image to ``bronze/appointments``.

    Each update and each redelivery adds a row, so the table holds every version received.
    """
    return _run_layer(
        _create_archive_streams(spark, data_dir, output), APPOINTMENTS, BRONZE
    )


def stream_bronze_lab_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every lab result row image to ``bronze/lab_results``.

    Values and bounds are stored as 32-bit floats. Use ``decoded_change_feed`` for full precision and for deletes.
    """
    return _run_layer(
        _create_archive_streams(spark, data_dir, output), LAB_RESULTS, BRONZE
    )


def stream_silver_patients_adults(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = REPORT_DATE,
) -> DataFrame:
    """Append the row images of adult patients, with their age, to ``silver/patients``.

    Age is computed as of ``run_date``, or today if it is None. Inactive patients are kept, and patients
    without a birth date are excluded.
    """
    return _run_layer(
        _create_archive_streams(spark, data_dir, output), PATIENTS, SILVER, run_date
    )


def stream_silver_appointments_completed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the images of completed appointments to ``silver/appointments``.

    A visit that is cancelled later keeps its row; ``stale_silver_rows`` finds such ids.
    """
    return _run_layer(
        _create_archive_streams(spark, data_dir, output), APPOINTMENTS, SILVER
    )


def stream_silver_lab_results_abnormal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the row images of results flagged abnormal to ``silver/lab_results``. The flag is not recomputed."""
    return _run_layer(
        _create_archive_streams(spark, data_dir, output), LAB_RESULTS, SILVER
    )


def stream_all_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = REPORT_DATE,
) -> DataFrame:
    """Run the main job: populate all six bronze and silver tables, then count their rows and ids."""
    runner = _create_archive_streams(spark, data_dir, output)
    run_layers(runner, TABLES, run_date, ARRIVAL_MONTH)
    return union_all(
        read_layer(runner.lake, layer, table).select(
            lit(layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(output_name(layer, table)).alias("stream_name"),
            count("*").alias("n_rows"),
            count_distinct(table.key).alias("n_ids"),
            count_if(col(table.key).isNull()).alias("n_null_ids"),
        )
        for layer in LAYERS
        for table in TABLES
    )


def stream_bronze_raw_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every message from the subscribed topics unparsed, including deletes, in one raw table per topic.

    The other layers can be rebuilt from these tables after the broker's retention period expires.
    """
    runner = _create_archive_streams(spark, data_dir, output)
    await_streams(start_raw(runner, table, ARRIVAL_MONTH) for table in TABLES)
    return union_all(
        read_layer(runner.lake, RAW, table).drop(ARRIVAL_MONTH) for table in TABLES
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route invalid messages to the dead-letter queue on arrival, so that none is silently dropped."""
    return _run_and_read(
        DeadLetterQueue(TABLES), _create_archive_streams(spark, data_dir, output)
    )


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Run the six layer streams separately and record per-batch metrics: rows, duration, backlog and overruns.

    File sources do not report a backlog, so it is computed as the topic's message count minus cumulative rows read.
    A stream with no input is listed once, with a null batch number.
    """
    runner = _create_replay_streams(spark, data_dir, output, TABLES, batches)
    recorder = ProgressRecorder(runner.lake)
    outputs = [(layer, table) for layer in LAYERS for table in TABLES]
    queries = (
        start_layer(runner, table, layer, REPORT_DATE) for layer, table in outputs
    )
    await_streams(queries, every(RECORD_EVERY_SECONDS, recorder.record))

    stream_topics = [
        (output_name(layer, table), table.topic) for layer, table in outputs
    ]
    message_counts = create_literal_df(
        spark, stream_topics, "stream_name string, topic string"
    ).join(runner.log.read().groupBy("topic").count(), "topic", "left")
    cumulative_rows_read = F.sum("rows_read").over(
        Window.partitionBy("stream_name").orderBy("batch_no")
    )
    progress = recorder.read().join(message_counts, "stream_name", "right")
    progress = progress.fillna({"rows_read": 0, "rows_written": 0, "overran": False})
    return progress.withColumn(
        "backlog", zeroifnull("count") - cumulative_rows_read
    ).drop("topic", "count")


def _maintain_current_table(
    table_cls: type[CurrentTable], view: View, name: str, runner: StreamRunner
) -> CurrentTable:
    current_table = table_cls(runner.lake, name, view)
    await_streams([current_table.start(runner)])
    return current_table


def stream_upsert_appointments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert each micro-batch into the current appointments table, tolerating late and duplicate messages.

    A change only replaces one with a lower ``lsn``, so a late update cannot restore a deleted row.
    """
    runner = _create_replay_streams(spark, data_dir, output, [APPOINTMENTS], batches)
    return _maintain_current_table(
        CurrentTable, View.of_columns(APPOINTMENTS), "appointments", runner
    ).read()


def stream_current_abnormal_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain a table of currently abnormal results, removing those that are corrected or deleted.

    Unlike the silver table, it reflects only the latest change to each result.
    """
    runner = _create_replay_streams(spark, data_dir, output, [LAB_RESULTS], batches)
    return _maintain_current_table(
        CurrentTable, View.of_rule(LAB_RESULTS), "abnormal_results", runner
    ).read()


def stream_department_status_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain live counts of appointments by department and status.

    Each appointment is counted once, based on its latest change. Deleted appointments are excluded.
    """
    runner = _create_replay_streams(spark, data_dir, output, [APPOINTMENTS], batches)
    view = View.of_columns(APPOINTMENTS, ["department", "status"])
    counts = _maintain_current_table(
        CurrentCounts, view, "department_status", runner
    ).counts()
    return counts.withColumnRenamed("n_rows", "n_appointments")


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Store each change from the three topics exactly once, no matter how late its duplicates arrive.

    Changes are deduplicated by table, row id and ``lsn``, because redeliveries differ in offset and serialization.
    """
    return _run_and_read(
        ChangeDeduplicator(TABLES),
        _create_replay_streams(spark, data_dir, output, TABLES, batches),
    )


def stream_hourly_operation_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Count events by table, operation and commit hour, including late events.

    ``n_late`` counts events that reached the broker more than an hour after their commit.
    """
    return _run_and_read(
        HourlyCounts(TABLES),
        _create_replay_streams(spark, data_dir, output, TABLES, batches),
    )


def stream_abnormal_result_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Write an alert for each abnormal result message, enriched with patient contact details and the doctor.

    An unknown patient or appointment leaves those fields null, but never suppresses the alert.
    """
    job = AbnormalAlerts(lambda table: read_input(spark, data_dir, table.name))
    return _run_and_read(
        job, _create_replay_streams(spark, data_dir, output, [LAB_RESULTS], batches)
    )


def stream_bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Write the bronze tables with schema evolution and report non-null counts for the added columns.

    The fixed schemas would drop new fields. Added columns are strings and are null in earlier rows.
    """
    runner = _create_replay_streams(spark, data_dir, output, TABLES, batches)
    await_streams(start_evolving_bronze(runner, table) for table in TABLES)
    return union_all(
        added_column_fill_counts(runner.lake.table(BRONZE, table.name), table)
        for table in TABLES
    )


def stream_join_labs_to_completions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Join each new lab result to its visit's completion messages within 48 hours of it.

    Either side may arrive first. Redeliveries are also joined, and unmatched messages produce no output.
    """
    return _run_and_read(
        LabVisitPairs(),
        _create_replay_streams(
            spark, data_dir, output, [APPOINTMENTS, LAB_RESULTS], batches
        ),
    )


def stream_gold_visits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain ``gold/visits``: every current appointment with its patient and lab result counts.

    When a patient or result arrives late or is updated, reassigned or deleted, all affected appointments are updated.
    """
    return _run_and_read(
        GoldVisits(), _create_replay_streams(spark, data_dir, output, TABLES, batches)
    )


def stream_message_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Detect bursts of three or more messages for one key with gaps of at most 30 minutes.

    Bursts suggest a client stuck in a loop or a hot key. Bursts that are still open are included.
    """
    return _run_and_read(
        BurstDetector(TABLES, period=ARCHIVE_PERIOD),
        _create_replay_streams(spark, data_dir, output, TABLES, batches),
    )
