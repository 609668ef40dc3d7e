"""Jobs that rebuild tables and their history from the change log, and audit its change events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.clinical.reports import get_newly_adult_patients
from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS, REPORT_DATE, TABLES
from wardlake.operators import change_audits, changes, history
from wardlake.operators.capture import change_primary_key
from wardlake.operators.envelopes import parse_events, value_text
from wardlake.plans.inputs import (
    read_messages,
    open_output_lake,
    open_output_log,
    read_input,
    read_source_tables,
)
from wardlake.runtime import run_concurrently, union_all
from wardlake.sources.lake import RAW

BACKUP_TIME = datetime(2026, 5, 1)
QUARTER_START = datetime(2026, 4, 1)
RETENTION_CUTOFF = datetime(2026, 5, 1)


def current_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the patients table from the log, with deletes applied, and store it.

    Each row is the patient's latest after image, with dates and timestamps decoded.
    """
    patients = changes.rebuild_table_state(
        read_messages(spark, data_dir), PATIENTS
    ).select(PATIENTS.columns)
    return (
        open_output_lake(spark, output)
        .table("rebuilt", PATIENTS.name)
        .replace(patients)
    )


def appointments_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = QUARTER_START
) -> DataFrame:
    """Return a point-in-time snapshot of the appointments table as of ``moment``.

    Changes are selected by commit time, regardless of arrival time. Each row identifies the change that produced it.
    """
    return changes.rebuild_table_state(
        read_messages(spark, data_dir), APPOINTMENTS, moment
    )


def decoded_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed change feed for lab results, including deletes.

    Intended for consumers that maintain a replica, since bronze omits deletes and keeps duplicate deliveries.
    """
    return changes.build_change_feed(read_messages(spark, data_dir), LAB_RESULTS)


def merge_changes_into_backup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backup_time: datetime = BACKUP_TIME,
) -> DataFrame:
    """Merge changes committed since ``backup_time`` into the appointments backup and store the result.

    ``action`` indicates whether a row was kept, updated or inserted. Deleted rows are dropped.
    """
    backup_df = read_input(spark, data_dir, "appointments_backup")
    merged_df = changes.roll_forward(
        backup_df, read_messages(spark, data_dir), APPOINTMENTS, backup_time
    )
    return (
        open_output_lake(spark, output)
        .table("rebuilt", APPOINTMENTS.name)
        .replace(merged_df)
    )


def trim_raw_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Store and return a compacted log: all recent changes, plus each row's live version as of ``cutoff``.

    This bounds the raw layer by the size of the tables while retaining enough to rebuild the current state.
    """
    compacted_df = changes.compact_log(read_messages(spark, data_dir), TABLES, cutoff)
    stored_df = (
        open_output_lake(spark, output).table(RAW, "trimmed_log").replace(compacted_df)
    )
    return parse_events(stored_df, TABLES).select(
        *changes.ROW_ID_COLUMNS,
        "lsn",
        "op",
        "partition_no",
        "offset_no",
        value_text().alias("raw_value"),
    )


def patient_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the SCD Type 2 history of the patients table.

    A version is valid until the row changes or is deleted. No-op updates do not create a new version.
    """
    versions = history.build_scd2_history(read_messages(spark, data_dir), PATIENTS)
    return (
        open_output_lake(spark, output)
        .table("history", PATIENTS.name)
        .replace(versions)
    )


def lab_changes_with_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab result change to the patient record as of that change.

    The patient columns are null if the patient was unknown or deleted at that log position.
    """
    patient_columns = ["last_name", "date_of_birth", "gender", "is_active"]
    joined_df = history.join_parent_as_of(
        read_messages(spark, data_dir), LAB_RESULTS, "patient_id", patient_columns
    )
    return joined_df.withColumnRenamed("parent_lsn", "patient_lsn")


def appointment_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of appointments, with old and new values.

    Updates have no before image, so each is compared with the row's previous change.
    """
    return history.extract_column_changes(read_messages(spark, data_dir), APPOINTMENTS)


def appointment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize appointment status transitions and the time spent in the previous status.

    The duration is measured from the change that set the old status to the change that set the new one.
    """
    return history.summarize_transitions(
        read_messages(spark, data_dir), APPOINTMENTS, "status"
    )


def reconcile_source_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the state rebuilt from the log with each source table and return missing, extra or mismatched rows.

    These indicate changes that were lost or are still in flight. ``repair_log_from_source`` publishes them.
    """
    messages = read_messages(spark, data_dir)
    return union_all(
        changes.reconcile(df, messages, table)
        for table, df in read_source_tables(spark, data_dir).items()
    )


def repair_log_from_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the events needed to bring the log back in sync with the source tables.

    This recovers from lost messages without taking a new full snapshot.
    """
    log = open_output_log(open_output_lake(spark, output))
    repairs = changes.repair_log(
        read_source_tables(spark, data_dir), read_messages(spark, data_dir), log
    )
    return union_all(
        df.select(
            lit(table.name).alias("table_name"),
            change_primary_key(table).alias("row_id"),
            "op",
        )
        for table, df in repairs.items()
    )


def stale_silver_rows(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return IDs that remain in silver although the row was deleted or no longer matches the silver filter.

    Silver is append-only, so downstream reports still count these IDs.
    """
    return change_audits.find_stale_silver_rows(
        read_messages(spark, data_dir), TABLES, run_date
    )


def newly_adult_patients(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return patients who became adults after their last change and are therefore missing from the adults stream."""
    return get_newly_adult_patients(
        changes.rebuild_table_state(read_messages(spark, data_dir), PATIENTS), run_date
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order changes that would corrupt a table if applied in arrival order.

    Each arrived after a newer change to the same row; ``overtaken_at`` is when the first newer change arrived.
    """
    return change_audits.find_out_of_order_changes(
        read_messages(spark, data_dir), TABLES
    )


def row_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid operation sequences, which identify rows that need a new snapshot.

    An update or delete of a nonexistent row, or a create of an existing row, indicates a lost change.
    """
    return change_audits.find_lifecycle_violations(
        read_messages(spark, data_dir), TABLES
    )


def children_before_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child changes that arrived before their parent row, or whose parent never arrived.

    There is no ordering guarantee across topics, so a join at ingestion time would have missed these.
    """
    return change_audits.find_early_arriving_children(
        read_messages(spark, data_dir), TABLES
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes across all topics by source database transaction.

    A transaction is only partially visible in the lake between the arrival of its first and last events.
    """
    return change_audits.summarize_transactions(read_messages(spark, data_dir), TABLES)


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median and tail latency from commit to broker arrival for each table.

    Quantiles are estimated from sketches; counts and maxima are exact. Snapshot reads are excluded.
    """
    return change_audits.compute_capture_lag(read_messages(spark, data_dir), TABLES)


def daily_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's daily row count from the log, for capacity planning and detecting mass deletes."""
    return change_audits.compute_daily_row_counts(
        read_messages(spark, data_dir), TABLES
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery frequency and delay, which determine how long streams must retain deduplication state."""
    return change_audits.summarize_redeliveries(read_messages(spark, data_dir), TABLES)


def idle_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with repeated no-op updates, which needlessly inflate the topics, bronze and silver."""
    messages = read_messages(spark, data_dir)
    return union_all(
        run_concurrently(
            spark, lambda table: history.find_noop_updates(messages, table), TABLES
        )
    )
