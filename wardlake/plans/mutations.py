"""Bulk mutations of the source tables. Each commits a new version and publishes an event per changed row."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from wardlake.functions.values import outside_range, switch
from wardlake.hospital import (
    APPOINTMENTS,
    CANCELLED,
    COMPLETED,
    LAB_RESULTS,
    PATIENTS,
    SCHEDULED,
    TABLES,
)
from wardlake.operators.capture import apply_changes, change_primary_key
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.operators.mutations import (
    assign_keys,
    cascade_deletes,
    insert_rows,
    build_update_changes,
)
from wardlake.operators.sampling import sample_exact
from wardlake.operators.transactions import StoreTransaction
from wardlake.plans.inputs import (
    open_output_lake,
    open_output_log,
    read_input,
    open_source_store,
)
from wardlake.runtime import run_concurrently, stage, union_all
from wardlake.sources.lake import Lake
from wardlake.spec import TableSpec

DEFAULT_SEED = 42


class SampledUpdate(NamedTuple):
    """An update that sets ``column`` to ``new_value`` in ``limit`` random rows matching ``eligible``.

    ``eligible`` and ``new_value`` are SQL expressions.
    """

    name: str
    table: TableSpec
    eligible: str
    column: str
    new_value: str
    limit: int


# Routine updates in execution order, each with its default row limit.
SAMPLED_UPDATES = (
    SampledUpdate(
        "complete",
        APPOINTMENTS,
        f"status = '{SCHEDULED}'",
        "status",
        f"'{COMPLETED}'",
        20,
    ),
    SampledUpdate(
        "cancel", APPOINTMENTS, f"status = '{SCHEDULED}'", "status", f"'{CANCELLED}'", 5
    ),
    SampledUpdate(
        "toggle_flag", LAB_RESULTS, "true", "is_abnormal", "NOT is_abnormal", 10
    ),
    SampledUpdate("deactivate", PATIENTS, "is_active", "is_active", "false", 5),
)

# The column that a key-list update sets in each table, and its value after ``n_statements`` such updates.
LISTED_UPDATES = {
    PATIENTS: ("is_active", "false"),
    APPOINTMENTS: ("status", f"'{COMPLETED}'"),
    LAB_RESULTS: (
        "is_abnormal",
        "if(n_statements % 2 = 1, NOT is_abnormal, is_abnormal)",
    ),
}

_VALUE_NAMES = {"before": "old_value", "after": "new_value"}


def begin_transaction(lake: Lake, data_dir: str) -> StoreTransaction:
    return StoreTransaction(open_source_store(lake, data_dir), open_output_log(lake))


def _read_insert_requests(
    spark: SparkSession, data_dir: str, table: TableSpec, *columns: str
) -> DataFrame:
    """Read the insert requests for a table, deduplicating retries."""
    requests = read_input(spark, data_dir, "insert_requests").where(
        col("target") == table.name
    )
    return requests.select("request_id", *columns).distinct()


def insert_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the requested patients with sequential keys and an email derived from name and key.

    Keys are assigned in ``request_id`` order, starting after the current maximum. New patients are active.
    """
    transaction = begin_transaction(open_output_lake(spark, output), data_dir)
    request_columns = [
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "phone",
        "mail_domain",
        "requested_at",
    ]
    requests = stage(
        _read_insert_requests(spark, data_dir, PATIENTS, *request_columns), "requests"
    )
    derived_columns = {
        "email": expr(
            "lower(first_name) || '.' || lower(last_name) || patient_id || '@' || mail_domain"
        ),
        "registered_at": col("requested_at"),
        "is_active": lit(True),
    }
    patients = assign_keys(transaction, PATIENTS, requests, "request_id").withColumns(
        derived_columns
    )
    return transaction.commit_inserts(
        PATIENTS, patients.select("request_id", *PATIENTS.columns)
    )


def insert_appointments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the requested appointments for existing patients. Rejected requests are returned with a null key."""
    transaction = begin_transaction(open_output_lake(spark, output), data_dir)
    requests = _read_insert_requests(
        spark, data_dir, APPOINTMENTS, *APPOINTMENTS.value_columns
    )
    return insert_rows(transaction, APPOINTMENTS, requests, "request_id")


def insert_lab_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the requested results with the appointment's patient and the catalog's reference range.

    Requests for an unknown appointment or test are written to ``quarantine/refused_lab_results``.
    """
    lake = open_output_lake(spark, output)
    transaction = begin_transaction(lake, data_dir)
    visits = transaction.read(APPOINTMENTS).select(
        "appointment_id", "patient_id", lit(True).alias("has_visit")
    )
    rejection_reason = when(col("has_visit").isNull(), "unknown_appointment").when(
        col("unit").isNull(), "unknown_test"
    )
    requests = join_dimensions(
        _read_insert_requests(
            spark,
            data_dir,
            LAB_RESULTS,
            "appointment_id",
            "test_name",
            "result_value",
            "requested_at",
        ),
        Dimension(visits, ["appointment_id"]),
        Dimension(read_input(spark, data_dir, "lab_tests"), ["test_name"]),
        spread_by=["request_id"],
    )
    requests = stage(
        requests.withColumn("refusal", rejection_reason).drop("has_visit"), "requests"
    )
    lake.table("quarantine", "refused_lab_results").append(
        requests.where("refusal IS NOT NULL")
    )

    rounded_value = F.round("result_value", 2)
    derived_columns = {
        "result_value": rounded_value,
        "is_abnormal": outside_range(
            rounded_value, col("reference_min"), col("reference_max")
        ),
        "recorded_at": col("requested_at"),
    }
    results = assign_keys(
        transaction, LAB_RESULTS, requests.where("refusal IS NULL"), "request_id"
    )
    results = results.withColumns(derived_columns).select(
        "request_id", *LAB_RESULTS.columns
    )
    return transaction.commit_inserts(LAB_RESULTS, results)


def _old_and_new_columns(column: str) -> list[Column]:
    return [
        col(image)[column].cast("string").alias(name)
        for image, name in _VALUE_NAMES.items()
    ]


def update_by_key_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deactivate patients, complete appointments and toggle abnormal flags for the requested keys.

    All statements are applied in one pass per table, since only the number that target each row matters.
    """
    transaction = begin_transaction(open_output_lake(spark, output), data_dir)
    requests = read_input(spark, data_dir, "update_requests")

    def build_table_changes(table: TableSpec) -> DataFrame:
        column, new_value = LISTED_UPDATES[table]
        statement_counts = requests.groupBy(table.key).agg(
            count_distinct("request_id").alias("n_statements")
        )
        target_rows = transaction.read(table).join(statement_counts, table.key)
        return stage(
            build_update_changes(
                target_rows, table, {column: expr(new_value)}, "n_statements"
            ),
            "updates",
        )

    changes_by_table = dict(
        zip(TABLES, run_concurrently(spark, build_table_changes, TABLES))
    )
    transaction.commit(changes_by_table)
    return union_all(
        df.select(
            lit(table.name).alias("table_name"),
            change_primary_key(table).alias("row_id"),
            "n_statements",
            *_old_and_new_columns(LISTED_UPDATES[table][0]),
        )
        for table, df in changes_by_table.items()
    ).withColumn("changed", ~col("old_value").eqNullSafe(col("new_value")))


def update_sampled_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Mapping[str, int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply ``SAMPLED_UPDATES`` in order, re-evaluating eligibility after each update.

    ``limits`` overrides the default row limits by update name.
    """
    transaction = begin_transaction(open_output_lake(spark, output), data_dir)

    def build_table_changes(table: TableSpec) -> DataFrame:
        current_rows = transaction.read(table)
        change_dfs = []
        for update in (update for update in SAMPLED_UPDATES if update.table is table):
            limit = (limits or {}).get(update.name, update.limit)
            sampled_rows = sample_exact(
                current_rows.where(update.eligible),
                table.key,
                limit,
                f"{seed}/{update.name}",
            )
            changes = build_update_changes(
                sampled_rows,
                table,
                {update.column: expr(update.new_value)},
                "draw",
                "n_eligible",
            )
            changes = stage(changes, "updates")
            current_rows = apply_changes(current_rows, changes, table)
            change_dfs.append(
                changes.select(
                    "*",
                    lit(update.name).alias("statement"),
                    *_old_and_new_columns(update.column),
                )
            )
        return union_all(change_dfs)

    changes_by_table = dict(
        zip(TABLES, run_concurrently(spark, build_table_changes, TABLES))
    )
    transaction.commit(changes_by_table)
    return union_all(
        df.select(
            "statement",
            "draw",
            lit(table.name).alias("table_name"),
            "n_eligible",
            change_primary_key(table).alias("row_id"),
            *_VALUE_NAMES.values(),
        )
        for table, df in changes_by_table.items()
    )


def sample_completed_appointments(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of completed appointments, without replacement.

    Intended for spot checks: the same seed selects the same ``size`` rows regardless of row order or partitioning.
    """
    completed = read_input(spark, data_dir, "appointments").where(
        col("status") == COMPLETED
    )
    visits = completed.select("appointment_id", "patient_id", "scheduled_at", "status")
    return sample_exact(visits, APPOINTMENTS.key, size, seed)


def delete_patients_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete inactive patients with their appointments and results, and return each deleted row's id and cause.

    Deleting an appointment also cascades to its results, so no remaining row references a deleted one.
    """
    transaction = begin_transaction(open_output_lake(spark, output), data_dir)
    deletes = cascade_deletes(transaction, TABLES, PATIENTS, ~col("is_active"))
    transaction.commit(deletes)
    cause = switch(
        col("via"), {"patient_id": "patient", "appointment_id": "appointment"}
    ).otherwise("inactive")
    return union_all(
        df.select(
            lit(table.name).alias("table_name"),
            change_primary_key(table).alias("row_id"),
            cause.alias("cause"),
        )
        for table, df in deletes.items()
    )
