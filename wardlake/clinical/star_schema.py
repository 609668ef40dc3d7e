"""A star schema for reporting: an appointment fact table with patient, doctor and date dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, to_json, weekday, xxhash64, year

from wardlake.clinical.reports import RESULT_COUNTS, with_result_counts
from wardlake.functions.temporal import age_on, month_start
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.sources.store import FileSwap, TableStore

FACTS = "fact_appointment"
PATIENT = "dim_patient"
DOCTOR = "dim_doctor"
DATE = "dim_date"
DIMENSION_KEYS = {PATIENT: "patient_id", DOCTOR: "doctor_key", DATE: "visit_date"}

_DOCTOR_COLUMNS = ["doctor_name", "department"]


def _doctor_key() -> Column:
    """Return a hashed surrogate key, which needs no lookup join and is stable as doctors are added or removed."""
    return xxhash64(to_json(array(*_DOCTOR_COLUMNS))).alias("doctor_key")


def build_star(
    store: TableStore, patients: DataFrame, appointments: DataFrame, results: DataFrame
) -> None:
    """Rebuild the fact and dimension tables and replace them in a single commit."""
    visit_date = col("scheduled_at").cast("date").alias("visit_date")
    date_attributes = {
        "weekday_no": weekday("visit_date") + 1,
        "month_start": month_start(col("visit_date")),
        "year_no": year("visit_date"),
    }
    facts_df = with_result_counts(appointments, results)
    staged_tables = store.write_all(
        {
            FACTS: facts_df.select(
                "appointment_id",
                "patient_id",
                _doctor_key(),
                visit_date,
                "status",
                *RESULT_COUNTS,
            ),
            PATIENT: patients.select(
                "patient_id", "date_of_birth", "gender", "is_active"
            ),
            DOCTOR: appointments.select(_DOCTOR_COLUMNS)
            .distinct()
            .select(_doctor_key(), "*"),
            DATE: appointments.select(visit_date)
            .dropna()
            .distinct()
            .withColumns(date_attributes),
        }
    )
    if (
        not store.scan(staged_tables[DOCTOR])
        .groupBy("doctor_key")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        raise RuntimeError(
            "Two doctors have the same 64-bit key; the star schema was not published"
        )
    store.commit({name: FileSwap(staged) for name, staged in staged_tables.items()})


def read_visits(store: TableStore) -> DataFrame:
    """Read the fact table joined to its dimensions."""
    dimensions = [
        Dimension(store.read(name), [key]) for name, key in DIMENSION_KEYS.items()
    ]
    return join_dimensions(
        store.read(FACTS), *dimensions, spread_by=["appointment_id"]
    ).select(
        "appointment_id",
        "patient_id",
        "status",
        "doctor_key",
        *_DOCTOR_COLUMNS,
        "visit_date",
        "weekday_no",
        "gender",
        age_on(col("visit_date"), col("date_of_birth")).alias("age_at_visit"),
        *RESULT_COUNTS,
    )
