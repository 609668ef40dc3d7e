"""Schemas and business rules for the hospital's three source tables."""

from datetime import date

from pyspark.sql.functions import unix_date
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from wardlake.functions.temporal import DAYS_PER_YEAR, whole_years
from wardlake.spec import SilverRule, TableSpec, record

ID = LongType()
TEXT = StringType()
NUMBER = DoubleType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()

TOPIC_PREFIX = "hospital"
ADULT_AGE = 18
ADULT_DAYS = ADULT_AGE * DAYS_PER_YEAR

# Default report date for the jobs in ``wardlake.plans``.
REPORT_DATE = date(2026, 6, 1)

# Appointment statuses. Comparisons are case- and whitespace-sensitive.
SCHEDULED = "scheduled"
COMPLETED = "completed"
CANCELLED = "cancelled"
NO_SHOW = "no_show"

# Placeholder entered by the front desk when a patient has no phone number.
PLACEHOLDER_PHONE = "000 000 000"


def _age(row, run_date):
    return whole_years(unix_date(run_date) - row["date_of_birth"].cast("bigint"))


PATIENTS = TableSpec(
    name="patients",
    schema=record(
        patient_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        date_of_birth=DATE,
        gender=TEXT,
        email=TEXT,
        phone=TEXT,
        registered_at=TIME,
        is_active=FLAG,
    ),
    key="patient_id",
    topic_prefix=TOPIC_PREFIX,
    summary_columns=("patient_id", "first_name", "last_name", "is_active"),
    rule=SilverRule(
        name="patients_adults",
        reads=("date_of_birth",),
        keep=lambda row, run_date: _age(row, run_date) >= ADULT_AGE,
        columns=("patient_id", "first_name", "last_name", "age", "gender", "is_active"),
        derived={"age": _age},
    ),
)

APPOINTMENTS = TableSpec(
    name="appointments",
    schema=record(
        appointment_id=ID,
        patient_id=ID,
        doctor_name=TEXT,
        department=TEXT,
        scheduled_at=TIME,
        status=TEXT,
        notes=TEXT,
    ),
    key="appointment_id",
    topic_prefix=TOPIC_PREFIX,
    parents={"patient_id": PATIENTS},
    summary_columns=("appointment_id", "patient_id", "department", "status"),
    rule=SilverRule.matching(
        name="appointments_completed",
        column="status",
        value=COMPLETED,
        columns=("appointment_id", "patient_id", "department", "doctor_name", "status"),
    ),
)

LAB_RESULTS = TableSpec(
    name="lab_results",
    schema=record(
        result_id=ID,
        patient_id=ID,
        appointment_id=ID,
        test_name=TEXT,
        result_value=NUMBER,
        unit=TEXT,
        reference_min=NUMBER,
        reference_max=NUMBER,
        is_abnormal=FLAG,
        recorded_at=TIME,
    ),
    key="result_id",
    topic_prefix=TOPIC_PREFIX,
    parents={"patient_id": PATIENTS, "appointment_id": APPOINTMENTS},
    summary_columns=("result_id", "patient_id", "test_name", "is_abnormal"),
    rule=SilverRule.matching(
        name="lab_results_abnormal",
        column="is_abnormal",
        value=True,
        columns=(
            "result_id",
            "patient_id",
            "test_name",
            "result_value",
            "unit",
            "reference_min",
            "reference_max",
        ),
    ),
)

TABLES = (PATIENTS, APPOINTMENTS, LAB_RESULTS)
TABLES_BY_NAME = {table.name: table for table in TABLES}
