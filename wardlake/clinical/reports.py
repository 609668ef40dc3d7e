"""Reports across patients, appointments and lab results.

Where possible, child tables are pre-aggregated by parent key to avoid join skew: a patient
with a large share of all rows contributes only one row to the join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_add,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from wardlake.functions.temporal import age_on, month_start, timestamp_ntz_literal
from wardlake.hospital import ADULT_DAYS, CANCELLED, COMPLETED, NO_SHOW, SCHEDULED
from wardlake.operators.joins import Dimension, join_dimensions

RESULT_COUNTS = ["n_results", "n_abnormal"]

# 2^14 registers: about 8 KB per sketch, for a standard error below 1%.
SKETCH_PRECISION = 14


def is_adult_on(as_of: date) -> Column:
    """Check adulthood on ``as_of``, comparing ``date_of_birth`` directly to allow predicate pushdown."""
    return col("date_of_birth") <= lit(as_of - timedelta(days=ADULT_DAYS))


def build_summary_profile(
    patients: DataFrame, appointments: DataFrame, results: DataFrame, as_of: date
) -> DataFrame:
    """Return one row of totals: patients by age group, appointments, results and the percentage that are abnormal."""
    patient_counts_df = patients.select(
        F.count("*").alias("n_patients"),
        count_if(is_adult_on(as_of)).alias("n_adults"),
        count_if(~is_adult_on(as_of)).alias("n_minors"),
        count_if(col("date_of_birth").isNull()).alias("n_unknown_age"),
    )
    totals_df = patient_counts_df.select(
        "*",
        appointments.select(F.count("*")).scalar().alias("n_appointments"),
        results.select(struct(*_result_counts())).scalar().alias("results"),
    )
    abnormal_pct = try_divide(100 * col("n_abnormal"), "n_results")
    return totals_df.select(
        *patient_counts_df.columns, "n_appointments", "results.*"
    ).withColumn("abnormal_pct", abnormal_pct)


def _result_counts() -> list[Column]:
    return [
        F.count("*").alias("n_results"),
        count_if("is_abnormal").alias("n_abnormal"),
    ]


def with_result_counts(appointments: DataFrame, results: DataFrame) -> DataFrame:
    """Add total and abnormal result counts to each appointment."""
    counts_df = results.groupBy("appointment_id").agg(*_result_counts())
    return appointments.join(counts_df, "appointment_id", "left").fillna(
        0, RESULT_COUNTS
    )


def get_abnormal_result_contacts(patients: DataFrame, results: DataFrame) -> DataFrame:
    """Return contact details for each active patient with an abnormal result."""
    abnormal_patients_df = results.where("is_abnormal").select("patient_id").distinct()
    return (
        patients.where("is_active")
        .join(abnormal_patients_df, "patient_id")
        .select(
            "patient_id",
            concat_ws(" ", "first_name", "last_name").alias("full_name"),
            lower("email").alias("email"),
            "phone",
        )
    )


def get_adult_abnormal_results(
    patients: DataFrame, appointments: DataFrame, results: DataFrame, as_of: date
) -> DataFrame:
    """Return adults' abnormal results from completed appointments, with the treating doctor."""
    age = age_on(lit(as_of), col("date_of_birth")).alias("age")
    adults_df = patients.where(is_adult_on(as_of)).select("patient_id", age, "gender")
    visits_df = appointments.where(col("status") == COMPLETED).select(
        "appointment_id", "department", "doctor_name"
    )
    joined_df = join_dimensions(
        results.where("is_abnormal"),
        Dimension(adults_df, ["patient_id"], "inner"),
        Dimension(visits_df, ["appointment_id"], "inner"),
        spread_by=["result_id"],
    )
    return joined_df.select(
        "result_id",
        *adults_df.columns,
        *visits_df.columns,
        "test_name",
        "result_value",
        "unit",
    )


def get_newly_adult_patients(patients: DataFrame, as_of: date) -> DataFrame:
    """Return adults who were still minors at ``committed_at``, the time their record last changed."""
    adult_since = date_add("date_of_birth", ADULT_DAYS)
    return patients.where(
        is_adult_on(as_of) & (adult_since > col("committed_at").cast("date"))
    ).select(
        "patient_id",
        "first_name",
        "last_name",
        age_on(lit(as_of), col("date_of_birth")).alias("age"),
        "gender",
        "is_active",
        adult_since.alias("adult_since"),
    )


def summarize_monthly_activity(
    appointments: DataFrame, results: DataFrame
) -> DataFrame:
    """Aggregate appointments by status, distinct patients, no-show rate and result counts per department and month."""
    statuses = (COMPLETED, SCHEDULED, CANCELLED, NO_SHOW)
    status_counts = {status: count_if(col("status") == status) for status in statuses}
    return (
        with_result_counts(appointments, results)
        .groupBy("department", month_start(col("scheduled_at")).alias("month_start"))
        .agg(
            F.count("*").alias("n_appointments"),
            *(count.alias(f"n_{status}") for status, count in status_counts.items()),
            count_distinct("patient_id").alias("n_patients"),
            try_divide(
                status_counts[NO_SHOW],
                status_counts[NO_SHOW] + status_counts[COMPLETED],
            ).alias("no_show_rate"),
            *(F.sum(name).alias(name) for name in RESULT_COUNTS),
        )
    )


def build_patient_overview(
    patients: DataFrame, appointments: DataFrame, results: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each patient's visits, next booking on or after ``as_of``, result counts and latest abnormal result."""
    scheduled_at = col("scheduled_at")
    is_completed = col("status") == COMPLETED
    is_upcoming = (col("status") == SCHEDULED) & (
        scheduled_at >= timestamp_ntz_literal(as_of)
    )
    visit_stats_df = appointments.groupBy("patient_id").agg(
        F.count("*").alias("n_appointments"),
        count_if(is_completed).alias("n_completed"),
        F.max(when(is_completed, scheduled_at)).alias("last_visit_at"),
        F.min(when(is_upcoming, scheduled_at)).alias("next_visit_at"),
    )
    latest_abnormal = F.max(
        when(col("is_abnormal"), struct("recorded_at", "result_id"))
    )
    result_stats_df = results.groupBy("patient_id").agg(
        *_result_counts(), latest_abnormal["result_id"].alias("last_abnormal_id")
    )
    return (
        patients.select("patient_id")
        .join(visit_stats_df, "patient_id", "left")
        .join(result_stats_df, "patient_id", "left")
        .fillna(0, ["n_appointments", "n_completed", *RESULT_COUNTS])
    )


def build_patient_sketches(appointments: DataFrame) -> DataFrame:
    """Count completed visits and build a HyperLogLog sketch of their patients per department and month."""
    return (
        appointments.where(col("status") == COMPLETED)
        .dropna(subset=["patient_id", "department", "scheduled_at"])
        .groupBy("department", month_start(col("scheduled_at")).alias("month_start"))
        .agg(
            F.count("*").alias("n_visits"),
            hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("patients"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients by department and month, by each separately, and overall."""
    grain = get(
        lit(["department_month", "department", "month", "total"]),
        grouping_id().cast("int"),
    )
    cube_df = sketches_df.cube("department", "month_start").agg(
        grain.alias("grain"),
        F.sum("n_visits").alias("n_visits"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patients_estimate"),
    )
    return cube_df.select(
        "grain", "department", "month_start", "n_visits", "patients_estimate"
    )
