"""Clinical reports and models built on the source tables."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.clinical import identity, labs, models, reports, star_schema
from wardlake.functions.temporal import timestamp_ntz_literal
from wardlake.hospital import REPORT_DATE
from wardlake.operators.profiling import summarize_distribution
from wardlake.plans.inputs import open_output_lake, read_input
from wardlake.sources.lake import GOLD

SCORING_START = date(2026, 3, 1)
FORECAST_START = date(2026, 5, 4)

# DuckDB reference query for tests: the expected output of ``build_star_schema``, without the generated ``doctor_key``.
STAR_VISITS_SQL = """
SELECT appointment_id, a.patient_id, status, doctor_name, department, scheduled_at::DATE AS visit_date,
    isodow(scheduled_at)::INTEGER AS weekday_no, gender,
    floor((scheduled_at::DATE - date_of_birth) / 365)::BIGINT AS age_at_visit,
    count(result_id) AS n_results, count(*) FILTER (is_abnormal) AS n_abnormal
FROM appointments a LEFT JOIN patients USING (patient_id) LEFT JOIN lab_results USING (appointment_id)
GROUP BY ALL
"""

_SOURCE_TABLE_NAMES = ("patients", "appointments", "lab_results")


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def lab_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each result's abnormal flag and compare it with the stored flag, which silver uses as is.

    The verdict is agrees, missed, false_alarm, undecidable (no reference range) or unflagged (no stored flag).
    """
    return labs.audit_abnormal_flags(read_input(spark, data_dir, "lab_results"))


def labs_with_completed_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its completed appointment and validate the patient and the delay.

    A result should match the visit's patient and follow the visit by 1 to 48 hours; others were probably misfiled.
    """
    return labs.with_completed_visit(
        *_read(spark, data_dir, "lab_results", "appointments")
    )


def lab_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing units and reference bounds from the catalog, and normalize each result to its range.

    Values on the result take precedence. ``range_position`` is 0 at the lower bound and 1 at the upper,
    so that different tests can be compared.
    """
    return labs.fill_from_catalog(*_read(spark, data_dir, "lab_results", "lab_tests"))


def lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and central 95% interval of result values per test and unit."""
    return summarize_distribution(
        read_input(spark, data_dir, "lab_results"),
        ["test_name", "unit"],
        "result_value",
    )


def lab_ranges_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's reference range from its results and return it alongside the catalog range.

    Outliers beyond three standard deviations are removed iteratively until none remain, then the range is computed.
    """
    return labs.estimate_reference_ranges(
        *_read(spark, data_dir, "lab_results", "lab_tests")
    )


def patients_with_abnormal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details for active patients who have an abnormal result."""
    return reports.get_abnormal_result_contacts(
        *_read(spark, data_dir, "patients", "lab_results")
    )


def abnormal_findings_for_adults(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return abnormal results for adults at completed appointments, combining all three business rules."""
    return reports.get_adult_abnormal_results(
        *_read(spark, data_dir, *_SOURCE_TABLE_NAMES), run_date
    )


def department_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity by department and month.

    Counts visits by status, distinct patients and results. The denominator of the no-show rate includes
    only completed and missed visits.
    """
    return reports.summarize_monthly_activity(
        *_read(spark, data_dir, "appointments", "lab_results")
    )


def patient_summary(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return one row per patient with visits, next appointment, results and the latest abnormal finding."""
    return reports.build_patient_overview(
        *_read(spark, data_dir, *_SOURCE_TABLE_NAMES), run_date
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema and return every appointment joined to its dimensions.

    The fact table holds appointments with their result counts; the dimensions are patient, doctor and date.
    """
    store = open_output_lake(spark, output).store(GOLD, "star")
    star_schema.build_star(store, *_read(spark, data_dir, *_SOURCE_TABLE_NAMES))
    return star_schema.read_visits(store)


def distinct_patients_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a distinct-patient sketch per department and month, then roll up the stored sketches.

    Distinct counts are not additive but sketches can be merged, so totals need no second scan of the appointments.
    """
    sketches = reports.build_patient_sketches(
        read_input(spark, data_dir, "appointments")
    )
    return reports.roll_up_sketches(
        open_output_lake(spark, output)
        .table(GOLD, "patient_sketches")
        .replace(sketches)
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient a master id shared by all records linked through contact details.

    Records are linked if they match on email, or on both phone and birth date. Links are transitive to any depth.
    """
    return identity.cluster_identities(read_input(spark, data_dir, "patients"))


def fuzzy_patient_matching(
    spark: SparkSession, data_dir: str, min_score: float = identity.MATCH_THRESHOLD
) -> DataFrame:
    """Find likely duplicate patient records by fuzzy matching, for manual review.

    Each pair includes a score from 0 to 1, the name similarity and which fields match.
    """
    return identity.find_likely_duplicates(
        read_input(spark, data_dir, "patients"), min_score
    )


def no_show_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = SCORING_START,
) -> DataFrame:
    """Train a no-show model on visits before ``start``, save it, and score appointments from ``start`` onward.

    ``risk`` is the no-show probability, based on features known at booking time, and can be used to target reminders.
    """
    appointments, patients = _read(spark, data_dir, "appointments", "patients")
    is_training = col("scheduled_at") < timestamp_ntz_literal(start)
    model_path = open_output_lake(spark, output).path(
        "models", "no_show", f"{start}-{uuid.uuid4().hex}"
    )
    models.train_no_show_model(
        models.build_visit_features(appointments.where(is_training), patients)
    ).save(model_path)
    return models.score_no_show(
        PipelineModel.load(model_path),
        models.build_visit_features(appointments.where(~is_training), patients),
    )


def department_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily appointments per department, alongside the actual counts.

    The forecast uses only data before ``start``. ``baseline`` is the simple recent mean that it should outperform.
    """
    return models.forecast_demand(read_input(spark, data_dir, "appointments"), start)
