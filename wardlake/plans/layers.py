"""Jobs that compute bronze and silver rows directly from the log, for ad hoc queries without materialized tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS, REPORT_DATE
from wardlake.operators.layers import build_bronze_rows, build_silver_rows
from wardlake.plans.inputs import read_messages


def bronze_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patient row images in wire format."""
    return build_bronze_rows(read_messages(spark, data_dir), PATIENTS)


def bronze_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all appointment row images in wire format."""
    return build_bronze_rows(read_messages(spark, data_dir), APPOINTMENTS)


def bronze_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lab result row images in wire format."""
    return build_bronze_rows(read_messages(spark, data_dir), LAB_RESULTS)


def silver_patients_adults(
    spark: SparkSession, data_dir: str, run_date: date | None = REPORT_DATE
) -> DataFrame:
    """Return the row images of adult patients, with their age."""
    return build_silver_rows(read_messages(spark, data_dir), PATIENTS, run_date)


def silver_appointments_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row images of completed appointments."""
    return build_silver_rows(read_messages(spark, data_dir), APPOINTMENTS)


def silver_lab_results_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row images of lab results flagged as abnormal."""
    return build_silver_rows(read_messages(spark, data_dir), LAB_RESULTS)
