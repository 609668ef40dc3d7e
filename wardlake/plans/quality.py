"""Checks and profiles of the source tables, their deliveries and the deployment as a whole."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical.reports import build_summary_profile
from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS, REPORT_DATE, TABLES
from wardlake.operators.constraints import (
    find_primary_key_violations,
    find_missing_parents,
    primary_key_report,
)
from wardlake.operators.layers import build_silver_rows
from wardlake.operators.loading import cast_cells
from wardlake.operators.profiling import compute_key_range, value_counts
from wardlake.operators.validation import Deployment, checks_to_df, verdicts_to_df
from wardlake.plans.inputs import (
    change_log,
    read_delivered_cells,
    open_output_lake,
    read_input,
    read_source_tables,
)
from wardlake.runtime import run_concurrently, union_all
from wardlake.sources.lake import SILVER
from wardlake.spec import TableSpec

logger = logging.getLogger(__name__)

# The size of each table after the hospital's initial load.
INITIAL_ROW_COUNTS = {PATIENTS.name: 100, APPOINTMENTS.name: 500, LAB_RESULTS.name: 200}


def _prepare_deployment(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    expected_rows: Mapping[str, int],
) -> Deployment:
    """The inputs and the lake at ``output``, into which the silver tables that it lacks are first built."""
    log = change_log(spark, data_dir)
    lake = open_output_lake(spark, output)

    def build_silver(table: TableSpec) -> None:
        try:
            if not (silver := lake.table(SILVER, table.name)).exists():
                silver.append(build_silver_rows(log.read(), table, REPORT_DATE))
        except Exception as error:
            logger.error(
                "Could not build silver %s, so its check will fail: %s",
                table.name,
                error,
            )

    run_concurrently(spark, build_silver, TABLES)
    return Deployment(
        spark,
        TABLES,
        lambda table: read_input(spark, data_dir, table.name),
        expected_rows,
        log,
        lake,
    )


def validate_consistency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    expected_rows: Mapping[str, int] = INITIAL_ROW_COUNTS,
) -> DataFrame:
    """Test the source tables, the topics and the silver tables, reporting every check as passed or failed.

    A table must have its expected rows and no null key, a topic must start with an envelope, and a silver
    table must have committed rows.
    """
    return checks_to_df(
        spark, _prepare_deployment(spark, data_dir, output, expected_rows).validate()
    )


def health_check_verdict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    expected_rows: Mapping[str, int] = INITIAL_ROW_COUNTS,
) -> DataFrame:
    """Roll the checks up into one verdict for a scheduler, naming what fails."""
    return verdicts_to_df(
        spark, _prepare_deployment(spark, data_dir, output, expected_rows).health()
    )


def csv_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and repeated primary keys in the deliveries, before they are loaded.

    ``n_variants`` is 1 where a key's rows are plain copies, which load as one row, and higher where they conflict.
    """
    return union_all(
        find_primary_key_violations(cells, table)
        for table, cells in read_delivered_cells(spark, data_dir).items()
    )


def csv_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent ids that delivered rows refer to but that were not delivered.

    With the number of rows that name each, this tells the sender what to deliver again.
    """
    deliveries = read_delivered_cells(spark, data_dir)
    return find_missing_parents(
        {table: cast_cells(cells, table) for table, cells in deliveries.items()}
    )


def check_pk_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source table's primary key is filled and unique, which files do not enforce."""
    return union_all(
        primary_key_report(rows, table)
        for table, rows in read_source_tables(spark, data_dir).items()
    )


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent ids that rows of the source tables refer to but that do not exist."""
    return find_missing_parents(read_source_tables(spark, data_dir))


def dataset_profile(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """The source tables in one row: totals, adults and minors, and the share of abnormal results."""
    return build_summary_profile(
        *read_source_tables(spark, data_dir).values(), run_date
    )


def status_and_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments by status, patients by active flag and lab results by abnormal flag."""
    columns = {
        APPOINTMENTS: "status",
        PATIENTS: "is_active",
        LAB_RESULTS: "is_abnormal",
    }
    tables = read_source_tables(spark, data_dir)
    return union_all(
        value_counts(tables[table], table, column) for table, column in columns.items()
    )


def table_counts_and_next_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size, key range and next free key of every source table."""
    return union_all(
        compute_key_range(rows, table)
        for table, rows in read_source_tables(spark, data_dir).items()
    )
