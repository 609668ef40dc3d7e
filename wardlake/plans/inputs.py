"""Input schemas and I/O helpers for the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardlake.hospital import APPOINTMENTS, DATE, ID, NUMBER, TABLES, TEXT, TIME
from wardlake.operators.loading import store_tables
from wardlake.runtime import scratch_folder
from wardlake.sources.deliveries import CsvFolder
from wardlake.sources.lake import Lake
from wardlake.sources.logs import MESSAGE_SCHEMA, FileLog
from wardlake.sources.store import TableStore
from wardlake.spec import TableSpec, record

INPUT_SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{f"{table.name}_csv": table.text_schema for table in TABLES},
    "appointments_backup": APPOINTMENTS.schema,
    "change_log": MESSAGE_SCHEMA,
    "lab_tests": record(
        test_name=TEXT, unit=TEXT, reference_min=NUMBER, reference_max=NUMBER
    ),
    "update_requests": record(
        request_id=ID, patient_id=ID, appointment_id=ID, result_id=ID
    ),
    "insert_requests": record(
        request_id=ID,
        target=TEXT,
        requested_at=TIME,
        first_name=TEXT,
        last_name=TEXT,
        date_of_birth=DATE,
        gender=TEXT,
        mail_domain=TEXT,
        phone=TEXT,
        patient_id=ID,
        doctor_name=TEXT,
        department=TEXT,
        scheduled_at=TIME,
        status=TEXT,
        notes=TEXT,
        appointment_id=ID,
        test_name=TEXT,
        result_value=NUMBER,
    ),
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_source_tables(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    """Read the patients, appointments and lab results tables, in that order."""
    return {table: read_input(spark, data_dir, table.name) for table in TABLES}


def read_delivered_cells(
    spark: SparkSession, data_dir: str, tables: Iterable[TableSpec] = TABLES
) -> dict[TableSpec, DataFrame]:
    """Read the next delivery's raw records as strings."""
    return {table: read_input(spark, data_dir, f"{table.name}_csv") for table in tables}


def change_log(spark: SparkSession, data_dir: str) -> FileLog:
    return FileLog(spark, input_path(data_dir, "change_log"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log(spark, data_dir).read()


def open_output_lake(spark: SparkSession, output: str | None) -> Lake:
    """Open the lake at ``output``, or a new one in a temporary directory if no path is given."""
    return Lake(spark, output or scratch_folder(spark, "lake"))


def open_output_log(lake: Lake) -> FileLog:
    """Open the log that jobs publish their events to."""
    return FileLog(lake.spark, lake.path("topics"))


def open_source_store(
    lake: Lake, data_dir: str, tables: Iterable[TableSpec] = TABLES
) -> TableStore:
    """Open the lake's source table store, initializing any missing ``tables`` from the input data."""
    store = lake.store("source")
    if missing_tables := [table for table in tables if not store.has(table.name)]:
        store_tables(
            store,
            {
                table: read_input(lake.spark, data_dir, table.name)
                for table in missing_tables
            },
        )
    return store


def write_delivery_csv(
    lake: Lake, data_dir: str, tables: Iterable[TableSpec] = TABLES
) -> CsvFolder:
    """Write the next delivery as CSV files with headers, the format the loader expects."""
    csv_folder = CsvFolder(lake.spark, lake.path("deliveries"))
    csv_folder.write(
        {
            table.name: df
            for table, df in read_delivered_cells(lake.spark, data_dir, tables).items()
        }
    )
    return csv_folder
