"""Load and export the source tables using CSV files and a relational database."""

from __future__ import annotations

import contextlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, lit

from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS, TABLES
from wardlake.operators.inference import (
    declared_overrides,
    resolve_types,
    resolved_schema,
    with_resolved_types,
)
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.operators.loading import (
    load_folder,
    load_report,
    load_strictly,
    upsert_delivery,
)
from wardlake.plans.inputs import (
    write_delivery_csv,
    read_delivered_cells,
    open_output_lake,
    open_source_store,
    read_source_tables,
)
from wardlake.runtime import run_concurrently, create_literal_df, stage, union_all
from wardlake.sources.database import Database, embedded_database
from wardlake.sources.deliveries import RAGGED_RECORD, CsvFolder
from wardlake.spec import TableSpec

JDBC_URL_SETTING = "spark.wardlake.jdbc.url"


def load_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all three CSV deliveries and report row counts by outcome.

    Each row gets one outcome: null_key, bad_cell, key_conflict, repeat, orphan or loaded. Rejected rows
    are quarantined per table. The load runs twice, so the counts also show that it is idempotent;
    the ``load`` command runs it once.
    """
    lake = open_output_lake(spark, output)
    folder = write_delivery_csv(lake, data_dir)
    store = lake.store("source")
    load_folder(folder, store, TABLES)
    load_folder(folder, store, TABLES)
    return load_report(store, TABLES)


def load_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the patients delivery into a typed table with a unique primary key.

    Identical rows are deduplicated. Rows with an unparseable value or a key conflict are quarantined.
    """
    return _load_and_read_last_table(spark, data_dir, output, [PATIENTS])


def load_appointments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the appointments that reference loaded patients, preserving their notes.

    Patients are loaded first. Appointments with a null patient id are kept.
    """
    return _load_and_read_last_table(spark, data_dir, output, [PATIENTS, APPOINTMENTS])


def load_lab_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lab results whose patient and appointment were both loaded.

    Parent tables are loaded first, so rejecting a patient cascades to their appointments and results.
    """
    return _load_and_read_last_table(spark, data_dir, output, TABLES)


def _load_and_read_last_table(
    spark: SparkSession, data_dir: str, output: str | None, tables: Sequence[TableSpec]
) -> DataFrame:
    lake = open_output_lake(spark, output)
    store = lake.store("source")
    load_folder(write_delivery_csv(lake, data_dir, tables), store, tables)
    return store.read(tables[-1].name)


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically replace all three tables, but only if every delivery passes validation.

    Use this when a partial load is unacceptable. Reports each table's row count before and after, and the
    number of input rows with an invalid value, a null or duplicate key, or a missing parent.
    """
    store = open_source_store(open_output_lake(spark, output), data_dir)
    version_before = store.latest()
    counts_before = {table: store.read(table.name).count() for table in TABLES}
    findings = load_strictly(store, read_delivered_cells(spark, data_dir))
    committed = store.latest().number > version_before.number
    return union_all(
        store.read(table.name).select(
            lit(table.name).alias("table_name"),
            lit(counts_before[table]).cast("bigint").alias("rows_before"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in finding._asdict().items()
            ),
            lit(committed).alias("committed"),
            F.count("*").alias("rows_after"),
        )
        for table, finding in findings.items()
    )


def csv_schema_resolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the schema of each delivery and create any missing tables.

    Dates, timestamps and booleans use their declared types; other columns get the narrowest type that fits
    all their values. ``missing_cells`` and ``misfit_cells`` count the values that would load as null.
    """
    deliveries = read_delivered_cells(spark, data_dir)
    types = run_concurrently(
        spark,
        lambda table: resolve_types(deliveries[table], declared_overrides(table)),
        TABLES,
    )
    columns_by_table = {table.name: columns for table, columns in zip(TABLES, types)}
    store = open_output_lake(spark, output).store("source")
    store.create_absent(
        {name: resolved_schema(columns) for name, columns in columns_by_table.items()}
    )
    return create_literal_df(
        spark,
        [
            (name, *column)
            for name, columns in columns_by_table.items()
            for column in columns
        ],
        "table_name string, column_name string, ordinal int, resolved_type string,"
        " missing_cells bigint, misfit_cells bigint",
    )


def csv_scan(
    spark: SparkSession, data_dir: str, table: TableSpec = LAB_RESULTS
) -> DataFrame:
    """Read every record of a delivery using its header and inferred types instead of a fixed schema."""
    raw_df = (
        write_delivery_csv(open_output_lake(spark, None), data_dir, [table])
        .read_by_header(table.name)
        .drop(RAGGED_RECORD)
    )
    return with_resolved_types(raw_df, resolve_types(raw_df, declared_overrides(table)))


def upsert_patients_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the patients delivery into the existing table and report each row's outcome.

    Intended for partial deliveries: patients absent from the input are kept, and invalid rows are quarantined.
    """
    store = open_source_store(open_output_lake(spark, output), data_dir, [PATIENTS])
    return upsert_delivery(
        store, PATIENTS, read_delivered_cells(spark, data_dir, [PATIENTS])[PATIENTS]
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the source tables in the loader's CSV format and return the records read back from the files.

    ``cells`` holds each record's pipe-delimited values, to show exactly what a consumer will receive.
    """
    folder = CsvFolder(spark, open_output_lake(spark, output).path("export"))
    folder.export(read_source_tables(spark, data_dir))
    return union_all(
        folder.read(table).select(
            lit(table.name).alias("table_name"),
            col(table.key).cast("bigint").alias("row_id"),
            array_join(array(*table.columns), "|", null_replacement="").alias("cells"),
        )
        for table in TABLES
    )


def database_load_and_read_back(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the source tables into a database twice, then read back the appointments.

    Each appointment includes whether its patient exists and its lab result count.
    Uses ``database`` if given, otherwise the URL in the session config ``spark.wardlake.jdbc.url``.
    If neither is set, falls back to an embedded database, which only works in local mode.
    """
    if database is None and (url := spark.conf.get(JDBC_URL_SETTING, None)):
        database = Database(spark, url)
    tables = read_source_tables(spark, data_dir)
    with (
        contextlib.nullcontext(database) if database else embedded_database(spark)
    ) as target:
        target.replace(tables)
        target.replace(tables)
        db_tables = dict(
            zip(
                TABLES,
                run_concurrently(
                    spark, lambda table: stage(target.read(table), table.name), TABLES
                ),
            )
        )

    patient_lookup = db_tables[PATIENTS].select(
        "patient_id", lit(True).alias("patient_found")
    )
    result_counts = (
        db_tables[LAB_RESULTS]
        .groupBy("appointment_id")
        .agg(F.count("*").alias("n_results"))
    )
    return (
        join_dimensions(
            db_tables[APPOINTMENTS],
            Dimension(patient_lookup, ["patient_id"]),
            spread_by=["appointment_id"],
        )
        .join(result_counts, "appointment_id", "left")
        .fillna({"patient_found": False, "n_results": 0})
        .select(*APPOINTMENTS.columns, "patient_found", "n_results")
    )
