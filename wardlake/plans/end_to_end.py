"""End-to-end pipelines from the source to the silver layer, with row counts for every stage.

Stages run sequentially, so a failure stops all downstream stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from wardlake.hospital import REPORT_DATE, TABLES
from wardlake.operators.capture import publish_snapshot
from wardlake.operators.layers import ARRIVAL_DAY
from wardlake.operators.loading import load_and_publish, load_report, read_deliveries
from wardlake.operators.transactions import StoreTransaction
from wardlake.plans.inputs import (
    write_delivery_csv,
    open_output_lake,
    open_output_log,
    open_source_store,
)
from wardlake.plans.mutations import update_by_key_lists
from wardlake.runtime import create_literal_df, union_all
from wardlake.sources.deliveries import CsvFolder
from wardlake.sources.lake import BRONZE, SILVER
from wardlake.spec import TableSpec
from wardlake.streaming.layers import read_layer, run_layers
from wardlake.streaming.runner import StreamRunner


def deploy(
    csv_folder: CsvFolder,
    runner: StreamRunner,
    tables: Sequence[TableSpec] = TABLES,
    run_date: date | None = None,
    position: int | None = None,
    partition_by: str | None = ARRIVAL_DAY,
) -> DataFrame:
    """Overwrite the source tables from CSV files, publish the events and stream them into bronze and silver.

    The first delivery is published as a snapshot and later ones as incremental changes. Events are committed
    atomically with the tables, so a deployment that fails at any stage is safe to rerun.
    """
    log = runner.log
    lake = runner.lake
    store = runner.lake.store("source")
    load_and_publish(
        StoreTransaction(store, log, position), read_deliveries(csv_folder, tables)
    )
    run_layers(runner, tables, run_date, partition_by)
    csv_counts = (
        load_report(store, tables)
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("csv_rows"))
    )
    stage_counts = count_rows_by_stage(
        lake.spark,
        tables,
        loaded_rows=lambda table: store.read(table.name),
        messages=lambda table: log.read([table.topic]),
        bronze_rows=lambda table: read_layer(lake, BRONZE, table),
        silver_rows=lambda table: read_layer(lake, SILVER, table),
    )
    return csv_counts.join(stage_counts, "table_name")


def files_to_silver_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the full pipeline on the next delivery of CSV files.

    The files are loaded, published as a snapshot and streamed into bronze and silver. If no data was lost,
    each table's message count and bronze row count match its loaded row count.
    """
    lake = open_output_lake(spark, output)
    return deploy(
        write_delivery_csv(lake, data_dir),
        StreamRunner(open_output_log(lake), lake),
        TABLES,
        run_date,
    )


def updates_to_silver_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Snapshot the source tables into the lake, apply the requested updates and resume the streams.

    The resumed streams read only the update events, so bronze ends up with one row per snapshot or update message.
    """
    lake = open_output_lake(spark, output)
    store = open_source_store(lake, data_dir)
    log = open_output_log(lake)
    runner = StreamRunner(log, lake, compact_every=None)
    publish_snapshot(log, {table: store.read(table.name) for table in TABLES})
    run_layers(runner, TABLES, run_date, ARRIVAL_DAY)

    # A DataFrame's file listing is fixed at creation, so these exclude data appended later.
    snapshot_messages = {table: log.read([table.topic]) for table in TABLES}
    initial_silver = {table: read_layer(lake, SILVER, table) for table in TABLES}

    update_by_key_lists(spark, data_dir, lake.root)
    run_layers(runner, TABLES, run_date, ARRIVAL_DAY)
    counts = count_rows_by_stage(
        spark,
        TABLES,
        snapshot_messages=snapshot_messages.get,
        all_messages=lambda table: log.read([table.topic]),
        bronze_rows=lambda table: read_layer(lake, BRONZE, table),
        silver_before=initial_silver.get,
        silver_after=lambda table: read_layer(lake, SILVER, table),
    )
    n_updates = (col("all_messages") - col("snapshot_messages")).alias(
        "update_messages"
    )
    return counts.select(
        "table_name",
        "snapshot_messages",
        n_updates,
        "bronze_rows",
        "silver_before",
        "silver_after",
    )


def count_rows_by_stage(
    spark: SparkSession,
    tables: Sequence[TableSpec],
    **stages: Callable[[TableSpec], DataFrame],
) -> DataFrame:
    """Return one row per table with a row count for each stage, computed in a single aggregation."""
    tables_df = create_literal_df(
        spark,
        [(table.name, None) for table in tables],
        "table_name string, stage string",
    )
    stage_dfs = [
        read_stage(table).select(
            lit(table.name).alias("table_name"), lit(stage).alias("stage")
        )
        for table in tables
        for stage, read_stage in stages.items()
    ]
    count_exprs = [count_if(col("stage") == stage).alias(stage) for stage in stages]
    return union_all([tables_df, *stage_dfs]).groupBy("table_name").agg(*count_exprs)
