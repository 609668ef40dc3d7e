"""The main ingestion streams, which load each table's topic into its raw, bronze and silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.layers import (
    extract_all_after_images,
    apply_silver_rule,
    bronze_columns,
    build_layer_rows,
    build_raw_rows,
)
from wardlake.runtime import run_concurrently, persisted
from wardlake.sources.lake import BRONZE, LAYERS, RAW, SILVER, Lake, LakeTable
from wardlake.sources.location import Location
from wardlake.sources.logs import empty_messages
from wardlake.sources.store import Batch, WriteConflict
from wardlake.spec import TableSpec, get_topics
from wardlake.streaming.progress import with_row_count_metrics
from wardlake.streaming.runner import StreamRunner, await_streams

BOTH_LAYERS = f"{BRONZE}_{SILVER}"


def output_name(layer: str, table: TableSpec) -> str:
    return table.rule.name if layer == SILVER else f"{layer}_{table.name}"


def start_raw(
    runner: StreamRunner, table: TableSpec, partition_by: str | None = None
) -> StreamingQuery:
    """Start a stream that stores every message on the table's topic unparsed, so other layers can be rebuilt."""
    partition_cols = _as_list(partition_by)
    raw_df = with_row_count_metrics(
        runner.log.stream([table.topic]),
        lambda df: build_raw_rows(df, [table], partition_cols),
    )
    return runner.start_appending(raw_df, RAW, table.name, partition_by)


def start_layer(
    runner: StreamRunner,
    table: TableSpec,
    layer: str,
    run_date: date | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start a stream for one layer of one table, with its own checkpoint.

    ``partition_by`` may be ``arrival_day`` or ``arrival_month``, which is then added to the table as a column.
    """
    target = runner.lake.table(layer, table.name)
    partition_cols = _as_list(partition_by)
    source_df = runner.log.stream([table.topic])
    return runner.start(
        with_row_count_metrics(
            source_df,
            lambda df: build_layer_rows(df, table, layer, run_date, partition_cols),
        ),
        output_name(layer, table),
        resolve_checkpoint(runner.lake, layer, table.name, target),
        lambda batch_df, batch: target.append(batch_df, batch, partition_by),
        [target],
    )


def start_layers(
    runner: StreamRunner,
    tables: Sequence[TableSpec],
    run_date: date | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start a single stream that writes the bronze and silver layers of all the given tables.

    Each message is fetched and parsed once, and the parsed batch fans out to the target tables. Each target tracks
    its committed batches, so a batch can safely be replayed after a crash between writes.
    """
    lake = runner.lake
    partition_cols = _as_list(partition_by)
    targets = {
        (layer, table): lake.table(layer, table.name)
        for layer in LAYERS
        for table in tables
    }

    def parse_messages(messages_df: DataFrame) -> DataFrame:
        images_df = extract_all_after_images(
            messages_df, tables, {name for table in tables for name in table.columns}
        )
        return images_df.select(
            col("topic").alias("_topic"), "op", "image.*", *partition_cols
        )

    def append_to_layer(
        images_df: DataFrame, batch: Batch, layer: str, table: TableSpec
    ) -> None:
        topic_df = images_df.where(col("_topic") == table.topic)
        bronze_df = topic_df.select(
            "op", *bronze_columns(topic_df, table, table.columns), *partition_cols
        )
        output_df = (
            bronze_df
            if layer == BRONZE
            else apply_silver_rule(bronze_df, table, run_date, partition_cols)
        )
        targets[layer, table].append(output_df, batch, partition_by)

    def write_batch(images_df: DataFrame, batch: Batch) -> None:
        with persisted(images_df):
            run_concurrently(
                lake.spark,
                lambda target_key: append_to_layer(images_df, batch, *target_key),
                targets,
            )

    checkpoint = resolve_checkpoint(
        lake,
        BOTH_LAYERS,
        "-".join(sorted(table.name for table in tables)),
        *targets.values(),
    )
    parsed_df = with_row_count_metrics(
        runner.log.stream(get_topics(tables)), parse_messages
    )
    return runner.start(
        parsed_df, BOTH_LAYERS, checkpoint, write_batch, list(targets.values())
    )


def run_layers(
    runner: StreamRunner,
    tables: Sequence[TableSpec],
    run_date: date | None = None,
    partition_by: str | None = None,
) -> None:
    """Run the bronze and silver stream for all tables until it terminates. Fail as soon as any write fails."""
    await_streams([start_layers(runner, tables, run_date, partition_by)])


def read_layer(lake: Lake, layer: str, table: TableSpec) -> DataFrame:
    """Read a raw, bronze or silver table, returning an empty DataFrame if no rows have been written yet."""
    lake_table = lake.table(layer, table.name)
    if lake_table.exists():
        return lake_table.read()
    empty_df = empty_messages(lake.spark)
    return (
        build_raw_rows(empty_df, [table])
        if layer == RAW
        else build_layer_rows(empty_df, table, layer)
    )


def resolve_checkpoint(lake: Lake, layer: str, name: str, *targets: LakeTable) -> str:
    """Return the stream's checkpoint path.

    A new checkpoint replays the log from the beginning, so its target tables must not exist yet.
    """
    checkpoint = lake.checkpoint(layer, name)
    for target in targets:
        if target.exists() and not Location(lake.spark, checkpoint).exists():
            raise WriteConflict(
                f"{target.location.path} already has rows, but there is no checkpoint at {checkpoint}"
            )
    return checkpoint


def _as_list(column: str | None) -> list[str]:
    return [column] if column else []
