"""Load CSV deliveries into typed source tables.

There are three load policies. ``load_tables`` loads valid rows and quarantines the rest,
``load_strictly`` loads all rows or none, and ``upsert_delivery`` upserts into a table by primary key.
``load_and_publish`` and ``load_with_inferred_schema`` use the same policy as ``load_tables``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from wardlake.functions.cells import is_missing, parse_cell
from wardlake.functions.values import any_of, named, nullify_non_finite
from wardlake.operators.capture import diff_versions, to_row_changes
from wardlake.operators.constraints import (
    build_foreign_key_check,
    primary_key_report,
    with_orphan_flag,
)
from wardlake.operators.envelopes import READ
from wardlake.operators.inference import (
    declared_overrides,
    resolve_types,
    resolved_schema,
)
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.operators.transactions import StoreTransaction
from wardlake.runtime import (
    run_concurrently,
    fits_broadcast,
    has_rows,
    stage_for_join,
    create_literal_df,
    stage,
    union_all,
    repartition_small_input,
)
from wardlake.sources.deliveries import RAGGED_RECORD, CsvFolder
from wardlake.sources.ranges import (
    KEY_RANGE,
    partition_by_key_range,
    collect_key_ranges,
)
from wardlake.sources.store import StagedWrite, FileSwap, TableStore
from wardlake.spec import TableSpec, sort_by_dependency

# Load outcomes for a delivered row, in order of precedence.
NULL_KEY = "null_key"
BAD_CELL = "bad_cell"
KEY_CONFLICT = "key_conflict"
DUPLICATE = "repeat"
ORPHAN = "orphan"
LOADED = "loaded"
OUTCOMES = (NULL_KEY, BAD_CELL, KEY_CONFLICT, DUPLICATE, ORPHAN, LOADED)

# Unique row ID, so that a join can distribute even identical rows across tasks.
_RECORD_NO = "_record_no"


def quarantine_name(table: TableSpec) -> str:
    return f"{table.name}_quarantine"


def cast_cells(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast raw cells to the table schema, setting ``fault`` and ``raw_record`` on rows that fail row-level checks.

    A malformed boolean becomes null. Any other malformed cell invalidates its row, as does a record
    with the wrong number of cells.
    """
    raw_cells = col("_cells")
    typed_df = raw_df.select(
        *(
            parse_cell(named(field.name), field.dataType).alias(field.name)
            for field in table.schema
        ),
        struct(*map(named, raw_df.columns)).alias("_cells"),
    )
    strict_columns = [
        field.name
        for field in table.schema
        if field.dataType not in (StringType(), BooleanType())
    ]
    parse_errors = [
        named(name).isNull() & ~is_missing(raw_cells[name]) for name in strict_columns
    ]
    if RAGGED_RECORD in raw_df.columns:
        parse_errors.append(raw_cells[RAGGED_RECORD].isNotNull())
    fault = when(is_missing(raw_cells[table.key]), NULL_KEY).when(
        any_of(parse_errors), BAD_CELL
    )
    return (
        typed_df.withColumn("fault", fault)
        .withColumn("raw_record", when(col("fault").isNotNull(), to_json(raw_cells)))
        .drop("_cells")
    )


def parse_rows_strictly(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the typed rows, raising ``ValueError`` on any invalid row or duplicate key."""
    records_df = _stage_typed_records(raw_df, table)
    if example := records_df.where(col("fault").isNotNull()).first():
        raise ValueError(
            f"The rows for {table.name} have faults, such as {example.fault} in {example.raw_record}"
        )
    if not primary_key_report(records_df, table).first().passed:
        raise ValueError(f"The rows for {table.name} repeat some {table.key}")
    return records_df.select(table.columns)


def store_tables(store: TableStore, tables: Mapping[TableSpec, DataFrame]) -> None:
    """Overwrite the tables with typed rows, partitioned by key range so that later changes rewrite few files."""
    partitioned = {
        table.name: partition_by_key_range(df.select(table.columns), table.key)
        for table, df in tables.items()
    }
    store.replace(partitioned, KEY_RANGE)


def load_folder(
    folder: CsvFolder, store: TableStore, tables: Sequence[TableSpec]
) -> None:
    """Load the tables' CSV files with ``load_tables``."""
    load_tables(store, read_deliveries(folder, tables))


def read_deliveries(
    folder: CsvFolder, tables: Sequence[TableSpec]
) -> dict[TableSpec, DataFrame]:
    return dict(zip(tables, run_concurrently(folder.spark, folder.read, tables)))


def load_tables(store: TableStore, deliveries: Mapping[TableSpec, DataFrame]) -> None:
    """Overwrite the tables and their quarantine tables in a single commit."""
    store.commit(
        {
            name: FileSwap(write)
            for name, write in validate_deliveries(store, deliveries).items()
        }
    )


def load_and_publish(
    transaction: StoreTransaction, deliveries: Mapping[TableSpec, DataFrame]
) -> None:
    """Load like ``load_tables``, publishing an event for each inserted, updated or deleted row in the same commit.

    A table that has never been published is sent as a snapshot instead. Tables and events are committed
    atomically, so a rerun after any failure leaves the log consistent with the tables.
    """
    store = transaction.store
    staged_writes = validate_deliveries(transaction.store, deliveries)

    def compute_changes(table: TableSpec) -> DataFrame:
        old_df = store.read(table.name, table.schema)
        new_df = store.scan(staged_writes[table.name])
        if transaction.log.has_messages(table.topic) or (
            store.has(table.name) and not has_rows(old_df)
        ):
            return diff_versions(
                nullify_non_finite(old_df), nullify_non_finite(new_df), table
            )
        return to_row_changes(repartition_small_input(new_df, table.key), table, READ)

    swaps = {name: FileSwap(write) for name, write in staged_writes.items()}
    transaction.commit_swaps(
        swaps,
        dict(
            zip(deliveries, run_concurrently(store.spark, compute_changes, deliveries))
        ),
    )


def load_with_inferred_schema(
    folder: CsvFolder,
    store: TableStore,
    keys: Mapping[str, str],
    foreign_keys: Mapping[str, Mapping[str, str]],
    overrides: Mapping[str, Mapping[str, str]],
) -> list[TableSpec]:
    """Load deliveries with schemas inferred from their headers and data, and return the resulting table specs.

    Each mapping is keyed by table name. ``keys`` gives the primary key, ``foreign_keys`` the parent table of each
    foreign key, and ``overrides`` the SQL type of each column that skips type inference. All keys are BIGINT.
    """
    raw_dfs = dict(
        zip(
            keys,
            run_concurrently(
                store.spark,
                lambda name: stage(folder.read_by_header(name), "cells"),
                keys,
            ),
        )
    )

    def infer_schema(name: str) -> StructType:
        declared = dict.fromkeys(
            [keys[name], *foreign_keys.get(name, ())], "BIGINT"
        ) | dict(overrides.get(name, {}))
        return resolved_schema(
            resolve_types(raw_dfs[name].drop(RAGGED_RECORD), declared)
        )

    schemas = dict(zip(keys, run_concurrently(store.spark, infer_schema, keys)))
    tables = {}
    for name in TopologicalSorter(
        {name: foreign_keys.get(name, {}).values() for name in keys}
    ).static_order():
        parent_names = foreign_keys.get(name, {})
        parents = {
            column: tables[parent]
            for column, parent in parent_names.items()
            if column in schemas[name].names
        }
        tables[name] = TableSpec(
            name, schemas[name], keys[name], topic_prefix="", parents=parents
        )
    load_tables(store, {table: raw_dfs[name] for name, table in tables.items()})
    return list(tables.values())


def get_table_declarations(tables: Sequence[TableSpec]) -> tuple[dict, dict, dict]:
    """Return the tables' ``keys``, ``foreign_keys`` and ``overrides`` for ``load_with_inferred_schema``."""
    return (
        {table.name: table.key for table in tables},
        {
            table.name: {
                column: parent.name for column, parent in table.parents.items()
            }
            for table in tables
        },
        {table.name: declared_overrides(table) for table in tables},
    )


def validate_deliveries(
    store: TableStore, deliveries: Mapping[TableSpec, DataFrame]
) -> dict[str, StagedWrite]:
    """Validate the deliveries and write each table's valid and quarantined rows without committing them.

    Parent tables are validated first, so rejecting a row also rejects the rows that reference it. A parent that
    is not part of the delivery is read from the store. All other steps run concurrently across tables.
    """

    def stage_inputs(table: TableSpec) -> tuple[DataFrame, DataFrame]:
        records_df = _stage_typed_records(deliveries[table], table)
        key_counts_df = (
            records_df.where("fault IS NULL")
            .groupBy(table.key)
            .agg(count("*").alias("key_rows"))
        )
        return records_df, stage_for_join(
            key_counts_df.where("key_rows > 1"), "repeated-keys"
        )

    def read_parent(parent: TableSpec) -> DataFrame:
        return valid_dfs[parent] if parent in valid_dfs else store.read(parent.name)

    tables = sort_by_dependency(deliveries)
    valid_dfs = {}
    writes = {}
    for table, (records_df, duplicate_keys_df) in zip(
        tables, run_concurrently(store.spark, stage_inputs, tables)
    ):
        valid_dfs[table], rejected_df = _split_valid_and_rejected(
            records_df, duplicate_keys_df, table, read_parent
        )
        writes[table.name] = (
            partition_by_key_range(valid_dfs[table], table.key),
            KEY_RANGE,
        )
        writes[quarantine_name(table)] = rejected_df, None
    return dict(
        zip(
            writes,
            run_concurrently(
                store.spark, lambda write: store.write(*write), writes.values()
            ),
        )
    )


def _stage_typed_records(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast and stage the rows, so that the files are parsed once and key checks read only the key columns."""
    return stage(
        cast_cells(raw_df, table).withColumn(_RECORD_NO, monotonically_increasing_id()),
        "records",
    )


def _split_valid_and_rejected(
    records_df: DataFrame,
    duplicate_keys_df: DataFrame,
    table: TableSpec,
    read_parent: Callable[[TableSpec], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split the records into valid and rejected rows.

    A single pass flags rows that are invalid, orphaned or have a duplicate key, so only that small subset
    is compared. If the pass needs a shuffle, it shuffles only the key columns.
    """
    fk_check = build_foreign_key_check(records_df, table, read_parent)
    dimensions = [Dimension(duplicate_keys_df, [table.key]), *fk_check.dimensions]
    outcome = coalesce("fault", when(fk_check.is_orphan, ORPHAN).otherwise(LOADED))
    is_loaded = col("outcome") == LOADED
    has_duplicate_key = col("key_rows").isNotNull() & col("outcome").isin(
        LOADED, ORPHAN
    )

    def find_violations(df: DataFrame) -> DataFrame:
        classified_df = join_dimensions(
            df, *dimensions, spread_by=[_RECORD_NO]
        ).withColumn("outcome", outcome)
        return classified_df.where(~is_loaded | has_duplicate_key)

    if all(fits_broadcast(dimension.rows) for dimension in dimensions):
        flagged_df = find_violations(records_df)
    else:
        keys_df = records_df.select(table.key, *table.parents, "fault", _RECORD_NO)
        flagged_df = records_df.join(
            find_violations(keys_df).select(_RECORD_NO, "outcome", "key_rows"),
            _RECORD_NO,
        )
    staged_df = stage(
        flagged_df.select(
            *_table_columns(table), _RECORD_NO, "raw_record", "outcome", "key_rows"
        ),
        "set-aside",
    )

    resolved_df = _resolve_duplicate_keys(staged_df.where(has_duplicate_key), table)
    valid_df = records_df.join(staged_df.select(_RECORD_NO), _RECORD_NO, "left_anti")
    rejected_df = staged_df.where(~has_duplicate_key).withColumn(
        "n_rows", lit(1).cast("bigint")
    )
    return (
        valid_df.select(_table_columns(table)).union(
            resolved_df.where(is_loaded).select(_table_columns(table))
        ),
        rejected_df.unionByName(
            resolved_df.where(~is_loaded), allowMissingColumns=True
        ).drop(_RECORD_NO, "key_rows"),
    )


def _table_columns(table: TableSpec) -> list[Column]:
    return [named(name) for name in table.columns]


def _resolve_duplicate_keys(df: DataFrame, table: TableSpec) -> DataFrame:
    """Classify rows that share a key as duplicates or key conflicts.

    If all ``key_rows`` rows of a key are identical, one keeps its outcome and the rest are duplicates.
    """
    copies = col("copies")
    all_identical = copies == col("key_rows")

    def build_outcome(outcome: Column, n_rows: Column) -> Column:
        return struct(outcome.alias("outcome"), n_rows.cast("bigint").alias("n_rows"))

    dedup_outcomes = array(
        build_outcome(col("outcome"), lit(1)), build_outcome(lit(DUPLICATE), copies - 1)
    )
    outcomes = when(all_identical, dedup_outcomes).otherwise(
        array(build_outcome(lit(KEY_CONFLICT), copies))
    )
    distinct_df = df.groupBy(*_table_columns(table), "outcome", "key_rows").agg(
        count("*").alias("copies")
    )
    return distinct_df.select(*_table_columns(table), inline(outcomes))


def load_report(store: TableStore, tables: Sequence[TableSpec]) -> DataFrame:
    """Count delivered rows by table and outcome, using the stored tables and their quarantine tables."""
    zero_counts = [(table.name, outcome, 0) for table in tables for outcome in OUTCOMES]
    dfs = [
        create_literal_df(
            store.spark, zero_counts, "table_name string, outcome string, n_rows bigint"
        )
    ]
    for table in tables:
        name = lit(table.name).alias("table_name")
        dfs.append(
            store.read(table.name).select(
                name, lit(LOADED).alias("outcome"), lit(1).alias("n_rows")
            )
        )
        dfs.append(store.read(quarantine_name(table)).select(name, "outcome", "n_rows"))
    return (
        union_all(dfs)
        .groupBy("table_name", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


class StrictLoadResult(NamedTuple):
    """Row counts reported by ``load_strictly`` for one delivery."""

    rows_delivered: int
    faulty_rows: int


def load_strictly(
    store: TableStore, deliveries: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, StrictLoadResult]:
    """Overwrite all the tables atomically, unless any delivered row is invalid.

    The typed rows are staged and audited, and the tables are written only if the audit passes.
    Unlike in ``load_tables``, even an exact duplicate row fails validation.
    """
    typed_dfs = run_concurrently(
        store.spark,
        lambda table: _stage_typed_records(deliveries[table], table),
        deliveries,
    )
    records = dict(zip(deliveries, typed_dfs))

    def read_parent_keys(parent: TableSpec) -> DataFrame:
        return (
            (records[parent] if parent in records else store.read(parent.name))
            .select(parent.key)
            .distinct()
        )

    def audit_table(table: TableSpec) -> StrictLoadResult:
        # Every row with a duplicate key is invalid, so the other aggregates only matter for unique keys.
        key_stats_df = (
            records[table]
            .groupBy(table.key)
            .agg(
                count("*").alias("n_rows"),
                count("fault").alias("n_unusable"),
                *(F.min(column).alias(column) for column in table.parents),
            )
        )
        is_invalid = (col("n_rows") > 1) | (col("n_unusable") > 0) | col("is_orphan")
        flagged_df = with_orphan_flag(
            key_stats_df, table, read_parent_keys, spread_by=[table.key]
        )
        totals = flagged_df.select(
            F.sum("n_rows"), F.sum(when(is_invalid, col("n_rows")))
        ).first()
        return StrictLoadResult(*(total or 0 for total in totals))

    results = dict(
        zip(deliveries, run_concurrently(store.spark, audit_table, deliveries))
    )
    if not any(result.faulty_rows for result in results.values()):
        store_tables(store, records)
    return results


def upsert_delivery(
    store: TableStore, table: TableSpec, raw_df: DataFrame
) -> DataFrame:
    """Upsert the valid delivered rows into the stored table by primary key. No rows are deleted.

    Returns the merged table with each row's ``action``: inserted, updated, unchanged or kept.
    """
    base_version = store.latest()
    staged_writes = validate_deliveries(store, {table: raw_df})
    source_df = store.scan(staged_writes[table.name])
    old = col("old")
    new = col("new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = (
        store.read(table.name, table.schema)
        .select(table.key, struct(*table.columns).alias("old"))
        .join(
            source_df.select(table.key, struct(*table.columns).alias("new")),
            table.key,
            "full",
        )
        .select(coalesce(new, old).alias("merged"), action.alias("action"))
        .select("merged.*", "action")
    )
    merged_df = stage(merged_df, "merged")
    store.abandon(staged_writes[table.name])
    output_df = partition_by_key_range(merged_df.drop("action"), table.key)
    old_files = None
    if store.has(table.name) and store.layout(table.name).partition_by == KEY_RANGE:
        key_ranges = collect_key_ranges(
            merged_df.where("action IN ('inserted', 'updated')"), table.key
        )
        output_df = output_df.where(col(KEY_RANGE).isin(key_ranges))
        old_files = store.files(table.name, key_ranges)
    quarantine = {
        quarantine_name(table): FileSwap(staged_writes[quarantine_name(table)])
    }
    store.commit(
        {
            table.name: FileSwap(store.write(output_df, KEY_RANGE), old_files),
            **quarantine,
        },
        based_on=base_version,
    )
    return merged_df
