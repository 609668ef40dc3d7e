"""Bulk inserts, updates and deletes on the source tables, independent of the transaction's storage backend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from wardlake.functions.values import any_of
from wardlake.operators.capture import change_primary_key, diff_versions, to_row_changes
from wardlake.operators.constraints import with_orphan_flag
from wardlake.operators.envelopes import DELETE, UPDATE
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.operators.ordered import number_rows
from wardlake.operators.profiling import compute_key_range
from wardlake.operators.transactions import StoreTransaction, Transaction
from wardlake.runtime import run_concurrently, stage
from wardlake.sources.logs import MessageLog
from wardlake.sources.store import TableStore
from wardlake.spec import TableSpec, sort_by_dependency


def assign_keys(
    transaction: Transaction, table: TableSpec, df: DataFrame, order_by: str
) -> DataFrame:
    """Assign consecutive primary keys after the table's current maximum, ordered by the unique column ``order_by``."""
    return number_rows(
        df,
        order_by,
        table.key,
        first=compute_key_range(transaction.read(table), table).first().next_key,
    )


def insert_rows(
    transaction: Transaction, table: TableSpec, df: DataFrame, order_by: str
) -> DataFrame:
    """Insert the rows whose parents exist, assigning consecutive keys ordered by the unique column ``order_by``.

    Returns all input rows with an ``accepted`` flag. Rejected rows have a null key.
    """
    is_rejected = col("is_orphan") | any_of(
        col(column).isNull() for column in table.parents
    )
    flagged_df = with_orphan_flag(df, table, transaction.read, spread_by=[order_by])
    checked_df = stage(
        flagged_df.select(*df.columns, (~is_rejected).alias("accepted")), "requests"
    )
    inserted_df = transaction.commit_inserts(
        table, assign_keys(transaction, table, checked_df.where("accepted"), order_by)
    )
    result_df = inserted_df.unionByName(
        checked_df.where("NOT accepted"), allowMissingColumns=True
    )
    return result_df.select(order_by, "accepted", *table.columns)


def update_rows(
    transaction: Transaction,
    table: TableSpec,
    df: DataFrame,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` to the table rows in ``df``, then commit and return the row changes.

    Raises ``ValueError`` without committing if an assigned foreign key references a missing parent.
    """
    changes_df = stage(build_update_changes(df, table, assignments), "updates")
    if foreign_keys := {
        column: parent
        for column, parent in table.parents.items()
        if column in assignments
    }:
        updated_df = changes_df.select("after.*")
        fk_spec = replace(table, parents=foreign_keys)
        if (
            not with_orphan_flag(updated_df, fk_spec, transaction.read, [table.key])
            .where("is_orphan")
            .isEmpty()
        ):
            raise ValueError(
                f"The new {' or '.join(foreign_keys)} of some row in {table.name} does not exist"
            )
    transaction.commit({table: changes_df})
    return changes_df


def build_update_changes(
    df: DataFrame, table: TableSpec, assignments: Mapping[str, Column], *extra_cols: str
) -> DataFrame:
    """Build the row changes for applying ``assignments`` to ``df``, passing through ``extra_cols``."""
    if invalid_columns := set(assignments) - set(table.value_columns):
        raise ValueError(
            f"Cannot assign to {', '.join(sorted(invalid_columns))} in {table.name}"
        )
    after = [
        (
            assignments[field.name].cast(field.dataType).alias(field.name)
            if field.name in assignments
            else field.name
        )
        for field in table.schema
    ]
    before = struct(*table.columns).alias("before")
    return df.select(
        lit(UPDATE).alias("op"), before, struct(*after).alias("after"), *extra_cols
    )


def cascade_deletes(
    transaction: Transaction,
    tables: Sequence[TableSpec],
    root: TableSpec,
    condition: Column,
) -> dict[TableSpec, DataFrame]:
    """Build the row changes that delete the matching rows of ``root`` and all dependent rows.

    ``via`` names the row's first foreign key that references a deleted row. It is null for rows of ``root``.
    """

    def stage_deletes(df: DataFrame, table: TableSpec) -> DataFrame:
        return stage(to_row_changes(df, table, DELETE, "via"), "deletes")

    matching_df = (
        transaction.read(root)
        .where(condition)
        .withColumn("via", lit(None).cast("string"))
    )
    deletes = {root: stage_deletes(matching_df, root)}
    for table in sort_by_dependency(tables):
        foreign_keys = {
            column: parent
            for column, parent in table.parents.items()
            if parent in deletes
        }
        if not foreign_keys:
            continue
        deleted_parents = [
            Dimension(
                deletes[parent].select(
                    change_primary_key(parent).alias(column),
                    lit(column).alias(f"via_{column}"),
                ),
                [column],
            )
            for column, parent in foreign_keys.items()
        ]
        joined_df = join_dimensions(
            transaction.read(table), *deleted_parents, spread_by=[table.key]
        )
        joined_df = joined_df.withColumn(
            "via", coalesce(*(f"via_{column}" for column in foreign_keys))
        )
        deletes[table] = stage_deletes(joined_df.where(col("via").isNotNull()), table)
    return deletes


def mirror_tables(
    store: TableStore,
    log: MessageLog,
    sources: Mapping[TableSpec, DataFrame],
    position: int | None = None,
) -> dict[TableSpec, DataFrame]:
    """Sync the stored tables with ``sources``, then publish and return the resulting row changes.

    Run on a schedule, this provides snapshot-based CDC without access to the database's transaction log.
    A row that changes twice between runs produces a single event.
    """
    store.create_absent({table.name: table.schema for table in sources})
    transaction = StoreTransaction(store, log, position)

    def compute_changes(table: TableSpec) -> DataFrame:
        return stage(
            diff_versions(transaction.read(table), sources[table], table), "differences"
        )

    changes = dict(
        zip(sources, run_concurrently(store.spark, compute_changes, sources))
    )
    transaction.commit(changes)
    return changes
