"""Primary key and foreign key checks for typed tables and CSV deliveries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from wardlake.functions.cells import is_missing, parse_cell
from wardlake.functions.values import any_of
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import fits_broadcast, stage_for_join, union_all
from wardlake.spec import TableSpec


class ForeignKeyCheck(NamedTuple):
    """The ``dimensions`` to join, and an ``is_orphan`` condition that flags non-null foreign keys with no parent."""

    dimensions: list[Dimension]
    is_orphan: Column


def build_foreign_key_check(
    df: DataFrame, table: TableSpec, get_parent_df: Callable[[TableSpec], DataFrame]
) -> ForeignKeyCheck:
    """Build a check for orphan rows in ``df``. Each parent table's keys must be unique.

    A parent too large to broadcast is anti-joined with only the foreign key column. Full rows are then joined
    to just the unmatched ids, which avoids shuffling them unless there are many unmatched ids.
    """
    dimensions, orphan_conditions = [], []
    for column, parent in table.parents.items():
        lookup_ids = get_parent_df(parent).select(col(parent.key).alias(column))
        match_flag = f"_listed_{column}"
        if fits_broadcast(lookup_ids):
            orphan_conditions.append(col(column).isNotNull() & col(match_flag).isNull())
        else:
            lookup_ids = stage_for_join(
                _find_unmatched_ids(df, lookup_ids, column).select(column),
                "unknown-ids",
            )
            orphan_conditions.append(col(match_flag).isNotNull())
        dimensions.append(
            Dimension(lookup_ids.withColumn(match_flag, lit(True)), [column])
        )
    return ForeignKeyCheck(dimensions, any_of(orphan_conditions))


def with_orphan_flag(
    df: DataFrame,
    table: TableSpec,
    get_parent_df: Callable[[TableSpec], DataFrame],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add an ``is_orphan`` column using ``build_foreign_key_check``."""
    check = build_foreign_key_check(df, table, get_parent_df)
    joined_df = join_dimensions(df, *check.dimensions, spread_by=spread_by)
    return joined_df.select(*df.columns, check.is_orphan.alias("is_orphan"))


def _find_unmatched_ids(df: DataFrame, parent_ids: DataFrame, column: str) -> DataFrame:
    """Return ids in ``column`` missing from ``parent_ids``, with their ``count``. Pre-aggregates to avoid join skew."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .count()
        .join(parent_ids, column, "left_anti")
    )


def find_missing_parents(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """For each foreign key, return the ids with no matching parent and the number of rows referencing each."""
    return union_all(
        _find_unmatched_ids(
            df, tables[parent].select(col(parent.key).alias(column)).distinct(), column
        ).select(
            lit(table.name).alias("child_table"),
            lit(column).alias("fk_column"),
            col(column).alias("missing_id"),
            col("count").alias("n_rows"),
        )
        for table, df in tables.items()
        for column, parent in table.parents.items()
    )


def primary_key_report(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return a one-row report counting a typed table's null-key rows and duplicated primary keys."""
    key, count = col(table.key), col("count")
    key_counts = df.groupBy(key).count()
    return key_counts.select(
        lit(table.name).alias("table_name"),
        zeroifnull(F.sum(count)).alias("n_rows"),
        zeroifnull(F.sum(when(key.isNull(), count))).alias("null_keys"),
        count_if(key.isNotNull() & (count > 1)).alias("repeated_keys"),
    ).withColumn("passed", expr("null_keys + repeated_keys = 0"))


def find_primary_key_violations(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Find missing, unparseable and duplicate primary keys in a CSV delivery.

    ``n_variants`` counts the distinct rows per key, so 1 means exact duplicates. Violations are detected
    from the key column alone, and only the rows with those keys are compared.
    """
    raw_key = col(table.key)
    parsed_key = parse_cell(raw_key, table.schema[table.key].dataType)
    keyed_df = raw_df.select(
        when(is_missing(raw_key), "null_key")
        .when(parsed_key.isNull(), "bad_key")
        .otherwise("repeated_key")
        .alias("problem"),
        coalesce(parsed_key.cast("string"), raw_key, lit("")).alias("key_text"),
        array(
            *(parse_cell(col(name), StringType()) for name in table.value_columns)
        ).alias("variant"),
    )
    violations = (
        keyed_df.groupBy("problem", "key_text")
        .agg(F.count("*").alias("n_rows"))
        .where((col("problem") != "repeated_key") | (col("n_rows") > 1))
    )
    violations = stage_for_join(violations, "offending-keys")
    # Exact duplicates cannot be distinguished by content, so salt the join with the input partition id.
    salted_df = keyed_df.withColumn("task", spark_partition_id())
    return (
        join_dimensions(
            salted_df,
            Dimension(violations, ["problem", "key_text"], "inner"),
            spread_by=["variant", "task"],
        )
        .groupBy("problem", "key_text", "n_rows")
        .agg(count_distinct("variant").alias("n_variants"))
        .select(lit(table.name).alias("table_name"), "*")
        .withColumn("key_text", nullif(col("key_text"), lit("")))
    )
