"""Table profiling: row counts, key ranges and value distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, zeroifnull

from wardlake.functions.values import is_finite
from wardlake.spec import TableSpec

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_key_range(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row with the table's row count, minimum and maximum key, and next available key."""
    return df.select(
        lit(table.name).alias("table_name"),
        lit(table.key).alias("key_column"),
        count("*").alias("n_rows"),
        F.min(table.key).alias("min_key"),
        F.max(table.key).alias("max_key"),
        (zeroifnull(F.max(table.key)) + 1).alias("next_key"),
    )


def value_counts(df: DataFrame, table: TableSpec, column: str) -> DataFrame:
    """Count rows per distinct value of a column. Values are cast to string, and nulls form their own group."""
    counts_df = df.groupBy(column).count()
    return counts_df.select(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        col(column).cast("string").alias("group_value"),
        col("count").alias("n_rows"),
    )


def quantile_columns(column: str, **probabilities: float) -> list[Column]:
    """Build aggregate expressions that approximate the named quantiles from one mergeable sketch per group."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the count, minimum, maximum, median and central 95% interval of each group's finite values."""
    return (
        df.where(is_finite(col(column)))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            F.min(column).alias("min_value"),
            *quantile_columns(column, p025=0.025, p50=0.5, p975=0.975),
            F.max(column).alias("max_value"),
        )
    )
