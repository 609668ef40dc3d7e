"""Consecutive row numbers within arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from wardlake.llm.corpus import temp_column_name

MIN_SALTS = 256
ROWS_PER_SALT = 1_000_000


def with_salted_row_number(
    df: DataFrame, group_col: str, row_key: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each non-null ``group_col`` value, in deterministic pseudorandom order.

    Each group is salted into buckets by a hash of ``row_key``. Rows are numbered per bucket, then offset by the
    total size of the preceding buckets. ``df`` is scanned three times, so it should be read directly from files.
    """
    n_salts = max(MIN_SALTS, df.count() // ROWS_PER_SALT)
    salt_col = temp_column_name()
    size_col = temp_column_name()
    offset_col = temp_column_name()
    salted = df.withColumn(salt_col, pmod(xxhash64(row_key), lit(n_salts)))
    running_total = F.sum(size_col).over(
        Window.partitionBy(group_col).orderBy(salt_col)
    )
    bucket_sizes = salted.groupBy(group_col, salt_col).agg(count("*").alias(size_col))
    offsets = bucket_sizes.select(
        group_col, salt_col, (running_total - col(size_col)).alias(offset_col)
    )
    local_index = (
        row_number().over(Window.partitionBy(group_col, salt_col).orderBy(row_key)) - 1
    )
    return (
        salted.join(offsets, [group_col, salt_col])
        .withColumn(output_col, col(offset_col) + local_index)
        .drop(salt_col, offset_col)
    )
