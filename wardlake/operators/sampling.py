"""Reproducible random sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from wardlake.operators.ordered import number_rows
from wardlake.runtime import stage

# Larger samples are numbered in slices instead of being ranked in a single task.
MAX_ROWS_RANKED_AT_ONCE = 10_000


def sample_exact(df: DataFrame, key: str, size: int, seed: int | str) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer, adding ``draw`` and ``n_eligible``.

    The rows with the lowest hash of seed and key are selected, so the sample is uniform and independent of
    row order and partitioning. Hashes too high to be selected are filtered out before any shuffle (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", 2013), which leaves little more than the
    sample itself to be ranked.
    """
    n_eligible = df.count()
    candidates_df = df.withColumn("_ticket", xxhash64(lit(str(seed)), key))

    # With this oversampling margin, the probability that fewer than ``size`` rows pass the filter is below 1e-20.
    fraction = (size + 10 * math.sqrt(size) + 100) / max(n_eligible, 1)
    if fraction < 1:
        candidates_df = candidates_df.where(
            col("_ticket") < int((fraction - 0.5) * 2**64)
        )

    if size <= MAX_ROWS_RANKED_AT_ONCE:
        sample_df = _take_lowest_hashes(candidates_df, size)
    else:
        sample_df = number_rows(
            stage(candidates_df, "candidates"), "_ticket", "draw"
        ).where(col("draw") <= size)
    return sample_df.select(
        col("draw").cast("int"),
        *df.columns,
        lit(n_eligible).cast("bigint").alias("n_eligible"),
    )


def _take_lowest_hashes(candidates_df: DataFrame, size: int) -> DataFrame:
    sorted_rows = sort_array(collect_list(struct("_ticket", struct("*").alias("row"))))
    ranked_df = (
        candidates_df.orderBy("_ticket")
        .limit(size)
        .select(posexplode(sorted_rows).alias("place", "drawn"))
    )
    return ranked_df.select((col("place") + 1).alias("draw"), "drawn.row.*")
