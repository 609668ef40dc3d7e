"""Key range partitioning and pruning, so updates and lookups scan only a small part of a large table."""

from __future__ import annotations

import heapq
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, zeroifnull

# Partition column for tables that are updated by key. The library's readers drop it.
KEY_RANGE = "key_range"

# Each range covers 2 ** RANGE_BITS consecutive keys. Range numbers wrap to cap the partition count for sparse keys.
RANGE_BITS = 18
MAX_RANGES = 1 << 16
MAX_INTERVALS = 512


def range_number(key: str, range_bits: int | None = None) -> Column:
    range_index = shiftright(zeroifnull(key).cast("bigint"), range_bits or RANGE_BITS)
    return pmod(range_index, lit(MAX_RANGES)).cast("int")


def partition_by_key_range(df: DataFrame, key: str) -> DataFrame:
    """Add ``KEY_RANGE``, rebalance by it and sort within partitions so that output files are ordered by key."""
    with_range_df = df.withColumn(KEY_RANGE, range_number(key))
    return with_range_df.hint("rebalance", KEY_RANGE).sortWithinPartitions(
        KEY_RANGE, key
    )


def collect_key_ranges(
    df: DataFrame, key: str, range_bits: int | None = None
) -> list[str]:
    """Return the distinct partition values for the keys in ``df`` (at most ``MAX_RANGES``)."""
    return [
        str(range_id)
        for (range_id,) in df.select(range_number(key, range_bits)).distinct().collect()
    ]


def build_key_pruning_filter(df: DataFrame, key: str, block_bits: int = 12) -> Column:
    """Build a pushdown predicate covering all non-null keys in ``df``, for index lookups or data skipping.

    The predicate combines at most ``MAX_INTERVALS`` intervals, excluding the widest gaps between keys. Gaps smaller
    than a block of ``2 ** block_bits`` keys are not worth skipping.
    """
    for bits in (block_bits, 32, 48):
        keys_by_block = (
            df.select(key).dropna().groupBy(shiftright(col(key).cast("bigint"), bits))
        )
        if (
            len(
                block_bounds := keys_by_block.agg(F.min(key), F.max(key)).take(
                    MAX_RANGES + 1
                )
            )
            <= MAX_RANGES
        ):
            break
    if not block_bounds:
        return lit(False)
    _, min_keys, max_keys = zip(*sorted(block_bounds))
    gaps = [
        (high, low)
        for high, low in zip(max_keys, min_keys[1:])
        if low - high > 1 << block_bits
    ]
    widest_gaps = sorted(
        heapq.nlargest(MAX_INTERVALS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    boundaries = [min_keys[0], *itertools.chain(*widest_gaps), max_keys[-1]]
    intervals = zip(boundaries[::2], boundaries[1::2])
    return expr(
        " OR ".join(
            f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in intervals
        )
    )
