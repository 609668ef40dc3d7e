"""Skew-resistant joins for data in which one join key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.ordered import OrderedGroups, preceding
from wardlake.runtime import run_concurrently, fits_broadcast, task_slots

# Keys with at least this fraction of the rows are salted; adaptive query execution handles milder skew.
HOT_KEY_FRACTION = 0.01
MAX_SALTS = 4096
GRID_SALTS = 64

# Fraction of rows sampled to detect hot keys. Affects only load balancing, never the join result.
HOT_SAMPLE = 0.01

# Column holding the number of tiles a key's rows are split into. A task holds one tile in memory at a time.
TILES = "_tiles"
MAX_TILE_ROWS = 100_000


class Dimension(NamedTuple):
    """The side of a join that has at most one row per key."""

    rows: DataFrame
    on: Sequence[str]
    how: str = "left"


class Salting(NamedTuple):
    """Splits each key whose ``xxhash64`` is in ``hot_hashes`` into ``salts`` salted join keys."""

    hot_hashes: list[int]
    salts: int

    def one(self, key: Sequence[str], spread_by: Sequence[str]) -> Column:
        """Return the salt for a row on the skewed side of the join."""
        return when(
            self._is_hot(key), pmod(F.hash(*spread_by), lit(self.salts))
        ).otherwise(0)

    def every(self, key: Sequence[str]) -> Column:
        """Replicate a row on the other side of the join once per salt of its key."""
        return explode(
            sequence(lit(0), when(self._is_hot(key), self.salts - 1).otherwise(0))
        )

    def _is_hot(self, key: Sequence[str]) -> Column:
        return xxhash64(*key).isin(self.hot_hashes)


def join_dimensions(
    df: DataFrame, *dimensions: Dimension, spread_by: Sequence[str]
) -> DataFrame:
    """Join ``df`` to each dimension in turn, handling skewed join keys.

    A dimension within the session's broadcast threshold is broadcast. For the others, a frequent-items
    sketch of a sample finds the hot keys. Their rows are salted by a hash of ``spread_by``, which
    should uniquely identify a row, and only the dimension rows of hot keys are replicated to every salt.
    """
    broadcast_flags = [fits_broadcast(dimension.rows) for dimension in dimensions]
    hot_hashes = _find_hot_key_hashes(
        df,
        [
            tuple(dimension.on)
            for dimension, is_small in zip(dimensions, broadcast_flags)
            if not is_small
        ],
    )
    for dimension, is_small in zip(dimensions, broadcast_flags):
        if is_small:
            df = df.join(broadcast(dimension.rows), list(dimension.on), dimension.how)
        else:
            df = _salted_join(df, dimension, hot_hashes[tuple(dimension.on)], spread_by)
    return df


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join. The ID columns distinguish rows that share a join key.

    Each side's hot keys are salted, so a key that is hot on both sides is distributed across a grid of tasks.
    """
    key = tuple(on)
    hot_hashes = run_concurrently(
        left.sparkSession,
        lambda side: _find_hot_key_hashes(side, [key])[key],
        [left, right],
    )
    left_salting, right_salting = (Salting(hashes, GRID_SALTS) for hashes in hot_hashes)
    left = left.withColumn("_left", left_salting.one(on, [left_id])).withColumn(
        "_right", right_salting.every(on)
    )
    right = right.withColumn("_right", right_salting.one(on, [right_id])).withColumn(
        "_left", left_salting.every(on)
    )
    return left.join(right, [*on, "_left", "_right"]).drop("_left", "_right")


def compute_tile_counts(key_counts: DataFrame) -> DataFrame:
    """Convert each key's row ``count`` to a tile count (``TILES``) for a self-join with ``join_tiles``.

    Joining two tiles yields at most about a quarter of one task's row pairs. The tile count therefore scales with
    a key's fraction of all pairs rather than with table size, until a tile would exceed ``MAX_TILE_ROWS``.
    """
    n_pairs = key_counts.agg(F.sum(F.pow("count", 2))).first()[0] or 0
    rows_per_tile = math.sqrt(n_pairs / (4 * task_slots(key_counts.sparkSession)))
    n_tiles = ceil(col("count") / min(max(rows_per_tile, 1), MAX_TILE_ROWS))
    return key_counts.withColumn(TILES, n_tiles.cast("int")).drop("count")


def join_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform an inner join balanced by output size rather than input size. Both sides need each key's ``TILES``.

    Each row is assigned to one tile by a hash of its ID and replicated for every tile of the other side.
    """
    join_keys = [*on, "_left", "_right"]
    n_partitions = task_slots(left.sparkSession)

    def partition_by_tile(
        df: DataFrame, row_id: str, tile_column: str, other_tile_column: str
    ) -> DataFrame:
        tiled = df.withColumn(tile_column, pmod(F.hash(row_id), TILES))
        replicated = tiled.withColumn(
            other_tile_column, explode(sequence(lit(0), col(TILES) - 1))
        )
        # A few input rows can produce many output rows, so partitions must not be coalesced by size.
        return replicated.drop(TILES).repartition(n_partitions, *join_keys)

    left = partition_by_tile(left, left_id, "_left", "_right")
    right = partition_by_tile(right, right_id, "_right", "_left")
    return left.join(right.hint("merge"), join_keys).drop("_left", "_right")


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], list[int]]:
    """Return up to ``1 / HOT_KEY_FRACTION`` hashes of hot values per join key. May include false positives."""
    if not keys:
        return {}
    hashes = df.select(
        [xxhash64(*key).alias(f"key_{index}") for index, key in enumerate(keys)]
    )
    return dict(
        zip(
            keys,
            hashes.sample(fraction=HOT_SAMPLE, seed=0)
            .freqItems(hashes.columns, HOT_KEY_FRACTION)
            .first(),
        )
    )


def _salted_join(
    df: DataFrame, dimension: Dimension, hot_hashes: list[int], spread_by: Sequence[str]
) -> DataFrame:
    salting = Salting(hot_hashes, min(4 * task_slots(df.sparkSession), MAX_SALTS))
    salted = df.withColumn("_salt", salting.one(dimension.on, spread_by))
    replicated = dimension.rows.withColumn("_salt", salting.every(dimension.on))
    return salted.join(replicated, [*dimension.on, "_salt"], dimension.how).drop(
        "_salt"
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, position: str, row_id: str
) -> DataFrame:
    """Add ``version``: the latest row of ``versions`` with the same key, at or before each row's position.

    Both sides are merged into one ordered stream per key, so the work is linear even for a key with many
    rows and many versions. ``row_id`` breaks ties between rows with the same key and position, and
    ``versions`` must have one row per non-null key and position.
    """
    timeline = versions.select(
        key, position, lit(False).alias("_is_row"), struct("*").alias("_version")
    )
    timeline = timeline.unionByName(
        df.withColumn("_is_row", lit(True)), allowMissingColumns=True
    )
    groups = OrderedGroups.of(timeline, [key], [position, "_is_row", row_id])
    return (
        groups.scan(version=preceding(col("_version")))
        .rows.where("_is_row")
        .select(*df.columns, "version")
    )
