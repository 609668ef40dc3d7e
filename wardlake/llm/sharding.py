"""Assign documents to shards balanced by byte size, token count and row count.

Documents with identical text form a group and are co-located in one shard. Groups are assigned largest first, each
to the shard whose remaining capacity has the highest dot product with the group's demand (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011). Bytes have the highest weight, so they are balanced most evenly.

For parallelism, groups are split into tiers of similar demand, and each tier is hash-partitioned into buckets (the
``lane`` column). Each bucket is packed independently into its proportional share of every shard's remaining
capacity. Tiers of smaller groups correct the imbalance left by tiers of larger ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wardlake.llm.corpus import (
    KEY_COLUMNS,
    doc_id,
    prepare_join_side,
    select_key_and_text,
    text_or_empty,
)
from wardlake.llm.ranks import with_salted_row_number
from wardlake.llm.workers import ship_library
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import stage, union_all

ROW_OVERHEAD_BYTES = 16
BYTES_WEIGHT = 32
LANE_GROUPS_PER_SHARD = 100
TIER_RATIO = 16.0
PARTS_PER_SHARD = 4

_DEMAND_COLUMNS = ("size", "n_tokens", "n_rows")
_GROUP_KEY = ("text_hash", "part")
_PLACEMENT_SCHEMA = "text_hash bigint, part bigint, size bigint, n_tokens bigint, n_rows bigint, shard int"


def assign_shards(
    documents: DataFrame, n_shards: int, token_count: Column
) -> DataFrame:
    """Build a manifest of each input row's key, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    A null ``token_count`` is treated as 0. ``size`` is the text's UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``.
    ``slot`` is the zero-based position within a shard; duplicate rows each get their own. Ties go to the lowest
    shard id. A group is split by document id if it has more rows than there are shards and exceeds a shard's byte
    capacity. Individual texts are never split, and null texts count as 0 bytes. Empty input returns an empty manifest.
    """
    text = text_or_empty()
    doc_sizes = documents.select(
        doc_id(),
        xxhash64(text).alias("text_hash"),
        (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        coalesce(token_count.cast("bigint"), lit(0)).alias("n_tokens"),
        crc32(text).alias("text_crc32"),
    )
    doc_sizes = _split_oversized_groups(stage(doc_sizes, "sizes"), n_shards)
    groups = (
        doc_sizes.withColumn("n_rows", lit(1))
        .groupBy(*_GROUP_KEY)
        .agg(*_sum_demand_columns())
    )
    assignments = _place_groups(stage(groups, "groups"), n_shards).select(
        *_GROUP_KEY, "shard"
    )
    assigned_docs = stage(
        join_dimensions(
            doc_sizes, Dimension(assignments, _GROUP_KEY), spread_by=["doc_id"]
        ),
        "placed",
    )
    manifest = with_salted_row_number(
        assigned_docs, "shard", struct(*KEY_COLUMNS), "slot"
    )
    return manifest.select(
        *KEY_COLUMNS, "size", "n_tokens", "text_crc32", "shard", "slot"
    )


def write_shards(documents: DataFrame, manifest: DataFrame, output_path: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    texts = (
        select_key_and_text(documents).dropDuplicates(list(KEY_COLUMNS)).alias("texts")
    )
    assignments = prepare_join_side(
        stage(manifest.select(*KEY_COLUMNS, "shard", "slot"), "places").alias("places")
    )
    joined = texts.join(
        assignments,
        [
            col(f"texts.{name}").eqNullSafe(col(f"places.{name}"))
            for name in KEY_COLUMNS
        ],
    )
    output = joined.select("texts.doc_id", "text", "shard", "slot")
    output = output.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    output.write.partitionBy("shard").parquet(output_path)


def place_by_dot_product(demands: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Greedily assign each demand vector to a shard, in input order, and return the shard ids.

    ``room`` holds each shard's remaining capacity. Both arrays are normalised by shard capacity, with bytes in the
    first column. Remaining token and row capacity is clamped at zero for scoring, so a shard where one large group
    has exhausted either still receives its share of the bytes.
    """
    room = room.copy()
    shard_ids = np.empty(len(demands), np.int32)
    lower_bounds = np.array([-np.inf, 0, 0])
    for i, (demand, weighted_demand) in enumerate(
        zip(demands, demands * [BYTES_WEIGHT, 1, 1])
    ):
        shard = (np.maximum(room, lower_bounds) @ weighted_demand).argmax()
        room[shard] -= demand
        shard_ids[i] = shard
    return shard_ids


def _sum_demand_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _DEMAND_COLUMNS]


def _split_oversized_groups(doc_sizes: DataFrame, n_shards: int) -> DataFrame:
    """Add a ``part`` salt that is 0 except in oversized groups. There are fewer such groups than shards."""
    capacity = (doc_sizes.agg(F.sum("size")).first()[0] or 1) / n_shards
    oversized = (
        doc_sizes.groupBy("text_hash")
        .agg(
            (F.sum("size") / capacity).alias("shards_needed"),
            F.count("*").alias("copies"),
        )
        .where((col("shards_needed") > 1) & (col("copies") > n_shards))
        .select(
            "text_hash", ceil(col("shards_needed") * PARTS_PER_SHARD).alias("parts")
        )
    )
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    return doc_sizes.join(
        broadcast(stage(oversized, "oversized")), "text_hash", "left"
    ).withColumn("part", salt)


def _place_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    n_groups, *totals = groups.agg(F.count("*"), *_sum_demand_columns()).first()
    if not n_groups:
        return groups.withColumn("shard", lit(0))
    totals = np.maximum(totals, 1.0)
    ratio_to_mean = greatest(
        *(
            col(name) * float(n_groups / total)
            for name, total in zip(_DEMAND_COLUMNS, totals)
        )
    )
    groups = groups.withColumn(
        "tier", floor(log(TIER_RATIO, greatest(ratio_to_mean, lit(1.0))))
    )
    tier_stats = (
        groups.groupBy("tier").agg(F.count("*"), *_sum_demand_columns()).collect()
    )

    capacity = totals / n_shards
    remaining = np.ones((n_shards, len(_DEMAND_COLUMNS)))
    assignments = []
    for tier, count, *demand in sorted(tier_stats, reverse=True):
        n_buckets = math.ceil(count / (LANE_GROUPS_PER_SHARD * n_shards))
        remaining_per_demand = remaining / np.maximum(demand, 1)
        tier_assignments = _place_tier(
            groups.where(col("tier") == tier), n_buckets, capacity, remaining_per_demand
        )
        assignments.append(stage(tier_assignments, "tier"))
        for shard, *load in (
            assignments[-1].groupBy("shard").agg(*_sum_demand_columns()).collect()
        ):
            remaining[shard] -= load / capacity
    return union_all(assignments)


def _place_tier(
    groups: DataFrame,
    n_buckets: int,
    capacity: np.ndarray,
    remaining_per_demand: np.ndarray,
) -> DataFrame:
    def pack_bucket(bucket: pa.Table) -> pa.Table:
        sort_keys = [
            ("size", "descending"),
            *((name, "ascending") for name in _GROUP_KEY),
        ]
        bucket = bucket.select([*_GROUP_KEY, *_DEMAND_COLUMNS]).sort_by(sort_keys)
        demands = np.column_stack([bucket[name].to_numpy() for name in _DEMAND_COLUMNS])
        shard_ids = place_by_dot_product(
            demands / capacity, remaining_per_demand * demands.sum(axis=0)
        )
        return bucket.append_column("shard", pa.array(shard_ids))

    ship_library(groups.sparkSession)
    bucketed = groups.withColumn("lane", pmod(xxhash64(*_GROUP_KEY), lit(n_buckets)))
    return bucketed.groupBy("lane").applyInArrow(pack_bucket, _PLACEMENT_SCHEMA)
