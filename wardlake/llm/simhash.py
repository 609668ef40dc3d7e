"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then bucketed so that every
near-duplicate pair shares a bucket, and each task searches its buckets with a ``GrayIndex``. Tasks emit one edge per
connected fingerprint rather than all pairs, and a connected components pass merges the edges from all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardlake.llm.corpus import (
    KEY_COLUMNS,
    deduplicate_kept_documents,
    select_key_and_text,
)
from wardlake.llm.gray_index import GrayIndex
from wardlake.llm.workers import map_blocks, map_tuples
from wardlake.operators.components import connected_components
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import has_rows, stage, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Larger buckets are split further without losing any matches.
MAX_BUCKET_ROWS = 1 << 19
_ROWS_PER_INDEX_BATCH = 1 << 16
_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words is treated as
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the key columns and SimHash ``fingerprint`` for every row."""
    return map_tuples(
        select_key_and_text(documents).withColumn("text", col("text").cast("binary")),
        lambda rows: ((*key, simhash(text, shingle_words)) for *key, text in rows),
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0. The document with the smallest id in each component is marked ``kept``; null ids sort last and the
    text hash breaks ties. Rows with the same id and text are deduplicated and counted in ``n_rows``.
    Long texts are not truncated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return cluster_fingerprints(fingerprints(documents, shingle_words), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, preserving all columns."""
    return deduplicate_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Cluster rows with precomputed fingerprints. See ``find_near_duplicates`` for the output."""
    if max_bucket_rows < 2**max_distance:
        raise ValueError(
            f"Buckets of up to {2**max_distance} fingerprints cannot be divided"
        )
    df = stage(
        df.groupBy(*KEY_COLUMNS, "fingerprint").agg(count("*").alias("n_rows")),
        "fingerprints",
    )
    buckets = _build_candidate_buckets(
        df.select("fingerprint").distinct(), max_distance, max_bucket_rows
    )
    components = connected_components(
        stage(_build_edges(buckets, max_distance), "links")
    ).toDF("fingerprint", "root")
    clustered = join_dimensions(
        df, Dimension(components, ["fingerprint"]), spread_by=KEY_COLUMNS
    )
    clustered = stage(
        clustered.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *KEY_COLUMNS)
    representatives = clustered.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return join_dimensions(
        clustered, Dimension(representatives, ["root"]), spread_by=KEY_COLUMNS
    ).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
        "text_hash",
        "n_rows",
    )


def _build_candidate_buckets(
    unique_fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets so that every near-duplicate pair shares at least one.

    The bits are split into ``max_distance + 1`` bands, so near duplicates must match exactly on at least one band.
    Oversized buckets are split again in the same way, using only the bits that vary within the bucket.
    """
    n_bands, final_buckets = max_distance + 1, []
    band_masks = np.array(
        [sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)],
        np.uint64,
    )
    pending = unique_fingerprints.withColumns(
        {"bucket": lit(0), "masks": lit(band_masks.view(np.int64))}
    )
    while True:
        band_value = col("fingerprint").bitwiseAND(col("mask"))
        exploded = pending.withColumn("mask", explode("masks"))
        buckets = stage(
            exploded.select(
                xxhash64("bucket", "mask", band_value).alias("bucket"), "fingerprint"
            ),
            "buckets",
        )
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        bucket_stats = buckets.groupBy("bucket").agg(
            varying_bits, count("*").alias("size")
        )
        masks = _split_bit_mask(col("varying"), n_bands).alias("masks")
        oversized = stage(
            bucket_stats.where(col("size") > max_bucket_rows).select("bucket", masks),
            "crowded",
        )
        if not has_rows(oversized):
            return union_all([*final_buckets, buckets])
        joined = join_dimensions(
            buckets, Dimension(oversized, ["bucket"]), spread_by=["fingerprint"]
        )
        final_buckets.append(joined.where("masks IS NULL").drop("masks"))
        pending = joined.where("masks IS NOT NULL")


def _split_bit_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` masks."""
    single_bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_band_mask, range(n_bands)))


def _build_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return (``high``, ``low``) edges with the same connected components as the full set of near-duplicate pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, batch_fingerprints in _batch_by_bucket(batches):
            index = GrayIndex(batch_fingerprints.view(np.uint64), bucket_ids)
            vertices = index.fingerprints.view(np.int64)
            edges = np.stack([vertices, vertices[index.components(max_distance)]])
            edges = edges[:, edges[0] != edges[1]]
            yield pa.record_batch({"high": edges.max(axis=0), "low": edges.min(axis=0)})

    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return map_blocks(sorted_buckets, find_edges, "high bigint, low bigint").distinct()


def _batch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket so that small buckets share an index and no bucket is split across batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(pending[0], pending[0, -1])
        if last_bucket_start >= _ROWS_PER_INDEX_BATCH:
            yield pending[:, :last_bucket_start]
            pending = pending[:, last_bucket_start:]
    if pending.size:
        yield pending
