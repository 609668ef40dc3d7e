"""Tests for sharding: balanced bytes, tokens and rows, co-located duplicates and contiguous slots."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    sort_array,
)

from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, create_edge_case_corpus
from tests.support import assert_same_rows, get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs, sharding
from wardlake.llm.sharding import assign_shards, place_by_dot_product, write_shards


def compute_shard_imbalance(manifest) -> np.ndarray:
    """Return the maximum relative deviation from the per-shard mean for bytes, tokens and rows."""
    loads = np.array(
        collect_sorted_tuples(
            manifest.groupBy("shard").agg(F.sum("size"), F.sum("n_tokens"), count("*"))
        )
    )[:, 1:]
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def assert_slots_are_contiguous(manifest):
    for _, slots in collect_sorted_tuples(
        manifest.groupBy("shard").agg(sort_array(collect_list("slot")))
    ):
        assert slots == list(range(len(slots)))


def test_assigns_demand_to_shard_with_best_matching_capacity():
    free_capacity = np.array([[0.5, 0.1, 0.9], [0.4, 0.9, 0.1], [0.05, 1.0, 1.0]])
    demands = np.array(
        [[0.1, 0.5, 0.0], [0.1, 0.0, 0.5], [0.001, 0.1, 0.1], [2.0, 0.0, 0.0]]
    )
    assert place_by_dot_product(demands, free_capacity).tolist() == [1, 0, 2, 0]


@pytest.mark.usefixtures("large_table_plans")
def test_balances_uncorrelated_dimensions_with_multiple_lanes_and_tiers(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 40)
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            str(doc_id) * min(3000, int(8 * rng.paretovariate(1.2))),
            rng.randrange(500),
        )
        for doc_id in range(4000)
    ]
    documents = create_corpus_df(
        spark, rows, "doc_id bigint, text string, tokens bigint"
    )
    manifest = assign_shards(documents, 8, col("tokens"))
    assert (compute_shard_imbalance(manifest) < [0.01, 0.08, 0.08]).all()
    assert_same_rows(
        manifest, assign_shards(documents.repartition(3), 8, col("tokens"))
    )


@pytest.mark.usefixtures("large_table_plans")
def test_splits_only_groups_exceeding_shard_capacity(spark):
    rows = [
        (doc_id, "hot" * 20 if doc_id % 3 == 0 else f"{doc_id // 6:060}")
        for doc_id in range(3000)
    ]
    manifest = assign_shards(create_corpus_df(spark, rows), 10, length("text"))
    group_stats_df = manifest.groupBy("text_hash").agg(
        count("*").alias("n"), count_distinct("shard").alias("shards")
    )
    assert collect_sorted_tuples(group_stats_df.where("shards > 1"), "n") == [(1000,)]
    assert compute_shard_imbalance(manifest).max() < 0.02
    assert_slots_are_contiguous(manifest)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    manifest = assign_shards(create_edge_case_corpus(spark), 3, length("text"))
    expected = [
        (doc_id, len(text_bytes) + 16, zlib.crc32(text_bytes))
        for doc_id, text in EDGE_CASE_ROWS
        for text_bytes in [(text or "").encode()]
    ]
    assert sorted(
        collect_sorted_tuples(manifest, "doc_id", "size", "text_crc32"), key=str
    ) == sorted(expected, key=str)
    write_shards(create_edge_case_corpus(spark), manifest, f"{tmp_path}/shards")
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_tuples(shards_df, "doc_id", "text") == collect_sorted_tuples(
        create_corpus_df(spark, EDGE_CASE_ROWS).fillna("")
    )
    assert_slots_are_contiguous(shards_df)
    assert assign_shards(create_corpus_df(spark, []), 3, lit(1)).count() == 0


def test_job_balances_shards_and_colocates_duplicates(spark):
    manifest = jobs.balanced_shards(spark, get_sample_data_dir("sf0.1"))
    assert (compute_shard_imbalance(manifest) < [0.01, 0.03, 0.03]).all()
    assert (
        manifest.groupBy("text_crc32", "size")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1")
        .isEmpty()
    )
    assert_slots_are_contiguous(manifest)
