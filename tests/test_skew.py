"""Tests that skew-aware operators match naive implementations and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)
from wardlake.hospital import ID
from wardlake.operators import sampling
from wardlake.operators.components import connected_components, link_by_shared_key
from wardlake.operators.joins import (
    Dimension,
    as_of_join,
    join_tiles,
    join_dimensions,
    compute_tile_counts,
)
from wardlake.operators.ordered import (
    OrderedGroups,
    count_before,
    following,
    min_after,
    number_rows,
    preceding,
)
from wardlake.spec import record

pytestmark = pytest.mark.usefixtures("large_table_plans")


def largest_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task, using 32 shuffle partitions."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(df.sparkSession, settings):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_sliced_scan_matches_sequential_scan_per_group(spark):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice([1, 1, None, rng.randrange(60)]),
            "at": at,
            "value": rng.choice([None] * 5 + [at % 97]),
        }
        for at in sorted(rng.sample(range(-(2**61), 2**61), 900))
    ]
    value = col("value")
    scanned = OrderedGroups.of(
        create_df(spark, record(key=ID, at=ID, value=ID), rows), ["key"], ["at"]
    ).scan(
        before=preceding(value),
        after=following(value),
        filled=count_before(value.isNotNull()),
        low=min_after(value),
    )

    expected = []
    for row in rows:
        group = [other for other in rows if other["key"] == row["key"]]
        earlier = [
            other["value"]
            for other in group
            if other["at"] < row["at"] and other["value"] is not None
        ]
        later = [
            other["value"]
            for other in group
            if other["at"] > row["at"] and other["value"] is not None
        ]
        non_null_count = None if row is group[0] else len(earlier)
        expected.append(
            (
                row["at"],
                [None, *earlier][-1],
                [*later, None][0],
                non_null_count,
                min(later, default=None),
            )
        )
    assert "_slice" in get_physical_plan(scanned.rows)
    assert (
        collect_sorted_tuples(scanned.rows, "at", "before", "after", "filled", "low")
        == expected
    )


def test_scan_distributes_skewed_group_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    assert (
        largest_task_share(
            OrderedGroups.of(df, ["key"], ["id"]).scan(last=preceding(col("id"))).rows
        )
        < 0.12
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_rows_are_numbered_in_order_without_gaps(spark, count):
    keys = sorted(
        random.Random(2).sample([*range(-300, 300), *range(2**62, 2**62 + 300)], count)
    )
    numbered_df = number_rows(
        create_df(spark, record(key=ID), [{"key": key} for key in reversed(keys)]),
        "key",
        "number",
        6,
    )
    assert collect_sorted_tuples(numbered_df) == [
        (key, number) for number, key in enumerate(keys, start=6)
    ]


def test_row_numbering_is_distributed_across_partitions(spark):
    assert (
        largest_task_share(
            number_rows(
                spark.range(30_000).selectExpr("id * id AS key"), "key", "number"
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    fact_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    dimension_df = spark.range(0, 1500).selectExpr("id AS key", "-id AS detail")
    joined_df = join_dimensions(
        fact_df, Dimension(dimension_df, ["key"], how), spread_by=["id"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark):
    fact_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    dimension = Dimension(
        spark.range(30_000).selectExpr("id AS key", "-id AS detail"), ["key"]
    )
    assert (
        largest_task_share(join_dimensions(fact_df, dimension, spread_by=["id"])) < 0.12
    )


def test_as_of_join_finds_latest_version_at_or_before_row(spark):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice([1, 1, 2, 9, None]),
            "at": rng.choice([5, rng.randrange(60)]),
            "id": row_id,
        }
        for row_id in range(400)
    ]
    versions = [
        {"key": key, "at": at}
        for key in (1, 2, 3)
        for at in rng.sample(range(5, 60), 20)
    ]
    join_inputs = create_df(spark, record(key=ID, at=ID, id=ID), rows), create_df(
        spark, record(key=ID, at=ID), versions
    )

    def get_latest_version_time(row):
        return max(
            (
                v["at"]
                for v in versions
                if v["key"] == row["key"] and v["at"] <= row["at"]
            ),
            default=None,
        )

    joined_df = as_of_join(*join_inputs, "key", "at", "id")
    assert collect_sorted_tuples(joined_df, "id", "version.at") == [
        (row["id"], get_latest_version_time(row)) for row in rows
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    ids = rng.sample(range(-500, 500), 500)
    groups = (
        [ids[n : n + 2] for n in range(150)]
        + [ids[200:370]]
        + [rng.sample(ids[370:], 2) for _ in range(70)]
    )
    memberships = [
        {"id": n, "key": key} for key, group in enumerate(groups) for n in group
    ]
    keys_df = create_df(spark, record(id=ID, key=ID), memberships)

    component_by_id = {n: {n} for n in ids}
    for group in groups:
        merged = set().union(*(component_by_id[n] for n in group))
        component_by_id.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (n, min(members)) for n, members in component_by_id.items() if n != min(members)
    )
    assert (
        collect_sorted_tuples(connected_components(link_by_shared_key(keys_df)))
        == expected
    )


def test_sample_is_exact_deterministic_and_uniform(spark):
    def collect_sample(df, seed):
        return collect_sorted_tuples(sampling.sample_exact(df, "id", 400, seed))

    sampled_rows = collect_sample(spark.range(20_000), 42)
    assert [(rank, eligible) for rank, _, eligible in sampled_rows] == [
        (rank, 20_000) for rank in range(1, 401)
    ]
    assert sampled_rows == collect_sample(spark.range(19_999, -1, -1, 3), 42)
    ids = {key for _, key, _ in sampled_rows}
    assert len(ids) == 400
    assert all(
        65 < sum(key // 5000 == quartile for key in ids) < 135 for quartile in range(4)
    )
    assert (
        len(ids & {key for _, key, _ in collect_sample(spark.range(20_000), 43)}) < 25
    )


@pytest.mark.parametrize(("eligible", "size"), [(0, 5), (3, 5), (5, 0), (2000, 300)])
def test_large_and_small_sample_strategies_select_same_rows(
    spark, monkeypatch, eligible, size
):
    ranked_rows = collect_sorted_tuples(
        sampling.sample_exact(spark.range(eligible), "id", size, 42)
    )
    monkeypatch.setattr(sampling, "MAX_ROWS_RANKED_AT_ONCE", -1)
    assert len(ranked_rows) == min(eligible, size)
    assert (
        collect_sorted_tuples(
            sampling.sample_exact(spark.range(eligible), "id", size, 42)
        )
        == ranked_rows
    )


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    tiled_df = df.join(compute_tile_counts(df.groupBy("key").count()), "key")
    pairs_df = join_tiles(
        tiled_df, tiled_df.withColumnRenamed("id", "other"), ["key"], "id", "other"
    )
    assert_same_rows(pairs_df, df.join(df.withColumnRenamed("id", "other"), "key"))
    assert largest_task_share(pairs_df) < 0.4


def test_replication_factor_does_not_grow_with_table_size(spark):
    def collect_tile_counts(scale):
        key_counts = [
            {"key": key, "count": scale * count}
            for key, count in enumerate([1000, 300, 10, 10])
        ]
        return collect_sorted_tuples(
            compute_tile_counts(create_df(spark, record(key=ID, count=ID), key_counts))
        )

    assert collect_tile_counts(100) == collect_tile_counts(1)
