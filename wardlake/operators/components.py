"""Connected components of records that share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import stage_for_join, stage

_EDGE_COLUMNS = ["high", "low"]


def link_by_shared_key(keys_df: DataFrame) -> DataFrame:
    """Build ``high`` to ``low`` edges from rows of ``id`` and ``key``.

    Each record is linked to the minimum id with the same key. This gives the same components as linking
    all pairs, with a linear number of edges.
    """
    shared_keys = (
        keys_df.groupBy("key")
        .agg(F.min("id").alias("low"), F.max("id").alias("highest"))
        .where(col("low") < col("highest"))
        .drop("highest")
    )
    joined_df = join_dimensions(
        keys_df,
        Dimension(stage_for_join(shared_keys, "shared-keys"), ["key"], "inner"),
        spread_by=["id"],
    )
    return _stage_edges(joined_df.select("id", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite staged edges until each vertex ``high`` points to the minimum vertex ``low`` of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length, and
    the number of edges never increases.
    """
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _stage_edges(pairs: DataFrame) -> DataFrame:
    return stage(
        pairs.toDF(*_EDGE_COLUMNS).where(col("high") != col("low")).distinct(), "edges"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum vertex in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_dimensions(
        edges, Dimension(min_neighbours, ["low"]), spread_by=_EDGE_COLUMNS
    )
    return _stage_edges(joined_df.select("high", coalesce("lowest", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum of those neighbours."""
    joined_df = join_dimensions(
        edges, Dimension(_min_neighbours(edges), ["high"]), spread_by=_EDGE_COLUMNS
    )
    source_vertex = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _stage_edges(joined_df.select(source_vertex, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex that points to a smaller one has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "id")
    )
    vertices = endpoints.groupBy("id").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return vertices.where("points_down = 1 AND degree > 1").isEmpty()
