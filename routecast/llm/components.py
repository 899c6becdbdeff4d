"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from routecast.operators.joins import salted_join
from routecast.workspace import materialize_to_parquet


def find_connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots have no row of their own. The number of iterations grows with the logarithm of the longest path, and the
    result of each iteration (one large-star and one small-star step) is materialized to the shared folder.
    """
    oriented_edges = undirected_edges.select(
        greatest(*undirected_edges.columns).alias("high"),
        least(*undirected_edges.columns).alias("low"),
    )
    edges = materialize_to_parquet(
        oriented_edges.filter("high > low").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(
            _small_star(_large_star(edges)).distinct(), "edges"
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. Salted, as a large component's centre is a hot key."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    joined = salted_join(edges, min_neighbours, ["low"], row_id=["high"])
    return joined.select("high", coalesce("lower", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = edges.withColumn(
        "lowest", F.min("low").over(Window.partitionBy("high"))
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_min_neighbour.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max(col("end") == "high").alias("is_member")
    )
    return nodes.filter("is_member AND degree > 1").count() == 0
