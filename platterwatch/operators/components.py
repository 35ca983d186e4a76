"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from platterwatch.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and the ``component_size``.

    ``edges`` is undirected, with columns ``node`` and ``other``. Large-star and small-star steps alternate until
    every component is a star rooted at its smallest node (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The iteration count is logarithmic in path length, and the edge count never grows.
    Each iteration is materialized to shared storage, so executor loss costs at most one iteration.
    """
    high = greatest("node", "other").alias("high")
    low = least("node", "other").alias("low")
    links = materialize(
        edges.filter(col("node") != col("other")).select(high, low).distinct(), "links"
    )
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)), "links")

    leaves = links.select(col("high").alias("node"), col("low").alias("centre"))
    sizes = links.groupBy(col("low").alias("component")).agg(
        (count("*") + 1).alias("component_size")
    )
    return (
        nodes.join(leaves, "node", "left")
        .withColumn("component", coalesce("centre", "node"))
        .join(sizes, "component", "left")
        .select(
            *nodes.columns,
            "component",
            coalesce("component_size", lit(1)).alias("component_size")
        )
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), col("high") == col("node"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") * count("*")).alias("tangle"))
        .filter("tangle > 1")
        .isEmpty()
    )
