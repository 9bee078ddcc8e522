"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from stationlake.sources.scratch import checkpoint


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    mapping = representatives.withColumnRenamed("node", column)
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("into", column))
        .drop("into")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges (``node``, ``other_node``).

    Each iteration relabels every node with the id that has the lowest hash among itself and its
    neighbours. The hash is reseeded each time, so even a long chain shrinks by a constant fraction and
    the number of iterations is logarithmic. Each iteration is checkpointed.
    """
    reversed_edges = edges.selectExpr("other_node AS node", "node AS other_node")
    edges = checkpoint(
        edges.select("node", "other_node").union(reversed_edges).distinct()
    )
    labels = edges.select("node", col("node").alias("component")).distinct()
    for iteration in itertools.count():
        if edges.isEmpty():
            return labels
        representatives = checkpoint(
            edges.select("node", explode(array("node", "other_node")).alias("into"))
            .groupBy("node")
            .agg(min_by("into", xxhash64(lit(iteration), "into")).alias("into"))
        )
        labels = _relabel_nodes(labels, "component", representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", representatives),
            "other_node",
            representatives,
        )
        edges = checkpoint(contracted.filter("node != other_node").distinct())
