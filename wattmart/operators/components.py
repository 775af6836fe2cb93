"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.operators.joins import lookup_join
from wattmart.scratch import Scratch


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``, the minimum node ID in the connected component of each row's ``node_col``.

    ``edges`` has two node columns and is treated as undirected. An isolated node is labelled with its own ID.
    """
    roots = _contract_to_stars(edges).toDF(node_col, label_col)
    return lookup_join(df, roots, [node_col], "left").withColumn(
        label_col, F.coalesce(label_col, node_col)
    )


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node (``high``) to the minimum node of its component (``low``)."""
    scratch = Scratch(input_edges.sparkSession)
    directed = input_edges.select(
        F.greatest(*input_edges.columns).alias("high"),
        F.least(*input_edges.columns).alias("low"),
    )
    edges = scratch.materialize(_simplify_edges(directed))
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = Scratch(input_edges.sparkSession)
        edges = scratch.materialize(_small_star(_large_star(edges)))
        previous_scratch.close()
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a lower one."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbour(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _simplify_edges(
        joined.select(new_high.alias("high"), F.col("least").alias("low"))
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()
