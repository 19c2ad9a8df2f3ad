"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
few iterations even for long chains, and the edge count never grows. Edges of high-degree nodes
are aggregated before each shuffle and split across tasks in each join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
)

from quayline.operators.joins import skew_join
from quayline.session import materialise


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node in that component.

    The smallest node itself is omitted. Edge direction, self-loops and duplicates are ignored.
    """
    edges = materialise(_canonicalise_edges(edges, src_col, dst_col))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    endpoints = skew_join(edges, _min_neighbours(edges, "high"), ["high"]).select(
        explode(array("high", "low")).alias("node"), "lowest"
    )
    return _canonicalise_edges(endpoints, "node", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf of exactly one centre."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (count_if(col("end") == 0) + F.max("end")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
