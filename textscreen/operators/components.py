"""Connected components of a graph held as an edge table, by alternating star contraction.

Every round rewires the edges twice (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014): first each node hands its larger neighbours to its least neighbour,
then each node hands its smaller neighbours and itself to the least of them. Both steps keep
the components as they are, and after a few rounds every component is one star around its
least node. A node's least neighbour is a partial aggregate, and the join that spreads it
has one row per node on one side, so the edges of a hub can be split over many tasks.

Each round's edges are written as a table in the shared checkpoint folder: the plan does not
grow with the rounds, and a lost executor recomputes only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.session import discard, stored


def _hand_over(edges: DataFrame) -> DataFrame:
    """One round: edges ``u, v`` with ``u > v``, rewired by both steps."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = (both.filter(F.col("v") > F.col("u")).join(least, "u")
              .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    floor = larger.groupBy("u").agg(F.min("v").alias("m"))
    smaller = larger.join(floor, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"),
                                                                              F.col("m").alias("v"))
    return smaller.unionByName(floor.withColumnRenamed("m", "v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, label``: label is the least node id of the node's component.

    ``edges`` is undirected (either direction suffices); only nodes on an edge to another
    node appear. Nulls, repeated edges and edges from a node to itself are ignored.
    """
    spark = edges.sparkSession
    a, b = F.col(src), F.col(dst)
    start = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    current, location = stored(start, "components")
    seen = None
    while True:
        # equal edge sets before and after a round mean that every component is a star
        found = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if seen == found or found[0] == 0:
            break
        seen, old = found, location
        current, location = stored(_hand_over(current), "components")
        discard(spark, old)
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)
