"""Connected components over an incidence table, as iterated Spark joins.

The graph is given as incidence rows ``(node, group)``: all nodes of a group
are connected. Emitting every node pair of a group would be quadratic in the
group size, so each group is first reduced to a star: every member is linked
to the group's smallest node. The node graph is then contracted with the
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which finish in O(log n) rounds whatever
the diameter:

* large-star: every node links its larger neighbours to the smallest node of
  its neighbourhood;
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

The rounds end when every component is a star around its smallest node.
Each round is a few hash aggregates and joins keyed by node. The aggregates
combine before the shuffle, so a node with a huge neighbourhood costs one
buffered row per task. Their results are checkpointed before the joins: both
sides of a join are then plain shuffles, and adaptive execution splits the
partition of a node that most edges meet in. Each round's edges are
checkpointed too, which cuts the lineage and lets a lost executor's work be
re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("a").agg(F.min("b").alias("m"))
    low = low.select("a", F.least("a", "m").alias("m")).checkpoint()
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smaller = both.where(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    relinked = (smaller.join(low, "a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")))
    own = low.select("a", F.col("m").alias("b"))
    return (relinked.unionByName(own)
            .where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge links a leaf to a centre that is no leaf, and
    every leaf has exactly one centre."""
    centres = edges.select(F.col("b").alias("a")).distinct()
    leaf_centres = edges.join(centres, "a", "left_semi").limit(1).count()
    if leaf_centres:
        return False
    multi = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count()
    return multi == 0


def component_edges(edges: DataFrame) -> DataFrame:
    """Contract undirected edges ``(a, b)`` to one star per component: each
    node but the smallest of its component is linked to that smallest node."""
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges


def connected_components(incidence: DataFrame, nodes: DataFrame, node: str = "node",
                         group: str = "group") -> DataFrame:
    """Label every node of ``nodes`` with the smallest node of its component.

    ``incidence`` holds ``(node, group)`` rows; ``nodes`` holds the node
    column (nodes without groups form components of their own). Returns
    ``(node, component)``.
    """
    checkpoint_root(incidence.sparkSession)
    inc = incidence.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    centre = inc.groupBy("g").agg(F.min("n").alias("c")).checkpoint()
    edges = component_edges(inc.join(centre, "g").select(F.col("n").alias("a"), F.col("c").alias("b")))
    all_nodes = nodes.select(F.col(node).alias("a")).distinct()
    return all_nodes.join(edges, "a", "left").select(
        F.col("a").alias(node), F.coalesce(F.col("b"), F.col("a")).alias("component"))
