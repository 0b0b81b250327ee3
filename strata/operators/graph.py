"""Graph operators on edge DataFrames: connected components and bounded-hop reachability.

Connected components use the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a pair of aggregations
and joins over the edge list, the number of rounds grows with the logarithm of the component size
(not its diameter), and no step ever gathers a component or a neighbourhood into one place. Each
round's edge list is checkpointed to the session's shared checkpoint folder so that the lineage stays
short and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


class NoConvergence(RuntimeError):
    """Raised when an iterative graph algorithm does not converge within its round limit."""


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(src, dst)`` with ``src > dst``; self loops and NULLs removed."""
    e = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return (e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _neighbourhoods(e: DataFrame) -> DataFrame:
    """``(node, least, below, above)``: each node's smallest neighbour, and how many are smaller and larger."""
    both = e.select(F.col("src").alias("node"), F.col("dst").alias("nbr")).unionByName(
        e.select(F.col("dst").alias("node"), F.col("src").alias("nbr")))
    return both.groupBy("node").agg(F.min("nbr").alias("least"), F.count_if(F.col("nbr") < F.col("node")).alias("below"),
                                    F.count_if(F.col("nbr") > F.col("node")).alias("above"))


def _large_star(e: DataFrame, known: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    return (e.join(known.withColumnRenamed("node", "dst"), "dst")
            .select("src", F.least("least", "dst").alias("dst")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    mins = e.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = e.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = mins.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(centre).filter(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(known: DataFrame) -> bool:
    """Whether every edge joins a leaf to its component's centre (the fixed point of the rounds).

    True when no node has two smaller neighbours, or both smaller and larger ones: then each component
    is a star whose centre is smaller than all its leaves, and further rounds change nothing.
    """
    return known.filter("below > 1 OR (below > 0 AND above > 0)").isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 64) -> DataFrame:
    """``(id, component)`` where ``component`` is the smallest id of the node's component.

    ``edges`` has columns ``src, dst`` (direction ignored); ``nodes`` (column ``id``) adds isolated
    nodes. Raises :class:`NoConvergence` after ``max_rounds`` rounds.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = _canonical(edges).checkpoint()
    known = _neighbourhoods(e).checkpoint()
    rounds = 0
    while not _is_star_forest(known):
        if rounds == max_rounds:
            raise NoConvergence(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        e = _small_star(_large_star(e, known)).checkpoint()
        known = _neighbourhoods(e).checkpoint()
    # Converged: every component is a star whose centre is its smallest id.
    labelled = known.select(F.col("node").alias("id"), F.least("least", "node").alias("component"))
    if nodes is not None:
        alone = nodes.select("id").filter(F.col("id").isNotNull()).distinct().join(labelled, "id", "left_anti")
        labelled = labelled.unionByName(alone.withColumn("component", F.col("id")))
    return labelled


def with_component_size(labels: DataFrame, size_name: str = "component_size") -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias(size_name))
    return labels.join(sizes, "component")


def reachable_within(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """``(source, target, min_hops)`` for targets reachable from a source in 1..``max_hops`` links.

    Breadth-first by level: the frontier of pairs first reached at ``k`` hops is extended by one link
    and pairs already reached are removed with an anti join, so each pair is kept once with its least
    hop count. A node never reaches itself in the result.
    """
    e = (edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .select("src", "dst").distinct())
    links = e.select(F.col("src").alias("__via"), F.col("dst").alias("__next"))
    frontier = e.select(F.col("src").alias("source"), F.col("dst").alias("target"))
    reached = frontier.withColumn("min_hops", F.lit(1))
    for hops in range(2, max_hops + 1):
        step = (frontier.withColumnRenamed("target", "__via").join(links, "__via")
                .select("source", F.col("__next").alias("target"))
                .filter(F.col("source") != F.col("target")).distinct())
        frontier = step.join(reached.select("source", "target"), ["source", "target"], "left_anti")
        reached = reached.unionByName(frontier.withColumn("min_hops", F.lit(hops)))
    return reached.select("source", "target", F.col("min_hops").cast("int"))
