"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) rewires edges until every component
is a star centred on its smallest node, in O(log^2 n) rounds.  Each round is
a few aggregations and equi-joins on the node id: the aggregations (a ``min``
per node) combine map-side, so a hub node costs little, and adaptive
execution splits the hub's edges in the joins.  No step pairs up the members
of a group, so a node with a million neighbours yields a million edges, not a
trillion.  The edge set is checkpointed every round to keep the plan short
and make retries cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_dir


def _normalise(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (hi, lo) with hi > lo; self loops removed."""
    return (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("_mv", "u").alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        F.col("hi") != F.col("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = e.join(m, "hi")
    leaves = j.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = j.select(F.col("hi"), F.col("m").alias("lo"))
    return leaves.unionByName(centre).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type;
    ``nodes`` (column ``node``) adds isolated nodes, which form their own
    component.  Convergence is reached when no edge's smaller end is the larger
    end of another edge and no node has two smaller neighbours, i.e. every
    component is a single star around its minimum.
    """
    checkpoint_dir(edges.sparkSession)
    e = _normalise(edges).checkpoint(eager=True)
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        ends = e.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            e.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        unsettled = per_node.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))
        if unsettled.limit(1).count() == 0:
            break
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = e.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    labelled = members.unionByName(centres).distinct()
    if nodes is not None:
        lonely = nodes.select("node").distinct().join(labelled, "node", "left_anti").select(
            "node", F.col("node").alias("component"))
        labelled = labelled.unionByName(lonely)
    return labelled


def bipartite_components(links: DataFrame, entity: str, via: str, entities: DataFrame | None = None) -> DataFrame:
    """``(entity, component)`` for entities connected through shared ``via`` values.

    Each ``via`` value is first contracted onto the smallest entity that
    carries it (one ``min`` aggregate, combined map-side), which leaves a graph
    on entities alone with one edge per entity and value; the iterative
    algorithm then runs on that smaller graph.  ``entities`` adds entities that
    carry no ``via`` value.
    """
    pairs = links.where(F.col(entity).isNotNull() & F.col(via).isNotNull()).select(entity, via).distinct()
    anchor = pairs.groupBy(via).agg(F.min(entity).alias("_anchor"))
    edges = pairs.join(anchor, via, "inner").select(F.col(entity).alias("src"), F.col("_anchor").alias("dst"))
    nodes = pairs.select(F.col(entity).alias("node"))
    if entities is not None:
        nodes = nodes.unionByName(entities.select(F.col(entity).alias("node")))
    labelled = connected_components(edges, nodes.distinct())
    return labelled.select(F.col("node").alias(entity), "component")
