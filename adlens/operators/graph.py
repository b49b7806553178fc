"""Connected components and identity resolution.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014),
written as DataFrame aggregations and joins. Edges are kept as ``(hi, lo)``
pairs with ``hi > lo``; both rounds need ``m(u)``, the smallest neighbour of
``u`` below it, which is one partially aggregated ``groupBy(hi).min(lo)``, so
a hub vertex (a placeholder device id shared by thousands of devices) costs
one row per task before the shuffle, and the joins on a hub are split by
adaptive skew handling. Each round is checkpointed into the session's
checkpoint folder to cut lineage. The number of rounds grows with the log of
the longest chain, not with its length.

The graph is never collected: the driver only asks, once per round, whether
any edge changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir

logger = logging.getLogger(__name__)


def _normalized(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(
        F.greatest(F.col(src), F.col(dst)).alias("hi"), F.least(F.col(src), F.col(dst)).alias("lo")
    )
    return e.where(F.col("hi") != F.col("lo")).distinct()


# Join strategy inside a round: sort-merge, which spills rather than fails.
# The per-vertex minimum tables have one row per vertex, so they are joined by
# shuffle, never broadcast: at scale they are as large as the graph, and on
# small graphs a broadcast costs an extra job per join for nothing. Adaptive
# execution still splits skewed join partitions.
ROUND_JOIN_HINT = "merge"


def _round(edges: DataFrame) -> DataFrame:
    """One large-star then one small-star round; ``changed`` marks any edge that moved."""
    # Large star: every edge (hi, lo) is re-pointed to m(lo). The minimum tables are
    # checkpointed so that the join shuffles both of its sides: only then can
    # adaptive execution split the partition of a hub.
    m = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint().hint(ROUND_JOIN_HINT)
    large = edges.join(m.withColumnRenamed("hi", "lo"), "lo", "left").select(
        "hi",
        F.coalesce(F.col("m"), F.col("lo")).alias("lo"),
        F.col("m").isNotNull().alias("moved"),
    ).checkpoint()
    # Small star: each hi and all its smaller neighbours point to their minimum.
    m1 = large.groupBy("hi").agg(F.min("lo").alias("m"), F.max("moved").alias("moved")).checkpoint()
    linked = large.join(m1.select("hi", "m").hint(ROUND_JOIN_HINT), "hi").where(
        F.col("lo") != F.col("m")
    )
    spokes = linked.select(F.col("lo").alias("hi"), F.col("m").alias("lo"), F.lit(True).alias("changed"))
    hubs = m1.select("hi", F.col("m").alias("lo"), F.col("moved").alias("changed"))
    return spokes.unionByName(hubs).groupBy("hi", "lo").agg(F.max("changed").alias("changed"))


def component_edges(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Star edges ``(hi, lo)``: every non-minimal vertex points to its component's minimum.

    Rounds run until one changes nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _normalized(edges, src, dst).checkpoint()
    done = 0
    while True:
        following = _round(current).checkpoint()
        done += 1
        changed = not following.where(F.col("changed")).isEmpty()
        logger.info("components: round %d %s", done, "moved edges" if changed else "changed nothing")
        current = following.select("hi", "lo")
        if not changed:
            return current


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex_id: str = "id",
    out_id: str = "id",
    out_component: str = "component",
) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component, edges taken as undirected.

    Vertices are the ``vertices`` ids plus every edge endpoint; isolated
    vertices label themselves. Self-loops and repeated edges change nothing.
    """
    # Distinct pairs are checkpointed once; the vertex set and the rounds both
    # read them, so an expensive edge input (such as a scan of the whole log)
    # is evaluated a single time.
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint()
    stars = component_edges(pairs)
    ends = pairs.select(F.col("src").alias("v")).unionByName(pairs.select(F.col("dst").alias("v")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select(F.col(vertex_id).alias("v")))
    nodes = ends.where(F.col("v").isNotNull()).distinct()
    labelled = nodes.join(stars, nodes["v"] == stars["hi"], "left")
    # Callers join the labels more than once, so they are checkpointed too.
    return labelled.select(
        F.col("v").alias(out_id), F.coalesce(F.col("lo"), F.col("v")).alias(out_component)
    ).checkpoint()


def attach_components(rows: DataFrame, components: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Label each row by its ``key``'s component; duplicate rows are all kept."""
    labels = components.withColumnRenamed(id_col, key)
    return rows.join(labels, key, "inner")


def component_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Per component holding at least one member: its ``(id, name, age)`` members sorted by id."""
    comps = connected_components(links, members)
    joined = attach_components(members.select("id", "name", "age"), comps, "id")
    return joined.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct("id", "name", "age"))).alias("members")
    )
