"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``low``, the smallest node among u and its neighbours.

    The minimum is a partial aggregate joined back to the edges, so the
    neighbours of a node with many edges never meet in one task.
    """
    lows = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(lows, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    near = _nearest(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    return (near.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(near.select("u", F.col("low").alias("v"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(u, v)``; the component is its smallest node.

    Large-star and small-star steps alternate until every edge points at the
    smallest node of its component. Nodes are integers. Loops and repeated
    edges are allowed; an empty edge table gives an empty result.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    loops = edges.where("u = v").select("u", "v").distinct()
    now = saved(edges.where("u <> v").select("u", "v").distinct(), "edges")
    before, after = None, now.agg(state).first()[0]
    while before != after:
        now = saved(_small_star(_large_star(now)).where("u <> v").distinct(), "edges")
        before, after = after, now.agg(state).first()[0]
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    members = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    lone = loops.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found = members.unionByName(roots)
    return found.unionByName(lone.join(found, "node", "left_anti"))
