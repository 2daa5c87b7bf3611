"""Connected components and parent chains of large link tables, each in a
logarithmic number of rounds.

For components, every round rewires links towards smaller nodes in two steps. The large step
points each node's larger neighbours at the smallest node it knows; the small
step does the same for its smaller neighbours. A chain shrinks by a constant
factor per round, so chains of any length converge without a round limit. When
a round changes nothing, every component is a star around its smallest node.
For parent chains, every round doubles the number of steps each node has climbed.
Each round is checkpointed into the shared checkpoint folder, so the lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.operators.storage import cut_lineage


def _rewire(links: DataFrame) -> DataFrame:
    """One round over ``links(child, parent)`` with ``parent < child``."""
    both = links.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionAll(
        links.select(F.col("parent").alias("node"), F.col("child").alias("other")))
    roots = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    large = both.join(roots, "node").where(F.col("other") > F.col("node")).select(
        F.col("other").alias("child"), F.col("root").alias("parent")).distinct()
    tops = large.groupBy("child").agg(F.min("parent").alias("top"))
    small = large.join(tops, "child")
    return small.select("child", F.col("top").alias("parent")).unionAll(
        small.where(F.col("parent") != F.col("top")).select(F.col("parent").alias("child"), F.col("top").alias("parent"))
    ).distinct()


def _signature(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def linked_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``(node, component)``: every linked node with the
    smallest node it can reach, itself included. Self-links and links with a
    null end name no second node and are ignored."""
    stars = cut_lineage(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())
    before = _signature(stars)
    while before[0]:
        stars = cut_lineage(_rewire(stars))
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionAll(
        stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())


def record_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(node, key)`` -> ``(node, component)`` where the
    component is the smallest node id reachable through shared keys, to any depth."""
    edges = edges.select("node", "key").distinct()
    hubs = edges.groupBy("key").agg(F.min("node").alias("b"))
    links = edges.join(hubs, "key").select(F.col("node").alias("a"), "b")
    found = linked_components(links)
    return nodes.select("node").join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def chain_roots(nodes: DataFrame) -> DataFrame:
    """``nodes(node, parent)`` -> one row per node: ``node``, ``parent``, ``root`` (its
    topmost ancestor), ``depth`` (steps up to it) and ``in_loop``.

    A node without a parent, or with one that is no node itself, is its own root at
    depth 0. A node whose ancestors run in a circle has no root and no depth. Of a
    node given several times the smallest parent counts; null nodes are left out.
    """
    rows = cut_lineage(nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("parent").alias("parent")))
    steps = cut_lineage(rows.where("parent IS NOT NULL").join(
        rows.select(F.col("node").alias("parent")), "parent", "left_semi").select(
        "node", F.col("parent").alias("at"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("arrived")))
    climbing = steps.count()
    while climbing:
        above = steps.select(F.col("node").alias("at"), F.col("at").alias("up"), F.col("depth").alias("more"),
                             F.col("arrived").alias("up_arrived"))
        moved = steps.where("NOT arrived").join(above, "at", "left").select(
            "node", F.coalesce("up", "at").alias("at"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("up_arrived", F.lit(True)).alias("arrived"))
        steps = cut_lineage(steps.where("arrived").unionAll(moved))
        left = steps.where("NOT arrived").count()
        if left == climbing:  # chains have nodes at every depth, so nodes that never arrive are all that is left
            break
        climbing = left
    found = rows.join(steps, "node", "left")
    in_loop = F.coalesce(~F.col("arrived"), F.lit(False))
    return found.select("node", "parent", F.when(~in_loop, F.coalesce("at", "node")).alias("root"),
                        F.when(~in_loop, F.coalesce("depth", F.lit(0))).cast("int").alias("depth"), in_loop.alias("in_loop"))
