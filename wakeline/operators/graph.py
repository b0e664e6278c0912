"""Connected components of the vessel encounter graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from wakeline.plans.storage import reuse


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are tied to the smallest it knows.

    ``links`` has each edge once, as ``(node, towards)`` with ``towards < node``.
    """
    both = links.unionByName(links.select(F.col("towards").alias("node"), F.col("node").alias("towards")))
    least = both.groupBy("node").agg(F.least(F.first("node"), F.min("towards")).alias("least"))
    larger = both.join(least, "node").where(F.col("towards") > F.col("node"))
    larger = larger.select(F.col("towards").alias("node"), F.col("least").alias("towards")).distinct()
    least = larger.groupBy("node").agg(F.min("towards").alias("least"))
    smaller = larger.join(least, "node").where(F.col("towards") != F.col("least"))
    return (
        smaller.select(F.col("towards").alias("node"), F.col("least").alias("towards"))
        .unionByName(least.withColumnRenamed("least", "towards"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for an undirected edge list ``(src, dst)``; the component is its smallest node.

    Rounds go on until the edges no longer change; then each component is a star
    around its smallest node. A chain of n nodes takes about log n rounds. Every
    round is written to the checkpoint folder, so a lost executor costs one round.
    Edges from a node to itself, or with a null end, are left out.
    """
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("towards"))
        .distinct()
        .transform(reuse)
    )
    stamp = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "towards").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(stamp.alias("stamp")).first()["stamp"]) != before and now[0]:
        before = now
        links = links.transform(_stars).transform(reuse)
    roots = links.select("towards", F.col("towards").alias("component")).distinct()
    return links.select("node", F.col("towards").alias("component")).union(roots)


def encounter_clusters(pairs: DataFrame) -> DataFrame:
    """Each vessel that came close to another, with its cluster (smallest member) and cluster size."""
    edges = pairs.select(F.col("mmsi_a").alias("src"), F.col("mmsi_b").alias("dst")).distinct()
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("mmsi"), F.col("component").alias("component_id"), "component_size"
    )
