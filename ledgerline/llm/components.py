"""Connected components of a graph that is held in tables.

Large-star and small-star steps alternate: each node first ties its larger
neighbours, then its smaller ones, to the smallest node it knows. Every
step is a grouped minimum and a join, and the number of steps grows with
the logarithm of the graph. Each step is written to the shared work folder,
so a lost executor repeats one step, and a node that holds a large share of
all links is split by adaptive execution, since both sides of the join are
plain tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_output_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` but the roots themselves.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and links from a node to itself do not matter. The root is the
    smallest node of its component.
    """
    spark = links.sparkSession
    folder = new_output_dir(spark, "components")

    def stored(name: str, table: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    def tied(near: DataFrame, name: str) -> DataFrame:
        lowest = stored(name, near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low")))
        return near.join(lowest, "node")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).head())

    # Every edge leads from a node to a smaller one.
    edges = stored("links", links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    before, now, step = None, state(edges), 0
    while now != before:
        step += 1
        both = edges.union(edges.select("near", "node"))
        large = stored(f"large-{step}", tied(both, f"low-{step}a").where("near > node").select(
            F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        small = tied(large, f"low-{step}b")
        edges = stored(f"small-{step}", small.select("node", F.col("low").alias("near")).union(
            small.where("near != low").select("near", "low")).distinct())
        before, now = now, state(edges)
    return edges.select("node", F.col("near").alias("root"))
