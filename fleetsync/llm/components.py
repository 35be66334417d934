"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.llm.common import ship, stage


def local_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 linked by ``left[i]``-``right[i]``: the smallest node reachable."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for ends in (label[left], label[right], left, right):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is one of its nodes.

    In each round every node joins the neighbour with the smallest hash, and links are renamed
    to the joined nodes. The hash differs by round, so a constant share of the nodes goes each
    time, whatever the shape, and a node with very many links is reduced by partial minima.
    No links give an empty result.
    """
    links = stage(links.select("a", "b").where("a <> b"), "links")
    labels = links.sparkSession.createDataFrame([], "node long, component long")
    turn = 0
    while not links.isEmpty():
        order = lambda c: F.xxhash64(F.col(c), F.lit(turn))
        joined = stage(
            links.union(links.select("b", "a")).groupBy("a")
            .agg(F.min_by("b", order("b")).alias("b"))
            .select(F.col("a").alias("node"),
                    F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("to")),
            "contraction")
        if turn == 0:
            labels = joined.withColumnRenamed("to", "component")
        else:
            labels = stage(
                labels.join(joined.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = joined.withColumnRenamed("node", "a").withColumnRenamed("to", "a_to")
        other = joined.withColumnRenamed("node", "b").withColumnRenamed("to", "b_to")
        links = stage(links.join(ends, "a").join(other, "b").where("a_to <> b_to")
                      .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(),
                      "links")
        turn += 1
    return labels


ship(__name__)
