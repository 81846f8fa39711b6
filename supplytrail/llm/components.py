"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplytrail.jobs.common import checkpoint_root


def spanning_links(close: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the matrix connects: one less than each component has members."""
    links, left = [], np.ones(len(close), dtype=bool)
    for root in range(len(close)):
        if not left[root]:
            continue
        left[root] = False
        frontier = np.array([root])
        while len(frontier):
            reached = np.nonzero(close[frontier].any(axis=0) & left)[0]
            left[reached] = False
            links += [(root, int(node)) for node in reached]
            frontier = reached
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``edges`` holds two integer columns. Each step hangs the larger neighbours of every node on the
    smallest one around it, then its smaller neighbours (large and small stars), until all nodes
    hang on their component's smallest node. The number of steps grows with the logarithm of the
    number of nodes. Each step is checkpointed in the shared folder, so a lost executor costs one
    step, and nothing but two totals is brought to the driver.
    """
    checkpoint_root(edges.sparkSession)
    one, other = edges.columns
    current = (
        edges.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v"))
        .where("u != v")
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _state(current)) != before:
        before = state
        current = _small_stars(_large_stars(current)).checkpoint()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    centre = both.groupBy("u").agg(F.least("u", F.min("v")).alias("centre"))
    return both.where("v > u").join(centre, "u").select(F.col("v").alias("u"), F.col("centre").alias("v")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("u").agg(F.min("v").alias("centre"))
    hung = edges.join(centre, "u").where("v != centre").select(F.col("v").alias("u"), F.col("centre").alias("v"))
    return hung.union(centre).distinct()
