"""Connected components over a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import Staged, stage


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a[i]``-``b[i]`` as stars: every node but the smallest of
    its component, and that smallest node."""
    nodes, position = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = position[:len(a)], position[len(a):]
    label = np.arange(len(nodes))
    while True:
        x, y = label[u], label[v]
        if np.array_equal(x, y):
            break
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
    child = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[child], nodes[label[child]]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's links as stars, so that a dense group of links leaves the
    task as one row per node."""
    for batch in batches:
        child, root = spanning_stars(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pd.DataFrame({"a": child, "b": root})


def _settled(links: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent."""
    roles = (links.select(F.col("a").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent"))
             .union(links.select("b", F.lit(0), F.lit(1)))
             .groupBy("node").agg(F.sum("child").alias("parents"), F.max("parent").alias("parent")))
    return roles.filter("parents > 1 or (parents = 1 and parent = 1)").isEmpty()


def _star_step(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links from ``a`` to a
    smaller ``b``: both keep the components and shorten the paths."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
    return small.union(lowest.select("a", "low")).distinct()


def component_roots(links: DataFrame) -> Staged:
    """The smallest node of every linked node's component.

    ``links`` has two bigint columns ``a`` and ``b``, in any order and with
    repeats; nulls and links of a node to itself are ignored.  Returns a
    stored table (a, b): each node that is not the smallest of its component,
    and that smallest node.  Nodes without a link have no row.

    Links are contracted within each task first; then alternating star steps
    run until only stars are left, each step stored in the shared folder.
    """
    some = links.select("a", "b").filter("a != b")
    state = stage(some.mapInPandas(_contract, "a bigint, b bigint").distinct(), "links")
    while not _settled(state.rows):
        following = stage(_star_step(state.rows), "links")
        state.drop()
        state = following
    return state
