"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsmith.llm.storage import materialize


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items and links ``a[i]``-``b[i]``: the smallest item each one reaches."""
    labels = np.arange(n)
    while len(a):
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, labels):
            break
        labels = new
    return labels


def _mark(edges: DataFrame) -> tuple:
    """Number and combined hash of the edges, to see whether a pass changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node that can be reached. Nodes without edges, and
    edges with a null end, are left out. The method alternates two star contractions:
    each node's larger neighbours, then its smaller ones, are linked to the smallest
    node in sight, until every component is one star. Minima are combined before the
    shuffle and written out. Both sides of the joins that bring them back are then plain
    shuffles, whose hot keys adaptive execution can split, so no node's neighbours are
    ever gathered in one task.
    """
    now = materialize(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    mark = _mark(now)
    while mark[0]:
        both = now.selectExpr("hi as u", "lo as v").union(now.selectExpr("lo as u", "hi as v"))
        lowest = materialize(
            both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        )
        large = materialize(
            both.where("v > u").join(lowest.hint("merge"), "u").selectExpr("v as hi", "m as lo").distinct()
        )
        lowest = materialize(large.groupBy("hi").agg(F.min("lo").alias("m")))
        small = (
            large.join(lowest.hint("merge"), "hi")
            .where("lo > m")
            .selectExpr("lo as hi", "m as lo")
            .union(lowest.selectExpr("hi", "m as lo"))
            .distinct()
        )
        now = materialize(small)
        before, mark = mark, _mark(now)
        if mark == before:
            break
    stars = now.selectExpr("hi as node", "lo as component")
    return stars.union(now.selectExpr("lo as node", "lo as component").distinct())
