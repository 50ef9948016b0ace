"""Near-duplicate embeddings: int8 tile products with rigorous error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.components import connected_components, local_labels
from tripsmith.llm.storage import materialize

MIN_COSINE = 0.9
#: Vectors in one block; every pair of blocks is one task.
BLOCK_ROWS = 8192
#: Rows multiplied at once inside a task.
TILE_ROWS = 1024
#: Room for the rounding of the double-precision steps around the integer products.
SLACK = 1e-6


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values of unit vectors, each vector's scale, and the length of what rounding lost."""
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - values * scale[:, None], axis=1)
    return values, scale, lost


def linked_pairs(
    x: np.ndarray, y: np.ndarray, min_cosine: float, same: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (i of ``x``, j of ``y``) of unit vectors with cosine >= ``min_cosine``.

    With e and f the lengths lost by quantising two vectors, the scaled integer product
    is off by at most e(1 + f) + f. Pairs that stay clear of the threshold by more than
    that are decided by it; only the rest are multiplied again in double precision.
    With ``same``, ``y`` is ``x`` and each pair comes once, i < j.
    """
    qx, sx, ex = quantised(x)
    qy, sy, ey = quantised(y)
    # integer products below 2**24 are exact in single precision, which multiplies fastest
    kind = np.float32 if x.shape[1] * 127 * 127 < 2**24 else np.float64
    qx, qy = qx.astype(kind), qy.astype(kind)
    for i0 in range(0, len(x), TILE_ROWS):
        rows = slice(i0, i0 + TILE_ROWS)
        for j0 in range(i0 if same else 0, len(y), TILE_ROWS):
            cols = slice(j0, j0 + TILE_ROWS)
            product = qx[rows] @ qy[cols].T
            most = ey[cols].max()
            floor = (min_cosine - ex[rows] * (1 + most) - most - SLACK) / sx[rows]
            floor = np.where(floor > 0, floor / sy[cols].max(), floor / sy[cols].min())
            i, j = np.nonzero(product >= floor[:, None].astype(kind) - 1)
            near = product[i, j] * sx[i + i0] * sy[j + j0]
            i, j = i + i0, j + j0
            bound = ex[i] * (1 + ey[j]) + ey[j] + SLACK
            sure = near - bound >= min_cosine
            open_ = np.flatnonzero(~sure & (near + bound >= min_cosine))
            for at in range(0, len(open_), 65536):
                k = open_[at : at + 65536]
                sure[k] = np.einsum("ij,ij->i", x[i[k]], y[j[k]]) >= min_cosine
            if same:
                sure &= i < j
            yield i[sure], j[sure]


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_links(vectors: DataFrame, min_cosine: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(node, links, root): links counted in one pair of blocks, and the smallest node reached there.

    ``vectors`` holds distinct vectors ``v`` with a ``node`` id and the number of
    ``copies`` that each stands for.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        own = rows.column("own").to_numpy()
        nodes, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        low, high = own.min(), own.max()
        one, two = np.flatnonzero(own == low), np.flatnonzero(own == high)
        same = rows.column("low")[0].as_py() == rows.column("high")[0].as_py()
        unit = _unit(rows.column("v"))
        count = np.zeros(len(nodes), dtype=np.int64)
        label = np.arange(len(nodes))
        if same or low != high:
            for i, j in linked_pairs(unit[one], unit[two], min_cosine, same):
                if not len(i):
                    continue
                i, j = one[i], two[j]
                np.add.at(count, i, copies[j])
                np.add.at(count, j, copies[i])
                label = local_labels(
                    len(nodes), np.r_[np.arange(len(nodes)), i], np.r_[label, j]
                )
        hit = np.flatnonzero(count)
        return pa.table({"node": nodes[hit], "links": count[hit], "root": nodes[label[hit]]})

    blocks = max(1, -(-vectors.count() // block_rows))
    return (
        vectors.withColumn("own", F.pmod(F.xxhash64("node"), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("size", F.size("v"))
        .groupBy("low", "high", "size")
        .applyInArrow(compare, "node long, links long, root long")
    )


def similar_vectors(
    table: DataFrame, min_cosine: float = MIN_COSINE, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``table``.

    Vectors are linked if their cosine, in double precision, is at least ``min_cosine``.
    Equal vectors are compared once and counted as often as they occur. Vectors that are
    null, empty, zero or hold null or non-finite values, and rows without an id, link
    with nothing, and so do vectors of different lengths. All pairs of blocks are
    compared, each in one task; a task returns link counts and a spanning forest, never
    the pairs.
    """
    rows = table.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False)
    )
    groups = materialize(
        rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    found = materialize(block_links(groups, min_cosine))
    parts = connected_components(found.selectExpr("node as a", "root as b"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        groups.join(counts, "node", "left")
        .join(parts, "node", "left")
        .select(
            F.col("v").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
            F.coalesce("component", "node").alias("c"),
        )
    )
    component = F.when(usable, F.col("c")).otherwise(F.col("vec_id"))
    return rows.join(classes, F.when(usable, F.col("v")) == F.col("class"), "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all vectors of a folder's embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
