"""A Merkle manifest of a dataset: one root for all rows, and a proof for each of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsmith.llm.runs import run_starts, whole_runs
from tripsmith.llm.storage import materialize

#: Neighbouring nodes with the same parent.
FANOUT = 3
#: Levels that a task climbs at once: it then holds 3 ** 8 = 6,561 nodes at most.
HEIGHT = 8


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value's byte count, a colon and the value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(p, F.lit("-")) for p in parts)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.flatten(proof), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof.

    Each level of a proof lists the nodes that are hashed together; the node whose place
    is null is the one computed so far.
    """

    def parent(node: Column, level: Column) -> Column:
        return F.sha2(F.array_join(F.transform(level, lambda d: F.coalesce(d, node)), ""), 256)

    return F.aggregate(proof, leaf, parent)


def levels_above(nodes: int, most: int) -> int:
    """Levels between so many nodes and their common root, but not more than ``most``."""
    return next((n for n in range(most) if FANOUT**n >= nodes), most)


def climb(leaves: list[str], height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The root of ``leaves``, and every run of siblings as (level, place, digests), children first.

    Nodes are labelled by the last leaf beneath them and their level. A priority queue
    hands each node its children's digests when its label's turn comes, so the queue holds
    only the open runs, at most three nodes for each level.
    """
    queue: list[tuple[int, int, int, str]] = []
    runs = []
    root = leaves[0]

    def send(level: int, place: int, digest: str) -> None:
        parent = place // FANOUT
        last = min((parent + 1) * FANOUT ** (level + 1), len(leaves)) - 1
        heappush(queue, (last, level + 1, place, digest))

    for leaf, digest in enumerate(leaves if height else []):
        send(0, leaf, digest)
        while queue and queue[0][0] <= leaf:
            last, level, place, first = heappop(queue)
            run = [first]
            while queue and queue[0][:2] == (last, level):
                run.append(heappop(queue)[3])
            runs.append((level, place // FANOUT, run))
            root = hashlib.sha256("".join(run).encode()).hexdigest()
            if level < height:
                send(level, place // FANOUT, root)
    return root, runs


def descend(leaves: int, runs: list[tuple[int, int, list[str]]], proof: list) -> list[list]:
    """The proof of every leaf: runs in reverse order hand what lies above them to their children."""
    if not runs:
        return [proof] * leaves
    waiting = {runs[-1][:2]: proof}
    for level, place, run in reversed(runs):
        above = waiting.pop((level, place))
        for i in range(len(run)):
            waiting[level - 1, place * FANOUT + i] = [[*run[:i], None, *run[i + 1 :]], *above]
    return [waiting[0, leaf] for leaf in range(leaves)]


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, key, digest, row) with their place ``at`` in the tree and its ``size``.

    Ranges of tree and key are sorted apart, so a tree of any size spreads over many
    tasks; only the row counts of the ranges are added up.
    """
    order = ["tree", "key", "digest"]
    rows = materialize(
        nodes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("key")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("at", 33))
    )
    own = Window.partitionBy("tree")
    before = F.sum("n").over(own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        rows.groupBy("tree", "range")
        .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
        .select(
            F.col("tree").alias("of"),
            F.col("range").alias("within"),
            (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"),
            F.sum("n").over(own).alias("size"),
        )
    )
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("within"))
    return rows.join(starts, same).select("tree", (F.col("at") - F.col("shift")).alias("at"), "size", "digest", "row")


def block_stream(rows: DataFrame) -> DataFrame:
    """Rows dealt by tree and block, sorted by their place; a message to the block comes first."""
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def bounds(table: pa.Table) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(run_starts(table, ["tree", "block"])).tolist()
    return zip(starts, [*starts[1:], table.num_rows], strict=True)


def block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes one block further up: (tree, at, size, digest)."""

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["tree", "block"]):
            digests, sizes = table.column("digest").to_pylist(), table.column("size").to_pylist()
            places = list(bounds(table))
            roots = [climb(digests[a:b], levels_above(sizes[a], height))[0] for a, b in places]
            first = table.take([a for a, _ in places])
            yield pa.RecordBatch.from_arrays(
                [
                    first.column("tree").combine_chunks(),
                    first.column("block").combine_chunks(),
                    pa.array([-(-sizes[a] // FANOUT**height) for a, _ in places], pa.int64()),
                    pa.array(roots, pa.string()),
                ],
                ["tree", "at", "size", "digest"],
            )

    found = block_stream(nodes.select("tree", "at", "size", "digest", F.expr(f"at div {FANOUT**height}").alias("block")))
    return found.mapInArrow(up, "tree string, at long, size long, digest string")


def grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Numbered ``nodes``, then the nodes of every further block height up to each tree's root."""
    levels = [materialize(numbered(nodes))]
    while True:
        largest = levels[-1].agg(F.max("size")).first()[0] or 0
        levels.append(materialize(block_roots(levels[-1], height)))
        if largest <= FANOUT**height:
            return levels


def proven(levels: list[DataFrame], messages: DataFrame, height: int) -> DataFrame:
    """The first of ``levels`` with each node's ``proof`` and the ``roots`` above it.

    ``messages`` hold what lies above each tree's root. A block's message and its nodes
    meet in one sorted stream; the nodes' own proofs are the messages to the next level down.
    """

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["tree", "block"]):
            digests, sizes = table.column("digest").to_pylist(), table.column("size").to_pylist()
            proofs, origin = [], []
            for a, b in bounds(table):
                _, runs = climb(digests[a + 1 : b], levels_above(sizes[a + 1], height))
                proofs += descend(b - a - 1, runs, table.column("proof")[a].as_py())
                origin += [a] * (b - a - 1)
            nodes = table.filter(table.column("at").is_valid())
            done = pa.table(
                {
                    **{c: nodes.column(c) for c in ("tree", "at", "digest", "row")},
                    "proof": pa.array(proofs, pa.list_(pa.list_(pa.string()))),
                    "roots": table.column("roots").take(pa.array(origin, pa.int64())),
                }
            )
            yield from done.combine_chunks().to_batches(max_chunksize=2_000)

    for level in reversed(levels[:-1]):
        if "row" not in level.columns:
            level = level.withColumn("row", F.lit(None).cast("string"))
        rows = level.withColumn("block", F.expr(f"at div {FANOUT**height}")).unionByName(messages, allowMissingColumns=True)
        kind = level.schema["row"].dataType.simpleString()
        found = block_stream(rows).mapInArrow(
            down,
            f"tree string, at long, digest string, row {kind}, proof array<array<string>>, roots array<string>",
        )
        messages = found.select("tree", F.col("at").alias("block"), "proof", "roots")
    return found


def merkle_manifest(
    docs: DataFrame,
    columns: list[str],
    tree: str = "source",
    order: str = "doc_id",
    keep: tuple[str, ...] = (),
    height: int = HEIGHT,
) -> DataFrame:
    """Each row of ``docs`` as a leaf of a Merkle tree over all of them.

    The leaves of each ``tree`` value ascend by ``order``; every three consecutive nodes
    are hashed into one until a single node, the subroot, remains. The subroots, ordered
    by their tree value, give the root in the same way. Nulls come first and form a tree
    of their own; rows that tie are ordered by their digests, so equal tables give equal
    roots however they are stored. Columns: ``order``, leaf (digest of ``columns``),
    subroot, root, proof (see :func:`folded_root`), and the columns named in ``keep``,
    which must have other names than these. A task climbs ``height`` levels at once.
    """
    row = F.struct(F.col(order), *keep)
    leaves = docs.select(
        F.col(tree).cast("string").alias("tree"),
        F.col(order).alias("key"),
        leaf_digest(*columns).alias("digest"),
        row.alias("row"),
    )
    levels = grown(materialize(leaves), height)
    subroots = levels[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")
    )
    top = grown(subroots, height)
    start = top[-1].selectExpr(
        "tree", "0L as block", "cast(array() as array<array<string>>) as proof", "array(digest) as roots"
    )
    messages = proven(top, start, height).select(
        "row.tree", F.lit(0).cast("long").alias("block"), "proof", F.concat(F.array("digest"), "roots").alias("roots")
    )
    return proven(levels, messages, height).select(
        f"row.{order}",
        F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"),
        "proof",
        *(f"row.{c}" for c in keep),
    )
