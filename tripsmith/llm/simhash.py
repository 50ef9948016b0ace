"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.components import connected_components, local_labels
from tripsmith.llm.runs import run_starts, whole_runs
from tripsmith.llm.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Rows of one bucket compared in one go; larger buckets are split into blocks of this size.
BLOCK_ROWS = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A
    bit is set if more than half of the word shingles' XXH64 values have it. A text
    with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    n = max(1, len(found) - words + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[len(found) - n :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, n
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):  # unpacked bits of a very long text stay small
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; null texts count as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(found, pa.int64())],
                ["doc_id", "fingerprint"],
            )

    return docs.select(F.col(id).cast("long"), text).mapInArrow(of, "doc_id long, fingerprint long")


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """Bit masks such that values differing in at most ``radius`` bits agree under one of them.

    Bit ``i`` of a fingerprint carries a non-zero vector of ``radius + 1`` bits, and
    mask ``v`` keeps the bits whose vector has an odd overlap with ``v``. Any
    ``radius`` vectors leave some non-zero ``v`` with an even overlap with all of
    them, and the mask of that ``v`` drops every bit in which the pair differs.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    return [
        sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def bucket_links(
    run: np.ndarray, prints: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows in the same run whose fingerprints differ in few enough bits.

    ``run`` numbers the runs of a sorted table. Rows are compared with the row 1, 2, ...
    places below, as long as any run reaches that far.
    """
    last = np.searchsorted(run, run, side="right") - 1
    at = np.arange(len(run))
    step = 1
    while len(at := at[at + step <= last[at]]):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits
        if near.any():
            yield at[near], at[near] + step
        step += 1


def links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints linked within ``max_bits`` bits.

    ``prints`` holds distinct ``fingerprint`` values and a ``node`` for each. Every value
    goes to one bucket for each covering mask. Each bucket is compared in full, but only
    a spanning forest of its links is returned, so output never grows with the square
    of a group. A large bucket is cut into blocks, and pairs of blocks are compared in
    separate tasks. Bucket sizes are written out before they are joined, so that adaptive
    execution can split a large bucket's rows there too.
    """
    keys = ["mask", "bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, keys):
            run = np.cumsum(run_starts(rows, keys))
            prints = rows.column("fingerprint").to_numpy().view(np.uint64)
            nodes = rows.column("node").to_numpy()
            label = np.arange(len(run))
            for a, b in bucket_links(run, prints, max_bits):
                label = local_labels(
                    len(run), np.r_[np.arange(len(run)), a], np.r_[label, b]
                )
            far = np.flatnonzero(nodes != nodes[label])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[far]), pa.array(nodes[label[far]])], ["a", "b"]
            )

    masks = F.array(
        *(
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bucket"))
            for i, m in enumerate(covering_masks(max_bits))
        )
    )
    rows = prints.select("node", "fingerprint", F.inline(masks))
    sizes = materialize(rows.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    return (
        rows.join(sizes, ["mask", "bucket"])
        .withColumn("blocks", F.ceil(F.col("n") / block_rows))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            "mask",
            "bucket",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "fingerprint",
            "node",
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare, "a long, b long")
    )


def signed(bits: int) -> int:
    """A 64-bit mask as Spark's signed long."""
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(
    docs: DataFrame, max_bits: int = MAX_BITS, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows that repeat an id are each
    returned. A row without an id is never an end of a link; it gets the component of
    the documents that share its fingerprint, or null if there are none.
    """
    prints = materialize(fingerprints(docs, id, text))
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    parts = connected_components(links(groups.where("node is not null"), max_bits))
    # written out, so that the join can split the documents of a very common fingerprint
    groups = materialize(
        groups.join(parts, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of a folder's documents, the fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Columns are unchanged. Different texts that share an id are different documents.
    Rows without an id all stay, since nothing tells which of them to keep.
    """
    found = near_duplicates(docs, max_bits)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return keep_one_text(docs, max_bits).union(docs.where("doc_id is null"))


def keep_one_text(docs: DataFrame, max_bits: int) -> DataFrame:
    """One row with an id of each near-duplicate group, where ids don't tell documents apart."""

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    rows = materialize(
        docs.where("doc_id is not null").select(
            F.col("doc_id").alias("id"), printed("text").alias("fingerprint"), F.struct(*docs.columns).alias("row")
        )
    )
    nodes = rows.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    parts = connected_components(links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint")
    return rows.join(parts, "fingerprint", "left").groupBy(group).agg(F.min_by("row", "id").alias("row")).select("row.*")
