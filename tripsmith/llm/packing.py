"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.bpe import byte_bpe, tokenizer_path
from tripsmith.llm.storage import materialize

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 0
#: Pieces or bins that one task packs.
ITEMS_PER_TASK = 100_000
#: A bin with at most this share of its room left counts as full.
FULL_SHARE = 1 / 128
#: Another round is worth it while it saves at least this share of the open bins.
LEAST_SAVING = 0.001

#: One piece inside a bin, in the order in which the pieces are placed.
PIECE = np.dtype([("doc_id", "<i8"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i8"), ("ids_crc32", "<i8")])
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(tokens: int, room: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces: whole sequences, with the rest in front."""
    rest = tokens % room
    return [rest] * (rest > 0) + [room] * (tokens // room)


def tokenized_pieces(
    docs: DataFrame,
    room: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The pieces of every document: where each starts, its length and its ids' CRC-32."""
    path = tokenizer or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(bpe.encode(value.as_py() or ""), END_ID).astype("<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), room)):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc, piece, start, length, crc))
                    start += length
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(PIECE.names)
            )

    return docs.select(F.col(id).cast("long"), text).mapInArrow(cut, PIECE_COLUMNS)


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Positions of the items in each bin, by best fit, longest first.

    Bins with the same room left share a stack, and one integer marks the stacks that
    hold any, so the tightest bin for an item is the lowest mark from its length up.
    """
    bins: list[list[int]] = []
    stacks: list[list[int]] = [[] for _ in range(room + 1)]
    marks = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = marks >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            at = stacks[left].pop()
            if not stacks[left]:
                marks ^= 1 << left
            bins[at].append(item)
        else:
            left, at = room, len(bins)
            bins.append([item])
        left -= length
        stacks[left].append(at)
        marks |= 1 << left
    return bins


def packing_round(items: DataFrame, tasks: int, room: int) -> DataFrame:
    """Best-fit ``items`` (length, members) within each of ``tasks`` partitions into bins."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        # rows may arrive in any order; sorting them makes a repeated task give the same bins
        rows = rows.sort_by([("length", "descending"), ("members", "ascending")])
        lengths, members = rows.column("length").to_numpy(), rows.column("members").to_pylist()
        bins = best_fit(lengths, room)
        fills = [int(lengths[b].sum()) for b in bins]
        joined = [b"".join(members[i] for i in b) for b in bins]
        for at in range(0, len(bins), 10_000):
            part = slice(at, at + 10_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(fills[part], pa.int64()), pa.array(joined[part], pa.binary())],
                ["length", "members"],
            )

    return items.repartition(tasks).mapInArrow(pack, "length long, members binary")


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS, per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """The columns of ``pieces``, with the sequence and the offset at which each piece lies.

    Every partition best-fits its own pieces. Bins that are nearly full are done; the
    others become the items of the next round, in fewer partitions, until one partition
    has seen them all or another round no longer saves bins. A task never holds more
    than about ``per_task`` items.
    """

    def as_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.zeros(batch.num_rows, PIECE)
            for name in PIECE.names:
                packed[name] = batch.column(name).to_numpy()
            members = pa.array([p.tobytes() for p in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("length"), members], ["length", "members"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside = [np.frombuffer(m, PIECE) for m in batch.column("members").to_pylist()]
            if not inside:
                continue
            rows = np.concatenate(inside)
            sizes = np.array([len(m) for m in inside])
            ends = np.cumsum(rows["length"])
            before = np.r_[0, ends[np.cumsum(sizes) - 1][:-1]]
            offset = ends - rows["length"] - np.repeat(before, sizes)
            sequence = np.repeat(batch.column("sequence_id").to_numpy(), sizes)
            columns = [pa.array(np.ascontiguousarray(rows[n])) for n in PIECE.names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)], [*PIECE.names, "sequence_id", "offset"]
            )

    whole = F.col("length") >= room * (1 - FULL_SHARE)
    items = pieces.select(*PIECE.names).mapInArrow(as_items, "length long, members binary")
    done, left = [items.where(whole)], items.where(~whole)
    count = left.count()
    while count:
        tasks = -(-count // per_task)
        bins = materialize(packing_round(left, tasks, room))
        done.append(bins.where(whole))
        left, before = bins.where(~whole), count
        count = left.count()
        if tasks == 1 or before - bins.count() < LEAST_SAVING * before:
            done.append(left)
            break
    return (
        reduce(DataFrame.union, done)
        .select(F.monotonically_increasing_id().alias("sequence_id"), "members")
        .mapInArrow(placed, f"{PIECE_COLUMNS}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, room: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Every document of ``docs`` in sequences of at most ``room`` tokens, one row per piece.

    A document is its token ids followed by an end id; null and empty texts are the end
    id alone. Only documents longer than a sequence are cut. Columns: doc_id, piece,
    start (tokens of the document before it), length, ids_crc32, sequence_id, offset.
    Rows that repeat a document are packed each, and so are rows without an id.
    """
    return pack_pieces(materialize(tokenized_pieces(docs, room, tokenizer)), room)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder, packed into sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
