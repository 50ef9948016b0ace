"""Document probabilities under a unigram model that sums over all subword segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.bpe import ByteBpe, byte_bpe, tokenizer_path
from tripsmith.llm.runs import run_starts
from tripsmith.llm.storage import materialize

#: Bytes of text whose words are listed together.
BLOCK_BYTES = 32_000_000
BLOCK_COLUMNS = "block long, at int, word string, trained long, doc_id long, held_out boolean, n_words long, bag binary"


class SubwordLattice:
    """Marginal probability of a word, given the log probability of each vocabulary piece.

    A word is scored with the space before it. Pieces with a space elsewhere can't occur
    in it. Every byte is a piece, so each word has a segmentation.
    """

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.automaton = ahocorasick.Automaton()
        for piece, log in zip(pieces, logs.tolist(), strict=True):
            if piece and b" " not in piece[1:]:
                self.automaton.add_word(piece.decode("latin-1"), (len(piece), log))
        self.automaton.make_automaton()

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations, by forward recursion."""
        raw = f" {word}".encode().decode("latin-1")
        reached = [-math.inf] * (len(raw) + 1)
        reached[0] = 0.0
        for end, (length, log) in self.automaton.iter(raw):
            new, old = reached[end + 1 - length] + log, reached[end + 1]
            if old == -math.inf:
                reached[end + 1] = new
            elif new > old:
                reached[end + 1] = new + math.log1p(math.exp(old - new))
            else:
                reached[end + 1] = old + math.log1p(math.exp(new - old))
        return reached[-1]


def word_blocks(docs: DataFrame) -> DataFrame:
    """The words of each block of documents, and each document as a bag of their numbers.

    Rows with a ``word`` hold its number ``at`` in the ``block`` and how often the block's
    training documents have it. Rows with a ``bag`` are documents: word numbers, then as
    many counts. A word thus leaves a block once, however many of its documents have it.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        schema = pa.schema(
            [
                ("block", pa.int64()),
                ("at", pa.int32()),
                ("word", pa.string()),
                ("trained", pa.int64()),
                ("doc_id", pa.int64()),
                ("held_out", pa.bool_()),
                ("n_words", pa.int64()),
                ("bag", pa.binary()),
            ]
        )
        number: dict[bytes, int] = {}
        rows: list[tuple] = []
        size = 0

        def block() -> Iterator[pa.RecordBatch]:
            words = list(number)
            trained = np.zeros(len(words), np.int64)
            for _, held, _, packed in rows:
                if not held:
                    at, times = np.frombuffer(packed, "<u4").reshape(2, -1)
                    trained[at] += times
            for start in range(0, len(words), 50_000):
                part = words[start : start + 50_000]
                yield pa.RecordBatch.from_pylist([], schema) if not part else pa.RecordBatch.from_arrays(
                    [
                        pa.array([task] * len(part), pa.int64()),
                        pa.array(range(start, start + len(part)), pa.int32()),
                        pa.array([w.decode() for w in part], pa.string()),
                        pa.array(trained[start : start + len(part)]),
                        *(pa.nulls(len(part), schema.field(i).type) for i in range(4, 8)),
                    ],
                    schema=schema,
                )
            for start in range(0, len(rows), 1_000):
                part = rows[start : start + 1_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([task] * len(part), pa.int64()),
                        *(pa.nulls(len(part), schema.field(i).type) for i in range(1, 4)),
                        *(pa.array(c, schema.field(i + 4).type) for i, c in enumerate(zip(*part, strict=True))),
                    ],
                    schema=schema,
                )

        for batch in batches:
            for doc, text, held in zip(*(batch.column(i) for i in range(3)), strict=True):
                raw = (text.as_py() or "").encode().lower()
                bag = Counter(words := raw.split())
                at = [number.setdefault(w, len(number)) for w in bag]
                packed = np.array([at, list(bag.values())], "<u4").tobytes()
                rows.append((doc.as_py(), held.as_py(), len(words), packed))
                size += len(raw)
                if size >= BLOCK_BYTES:
                    yield from block()
                    number, rows, size = {}, [], 0
                    task += 1
        yield from block()

    return docs.mapInArrow(listed, BLOCK_COLUMNS)


def piece_counts(words: DataFrame, path: str) -> np.ndarray:
    """How often each vocabulary piece occurs when the tokenizer splits the training words.

    The sums have one row for each piece at most, so the vocabulary bounds what is collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        total = np.zeros(bpe.size, np.int64)
        for batch in batches:
            ids = [bpe.encode_plain(f" {w}") for w in batch.column(0).to_pylist()]
            if ids:
                times = np.repeat(batch.column(1).to_numpy(), [len(i) for i in ids])
                np.add.at(total, np.concatenate(ids), times)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit, pa.int64()), pa.array(total[hit])], ["piece", "n"])

    counts = np.zeros(byte_bpe(path).size, np.int64)
    rows = words.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    for piece, n in rows.collect():
        counts[piece] = n
    return counts


def word_scores(words: DataFrame, bpe: ByteBpe, counts: np.ndarray, ends: int) -> DataFrame:
    """``words`` (word, c) with the natural log of the word's marginal probability."""
    # every piece counts once more than seen, so each byte and each word stays possible
    logs = np.log((counts + 1) / (counts.sum() + len(counts) + ends + 1))
    pieces = bpe.pieces

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = SubwordLattice(pieces, logs)
        for batch in batches:
            found = [lattice.log_probability(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], ["word", "c", "log"])

    return words.mapInArrow(score, "word string, c long, log double")


def score_documents(
    docs: DataFrame, held_out: Column, tokenizer: str | None = None, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probabilities of every row of ``docs``, learnt from the rows not ``held_out``.

    Tokens are words, A-Z in lower case, and one end for each document. ``base_score``
    adds one to every word's training count; ``score`` sums over all ways to put each
    word together from the tokenizer's pieces, weighted by how often the training words
    have them. Null and empty texts are an end alone. Columns: doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score.
    """
    path = tokenizer or tokenizer_path()
    rows = docs.select(
        F.col(id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks = materialize(word_blocks(rows))
    bags, words = blocks.where("bag is not null"), blocks.where("word is not null")
    vocabulary = materialize(words.groupBy("word").agg(F.sum("trained").alias("c")))
    known = vocabulary.where("c > 0")
    tokens, distinct = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    ends = bags.where("not held_out").count()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    counts = piece_counts(known, path)
    scored = word_scores(vocabulary, byte_bpe(path), counts, ends)
    end_log = math.log10((ends + 1) / (counts.sum() + len(counts) + ends + 1))
    each = math.log10(tokens + distinct + 1)

    def total(rows: pa.RecordBatch, words: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        found = []
        for bag in rows.column("bag").to_pylist():
            number, times = np.frombuffer(bag, "<u4").reshape(2, -1)
            found.append([times @ values[number] for values in words])
        known, base_sum, log_sum = np.array(found, float).reshape(-1, 3).T
        n = rows.column("n_words").to_numpy() + 1
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": rows.column("doc_id"),
                "held_out": rows.column("held_out"),
                "n_tokens": n,
                "n_known": known.astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(n), tokens, np.int64),
                "base_score": base_sum + math.log10(ends + 1) - n * each,
                "score": log_sum + end_log,
            }
        )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps one block's word scores at a time, while its documents pass by."""
        block, parts = None, []
        for batch in batches:
            starts = np.flatnonzero(run_starts(batch, ["block"])).tolist()
            for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                rows = batch.slice(a, b - a)
                if rows.column("block")[0].as_py() != block:
                    block, parts = rows.column("block")[0].as_py(), []
                listed = rows.num_rows - rows.column("at").null_count
                if listed:
                    c, log = (rows.column(k).slice(0, listed).to_numpy() for k in ("c", "log"))
                    parts.append((c > 0, np.log10(c + 1), log / math.log(10)))
                if listed < rows.num_rows:
                    parts = [tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else (np.zeros(0),) * 3]
                    yield total(rows.slice(listed), parts[0])

    return (
        words.join(scored, "word")
        .select("block", "at", "c", "log")
        .unionByName(bags.select("block", "doc_id", "held_out", "n_words", "bag"), allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("at").asc_nulls_last())
        .mapInArrow(
            totals,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a folder's documents; a seventh of them, by the id's CRC-32, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
