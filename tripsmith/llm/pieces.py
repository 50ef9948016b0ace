"""SentencePiece encoding through a table of distinct marked words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripsmith.llm.bpe import tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"
#: Stands for a space inside SentencePiece; texts that hold it mean a space by it.
MARK = "▁"
#: Distinct words that a task keeps segmented before it starts a new table.
KEPT_WORDS = 1_000_000
#: Bytes of text in one batch of results.
BATCH_BYTES = 4_000_000
#: A word with the spaces before it.
MARKED_WORD = re.compile(" ( *[^ ]*)")

@lru_cache(maxsize=2)
def piece_model(path: str) -> SentencePieceProcessor:
    """One model for each worker process and file."""
    return SentencePieceProcessor(model_file=path)


def words_stay_apart(model: SentencePieceProcessor) -> bool:
    """Whether no piece has a mark after another character, so none spans two marked words."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return not any(MARK in piece.lstrip(MARK) for piece in pieces)


def marked_words(text: str) -> list[str]:
    """The text's marked words, each without its first mark.

    SentencePiece puts a mark before the text and one for each space. A marked word is a
    run of marks and what follows up to the next mark; an empty text has none.
    """
    return MARKED_WORD.findall(f" {text.replace(MARK, ' ')}") if text else []


class WordTable:
    """The ids of every distinct marked word seen so far, under the word's number."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        self.lone = [model.piece_to_id(MARK)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def add(self, words: list[str]) -> None:
        """Segment new words. Encoding puts back the mark that each lacks, but not before nothing."""
        found = [ids or self.lone for ids in self.model.encode(words, num_threads=1)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, new])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text: every word's number stands at its position and is replaced by its ids."""
        if len(self.number) > KEPT_WORDS:
            self.clear()
        before = len(self.number)
        numbers = [
            np.array([self.number.setdefault(w, len(self.number)) for w in marked_words(t)], np.int64) for t in texts
        ]
        if len(self.number) > before:
            self.add(list(islice(self.number, before, None)))
        return [self.joined(n) for n in numbers]

    def joined(self, words: np.ndarray) -> np.ndarray:
        starts = self.ends[words]
        sizes = self.ends[words + 1] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


def encode_documents(
    docs: DataFrame, model: str | None = None, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``, as the SentencePiece file ``model`` has them.

    No piece may span two marked words; the ids of a text are then those of its marked
    words, in order. Each task keeps a table of distinct words, segments a word when it
    first meets it, and joins the ids back by position. Null and empty texts give no ids
    and an empty text; repeated rows are each returned, and so are rows without an id.
    """
    path = model or tokenizer_path(name=PIECE_FILE)
    if not words_stay_apart(piece_model(path)):
        raise ValueError(f"pieces of {path} span several words")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(piece_model(path))

        def result(rows: list[tuple]) -> pa.RecordBatch:
            docs, texts = zip(*rows, strict=True)
            ids = table.encode(texts)
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            decoded = [table.model.decode(i.tolist()) if len(i) else "" for i in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
            )

        rows, size = [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                rows.append((doc.as_py(), text.as_py() or ""))
                size += len(rows[-1][1]) + 1
                if size > BATCH_BYTES:
                    yield result(rows)
                    rows, size = [], 0
        if rows:
            yield result(rows)

    return docs.select(F.col(id).cast("long"), text).mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of a folder's documents."""
    found = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
