"""BPE encoding that reuses content-defined chunks shared by documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.bpe import ByteBpe, byte_bpe, tokenizer_path

#: A chunk ends where this many leading bits of the rolling hash are zero: every 4 KB on average.
CUT_BITS = 12
#: Bytes between two cuts at least.
SHORTEST_CHUNK = 512
#: Bytes of chunk text that a worker keeps encoded before it starts anew.
KEPT_BYTES = 48_000_000
#: Bytes of text in one batch of results.
BATCH_BYTES = 4_000_000
#: A random number for each byte value, the same in every process.
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a UTF-8 text start: 0 and every cut, ascending.

    The hash of a position sums the random numbers of the 32 bytes before it, each
    shifted by its distance, so a cut depends on these bytes alone and the same passage
    is cut alike wherever it stands. Five doublings of the window compute it for all
    positions at once.
    """
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    cuts = np.flatnonzero(rolled[:-1] >> np.uint32(32 - CUT_BITS) == 0) + 1
    kept = [0]
    for cut in cuts[(data[cuts] & 0xC0) != 0x80].tolist():  # never inside a character
        if cut - kept[-1] >= SHORTEST_CHUNK:
            kept.append(cut)
    return np.array(kept)


def chunk_key(text: str | None) -> int:
    """The smallest hash of a text's chunks, which texts that share most chunks mostly share."""
    raw = (text or "").encode()
    if not raw:
        return 0
    cuts = chunk_cuts(np.frombuffer(raw, np.uint8)).tolist()
    return min(xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(cuts, [*cuts[1:], len(raw)], strict=True)) >> 1


class ChunkEncoder:
    """Encodes texts chunk by chunk; a chunk seen before is not encoded again."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.held = 0

    def chunk(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk, and the byte at which each of them ends."""
        found = self.known.get(raw)
        if found is None:
            ids = self.bpe.encode(raw.decode())
            found = ids, np.cumsum(self.bpe.widths[ids])
            if self.held > KEPT_BYTES:
                self.known.clear()
                self.held = 0
            self.held += len(raw)
            self.known[raw] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, equal to encoding it in one go.

        No token spans a printable ASCII character followed by a space, whatever stands
        around them. The text between the last such place before a cut and the next one
        after it is therefore encoded again, and the chunks' own ids hold outside. If a
        chunk's tokens don't end exactly there, the repair grows to the next such place.
        """
        raw = text.encode()
        if not raw:
            return np.zeros(0, np.uint32)
        data = np.frombuffer(raw, np.uint8)
        cuts = chunk_cuts(data)
        if len(cuts) == 1:
            return self.chunk(raw)[0]
        safe = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
        safe = np.r_[0, safe, len(raw)]
        out: list[np.ndarray] = []
        done = 0  # bytes whose ids are in ``out``
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(raw)], strict=True):
            if end <= done:
                continue
            ids, ends = self.chunk(raw[start:end])
            # the stretch of this chunk that can be taken over starts and ends at safe places
            a = safe[np.searchsorted(safe, max(start, done))]
            b = safe[np.searchsorted(safe, end, side="right") - 1]
            while a < b and a > start and ends[np.searchsorted(ends, a - start)] != a - start:
                a = safe[np.searchsorted(safe, a, side="right")]
            while a < b and ends[np.searchsorted(ends, b - start)] != b - start:
                b = safe[np.searchsorted(safe, b) - 1]
            if a >= b:
                continue
            if a > done:
                out.append(self.bpe.encode(raw[done:a].decode()))
            first = np.searchsorted(ends, a - start, side="right") if a > start else 0
            out.append(ids[first : np.searchsorted(ends, b - start) + 1])
            done = int(b)
        if done < len(raw):
            out.append(self.bpe.encode(raw[done:].decode()))
        return np.concatenate(out)


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``: its token ids, and their text.

    Ids equal those of encoding each whole text with the file ``tokenizer``. Documents
    are dealt out by the smallest hash of their content-defined chunks, which brings
    copies to the same task; there, every distinct chunk is encoded once. Ranges of that
    hash and the id are dealt, so a large group of copies spreads over several tasks,
    each of which encodes it once. Null and empty texts give no ids and an empty text.
    """
    path = tokenizer or tokenizer_path()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([chunk_key(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["doc_id", "text", "key"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(byte_bpe(path))

        def result(rows: list[tuple]) -> pa.RecordBatch:
            names, kinds = ["doc_id", "ids", "decoded"], [pa.int64(), pa.list_(pa.int32()), pa.string()]
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
            )

        rows, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "")
                decoded = encoder.bpe.decode(ids)
                rows.append((doc.as_py(), ids.astype(np.int32), decoded))
                size += len(decoded)
                if size > BATCH_BYTES:
                    yield result(rows)
                    rows, size = [], 0
        if rows:
            yield result(rows)

    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return (
        rows.mapInArrow(keyed, "doc_id long, text string, key long")
        .repartitionByRange("key", "doc_id")
        .select("doc_id", "text")
        .mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of a folder's documents."""
    found = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
