"""Conversations as token ids with a loss mask, readable back without loss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsmith.llm.bpe import ByteBpe, byte_bpe, tokenizer_path
from tripsmith.llm.runs import run_starts, whole_runs

#: What the reserved ids look like in formatted text: before the role, before the text, after it.
MARKS = ("<turn>", "<text>", "</turn>")
#: Strings that other templates and tokenizers give a meaning.
FOREIGN = ("### User:", "### Assistant:", "### System:", "<|endoftext|>")
#: Role whose texts the model learns to write.
LEARNT_ROLE = "assistant"
_CONTROL = re.compile(r"(\\*)(" + "|".join(map(re.escape, MARKS + FOREIGN)) + ")")


def escape(text: str) -> str:
    """Put a backslash before every control string, and double those that stand there."""
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


@dataclass
class ChatFormat:
    """Puts turns together from token ids; the marks have ids of their own behind the vocabulary."""

    bpe: ByteBpe

    @property
    def marks(self) -> range:
        return range(self.bpe.size, self.bpe.size + len(MARKS))

    @cached_property
    def pieces(self) -> list[bytes]:
        """What every id stands for, the marks' ids included."""
        return [*self.bpe.pieces, *(m.encode() for m in MARKS)]

    def assemble(self, turns: list[tuple[str | None, str | None]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of (role, text) turns, and which of them the model learns to write.

        Each segment is encoded alone, so no token spans a mark. The mask is the running
        sum of +1 where a learnt text starts and -1 where it ends.
        """
        before, between, after = (np.array([m], np.uint32) for m in self.marks)
        parts, learnt = [], []
        for role, text in turns:
            name, said = (self.bpe.encode_plain(escape(x or "")) for x in (role, text))
            parts += [before, name, between, said, after]
            learnt += [False, False, False, role == LEARNT_ROLE, False]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        starts = np.r_[0, ends[:-1]] if len(ends) else ends
        change = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
        np.add.at(change, starts[learnt], 1)
        np.add.at(change, ends[learnt], -1)
        ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        return ids, np.cumsum(change)[:-1] > 0

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The (role, text) turns that ``ids`` hold."""
        before, between, after = (np.flatnonzero(ids == m) for m in self.marks)
        return [
            (unescape(self.bpe.decode(ids[a + 1 : b])), unescape(self.bpe.decode(ids[b + 1 : c])))
            for a, b, c in zip(before, between, after, strict=True)
        ]

    def learnt(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The texts under the mask, in order."""
        edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
        return [unescape(self.bpe.decode(ids[a:b])) for a, b in edges.reshape(-1, 2)]

    def text(self, ids: np.ndarray) -> str:
        """The formatted text, marks included."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode()


def format_conversations(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(conv_id, ids, loss) of every conversation in ``chats`` (conv_id, turn, role, text).

    Turns are put in order by ``turn``, then role and text, nulls first; null roles and
    texts count as empty, and repeated rows are turns of their own. Rows without a
    conversation id belong to none and are left out. ``loss`` marks the ids of the
    assistant's texts.
    """
    path = tokenizer or tokenizer_path()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(byte_bpe(path))
        for rows in whole_runs(batches, ["conv_id"]):
            starts = np.flatnonzero(run_starts(rows, ["conv_id"])).tolist()
            turns = list(zip(rows.column("role").to_pylist(), rows.column("text").to_pylist(), strict=True))
            made = [chat.assemble(turns[a:b]) for a, b in zip(starts, [*starts[1:], len(turns)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows.column("conv_id").to_numpy()[starts], pa.int64()),
                    pa.array([ids.astype(np.int32) for ids, _ in made], pa.list_(pa.int32())),
                    pa.array([mask for _, mask in made], pa.list_(pa.bool_())),
                ],
                ["conv_id", "ids", "loss"],
            )

    return (
        chats.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(formatted, "conv_id long, ids array<int>, loss array<boolean>")
    )


def conversation_digests(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of what formatted conversations say when they are read back.

    Columns: conv_id, n_turns; turns_sha256 (role and text of every turn, each with a line
    feed); loss_chars and loss_sha256 (all text under the mask); formatted_chars.
    """
    path = tokenizer or tokenizer_path()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatFormat(byte_bpe(path))
        for batch in batches:
            rows = []
            for doc, ids, loss in zip(*batch.columns, strict=True):
                ids = ids.values.to_numpy()
                turns = chat.turns(ids)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                learnt = "".join(chat.learnt(ids, loss.values.to_numpy(zero_copy_only=False)))
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
                rows.append((doc.as_py(), len(turns), digests[0], len(learnt), digests[1], len(chat.text(ids))))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
            )

    return format_conversations(chats, path).mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
