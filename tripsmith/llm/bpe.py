"""Byte-level BPE with the vocabulary of a tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split rule that byte-level BPE files of this kind imply.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_of_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes and decodes like the tokenizer file, its special tokens included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _bytes_of_characters()
        ranks = {
            bytes(byte[c] for c in piece): rank
            for piece, rank in spec["model"]["vocab"].items()
            if piece not in special
        }
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.special = special
        self.pieces = [b""] * self.size
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.pieces[i] = piece
        #: Bytes that each id stands for.
        self.widths = np.array([len(p) for p in self.pieces])
        self._bpe = tiktoken.Encoding(
            "file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, unsigned 32-bit."""
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of ``text`` if the strings of special tokens are ordinary text."""
        return self._bpe.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process and file."""
    return ByteBpe(path)
