"""Invented documents for the training-data operators."""

from __future__ import annotations

import random

import pytest

#: Words of no language, for invented texts.
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("ck", "dor", "fen", "gul", "han", "jo")]


def prose(n: int, seed: int) -> str:
    """An invented text of ``n`` words."""
    chosen = random.Random(seed).choices(WORDS, k=n)
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(chosen))


@pytest.fixture()
def odd_documents(spark):
    """Documents with nulls, repeated rows, long texts and columns named like results."""
    long = prose(30_000, 1)
    texts = [None, "", " \n\t", "one", prose(80, 2), prose(80, 2), long, long + " more", "é ü 😀 <|endoftext|>  x\n y"]
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, score string, component_id int")
