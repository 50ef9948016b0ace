"""Merkle manifests, spelling variants and SentencePiece ids against plain versions."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripsmith.llm.bpe import tokenizer_path
from tripsmith.llm.merkle import folded_root, leaf_digest, merkle_manifest, proof_digest
from tripsmith.llm.pieces import PIECE_FILE, WordTable, encode_documents, piece_model
from tripsmith.llm.spelling import near_counts, sorted_lists, spelling_variants


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and each leaf's siblings from below."""
    proofs, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf] += [nodes[k] for k in range(i // 3 * 3, min(i // 3 * 3 + 3, len(nodes))) if k != i]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 8])
def test_manifest_equals_a_plain_tree(spark, height):
    # invented rows: one large source, small ones, one without a name, repeated rows and ids, nulls
    names = ["big"] * 40 + ["é", "b", None, None, "b", ""]
    rows = [(i % 43, s, None if i % 7 == 0 else f"é{i}\n", 1) for i, s in enumerate(names)] + [(0, "big", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf int")
    leaves = sorted(((r[1] is not None, (r[1] or "").encode()), r[0], sha(*map(field, r[:3]))) for r in rows)
    groups = [list(g) for _, g in groupby(leaves, key=lambda r: r[0])]
    trees = [plain_tree([leaf for _, _, leaf in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    want = [
        (doc, leaf, subroot, root, sha(*proof, *upper))
        for g, (subroot, proofs), upper in zip(groups, trees, above, strict=True)
        for (_, doc, leaf), proof in zip(g, proofs, strict=True)
    ]
    found = merkle_manifest(docs, ["doc_id", "source", "text"], height=height)
    digest = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")))
    assert sorted(map(tuple, digest.collect())) == sorted(want)
    assert found.where(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert merkle_manifest(docs.limit(0), ["doc_id"], height=height).count() == 0


def test_altered_row_fails_its_proof(spark):
    docs = spark.createDataFrame([(i, "s", f"line {i}\nend") for i in range(10)], "doc_id long, source string, text string")
    received = leaf_digest("doc_id", F.when(F.col("doc_id") == 4, F.lit("line 4")).otherwise(F.col("text")))
    found = merkle_manifest(docs.withColumn("received", received), ["doc_id", "text"], keep=("received",))
    wrong = found.where(folded_root(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    chance = random.Random(3)
    words = {"".join(chance.choices("abé", k=chance.choice([5, 5, 6, 7, 8]))): chance.choice([3, 4, 7, 13, 30]) for _ in range(300)}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = [(i, "1".join([w] * n), 0) for i, (w, n) in enumerate(words.items())]
    docs = spark.createDataFrame([*rows, (1, None, 0), (1, "", 0), (2, "abcde ABCDE four", 0)], "doc_id long, text string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert spelling_variants(docs.limit(0)).count() == 0
    lists = sorted_lists(spark.createDataFrame(list(words.items()), "word string, n long"), per_task=10)
    assert {r.word: r.n_near for r in near_counts(lists).collect()} == {w: len(v) for w, v in near.items() if v}


MODEL = tokenizer_path(name=PIECE_FILE)
#: Pieces of invented texts that SentencePiece treats in special ways.
PIECES = [" ", "  ", "▁", "\n", "\t", "\x00", "the", "The ", "é", "😀", "　", "<s>", "<0x41>", "42", "ing", "a"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=4))
def test_joined_words_equal_the_library(texts):
    table, model = WordTable(piece_model(MODEL)), piece_model(MODEL)
    for _ in range(2):  # the second time, every word is known
        assert [i.tolist() for i in table.encode(texts)] == [model.encode(t) for t in texts]


def test_sentencepiece_ids_of_odd_documents(spark, odd_documents):
    model = piece_model(MODEL)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    found = encode_documents(odd_documents).collect()
    assert len(found) == 10
    for row in found:
        ids = model.encode(texts[row.doc_id])
        assert row.ids == ids and row.decoded == (model.decode(ids) if ids else "")
    assert encode_documents(odd_documents.limit(0)).count() == 0
