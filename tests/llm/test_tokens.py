"""Encoding, chat formatting and packing: exact round trips."""

from __future__ import annotations

import zlib
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tripsmith.llm import chunks
from tripsmith.llm.bpe import byte_bpe, tokenizer_path
from tripsmith.llm.chat import FOREIGN, MARKS, ChatFormat, conversation_digests, escape, format_conversations, unescape
from tripsmith.llm.packing import best_fit, pack_documents, piece_lengths

#: Pieces of invented texts that tokenizers and templates treat in special ways.
PIECES = [*MARKS, *FOREIGN, "\\", " ", "  ", "\n", "'ll", "the ", "abc", "é", "😀", "　", "\x1c", "42", "!?"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_chunked_encoding_equals_the_tokenizer(text):
    whole = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids if len(text) < 20 else None
    bpe = byte_bpe(tokenizer_path())
    with mock.patch.multiple(chunks, CUT_BITS=2, SHORTEST_CHUNK=1):
        ids = chunks.ChunkEncoder(bpe).encode(text)
    assert ids.tolist() == bpe.encode(text).tolist() and bpe.decode(ids) == text
    assert whole is None or whole == ids.tolist()


def test_encoded_documents(spark, odd_documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    found = chunks.encode_documents(odd_documents).collect()
    assert len(found) == 10
    for row in found:
        assert row.decoded == texts[row.doc_id]
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
    assert chunks.encode_documents(odd_documents.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_escaped_text_holds_no_bare_control_string(text):
    escaped = escape(text)
    assert unescape(escaped) == text
    assert all(escaped[i - 1] == "\\" for m in (*MARKS, *FOREIGN) for i in range(len(escaped)) if escaped.startswith(m, i))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<turn>"]), TEXTS), max_size=5))
def test_chat_reads_back(turns):
    chat = ChatFormat(byte_bpe(tokenizer_path()))
    ids, mask = chat.assemble(turns)
    assert chat.turns(ids) == turns
    assert "".join(chat.learnt(ids, mask)) == "".join(t for r, t in turns if r == "assistant")


def test_conversations_with_odd_rows(spark):
    # invented turns: out of order, repeated, with nulls
    rows = [(2, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 0, "user", "a"), (3, None, None, None), (None, 0, "user", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chat = ChatFormat(byte_bpe(tokenizer_path()))
    found = {r.conv_id: chat.turns(np.array(r.ids)) for r in format_conversations(chats).collect()}
    assert found == {2: [("user", "a"), ("user", "a"), ("assistant", "b")], 3: [("", "")]}
    assert {r.conv_id: r.loss_chars for r in conversation_digests(chats).collect()} == {2: 1, 3: 0}
    assert conversation_digests(chats.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    assert piece_lengths(25, 10) == [5, 10, 10] and piece_lengths(20, 10) == [10, 10] and piece_lengths(1, 10) == [1]


def test_packed_documents(spark, odd_documents):
    more = spark.createDataFrame([(i, prose(i * 7 % 900, i), "", 0) for i in range(100, 400)], odd_documents.schema)
    bpe = byte_bpe(tokenizer_path())
    docs = odd_documents.union(more)
    rows = pack_documents(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_sequence: dict = {}
    total = 0
    for r in rows:
        ids = np.append(bpe.encode(texts[r.doc_id]), 0).astype("<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total += r.length
    assert total == sum(len(bpe.encode(r.text or "")) + 1 for r in docs.collect())
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= 1.02 * total / 2048 + 1
    assert pack_documents(docs.limit(0)).count() == 0
