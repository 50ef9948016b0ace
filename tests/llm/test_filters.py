"""Quality rules, toxicity, licences, URLs and language model scores against plain versions."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tripsmith.llm import toxicity
from tripsmith.llm.bpe import byte_bpe, tokenizer_path
from tripsmith.llm.licenses import TEMPLATES, find_licenses
from tripsmith.llm.lm import SubwordLattice, score_documents
from tripsmith.llm.quality import keep_good, quality_statistics, repeated_words, words
from tripsmith.llm.toxicity import drop_toxic, label_model, score_documents as score_toxicity
from tripsmith.llm.urls import UrlRule, judge_urls


def plain_statistics(text):
    """Words, their characters, symbols, repeated lines and words of repeated windows."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics(spark, odd_documents):
    texts = ["a b c a b c", "a a a a", "a b c d a b c", "x\nx\n\n x\nx", "a <b> | #", "a b a b a", prose(60, 1) * 2]
    docs = odd_documents.union(spark.createDataFrame([(50 + i, t, "", 0) for i, t in enumerate(texts)], odd_documents.schema))
    want = {r.doc_id: plain_statistics(r.text or "") for r in docs.collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in quality_statistics(docs).collect()} == want


def test_repeats_in_a_text_of_millions_of_words(spark):
    # an invented text: numbers that never repeat, between two copies of three words
    text = f"one two three {' '.join(map(str, range(4_194_294)))} one two three"
    docs = spark.createDataFrame([(text,)], "text string")
    assert docs.select(repeated_words(words(F.col("text")))).first()[0] == 6


def test_good_documents_stay(spark):
    texts = [prose(200, 1), prose(20, 2), "Word " * 200, prose(200, 3).upper(), " | ".join(prose(200, 4).split()), None]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, w string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert keep_good(docs.limit(0)).count() == 0


def labelled(spark, n):
    """Invented documents; every fifth holds made-up insults and is labelled toxic."""
    texts = [prose(60, i) + (" grobnak you vilesnort grobnak" if i % 5 == 0 else "") for i in range(n)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score2 string")
    return docs, spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(n)], "doc_id long, toxic int")


def test_toxic_documents_are_found(spark):
    docs, labels = labelled(spark, 600)
    known = labels.where("doc_id < 400")
    found = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, known).where("doc_id >= 400").collect()}
    assert found == {i: i % 5 == 0 for i in range(400, 600)}
    kept = drop_toxic(docs, known)
    assert kept.columns == docs.columns and kept.count() == 480


def test_each_insult_takes_one_voter(spark):
    # made-up insults, each in toxic texts of its own
    insults = ["grobnakel", "vilesnort", "mugwompish", "zarfling", "zarfmonk"]
    rows = [(f"{prose(20, i)} {insults[i % 5]}", 1) for i in range(50)] + [(prose(20, i), 0) for i in range(50)]
    with mock.patch.object(toxicity, "VOTERS", 6):
        found = toxicity.find_voters(spark.createDataFrame(rows, "text string, toxic int"), 50, 50)
    assert sorted(found) == ["grobnakel", "mugwompis", "vilesnort", "zarf", "zarfling", "zarfmonk"]


def test_toxicity_without_examples(spark, odd_documents):
    none = spark.createDataFrame([(0, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    assert drop_toxic(odd_documents, none).count() == 10
    assert drop_toxic(odd_documents.limit(0), none.limit(0)).count() == 0


def test_label_model_outvotes_wrong_labels():
    import numpy as np

    rng = np.random.default_rng(5)
    truth = rng.random(2000) < 0.3
    votes = np.column_stack([np.where(rng.random(2000) < 0.85, truth, ~truth) for _ in range(7)])
    labels = np.where(rng.random(2000) < 0.9, truth, ~truth)
    assert ((label_model(votes, labels) > 0.5) == truth).mean() > 0.97


def test_licences(spark, odd_documents):
    texts = [
        "Released under the MIT License.",
        "x CC-BY y, all rights reserved; All Rights Reserved",
        "This work is licensed under the GNU General Public License, version 3.",
        "mit and license are words, under no terms",
    ]
    docs = odd_documents.union(spark.createDataFrame([(20 + i, t, "", 0) for i, t in enumerate(texts)], odd_documents.schema))
    found = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert found[20].labels == "mit" and found[20].base_labels == "" and found[20].first_word is None
    assert tuple(found[21])[1:7] == (10, 3, 1, 7, "cc-by,reserved", "cc-by,reserved")
    assert found[22].labels == "gpl,gpl-3.0" and found[22].first_word == 7
    assert found[23].labels == "" and found[0].n_words == 0 and found[8].n_words == 6
    assert find_licenses(docs.limit(0)).count() == 0


def test_every_notice_is_found_at_its_words(spark):
    texts, want = [], []
    for i, notice in enumerate(TEMPLATES):
        texts += [f"{prose(30, i)} {notice.text.upper()}. {prose(30, -i)}", " ".join(reversed(re.findall(r"\w+", notice.text)))]
        want += [{notice.label}, set()]
    # a made-up notice with a changed word outside its key phrase, and one without its key phrase
    texts += ["Released beneath the MIT License", "Released under the MIT terms", "SPDX-License-Identifier: Other"]
    want += [{"mit"}, set(), set()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = {"no such phrase": "none"}
    found = {r.doc_id: set(filter(None, r.labels.split(","))) for r in find_licenses(docs, phrases=phrases).collect()}
    wrong = [(texts[i], found[i]) for i, labels in enumerate(want) if not (found[i] >= labels if labels else not found[i])]
    assert wrong == []


def test_urls(spark):
    urls = [
        ("http://Www.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("http://a.com/en", "a.com", "/en", None, None),
        ("https://x.net/fr/#t", "x.net", "/fr/", "net/fr/", "block"),
        ("https://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
        ("no url", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls[2] = ("http://a.com/en", "a.com", "/en", "com/", "allow")
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = sorted(judge_urls(pages).collect())
    assert [tuple(r)[1:] for r in found] == [u[1:] for u in urls]
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_rules(spark):
    rules = (UrlRule("s.net/shop/1", "block"), UrlRule("s.net/blog/1", "allow"))
    urls = [f"http://s.net/{branch}/{i}" for branch in ("shop", "blog", "news") for i in (*range(10, 20), 7)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r.verdict for r in judge_urls(pages, rules).collect()}
    assert {b: found[f"http://s.net/{b}/7"] for b in ("shop", "blog", "news")} == {"shop": "block", "blog": "allow", "news": "allow"}


@pytest.mark.parametrize("labelled", [6, 60, 600])
def test_templates_without_labelled_pages_are_allowed(spark, labelled):
    bad = [f"http://s.net/{'fr' if i % 2 else 'es'}/{i}" for i in range(labelled)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*bad, "http://s.net/en/7", "http://t.org/en/7"])], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert found == {i: "block" if i < labelled else "allow" for i in range(labelled + 2)}


def test_allowed_pages_of_a_template_outweigh_its_host(spark):
    rules = (UrlRule("s.net/shop/", "block"), UrlRule("s.net/blog/1", "allow"))
    urls = [*(f"http://s.net/shop/{i}" for i in range(100)), "http://s.net/blog/1", "http://s.net/blog/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert found[99] == "block" and found[100] == found[101] == "allow"


def test_rules_deep_in_a_path_are_told_apart(spark):
    rules = (UrlRule("s.net/a/b/c/d/shop/1", "block"), UrlRule("s.net/a/b/c/d/blog/1", "allow"))
    urls = [f"http://s.net/a/b/c/d/{branch}/{i}" for branch in ("shop", "blog") for i in (*range(10, 20), 7)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (found["http://s.net/a/b/c/d/shop/7"], found["http://s.net/a/b/c/d/blog/7"]) == ("block", "allow")


def test_lattice_sums_all_segmentations():
    import numpy as np

    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba"]
    logs = np.log([0.3, 0.2, 0.15, 0.1, 0.05, 0.2])
    lattice, weight = SubwordLattice(pieces, logs), dict(zip(pieces, np.exp(logs), strict=True))
    for word in ("a", "abba", "babab"):
        raw, total = f" {word}".encode(), 0.0
        for cuts in itertools.product([0, 1], repeat=len(raw) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(raw)]
            total += math.prod(weight.get(raw[a:b], 0.0) for a, b in itertools.pairwise(at))
        assert lattice.log_probability(word) == pytest.approx(math.log(total))


def test_document_probabilities(spark, odd_documents):
    found = score_documents(odd_documents, F.col("doc_id") == 5).collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in odd_documents.collect()}
    counts = Counter(t for r in odd_documents.collect() if r.doc_id != 5 for t in tokens[r.doc_id])
    size = sum(counts.values()) + len(counts) + 1
    assert len(found) == 10 and byte_bpe(tokenizer_path()).size == 50257
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / size) for t in own))
        assert r.score < 0
    assert score_documents(odd_documents.limit(0), F.lit(False)).count() == 0
