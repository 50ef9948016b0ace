"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tripsmith.llm import components
from tripsmith.llm.components import connected_components, local_labels
from tripsmith.llm.simhash import covering_masks, fingerprint, keep_one, links, near_duplicates
from tripsmith.llm.storage import materialize
from tripsmith.llm.vectors import linked_pairs, similar_vectors


def smallest_reached(ids, pairs):
    """For each id, the smallest one reachable over ``pairs``."""
    reach = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    return reach


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 560)]
    ring = [(1000 + i, 1000 + (i + 7) % 50) for i in range(50)]
    edges = [*chain, *star, *ring, (3, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    ids = {x for e in edges[:-1] for x in e}
    assert {r.node: r.component for r in found} == smallest_reached(ids, edges[:-1])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture()
def split_small_partitions(spark):
    """Let adaptive execution treat a few kilobytes as a skewed partition."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "8k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def executed_plan(df):
    """The plan of ``df`` after it has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_large_star_is_split(spark, split_small_partitions):
    plans = []

    def noting(df):
        plans.append(executed_plan(df))
        return materialize(df)

    edges = spark.range(1, 20_001).selectExpr("0L as a", "id as b")
    with mock.patch.object(components, "materialize", noting):
        found = connected_components(edges)
    assert found.where("component = 0").count() == found.count() == 20_001
    assert any("SortMergeJoin(skew=true)" in p for p in plans)


def test_a_very_common_fingerprint_is_split(spark, split_small_partitions):
    texts = F.when(F.col("id") % 10 == 0, F.concat(F.lit("word "), F.col("id").cast("string"))).otherwise("same text")
    docs = spark.range(0, 20_000, 1, 8).select(F.col("id").alias("doc_id"), texts.alias("text"))
    found = near_duplicates(docs)
    assert "SortMergeJoin(skew=true)" in executed_plan(found)
    assert found.where("component_id = 1").count() >= 18_000 and found.count() == 20_000


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_close_values_agree_under_a_mask(radius):
    masks = covering_masks(radius)
    for bits in itertools.islice(itertools.combinations(range(64), radius), 0, None, 7):
        change = sum(1 << b for b in bits)
        assert any(change & m == 0 for m in masks)


def test_links_in_split_buckets_lose_no_component(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(40)}
    for _ in range(200):  # values one or two bits from others
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    prints = sorted(prints)
    rows = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    edges = [(r.a, r.b) for r in links(rows, 2, block_rows=3).collect()]
    near = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert smallest_reached(range(len(prints)), edges) == smallest_reached(range(len(prints)), near)


def test_fingerprint_ignores_case_and_white_space():
    assert fingerprint("One\ttwo  THREE four") == fingerprint(" one two three\nfour ")
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("one two") != fingerprint("one")


def test_near_duplicates_of_odd_documents(spark, odd_documents):
    found = [(r.doc_id, r.component_id) for r in near_duplicates(odd_documents).collect()]
    assert len(found) == 10
    groups = dict(found)
    assert groups[0] == groups[1] == groups[2] == 0 and groups[5] == groups[4] == 4 and groups[7] == 6
    kept = keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 6, 8]
    assert keep_one(odd_documents.limit(0)).count() == 0


def test_different_texts_with_one_id_stay(spark):
    texts = [(1, prose(60, 1)), (5, prose(60, 1)), (5, prose(60, 2)), (5, prose(60, 3)), (5, prose(60, 3)), (None, "x")]
    kept = keep_one(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([texts[0], texts[2], texts[3], texts[5]], key=str)


def test_near_duplicates_without_ids(spark):
    rows = spark.createDataFrame([(None, prose(60, 1)), (5, prose(60, 1)), (None, "x")], "doc_id long, text string")
    assert keep_one(rows).count() == 3
    assert {(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()} == {(None, 5), (5, 5), (None, None)}


def test_tile_products_find_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 24))
    x[700:] = x[:800] + rng.normal(size=(800, 24)) * rng.uniform(0.3, 0.6, size=(800, 1))  # many near the threshold
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = {(i, j) for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.9, 1)), strict=True)}
    got = {(i, j) for a, b in linked_pairs(x, x, 0.9, same=True) for i, j in zip(a, b, strict=True)}
    assert got == want and len(want) > 100


def test_similar_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=8)
    rows = [(i, (base + rng.normal(size=8) * 0.05).tolist()) for i in range(10, 40)]
    rows += [(100, rows[0][1]), (101, rows[0][1]), (1, None), (2, []), (3, [0.0] * 8), (4, [float("nan")] * 8)]
    rows += [(5, [None] + [1.0] * 7), (6, [float("inf")] * 8), (7, [1.0, 2.0]), (8, (-base).tolist())]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, links string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table).collect()}
    close = [i for i, _ in rows if 10 <= i < 200]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i in close}
    for i in close:
        assert got[i] == (sum(unit[i] @ unit[j] >= 0.9 for j in close if j != i), 10, i == 10)
    assert all(got[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 8))
    assert similar_vectors(table.limit(0)).count() == 0


def test_local_labels():
    assert local_labels(6, np.array([5, 3, 1]), np.array([3, 1, 4])).tolist() == [0, 1, 2, 1, 1, 1]
