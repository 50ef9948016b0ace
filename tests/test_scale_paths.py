"""Paths taken only at scale: the shuffle-join fallback and very hot keys."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tests.rows import frame, trip
from tripsmith.operators import dedup_by_key, zones_are_broadcastable
from tripsmith.plans.audit import value_parity
from tripsmith.warehouse import TripWarehouse


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _rows(df):
    def norm(v):
        if v is None:
            return (0, "")
        if isinstance(v, float) and v != v:
            return (1, "")
        return (2, str(v))

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_lookup_size_check(spark, sf0001):
    zones = TripWarehouse(spark, sf0001).zones()
    assert zones_are_broadcastable(zones)
    assert not zones_are_broadcastable(zones, max_rows=10)
    assert not zones_are_broadcastable(zones, max_bytes=100)


def test_hot_identity_collapses_before_the_shuffle(spark):
    # Made-up rows: one identity holds 20,000 copies next to 100 other trips.
    template = frame(spark, trip())
    values = template.first().asDict()
    hot = spark.range(20_000).select(
        *[
            (F.col("id").cast("double") if c == "fare_amount" else F.lit(values[c]).cast(t)).alias(c)
            for c, t in template.dtypes
        ]
    )
    cold = frame(spark, *[trip(PULocationID=1000 + i) for i in range(100)])
    df = hot.unionByName(cold).drop("source_file").repartition(8)
    out = dedup_by_key(df)
    plan = _plan(out)
    assert "partial_max" in plan
    rows = out.collect()
    assert len(rows) == 101
    assert max(r.fare_amount for r in rows if r.PULocationID == 10) == 19_999.0


def test_values_are_compared_after_one_shuffle_of_whole_rows(spark):
    # Made-up trips: one alike, one with another fare, one with the same two fares, one on a single side.
    both = [trip(), trip(PULocationID=12, fare_amount=1.0), trip(PULocationID=12, fare_amount=2.0)]
    left = frame(spark, *both, trip(PULocationID=11, fare_amount=None), trip(PULocationID=13)).drop("source_file")
    right = frame(spark, *both, trip(), trip(PULocationID=12, fare_amount=2.0), trip(PULocationID=11)).drop("source_file")
    out = value_parity(left, right)
    plan = _plan(out)
    tree = plan.split("\n\n")[0]  # what runs first stands last
    assert plan.count("hashpartitioning(") == 1 and tree.rindex("Generate") < tree.rindex("Exchange")
    found = {r.column_name: (r.n_trips, r.n_differing) for r in out.collect()}
    assert len(found) == 11 and found.pop("fare_amount") == (3, 1) and set(found.values()) == {(3, 0)}
