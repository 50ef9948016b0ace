"""Properties of the steps: idempotence, order independence and agreement between forms."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import T0, frame, trip
from tripsmith.operators import dedup_by_key, dedup_rows, dedup_rows_within
from tripsmith.plans import user_functions
from tripsmith.plans.jobs import cleanse, keyed_result
from tripsmith.plans.steps import trips_avg_speed
from tripsmith.schema import CANONICAL_COLUMNS, SURVIVOR_ORDER, TRIP_KEY
from tripsmith.warehouse import TripWarehouse


def _rows(df):
    def norm(v):
        if v is None:
            return (0, "")
        if isinstance(v, float) and v != v:
            return (1, "")
        return (2, str(v))

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_cleanse_is_idempotent(spark, sf0001):
    once = cleanse(TripWarehouse(spark, sf0001).conformed())
    assert _rows(cleanse(once)) == _rows(once)


def test_keyed_result_ignores_partitioning_and_order(spark, sf0001):
    wh = TripWarehouse(spark, sf0001)
    base = keyed_result(wh.conformed(), wh.zones())
    shuffled = wh.conformed().repartition(7).orderBy(F.rand(seed=3))
    assert _rows(keyed_result(shuffled, wh.zones())) == _rows(base)


def test_dedup_sizes_are_ordered(spark, sf0001):
    trips = TripWarehouse(spark, sf0001).conformed()
    by_key = dedup_by_key(trips.drop("source_file")).count()
    rows = dedup_rows(trips.drop("source_file")).count()
    per_file = dedup_rows_within(trips, "source_file").count()
    assert by_key <= rows <= per_file <= trips.count()


def test_user_speed_functions_equal_native_rule(spark, sf0001):
    native = {
        (r.trip_distance, r.duration_seconds): r.avg_speed_mph
        for r in trips_avg_speed(spark, sf0001).where("trip_distance > 0").collect()
    }
    for query in (user_functions.trips_speed_row_function, user_functions.trips_speed_vector_function):
        for r in query(spark, sf0001).collect():
            assert r.avg_speed_mph == native[(r.trip_distance, r.duration_seconds)]


def test_batch_enrichment_equals_native(spark, sf0001):
    wh = TripWarehouse(spark, sf0001)
    clean = cleanse(wh.conformed())
    native = keyed_result(wh.conformed(), wh.zones())
    for split in (1, 5):
        by_batches = user_functions.enrich_by_batch_function(clean.repartition(split), wh.zones())
        assert _rows(by_batches) == _rows(native)


small = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.integers(0, 2),
        st.integers(0, 3),
        st.sampled_from([None, -5.0, 0.0, 7.5, float("nan")]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(small)
def test_key_dedup_equals_brute_force(spark, rows):
    trips = [
        trip(VendorID=v, tpep_pickup_datetime=T0 + dt.timedelta(minutes=m),
             tpep_dropoff_datetime=T0 + dt.timedelta(minutes=m + d), fare_amount=fare)
        for v, m, d, fare in rows
    ]
    got = dedup_by_key(frame(spark, *trips).drop("source_file")).collect()

    def rank(value):
        if value is None:
            return (0, 0.0)
        if isinstance(value, float) and value != value:
            return (2, 0.0)
        return (1, value)

    names = list(CANONICAL_COLUMNS)
    best = {}
    for t in trips:
        rec = dict(zip(names, t))
        key = tuple(rec[k] for k in TRIP_KEY)
        order = tuple(rank(rec[c]) for c in SURVIVOR_ORDER)
        if key not in best or order > best[key][0]:
            best[key] = (order, rec)
    assert len(got) == len(best)
    for r in got:
        want = best[tuple(r[k] for k in TRIP_KEY)][1]
        fare = want["fare_amount"]
        assert (r.fare_amount != r.fare_amount) if (fare is not None and fare != fare) else r.fare_amount == fare
        assert r.tpep_dropoff_datetime == want["tpep_dropoff_datetime"]
