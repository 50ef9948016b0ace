"""Monthly files that are delivered again, over invented trips."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import T0, frame, trip, zones
from tripsmith.plans.jobs import keyed_result
from tripsmith.plans.redelivery import TripStore

APRIL, MAY = "yellow_tripdata_2023-04.parquet", "yellow_tripdata_2023-05.parquet"


@pytest.fixture()
def lookup(spark):
    return zones(spark, (10, "North", "Field", None), (10, "North", "Field again", None), (20, "South", "Pier", None))


def fares(store):
    return sorted((r.PULocationID, r.fare_amount) for r in store.keyed.read().collect())


def test_correction_takes_back_what_the_earlier_delivery_held(spark, scratch, lookup):
    store = TripStore(spark, scratch, lookup)
    late = T0 + dt.timedelta(minutes=40)
    april = [trip(source_file=APRIL, fare_amount=1.0, PULocationID=11), trip(source_file=APRIL, PULocationID=14)]
    may = [
        trip(PULocationID=11, fare_amount=2.0, tpep_dropoff_datetime=late),  # outranks April's copy
        trip(PULocationID=12),  # only known from this delivery
        trip(VendorID=None, PULocationID=13),
    ]
    store.deliver(frame(spark, *april, *may), [APRIL, MAY])
    assert fares(store) == [(11, 2.0), (12, 12.5), (13, 12.5), (14, 12.5)]

    corrected = [trip(VendorID=None, PULocationID=13, fare_amount=5.0), trip(PULocationID=10)]
    for _ in range(2):
        store.deliver(frame(spark, *corrected), [MAY])
        assert fares(store) == [(10, 12.5), (10, 12.5), (11, 1.0), (13, 5.0), (14, 12.5)]
    rebuilt = keyed_result(frame(spark, *april, *corrected), lookup)
    now = store.keyed.read()
    assert now.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(now).isEmpty()

    store.deliver(frame(spark, *corrected).limit(0), [MAY])  # the file is withdrawn
    assert fares(store) == [(11, 1.0), (14, 12.5)]
    assert store.trips.read().count() == 2


def test_delivery_cut_off_before_the_trips_are_published(spark, scratch, lookup, monkeypatch):
    store = TripStore(spark, scratch, lookup)
    store.deliver(frame(spark, trip(PULocationID=11), trip(PULocationID=12)), [MAY], "first")
    with monkeypatch.context() as stop:
        stop.setattr(store.trips, "publish", lambda name: None)
        store.deliver(frame(spark, trip(PULocationID=13)), [MAY], "second")
    assert store.trips.read().count() == 2
    store.deliver(frame(spark, trip(PULocationID=13)), [MAY], "second")
    assert fares(store) == [(13, 12.5)] and store.trips.read().count() == 1


def test_delivery_writes_only_the_trips_that_it_touches(spark, scratch, lookup):
    store = TripStore(spark, scratch, lookup)
    store.deliver(frame(spark, *(trip(source_file=APRIL, PULocationID=100 + i) for i in range(50))), [APRIL], "a")
    store.deliver(frame(spark, trip(PULocationID=11), trip(PULocationID=101)), [MAY], "b")
    written = spark.read.parquet(f"{scratch}/keyed").where("update = 'b' and not removed")
    assert written.count() == 2 and len(fares(store)) == 51


def test_first_delivery_stores_no_removals(spark, scratch, lookup):
    store = TripStore(spark, scratch, lookup)
    store.deliver(frame(spark, trip(), trip(PULocationID=11)), [MAY])
    stored = spark.read.parquet(f"{scratch}/keyed/version=1").where("update != 'done'")
    assert sorted(r.removed for r in stored.collect()) == [False] * 3  # zone 10 is listed twice
