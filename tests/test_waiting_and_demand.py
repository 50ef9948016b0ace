"""Waiting cabs and demand forecasts over invented trips."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tests.conftest import data_root
from tests.rows import T0, frame, trip
from tripsmith.plans.demand import demand_forecast, trips_demand_forecast
from tripsmith.plans.jobs import cleanse
from tripsmith.plans.waiting import match_waiting_cabs, waiting_cabs
from tripsmith.warehouse import TripWarehouse


def ride(pickup, dropoff, start, end, vendor=1):
    return trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, PULocationID=start, DOLocationID=end, VendorID=vendor)


def test_a_pickup_takes_the_cab_that_waited_longest(spark):
    def at(minutes):
        return dt.datetime(2023, 5, 2) + dt.timedelta(minutes=minutes)

    rows = [ride(at(-60), at(-10), 1, 7), ride(at(-60), at(-5), 2, 7), ride(at(5), at(50), 7, 8), ride(at(10.5), at(10.5), 7, 7)]
    rows += [ride(at(11), at(40), 7, 9), ride(at(55), at(56), 8, 9), ride(at(65), at(99), 8, 9), ride(at(65.1), at(99), 8, 9)]
    found = {(r.zone_id, r.trip_date.day): tuple(r)[2:] for r in waiting_cabs(frame(spark, *rows).drop("source_file")).collect()}
    assert found == {
        (1, 1): (1, 0, None, 0, 0),
        (2, 1): (1, 0, None, 0, 0),
        (7, 1): (0, 0, None, 2, 1),
        (7, 2): (2, 1, 900.0, 0, 0),
        (8, 2): (3, 1, 300.0, 1, 0),
        (9, 2): (0, 0, None, 4, 4),
    }


def waiting_pairs(trips, wait):
    """Each zone's pickups one after another, over all its freed cabs."""
    found = []
    for zone in {t[0] for t in trips} | {t[1] for t in trips}:
        cabs = sorted(t[3] for t in trips if t[1] == zone)
        for at in sorted(t[2] for t in trips if t[0] == zone):
            cab = next((c for c in cabs if at - wait <= c <= at), None)
            if cab is not None:
                cabs.remove(cab)
                found.append((zone, cab, at))
    return sorted(found)


@pytest.mark.parametrize("minutes", [15, 60, 100])
def test_hours_worked_through_apart_give_the_same_pairs(spark, minutes):
    def time(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    draw = random.Random(minutes)
    trips = []
    for _ in range(3000):
        pickup = draw.randrange(0, 40 * 3600)
        trips.append((draw.choice([1, 1, 1, 2]), draw.choice([1, 1, 2, 2]), pickup, pickup + draw.randrange(1, 3000)))
    rows = [ride(time(p), time(d), a, b) for a, b, p, d in trips]
    base = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    found = match_waiting_cabs(frame(spark, *rows), minutes * 60).collect()
    seconds = sorted((r.zone_id, r.freed_at // 10**6 - base, r.picked_up_at // 10**6 - base) for r in found)
    assert seconds == waiting_pairs(trips, minutes * 60) and len(seconds) > 1000


def test_forecast_ignores_missing_months_and_later_trips(spark):
    start = dt.date(2023, 4, 1)
    files = {1: "yellow_tripdata_2023-01.parquet", 3: "yellow_tripdata_2023-03.parquet"}
    known = [dt.datetime(2023, m, d, 8, k) for m in files for d in range(1, 32) for k in range(10)]
    rows = [trip(tpep_pickup_datetime=t, source_file=files[t.month]) for t in known]
    # a late pickup of a month without a file, and pickups of the forecast period
    rows.append(trip(tpep_pickup_datetime=dt.datetime(2023, 2, 3, 9), PULocationID=11, source_file=files[3]))
    later = [trip(tpep_pickup_datetime=dt.datetime(2023, 4, 2, 8, k), PULocationID=z, source_file="x") for k in range(3) for z in (10, 12)]
    found = demand_forecast(frame(spark, *rows, *later), start, 7).collect()
    assert len(found) == 7 * 24 and {r.PULocationID for r in found} == {10}
    assert Counter(r.n_trips for r in found) == {0: 167, 3: 1}
    assert all(9 < r.predicted_trips < 11 if r.window_start.hour == 8 else r.predicted_trips == 0 for r in found)
    alone = demand_forecast(frame(spark, *rows), start, 7).collect()
    assert {r.window_start: r.predicted_trips for r in alone} == {r.window_start: r.predicted_trips for r in found}
    assert demand_forecast(frame(spark, *later), start, 7).count() == 0


def test_forecast_is_no_worse_than_the_zones_own_hourly_mean(spark):
    folder = os.path.join(data_root(), "sf0.01")
    trips = cleanse(TripWarehouse(spark, folder).conformed()).select("PULocationID", "tpep_pickup_datetime").collect()
    months = {1, 2, 3, 4, 5, 6, 7, 8, 9, 11}
    seen = Counter((z, t.hour) for z, t in trips if t.year == 2023 and t.month in months)
    rows = trips_demand_forecast(spark, folder).collect()
    assert len(rows) == 28 * 24 * len({z for z, _ in seen})
    ours = sum((r.predicted_trips - r.n_trips) ** 2 for r in rows)
    plain = sum((seen[r.PULocationID, r.window_start.hour] / 303 - r.n_trips) ** 2 for r in rows)
    print(ours, plain)
    assert sum(r.n_trips for r in rows) > 0 and ours <= plain
