"""Value shifts, route delays and public figures over invented trips."""

from __future__ import annotations

import datetime as dt

from pytest import approx

from tests.rows import T0, frame, trip
from tripsmith.plans.release import public_release
from tripsmith.plans.routes import route_delays


def test_delays_count_trips_that_ended_within_the_look_back(spark):
    def ended(before, minutes=10, **changes):
        end = T0 - before
        return trip(tpep_pickup_datetime=end - dt.timedelta(minutes=minutes), tpep_dropoff_datetime=end, **changes)

    tick, month = dt.timedelta(microseconds=1), dt.timedelta(days=28)
    others = [ended(tick), ended(month, 20, VendorID=None), ended(month + tick, 50), ended(0 * tick, 70), ended(tick, 90, DOLocationID=5)]
    rows = route_delays(frame(spark, trip(), *others)).where(f"tpep_pickup_datetime = timestamp_ntz'{T0}'").collect()
    assert [tuple(r)[4:] for r in rows] == [(900, 2, 900.0, 1.0)]


def test_small_groups_move_to_the_next_level(spark):
    def rides(n, hour, pickup, dropoff, **changes):
        return [trip(VendorID=i, tpep_pickup_datetime=T0.replace(hour=hour), PULocationID=pickup, DOLocationID=dropoff, **changes) for i in range(n)]

    trips = [
        *rides(5, 8, 1, 2, fare_amount=None),
        *rides(3, 8, 1, 3),
        *rides(2, 8, 1, 4),
        *rides(4, 9, 1, 2),
        *rides(1, 10, 1, 2),
        *rides(4, 9, 7, 2),
    ]
    found = {(r.level, r.period_start.hour, r.PULocationID, r.DOLocationID): (r.n_trips, r.avg_fare) for r in public_release(frame(spark, *trips)).collect()}
    assert found == {(1, 8, 1, 2): (5, None), (2, 8, 1, None): (5, 12.5), (3, 0, 1, None): (5, 12.5)}
