"""Duration estimates, near copies, file spans and value parity over invented trips."""

from __future__ import annotations

import datetime as dt

from tests.rows import T0, frame, trip, zones
from tripsmith.plans.audit import value_parity
from tripsmith.plans.estimates import duration_estimates
from tripsmith.plans.jobs import keyed_result
from tripsmith.plans.near_copies import near_copies
from tripsmith.plans.spans import TripSummaries


def lasting(minutes, start=T0, **changes):
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **changes)


def test_estimates_use_the_pair_then_the_zone_then_the_distance(spark):
    november = T0.replace(month=11)
    known = [lasting(10, DOLocationID=20, VendorID=i) for i in range(400)]
    known += [lasting(40, DOLocationID=21, VendorID=i) for i in range(400)]
    asked = [(10, 20, 3.0), (10, 21, 3.0), (10, 99, 3.0), (98, 99, 3.0), (98, 99, 1e300)]
    later = [lasting(5, november, VendorID=None, PULocationID=p, DOLocationID=d, trip_distance=m) for p, d, m in asked]
    rows = duration_estimates(frame(spark, *known, *later)).collect()
    found = {(r.PULocationID, r.DOLocationID): r.predicted_seconds for r in rows if r.predicted_seconds < 1e4}
    assert len(rows) == 5 and all(0 < r.predicted_seconds < 1e9 for r in rows)
    assert 590 < found[10, 20] < 650 and 2200 < found[10, 21] < 2410
    assert 1150 < found[10, 99] < 1250 and 1150 < found[98, 99] < 1250
    alone = duration_estimates(frame(spark, *later[:1])).first()
    assert round(alone.predicted_seconds) == 900  # nothing to learn from: 3 miles at 12 mph


def test_near_copies_appear_once_each(spark):
    def at(seconds, **changes):
        return lasting(15, T0 + dt.timedelta(seconds=seconds), **changes)

    close = [at(29, VendorID=None), at(59), at(31, trip_distance=3.05), at(31, PULocationID=9), at(90)]
    found = near_copies(frame(spark, at(29), *close).drop("source_file")).collect()
    pairs = sorted((r.first_pickup.second, r.first_vendor or 0, r.second_pickup.second, r.second_distance) for r in found)
    assert pairs == [(29, 0, 29, 3.0), (29, 0, 31, 3.05), (29, 0, 59, 3.0), (29, 1, 31, 3.05), (29, 1, 59, 3.0), (31, 1, 59, 3.0)]
    assert near_copies(frame(spark, at(0), at(0), at(0)).drop("source_file")).count() == 3


def test_spans_count_a_trip_sent_twice_once(spark, scratch):
    summaries = TripSummaries(spark, scratch)
    summaries.add(frame(spark, *(trip(PULocationID=i, source_file="a") for i in range(30))), "1")
    summaries.add(frame(spark, *(trip(PULocationID=i, source_file="b") for i in range(20, 60))), "2")
    summaries.add(frame(spark, trip(PULocationID=5, source_file="c"), trip(PULocationID=6, trip_distance=0.0, source_file="c")), "3")
    found = {(r.first_file, r.last_file): (r.n_files, round(r.approx_trips)) for r in summaries.spans().collect()}
    assert found == {("a", "a"): (1, 30), ("b", "b"): (1, 40), ("c", "c"): (1, 1), ("a", "b"): (2, 60), ("b", "c"): (2, 41), ("a", "c"): (3, 60)}


def test_value_parity_compares_sets(spark):
    lookup = zones(spark, (10, "North", "Field", None), (10, "North", "Field again", None))
    one = [trip(), trip(PULocationID=11, tip_amount=None), trip(PULocationID=12, tip_amount=0.0), trip(PULocationID=13)]
    two = [trip(), trip(PULocationID=11, tip_amount=float("nan")), trip(PULocationID=12, tip_amount=-0.0), trip(PULocationID=14)]
    left, right = (keyed_result(frame(spark, *rows), lookup) for rows in (one, two))
    right = right.union(right).withColumn("duration_seconds", right["duration_seconds"].cast("double"))
    found = {r.column_name: (r.n_trips, r.n_differing, r.is_match) for r in value_parity(left, right).collect()}
    assert len(found) == 18 and found.pop("tip_amount") == (3, 1, False)
    assert set(found.values()) == {(3, 0, True)}
