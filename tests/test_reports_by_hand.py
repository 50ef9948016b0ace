"""Reports over a few made-up trips, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.rows import T0, frame, trip, zones
from tripsmith.operators import keep_positive
from tripsmith.plans import duplicates, lookup_checks, monitoring, quality

JUNE = "yellow_tripdata_2023-06.parquet"


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _copies(spark):
    """One trip four times: twice alike in May, again in June, and with another fare; and a single trip."""
    return frame(
        spark, trip(), trip(), trip(source_file=JUNE), trip(fare_amount=-12.5), trip(PULocationID=11)
    )


def test_duplicate_groups(spark):
    found = duplicates.duplicate_groups(_copies(spark))
    assert _rows(found, "PULocationID", "n_rows", "n_distinct_rows", "n_files") == [(10, 4, 2, 2)]


def test_dedup_gap_causes(spark):
    # per file: 3 rows of the repeated trip remain, 2 of them distinct
    found = duplicates.dedup_gap_causes(_copies(spark))
    assert _rows(found, "cause", "n_rows") == [("copy_in_other_file", 1), ("differing_values", 1)]
    none = duplicates.dedup_gap_causes(frame(spark))
    assert _rows(none, "cause", "n_rows") == [("copy_in_other_file", 0), ("differing_values", 0)]


def test_survivor_risk(spark):
    trips = frame(spark, trip(), trip(trip_distance=0.0), trip(PULocationID=11), trip(PULocationID=12, trip_distance=0.0))
    assert _rows(duplicates.survivor_risk(trips), "PULocationID", "n_rows", "n_valid") == [(10, 2, 1)]


def test_rejects_name_the_first_failed_check(spark):
    trips = frame(
        spark,
        trip(),
        trip(tpep_pickup_datetime=None, passenger_count=0.0),
        trip(trip_distance=float("nan")),
        trip(passenger_count=-1.0),
    )
    assert _rows(quality.rejects(trips), "reject_reason") == [
        ("missing_distance",),
        ("missing_pickup",),
        ("nonpositive_passengers",),
    ]
    assert keep_positive(trips).count() == 1


def test_late_rows_are_filed_in_another_month(spark):
    april = T0 - dt.timedelta(days=10)
    found = quality.late_rows(frame(spark, trip(), trip(tpep_pickup_datetime=april), trip(source_file=JUNE)))
    assert found.count() == 2


def test_unmatched_zones_and_fanout(spark):
    trips = frame(spark, trip(), trip(PULocationID=999), trip(DOLocationID=10))
    lookup = zones(spark, (10, "North", "Field", None), (10, "North", "Fields", None), (20, "South", "Quay", None))
    unmatched = lookup_checks.unmatched_zones(trips, lookup)
    assert _rows(unmatched, "role", "location_id", "n_rows") == [("pickup", 999, 1)]
    # id 10 is listed twice: two pickups and one dropoff are each doubled
    columns = ("location_id", "lookup_rows", "pickup_trips", "dropoff_trips", "extra_rows")
    assert _rows(lookup_checks.join_fanout(trips, lookup), *columns) == [(10, 2, 2, 1, 3)]


def test_lookup_conflicts(spark):
    # Made-up lookup lines: a padded repeat and an unreadable id.
    raw = spark.createDataFrame(
        [("1", "North", "Field", None), (" 1 ", "North", "Yard", None), ("x", "South", "Quay", None), ("2", "South", "Pier", None)],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    assert _rows(lookup_checks.lookup_conflicts(raw), "issue", "Zone") == [
        ("repeated", "Field"),
        ("repeated", "Yard"),
        ("unreadable", "Quay"),
    ]


def test_refund_pairs(spark):
    back = {"fare_amount": -12.5, "tip_amount": -2.5, "total_amount": -15.0}
    trips = frame(
        spark,
        trip(),
        trip(),  # a repeat counts once
        trip(**back),
        trip(**back, payment_type=4),  # a second reversal of the same original
        trip(**{**back, "fare_amount": None}),  # no original with a NULL fare
        trip(**back, source_file=JUNE),  # its original is in another file
        trip(total_amount=float("nan"), PULocationID=11),
        trip(tip_amount=0.0, PULocationID=12),
        trip(**{**back, "tip_amount": 0.0}, PULocationID=12),
    )
    columns = ("PULocationID", "source_file", "n_reversals", "n_matched", "refunded_total")
    may = "yellow_tripdata_2023-05.parquet"
    assert _rows(monitoring.refund_pairs(trips), *columns) == [
        (10, may, 3, 1, 15.0),
        (10, JUNE, 1, 0, 0.0),
        (12, may, 1, 1, 15.0),
    ]


def test_speed_bands_exclude_their_edge(spark):
    # 15 minutes: 6.25 miles are 25 mph
    trips = frame(spark, trip(trip_distance=6.25), trip(trip_distance=6.5), trip(tpep_dropoff_datetime=T0))
    found = monitoring.zone_pair_speed_bands(trips).collect()
    assert {r.over_mph: r.n_trips for r in found} == {10: 1, 25: 1, None: 1}


def test_peak_counts_trips_over_midnight_and_not_those_that_just_ended(spark):
    def ride(start, end):
        return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end)

    first, second = dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 2)
    hour = dt.timedelta(hours=1)
    trips = frame(
        spark,
        ride(first + hour, first + 2 * hour),
        ride(first + 2 * hour, first + 3 * hour),  # starts as the one before ends
        ride(second - hour, second + hour),
        ride(second - 2 * hour, second),  # ends at midnight, so only on the first date
    )
    found = monitoring.in_progress_peak(trips)
    assert _rows(found, "trip_date", "peak_trips", "peak_at") == [
        (first.date(), 2, second - hour),
        (second.date(), 1, second),
    ]
