"""Single-row behaviours of the cleanse, dedup, enrich and measure steps."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.rows import T0, frame, trip, zones
from tripsmith.functions import duration_exact, duration_whole, parse_time_text, pickup_hour
from tripsmith.operators import (
    dedup_by_key,
    dedup_rows,
    dedup_rows_within,
    drop_incomplete,
    keep_positive,
    reject_reason,
)
from tripsmith.plans.jobs import cleanse, keyed_from_clean
from tripsmith.plans.user_functions import enrich_by_batch_function
from tripsmith.sources import parse_zone_lookup

NAN = float("nan")


@pytest.mark.parametrize(
    "column", ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
               "trip_distance", "passenger_count"]
)
def test_missing_required_field_drops_trip(spark, column):
    assert drop_incomplete(frame(spark, trip(**{column: None}))).count() == 0


@pytest.mark.parametrize("column", ["trip_distance", "passenger_count"])
def test_nan_required_number_drops_trip(spark, column):
    assert drop_incomplete(frame(spark, trip(**{column: NAN}))).count() == 0


@pytest.mark.parametrize("value", [0.0, -1.0])
@pytest.mark.parametrize("column", ["trip_distance", "passenger_count"])
def test_non_positive_drops_trip(spark, column, value):
    assert keep_positive(frame(spark, trip(**{column: value}))).count() == 0


def test_optional_fields_never_reject(spark):
    rows = frame(
        spark,
        trip(VendorID=None),
        trip(fare_amount=None, PULocationID=11),
        trip(fare_amount=-10.0, total_amount=-12.0, PULocationID=12),
        trip(tpep_dropoff_datetime=T0 - dt.timedelta(seconds=5), PULocationID=13),
    )
    assert keep_positive(rows).count() == 4


def test_reject_reason_is_first_failed_check(spark):
    rows = frame(
        spark,
        trip(tpep_pickup_datetime=None, trip_distance=-1.0),
        trip(trip_distance=NAN, passenger_count=0.0),
        trip(trip_distance=0.0, passenger_count=0.0),
        trip(passenger_count=-2.0),
        trip(),
    )
    reasons = [r[0] for r in rows.select(reject_reason()).collect()]
    assert reasons == [
        "missing_pickup",
        "missing_distance",
        "nonpositive_distance",
        "nonpositive_passengers",
        None,
    ]


def test_null_vendor_keys_are_equal(spark):
    rows = frame(spark, trip(VendorID=None), trip(VendorID=None, fare_amount=1.0))
    out = dedup_by_key(rows.drop("source_file")).collect()
    assert len(out) == 1 and out[0].fare_amount == 12.5


def test_keyed_keeps_greater_fare_of_a_reversal(spark):
    rows = frame(spark, trip(fare_amount=-10.0), trip(fare_amount=10.0))
    out = cleanse(rows).collect()
    assert [r.fare_amount for r in out] == [10.0]


def test_invalid_twin_never_removes_valid_trip(spark):
    rows = frame(spark, trip(trip_distance=0.0, tpep_dropoff_datetime=T0 + dt.timedelta(hours=2)),
                 trip(trip_distance=2.0))
    out = cleanse(rows).collect()
    assert [r.trip_distance for r in out] == [2.0]


def test_survivor_order_nulls_last_nan_first(spark):
    rows = frame(spark, trip(payment_type=None), trip(payment_type=2), trip(payment_type=1))
    assert cleanse(rows).first().payment_type == 2
    rows = frame(spark, trip(fare_amount=NAN), trip(fare_amount=100.0))
    assert math.isnan(dedup_by_key(rows.drop("source_file")).first().fare_amount)


def test_row_dedup_scopes(spark):
    a = trip()
    b = trip(source_file="yellow_tripdata_2023-06.parquet")
    rows = frame(spark, a, a, b, trip(fare_amount=NAN), trip(fare_amount=NAN))
    assert dedup_rows_within(rows, "source_file").count() == 3
    assert dedup_rows(rows.drop("source_file")).count() == 2


def test_whole_and_exact_duration(spark):
    pu = dt.datetime(2023, 1, 1, 0, 0, 0, 900000)
    do = dt.datetime(2023, 1, 1, 0, 0, 1, 100000)
    row = frame(spark, trip(tpep_pickup_datetime=pu, tpep_dropoff_datetime=do)).select(
        duration_whole().alias("w"), duration_exact().alias("e")
    ).first()
    assert row.w == 1 and abs(row.e - 0.2) < 1e-9


def test_measures_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pu = dt.datetime(2023, 3, 12, 1, 50)
        do = dt.datetime(2023, 3, 12, 3, 10)
        row = frame(spark, trip(tpep_pickup_datetime=pu, tpep_dropoff_datetime=do)).select(
            duration_whole().alias("d"), pickup_hour().alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.d, row.h) == (4800, 1)


def test_lookup_ids_parse_strictly(spark):
    raw = spark.createDataFrame(
        [(" 211 ",), ("x",), ("",), ("7",), ("1.5",), ("+3",)], "LocationID string"
    ).withColumn("Borough", F.lit("b")).withColumn("Zone", F.lit("z"))
    ids = [r.LocationID for r in parse_zone_lookup(raw).collect()]
    assert ids == [211, None, None, 7, None, 3]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-01-01 10:00:00", dt.datetime(2023, 1, 1, 10)),
        ("2023-01-01T10:00:00", dt.datetime(2023, 1, 1, 10)),
        ("  2023-01-01 10:00:00 ", dt.datetime(2023, 1, 1, 10)),
        ("2023-01-01 10:00:00.250", dt.datetime(2023, 1, 1, 10, 0, 0, 250000)),
        ("2023-01-01 10:00:00+02:00", dt.datetime(2023, 1, 1, 8)),
        ("2023-01-01 10:00:00-05:00", dt.datetime(2023, 1, 1, 15)),
        ("2023-01-01 00:30:00+02:00", dt.datetime(2022, 12, 31, 22, 30)),
        ("bad", None),
        ("", None),
        ("NULL", None),
        ("2023-02-30 10:00:00", None),
        ("00/00/0000 00:00", None),
        ("2023-01-01", None),
        (None, None),
    ],
)
def test_time_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_time_text("t").alias("p")).first().p == expected


def test_time_text_tolerates_ansi_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2023-02-30 10:00:00",), ("2023-01-01 10:00:00+02:00",)], "t string")
        got = [r.p for r in df.select(parse_time_text("t").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == [None, dt.datetime(2023, 1, 1, 8)]


def test_extra_source_column_dropped_by_keyed_kept_by_rowwise(spark):
    from tripsmith.plans.jobs import keyed_result, rowwise_result
    from tripsmith.sources.trips import conform, conform_all_columns

    lookup = zones(spark, (10, "A", "Z", None))
    raw = frame(spark, trip()).withColumn("note", F.lit("extra"))
    keyed = keyed_result(conform(raw), lookup)
    rowwise = rowwise_result(conform_all_columns(raw), lookup)
    assert "note" not in keyed.columns
    cols = rowwise.columns
    assert cols.index("note") < cols.index("PUZone") and "source_file" not in cols


def test_stored_instants_become_utc_wall_clock(spark):
    from tripsmith.sources.trips import conform

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = frame(spark, trip()).withColumn(
            "tpep_pickup_datetime", F.to_timestamp(F.lit("2023-07-01T12:00:00.250+02:00"))
        )
        got = conform(raw).first().tpep_pickup_datetime
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2023, 7, 1, 10, 0, 0, 250000)


def test_file_without_month_in_its_name_counts_rows_as_late(spark):
    from tripsmith.plans.quality import late_rows, quality_by_file

    rows = frame(spark, trip(source_file="extra_upload.parquet"), trip(source_file="extra_upload.parquet", VendorID=2))
    assert quality_by_file(rows).first().late_rows == 2
    assert late_rows(rows).first().n_rows == 2


def test_batch_function_keeps_exact_values(spark):
    lookup = zones(spark, (10, "A", "Z1", None), (10, "A", "Z2", None))
    far = dt.datetime(2400, 2, 29, 23, 59, 59, 999_999)
    rows = frame(
        spark,
        trip(fare_amount=float("nan"), tip_amount=None),
        trip(VendorID=2**53 + 1, trip_distance=float("nan")),
        trip(VendorID=None, passenger_count=None),
        trip(tpep_pickup_datetime=far, tpep_dropoff_datetime=far + dt.timedelta(microseconds=1)),
        trip(tpep_dropoff_datetime=T0 - dt.timedelta(microseconds=1), DOLocationID=None),
        trip(tpep_pickup_datetime=dt.datetime(1960, 1, 1, 5, 0, 0, 1)),
    ).drop("source_file").coalesce(1)
    native = keyed_from_clean(rows, lookup, True)
    got = enrich_by_batch_function(rows, lookup).select(*native.columns)
    # as text, NULL and NaN differ and NaN equals itself
    assert sorted(map(str, got.collect())) == sorted(map(str, native.collect()))
    assert got.count() == 12
