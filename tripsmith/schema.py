"""Canonical trip schema and the column groups the jobs are defined over."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SOURCE_FILE = "source_file"

# The 11 canonical trip columns, in output order, with the types every layout is
# conformed to.  Times are wall-clock values without a zone.
CANONICAL = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
    ]
)
CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL.fields)

# Every column of the current monthly layout, in file order (source_file excluded).
# The rowwise profile keeps all of them.
SOURCE_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)
SOURCE_COLUMNS = tuple(f.name for f in SOURCE_SCHEMA.fields)

# A trip must have all of these; a NULL (or NaN for the doubles) rejects it.
REQUIRED = (PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "passenger_count")

# Trip identity used by the key dedup.  It is not unique in the raw data.
TRIP_KEY = ("VendorID", PICKUP, "PULocationID", "DOLocationID")

# Survivor order of the key dedup: the greatest row by these columns, compared in
# this order, each descending with NULLs last.
SURVIVOR_ORDER = (
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "total_amount",
    "tip_amount",
)

ZONE_COLUMNS = ("PUZone", "PUBorough", "DOZone", "DOBorough")
DERIVED_COLUMNS = ("duration_seconds", "pickup_hour", "avg_speed_mph")

# Pickup zones of the lookup whose service class marks an airport.
AIRPORT_SERVICE_ZONE = "Airport"

# The conformed trips and the keyed result as they are stored.
CONFORMED_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, total_amount double, tip_amount double, source_file string"
)
KEYED_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, total_amount double, tip_amount double, "
    "PUZone string, PUBorough string, DOZone string, DOBorough string, "
    "duration_seconds bigint, pickup_hour int, avg_speed_mph double"
)
