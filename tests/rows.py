"""Hand-built trip rows for unit tests.

Every value here is made up for the tests; none comes from real trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType

from tripsmith.schema import CANONICAL

CONFORMED = StructType(CANONICAL.fields + [StructField("source_file", StringType())])
T0 = dt.datetime(2023, 5, 1, 10, 0, 0)


def trip(**changes):
    """One valid conformed trip, with ``changes`` applied."""
    base = {
        "VendorID": 1,
        "tpep_pickup_datetime": T0,
        "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=15),
        "passenger_count": 1.0,
        "trip_distance": 3.0,
        "PULocationID": 10,
        "DOLocationID": 20,
        "payment_type": 1,
        "fare_amount": 12.5,
        "total_amount": 15.0,
        "tip_amount": 2.5,
        "source_file": "yellow_tripdata_2023-05.parquet",
    }
    base.update(changes)
    return tuple(base[f.name] for f in CONFORMED.fields)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), CONFORMED)


def zones(spark, *rows):
    """Parsed lookup rows ``(LocationID, Borough, Zone, service_zone)``."""
    return spark.createDataFrame(
        list(rows), "LocationID long, Borough string, Zone string, service_zone string"
    )
