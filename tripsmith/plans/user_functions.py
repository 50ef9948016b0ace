"""The cleansed trips run through user-supplied Python functions.

These show the three hook styles on real work and check them against the
native rules: a per-row function and a column function computing speed, and a
batch function doing the whole enrichment with the lookup shipped once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.functions import duration_whole
from tripsmith.functions.udfs import (
    map_batches,
    row_function_udf,
    speed_per_batch,
    speed_per_row,
    vector_function_udf,
    zone_enricher,
)
from tripsmith.operators import zones_are_broadcastable
from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import TRIP_KEY
from tripsmith.warehouse import TripWarehouse

KEYED_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, total_amount double, tip_amount double, "
    "PUZone string, PUBorough string, DOZone string, DOBorough string, "
    "duration_seconds bigint, pickup_hour int, avg_speed_mph double"
)


def _timed(cleansed: DataFrame) -> DataFrame:
    return cleansed.select(*TRIP_KEY, "trip_distance", duration_whole().alias("duration_seconds"))


def speed_by_row_function(cleansed: DataFrame, fn=None) -> DataFrame:
    """Speed of each cleansed trip from a Python function called once per row."""
    udf = row_function_udf(fn or speed_per_row(), "double")
    timed = _timed(cleansed)
    return timed.withColumn("avg_speed_mph", udf("trip_distance", "duration_seconds"))


def speed_by_vector_function(cleansed: DataFrame, fn=None) -> DataFrame:
    """Speed of each cleansed trip from a pandas function over Arrow batches."""
    udf = vector_function_udf(fn or speed_per_batch())
    timed = _timed(cleansed)
    return timed.withColumn("avg_speed_mph", udf("trip_distance", "duration_seconds"))


def enrich_by_batch_function(cleansed: DataFrame, zones: DataFrame, fn=None) -> DataFrame:
    """The keyed enrichment done by a batch function reading the lookup shipped once.

    The lookup is collected to the driver for shipping only after its size is
    checked; a lookup above the bound is an error, since the function can't have it.
    """
    if not zones_are_broadcastable(zones):
        raise ValueError(f"the zone lookup's {zones.count():,} rows are too many to ship to the function")
    side = zones.where(F.col("LocationID").isNotNull()).select("LocationID", "Zone", "Borough").toPandas()
    return map_batches(cleansed.select(*cleansed.columns), fn or zone_enricher(), KEYED_SCHEMA, side)


def trips_speed_row_function(spark: SparkSession, folder: str) -> DataFrame:
    """Speed of cleansed trips from a per-row Python function."""
    return speed_by_row_function(cleanse(TripWarehouse(spark, folder).conformed()))


def trips_speed_vector_function(spark: SparkSession, folder: str) -> DataFrame:
    """Speed of cleansed trips from a vectorised pandas function."""
    return speed_by_vector_function(cleanse(TripWarehouse(spark, folder).conformed()))


def trips_enrich_batch_function(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed enrichment of cleansed trips by a batch function."""
    wh = TripWarehouse(spark, folder)
    return enrich_by_batch_function(cleanse(wh.conformed()), wh.zones())


# --- DuckDB statements of the same results, for checks ----------------------------

_SPEED_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, d AS duration_seconds,
       CASE WHEN d > 0 THEN trip_distance / (CAST(d AS DOUBLE) / CAST(3600.0 AS DOUBLE)) END AS avg_speed_mph
FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d FROM cleansed)""",
)
TRIPS_SPEED_ROW_FUNCTION_SQL = _SPEED_SQL
TRIPS_SPEED_VECTOR_FUNCTION_SQL = _SPEED_SQL
TRIPS_ENRICH_BATCH_FUNCTION_SQL = sql.with_ctes(sql.KEYED_CHAIN, "SELECT * FROM keyed")

