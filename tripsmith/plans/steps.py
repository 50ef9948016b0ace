"""Each step of the trip job on its own, over every conformed row.

These expose the building blocks of the job as queries of their own, so a step
can be inspected, tested or reused without running the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.functions import avg_speed_mph, duration_exact, duration_whole, parse_time_text, pickup_hour
from tripsmith.operators import (
    attach_zone,
    dedup_by_key,
    dedup_rows,
    dedup_rows_within,
    drop_incomplete,
    keep_positive,
)
from tripsmith.plans import sql_common as sql
from tripsmith.schema import DROPOFF, PICKUP, SOURCE_FILE
from tripsmith.sources.landing import read_parquet
from tripsmith.warehouse import CURRENT_TRIPS, LEGACY_TRIPS, TRIP_FILES, TripWarehouse


def scan_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the Parquet files in ``folder``, as stored.

    Other files beside them (a CSV, a readme, unfinished uploads) are ignored; a
    folder without Parquet files raises ``FileNotFoundError``.
    """
    return read_parquet(spark, folder)


def trips_scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The current-layout trip table exactly as stored."""
    return TripWarehouse(spark, folder).table(CURRENT_TRIPS)


def zone_lookup_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup with ``LocationID`` read as an integer (NULL when it is not one)."""
    return TripWarehouse(spark, folder).zones()


def parse_time_columns(legacy: DataFrame) -> DataFrame:
    """Pickup and dropoff text beside the times they read as."""
    return legacy.select(
        F.col(PICKUP).alias("pickup_text"),
        F.col(DROPOFF).alias("dropoff_text"),
        parse_time_text(PICKUP).alias("pickup"),
        parse_time_text(DROPOFF).alias("dropoff"),
    )


def trips_parse_time_text(spark: SparkSession, folder: str) -> DataFrame:
    """The older layout's time text and its parsed timestamps."""
    return parse_time_columns(TripWarehouse(spark, folder).table(LEGACY_TRIPS))


def trips_drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed trips with every required field present."""
    return drop_incomplete(TripWarehouse(spark, folder).conformed())


def trips_keep_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Complete conformed trips with positive distance and passenger count."""
    return keep_positive(TripWarehouse(spark, folder).conformed())


def trips_dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip identity over all conformed rows, uncleansed, fixed survivor."""
    return dedup_by_key(TripWarehouse(spark, folder).conformed().drop(SOURCE_FILE))


def trips_dedup_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeated inside one monthly file kept once; copies across files stay."""
    return dedup_rows_within(TripWarehouse(spark, folder).conformed(), SOURCE_FILE)


def trips_dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct conformed row once, over the whole table."""
    return dedup_rows(TripWarehouse(spark, folder).conformed().drop(SOURCE_FILE))


def trips_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed trip with its pickup zone and borough names."""
    wh = TripWarehouse(spark, folder)
    return attach_zone(wh.conformed(), wh.zones(), "PU", wh.broadcast_zones)


def trips_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed trip with its dropoff zone and borough names."""
    wh = TripWarehouse(spark, folder)
    return attach_zone(wh.conformed(), wh.zones(), "DO", wh.broadcast_zones)


def trips_duration_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-second duration of every conformed trip."""
    return TripWarehouse(spark, folder).conformed().select(
        PICKUP, DROPOFF, duration_whole().alias("duration_seconds")
    )


def trips_duration_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional duration of every conformed trip."""
    return TripWarehouse(spark, folder).conformed().select(
        PICKUP, DROPOFF, duration_exact().alias("duration_seconds")
    )


def trips_pickup_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour of every conformed trip."""
    return TripWarehouse(spark, folder).conformed().select(PICKUP, pickup_hour().alias("pickup_hour"))


def trips_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Average speed of every conformed trip from distance and whole-second duration."""
    trips = TripWarehouse(spark, folder).conformed().select(
        "trip_distance", duration_whole().alias("duration_seconds")
    )
    return trips.withColumn("avg_speed_mph", avg_speed_mph("trip_distance", "duration_seconds"))


def parquet_listing(listing: DataFrame) -> DataFrame:
    """Rows of a landing-folder listing that a Parquet folder read takes."""
    return listing.where(F.col("file_name").endswith(".parquet")).select(
        "file_name", "layout", "period", "landed_at"
    )


def landing_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files a folder read takes, with their layout."""
    return parquet_listing(TripWarehouse(spark, folder).table(TRIP_FILES))


# --- DuckDB statements of the same results, for checks ----------------------------

_ZONE_ROLE = """SELECT t.*, z.Zone AS {p}Zone, z.Borough AS {p}Borough
    FROM conformed t LEFT JOIN zones z ON t.{p}LocationID = z.LocationID"""

TRIPS_SCAN_RAW_SQL = "SELECT * FROM taxi_trips"
ZONE_LOOKUP_PARSE_SQL = sql.with_ctes([sql.ZONES_CTE], "SELECT * EXCLUDE (raw_id) FROM zones")
TRIPS_PARSE_TIME_TEXT_SQL = f"""SELECT tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
       {sql.time_text_sql('tpep_pickup_datetime')} AS pickup,
       {sql.time_text_sql('tpep_dropoff_datetime')} AS dropoff
FROM trips_legacy"""
TRIPS_DROP_INCOMPLETE_SQL = sql.with_ctes([sql.CONFORMED_CTE, sql.COMPLETE_CTE], "SELECT * FROM complete")
TRIPS_KEEP_POSITIVE_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE, sql.COMPLETE_CTE, sql.VALID_CTE], "SELECT * FROM valid"
)
TRIPS_DEDUP_BY_KEY_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    """SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (source_file), row_number() OVER (
        PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
        ORDER BY tpep_dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST,
                 trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST,
                 fare_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
                 tip_amount DESC NULLS LAST) AS rn
    FROM conformed
) WHERE rn = 1""",
)
TRIPS_DEDUP_ROWS_BY_FILE_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE], "SELECT * EXCLUDE (source_file) FROM (SELECT DISTINCT * FROM conformed)"
)
TRIPS_DEDUP_ROWS_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE], "SELECT DISTINCT * EXCLUDE (source_file) FROM conformed"
)
TRIPS_PICKUP_ZONE_SQL = sql.with_ctes([sql.CONFORMED_CTE, sql.ZONES_CTE], _ZONE_ROLE.format(p="PU"))
TRIPS_DROPOFF_ZONE_SQL = sql.with_ctes([sql.CONFORMED_CTE, sql.ZONES_CTE], _ZONE_ROLE.format(p="DO"))
TRIPS_DURATION_WHOLE_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {sql.WHOLE_DURATION_SQL} AS duration_seconds"
    " FROM conformed t",
)
TRIPS_DURATION_EXACT_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {sql.EXACT_DURATION_SQL} AS duration_seconds"
    " FROM conformed t",
)
TRIPS_PICKUP_HOUR_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    "SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM conformed",
)
TRIPS_AVG_SPEED_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"""SELECT trip_distance, duration_seconds,
       CASE WHEN duration_seconds > 0
            THEN trip_distance / (CAST(duration_seconds AS DOUBLE) / CAST(3600.0 AS DOUBLE)) END AS avg_speed_mph
FROM (SELECT trip_distance, {sql.WHOLE_DURATION_SQL} AS duration_seconds FROM conformed t)""",
)
LANDING_PARQUET_FILES_SQL = (
    "SELECT file_name, layout, period, landed_at FROM trip_files WHERE suffix(file_name, '.parquet')"
)
