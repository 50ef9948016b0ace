"""Trip analytics over the cleansed trips and the keyed result.

Every report is a grouped aggregation: Spark combines partial aggregates on the
map side, so only one small row per group and task crosses the shuffle, however
skewed the groups are (a single airport zone holds about a tenth of all pickups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsmith.functions import avg_speed_mph, duration_whole, month_key, month_key_text, pickup_hour
from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse, keyed_result
from tripsmith.schema import AIRPORT_SERVICE_ZONE, PICKUP
from tripsmith.warehouse import TripWarehouse


def _n() -> F.Column:
    return F.count(F.lit(1))


def hourly_zone_pickups(cleansed: DataFrame) -> DataFrame:
    """Trips and mean distance per pickup zone and hour of day."""
    return (
        cleansed.groupBy("PULocationID", pickup_hour().alias("pickup_hour"))
        .agg(_n().alias("n_trips"), F.avg("trip_distance").alias("avg_distance"))
    )


def borough_od_matrix(keyed: DataFrame) -> DataFrame:
    """Rows, mean duration and mean speed per pickup and dropoff borough pair."""
    return keyed.groupBy("PUBorough", "DOBorough").agg(
        _n().alias("n_rows"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
    )


def daily_volume(cleansed: DataFrame) -> DataFrame:
    """Trips, fares and passengers per pickup date."""
    return cleansed.groupBy(F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        _n().alias("n_trips"),
        F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("total_fare"),
        F.sum("passenger_count").alias("total_passengers"),
    )


def speed_by_hour(cleansed: DataFrame) -> DataFrame:
    """Trips, timed trips, mean and maximum speed per pickup hour."""
    speed = avg_speed_mph("trip_distance", duration_whole())
    return cleansed.groupBy(pickup_hour().alias("pickup_hour")).agg(
        _n().alias("n_trips"),
        F.count(speed).alias("n_timed"),
        F.avg(speed).alias("avg_speed_mph"),
        F.max(speed).alias("max_speed_mph"),
    )


def tip_rate_by_payment(cleansed: DataFrame) -> DataFrame:
    """Trips, tipped trips and mean tip share of fare per payment type."""
    tip, fare = F.col("tip_amount"), F.col("fare_amount")
    share = F.when((fare > 0) & tip.isNotNull() & ~F.isnan(tip), tip / fare)
    return cleansed.groupBy("payment_type").agg(
        _n().alias("n_trips"),
        F.count(F.when(tip > 0, F.lit(1))).alias("tipped_trips"),
        F.avg(share).alias("avg_tip_share"),
    )


def top_destinations(cleansed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent dropoff zones per pickup zone (ties: smaller id first).

    Trips are counted per zone pair first, so the ranking window sees at most one
    row per destination zone of a pickup zone, never the trips themselves.
    """
    pairs = cleansed.groupBy("PULocationID", "DOLocationID").agg(_n().alias("n_trips"))
    w = Window.partitionBy("PULocationID").orderBy(F.col("n_trips").desc(), F.col("DOLocationID").asc())
    ranked = pairs.withColumn("rank_no", F.row_number().over(w))
    return ranked.where(F.col("rank_no") <= k).select(
        "PULocationID", F.col("rank_no").cast("int"), "DOLocationID", "n_trips"
    )


def monthly_revenue_by_borough(keyed: DataFrame) -> DataFrame:
    """Rows and total charged per pickup month and pickup borough."""
    agg = keyed.groupBy(month_key(PICKUP).alias("_month"), "PUBorough").agg(
        _n().alias("n_rows"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"),
    )
    return agg.select(month_key_text("_month").alias("pickup_month"), "PUBorough", "n_rows", "total_amount")


def vendor_month_summary(cleansed: DataFrame) -> DataFrame:
    """Trips, miles and mean passengers per vendor and pickup month."""
    agg = cleansed.groupBy("VendorID", month_key(PICKUP).alias("_month")).agg(
        _n().alias("n_trips"),
        F.sum("trip_distance").alias("total_miles"),
        F.avg("passenger_count").alias("avg_passengers"),
    )
    return agg.select(
        "VendorID", month_key_text("_month").alias("pickup_month"), "n_trips", "total_miles", "avg_passengers"
    )


def fare_per_mile_by_borough(keyed: DataFrame) -> DataFrame:
    """Fares charged per mile driven, per pickup borough of the keyed result.

    Rows with a missing or NaN fare are left out of both sums, so the ratio
    compares like with like; NULL when no miles remain.
    """
    fare = F.col("fare_amount")
    priced = keyed.where(fare.isNotNull() & ~F.isnan(fare))
    agg = priced.groupBy("PUBorough").agg(
        _n().alias("n_rows"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("trip_distance").alias("total_miles"),
    )
    return agg.withColumn(
        "fare_per_mile", F.when(F.col("total_miles") > 0, F.col("total_fare") / F.col("total_miles"))
    )


def airport_zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct lookup ids whose service class is the airport class."""
    return (
        zones.where((F.col("service_zone") == AIRPORT_SERVICE_ZONE) & F.col("LocationID").isNotNull())
        .select(F.col("LocationID").alias("PULocationID"))
        .distinct()
    )


def airport_pickups(cleansed: DataFrame, zones: DataFrame, broadcast: bool = True) -> DataFrame:
    """Daily trips from airport zones, with mean fare and passengers.

    A semi join keeps each trip once even when its zone id is listed twice.
    """
    airports = airport_zone_ids(zones)
    side = F.broadcast(airports) if broadcast else airports
    trips = cleansed.join(side, "PULocationID", "left_semi")
    return trips.groupBy("PULocationID", F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        _n().alias("n_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("passenger_count").alias("total_passengers"),
    )


# --- Reports over a data folder -----------------------------------------------------


def _cleansed(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse(TripWarehouse(spark, folder).conformed())


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    wh = TripWarehouse(spark, folder)
    return keyed_result(wh.conformed(), wh.zones(), wh.broadcast_zones)


def trips_hourly_zone_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trips per pickup zone and hour of day, with mean distance."""
    return hourly_zone_pickups(_cleansed(spark, folder))


def trips_borough_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix of the keyed result by borough."""
    return borough_od_matrix(_keyed(spark, folder))


def trips_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trips, fares and passengers per pickup date."""
    return daily_volume(_cleansed(spark, folder))


def trips_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum speed of cleansed trips per pickup hour."""
    return speed_by_hour(_cleansed(spark, folder))


def trips_tip_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Tipping by payment type over cleansed trips."""
    return tip_rate_by_payment(_cleansed(spark, folder))


def trips_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent dropoff zones of each pickup zone."""
    return top_destinations(_cleansed(spark, folder))


def trips_monthly_revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and total charged per pickup month and pickup borough of the keyed result."""
    return monthly_revenue_by_borough(_keyed(spark, folder))


def trips_vendor_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trips, miles and mean passengers per vendor and pickup month."""
    return vendor_month_summary(_cleansed(spark, folder))


def trips_fare_per_mile_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Fare per mile per pickup borough of the keyed result."""
    return fare_per_mile_by_borough(_keyed(spark, folder))


def trips_airport_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cleansed trips starting in airport zones."""
    wh = TripWarehouse(spark, folder)
    return airport_pickups(cleanse(wh.conformed()), wh.zones(), wh.broadcast_zones)


# --- DuckDB statements of the same results, for checks ----------------------------

TRIPS_HOURLY_ZONE_PICKUPS_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS n_trips, avg(trip_distance) AS avg_distance
FROM cleansed GROUP BY ALL""",
)
TRIPS_BOROUGH_OD_MATRIX_SQL = sql.with_ctes(
    sql.KEYED_CHAIN,
    """SELECT PUBorough, DOBorough, count(*) AS n_rows, avg(duration_seconds) AS avg_duration_seconds,
       avg(avg_speed_mph) AS avg_speed_mph
FROM keyed GROUP BY ALL""",
)
TRIPS_DAILY_VOLUME_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       coalesce(sum(fare_amount), 0.0) AS total_fare, sum(passenger_count) AS total_passengers
FROM cleansed GROUP BY ALL""",
)
TRIPS_SPEED_BY_HOUR_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT pickup_hour, count(*) AS n_trips, count(speed) AS n_timed, avg(speed) AS avg_speed_mph,
       max(speed) AS max_speed_mph
FROM (
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CASE WHEN d > 0 THEN trip_distance / (CAST(d AS DOUBLE) / CAST(3600.0 AS DOUBLE)) END AS speed
    FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d FROM cleansed)
) GROUP BY ALL""",
)
TRIPS_TIP_RATE_BY_PAYMENT_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT payment_type, count(*) AS n_trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       avg(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
                THEN tip_amount / fare_amount END) AS avg_tip_share
FROM cleansed GROUP BY ALL""",
)
TRIPS_TOP_DESTINATIONS_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT PULocationID, CAST(rank_no AS INTEGER) AS rank_no, DOLocationID, n_trips FROM (
    SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n_trips DESC, DOLocationID) AS rank_no
    FROM (SELECT PULocationID, DOLocationID, count(*) AS n_trips FROM cleansed GROUP BY ALL)
) WHERE rank_no <= 5""",
)
TRIPS_MONTHLY_REVENUE_BY_BOROUGH_SQL = sql.with_ctes(
    sql.KEYED_CHAIN,
    """SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, PUBorough, count(*) AS n_rows,
       coalesce(sum(total_amount), 0.0) AS total_amount
FROM keyed GROUP BY ALL""",
)
TRIPS_VENDOR_MONTH_SUMMARY_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_trips,
       sum(trip_distance) AS total_miles, avg(passenger_count) AS avg_passengers
FROM cleansed GROUP BY ALL""",
)
TRIPS_AIRPORT_PICKUPS_SQL = sql.with_ctes(
    list(sql.CLEANSED_CHAIN) + [sql.ZONES_CTE],
    """SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       avg(fare_amount) AS avg_fare, sum(passenger_count) AS total_passengers
FROM cleansed
WHERE PULocationID IN (SELECT LocationID FROM zones WHERE service_zone = 'Airport' AND LocationID IS NOT NULL)
GROUP BY ALL""",
)
TRIPS_FARE_PER_MILE_BY_BOROUGH_SQL = sql.with_ctes(
    sql.KEYED_CHAIN,
    """SELECT PUBorough, count(*) AS n_rows, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles,
       CASE WHEN sum(trip_distance) > 0 THEN sum(fare_amount) / sum(trip_distance) END AS fare_per_mile
FROM keyed WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) GROUP BY ALL""",
)
