"""Reports for watching the trips: speeds by zone pair, refunds, month completeness, busiest moments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsmith.functions import avg_speed_mph, duration_whole, month_key, month_key_text
from tripsmith.operators import keep_positive
from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import DROPOFF, PICKUP, SOURCE_FILE, TRIP_KEY
from tripsmith.warehouse import TRIP_FILES, TripWarehouse

SPEED_EDGES_MPH = (10, 25, 50, 100)


def zone_pair_speed_bands(cleansed: DataFrame, edges: Iterable[int] = SPEED_EDGES_MPH) -> DataFrame:
    """Trips per zone pair and speed band; ``over_mph`` is the greatest edge the speed exceeds.

    It is 0 for a speed above no edge, and NULL for a trip without a speed.
    """
    speed = F.col("speed")
    band = F.when(speed.isNotNull(), F.lit(0))
    for edge in sorted(edges):
        band = F.when(speed > edge, F.lit(edge)).otherwise(band)
    timed = cleansed.select("PULocationID", "DOLocationID", "trip_distance", duration_whole().alias("seconds"))
    return (
        timed.withColumn("speed", avg_speed_mph("trip_distance", "seconds"))
        .groupBy("PULocationID", "DOLocationID", band.alias("over_mph"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def refund_pairs(conformed: DataFrame) -> DataFrame:
    """Per monthly file and trip identity with reversals: how many have their original, and its money.

    A reversal has a total below zero. Its original has the same fare, tip and total with
    the opposite sign, so both fall into one group once the reversal's signs are turned,
    and the smaller of the two counts in a group is the number of pairs. No join is needed.
    """
    reversal = F.col("total_amount") < 0
    sign = F.when(reversal, F.lit(-1.0)).otherwise(F.lit(1.0))
    money = [(F.col(c) * sign).alias(f"_{c}") for c in ("fare_amount", "tip_amount", "total_amount")]
    trip = [SOURCE_FILE, *TRIP_KEY]
    pairs = F.least("reversals", "originals")
    return (
        conformed.where(F.col("total_amount") != 0)
        .distinct()
        .groupBy(*trip, *money)
        .agg(F.count_if(reversal).alias("reversals"), F.count_if(~reversal).alias("originals"))
        .groupBy(*trip)
        .agg(
            F.sum("reversals").alias("n_reversals"),
            F.sum(pairs).alias("n_matched"),
            F.sum(F.when(pairs > 0, pairs * F.col("_total_amount")).otherwise(0.0)).alias("refunded_total"),
        )
        .where("n_reversals > 0")
    )


def month_completeness(valid: DataFrame, listing: DataFrame) -> DataFrame:
    """Per pickup month and landed file: trips first seen in it, and the share of the month known by then.

    Files count in the order they landed, unlisted ones last. Trips are first reduced to one
    row per identity, and the running totals then cover a few rows per month.
    """
    landed = listing.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(F.min("landed_at").alias("landed_at"))
    order = F.struct(F.col("landed_at").isNull().alias("unlisted"), "landed_at", SOURCE_FILE)
    new = (
        valid.select(*TRIP_KEY, SOURCE_FILE)
        .join(landed, SOURCE_FILE, "left")
        .groupBy(*TRIP_KEY)
        .agg(F.min(order).alias("first"))
        .groupBy(month_key(PICKUP).alias("month"), "first")
        .agg(F.count(F.lit(1)).alias("new_trips"))
    )
    month = Window.partitionBy("month")
    known = F.sum("new_trips").over(month.orderBy("first").rowsBetween(Window.unboundedPreceding, 0))
    return new.select(
        month_key_text("month").alias("pickup_month"),
        f"first.{SOURCE_FILE}",
        "first.landed_at",
        "new_trips",
        known.alias("known_trips"),
        (known / F.sum("new_trips").over(month)).alias("known_share"),
    )


def in_progress_peak(cleansed: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each date, and the earliest such moment.

    A trip is under way from its pickup until just before its dropoff, and is cut at
    midnight. Starts and ends are summed per instant first, so the running count of a date
    covers its different instants, however many trips it has.
    """
    start, end = F.col(PICKUP), F.col(DROPOFF)
    last = F.to_date(end - F.expr("INTERVAL '0.000001' SECOND"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    next_midnight = F.date_add("trip_date", 1).cast("timestamp_ntz")
    events = F.array(
        F.struct(F.greatest(start, midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(end, next_midnight).alias("at"), F.lit(-1).alias("change")),
    )
    instants = (
        cleansed.where(end > start)
        .select(PICKUP, DROPOFF, F.explode(F.sequence(F.to_date(start), last)).alias("trip_date"))
        .select("trip_date", F.inline(events))
        .groupBy("trip_date", "at")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        instants.select("trip_date", "at", F.sum("change").over(so_far).alias("under_way"))
        .groupBy("trip_date")
        .agg(F.min(F.struct((-F.col("under_way")).alias("fewer"), "at")).alias("peak"))
        .select("trip_date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
    )


# --- Reports over a data folder -----------------------------------------------------


def trips_zone_pair_speed_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trips per zone pair and speed band."""
    return zone_pair_speed_bands(cleanse(TripWarehouse(spark, folder).conformed()))


def trips_refund_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Reversals matched to their originals within each monthly file."""
    return refund_pairs(TripWarehouse(spark, folder).conformed())


def trips_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each pickup month was after each landed file."""
    wh = TripWarehouse(spark, folder)
    return month_completeness(keep_positive(wh.conformed()), wh.table(TRIP_FILES))


def trips_in_progress_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most cleansed trips under way at the same moment of each date."""
    return in_progress_peak(cleanse(TripWarehouse(spark, folder).conformed()))


# --- DuckDB statements of the same results, for checks ----------------------------

TRIPS_ZONE_PAIR_SPEED_BANDS_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT PULocationID, DOLocationID,
       CAST(CASE WHEN mph > 100 THEN 100 WHEN mph > 50 THEN 50 WHEN mph > 25 THEN 25 WHEN mph > 10 THEN 10
                 WHEN mph IS NOT NULL THEN 0 END AS INTEGER) AS over_mph, count(*) AS n_trips
FROM (SELECT *, CASE WHEN d > 0 THEN trip_distance / (CAST(d AS DOUBLE) / CAST(3600.0 AS DOUBLE)) END AS mph
      FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d FROM cleansed))
GROUP BY ALL""",
)

_TRIP_DAYS_CTE = """trip_days AS (
    SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, unnest(generate_series(
        date_trunc('day', tpep_pickup_datetime), tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
    FROM cleansed WHERE tpep_dropoff_datetime > tpep_pickup_datetime)"""

TRIPS_IN_PROGRESS_PEAK_SQL = sql.with_ctes(
    [*sql.CLEANSED_CHAIN, _TRIP_DAYS_CTE],
    """SELECT trip_date, CAST(under_way AS BIGINT) AS peak_trips, moment AS peak_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, moment) AS place FROM (
        SELECT trip_date, moment, sum(n) OVER (PARTITION BY trip_date ORDER BY moment) AS under_way FROM (
            SELECT trip_date, moment, sum(change) AS n FROM (
                SELECT CAST(day AS DATE) AS trip_date, greatest(day, p) AS moment, 1 AS change FROM trip_days
                UNION ALL
                SELECT CAST(day AS DATE), least(day + INTERVAL 1 DAY, d), -1 FROM trip_days
            ) GROUP BY ALL
        )
    )
) WHERE place = 1""",
)

TRIPS_MONTH_COMPLETENESS_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE, sql.COMPLETE_CTE, sql.VALID_CTE],
    """SELECT pickup_month, source_file, landed_at, new_trips, CAST(sum(new_trips) OVER files AS BIGINT) AS known_trips,
       CAST(sum(new_trips) OVER files AS DOUBLE)
           / CAST(sum(new_trips) OVER (PARTITION BY pickup_month) AS DOUBLE) AS known_share
FROM (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, source_file, landed_at, count(*) AS new_trips
    FROM (SELECT v.*, l.landed_at, row_number() OVER (
              PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
              ORDER BY l.landed_at NULLS LAST, v.source_file) AS place
          FROM valid v LEFT JOIN (SELECT file_name, min(landed_at) AS landed_at FROM trip_files GROUP BY 1) l
          ON v.source_file = l.file_name)
    WHERE place = 1 GROUP BY 1, 2, 3)
WINDOW files AS (PARTITION BY pickup_month ORDER BY landed_at NULLS LAST, source_file)""",
)
