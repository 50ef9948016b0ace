"""Each trip's duration against what was known of its route when it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsmith.functions import duration_whole
from tripsmith.functions.measures import whole_seconds
from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import DROPOFF, PICKUP, TRIP_KEY
from tripsmith.warehouse import TripWarehouse

LOOK_BACK_DAYS = 28


def route_delays(cleansed: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Every trip with the mean duration of those that ended on its route in the ``days`` before its pickup.

    What ended in that time is what had ended by the pickup, less what had ended by the
    time's start. So each trip asks twice for a running total of its route, and no trips
    are joined with each other. The totals are built hour by hour and raised by those of
    the hours before, so that a busy route is spread over many tasks.
    """
    trips = cleansed.select(*TRIP_KEY, DROPOFF, duration_whole().alias("duration_seconds"))
    lasted = F.when(F.col("duration_seconds") > 0, F.col("duration_seconds")).otherwise(0)

    def event(at, sign: int, n, seconds):
        """A question (sign 1 or -1), or the end of a trip (sign 0)."""
        return F.struct(
            at.alias("at"), F.lit(sign).alias("sign"), n.cast("long").alias("n"), seconds.cast("long").alias("seconds")
        )

    none = F.lit(0)
    events = trips.select(
        *TRIP_KEY,
        "duration_seconds",
        F.inline(
            F.array(
                event(F.col(PICKUP), 1, none, none),
                event(F.col(PICKUP) - F.make_dt_interval(days=F.lit(days)), -1, none, none),
                event(F.col(DROPOFF), 0, F.when(lasted > 0, 1).otherwise(0), lasted),
            )
        ),
    ).withColumn("hour", F.floor(whole_seconds("at") / 3600))
    route = ["PULocationID", "DOLocationID"]
    earlier = Window.partitionBy(*route).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*route, "hour").agg(F.sum("n").alias("n"), F.sum("seconds").alias("seconds"))
    hours = hours.select(
        *route, "hour", *(F.coalesce(F.sum(c).over(earlier), none).alias(f"{c}_before") for c in ("n", "seconds"))
    )
    # at one instant, questions come before the trips that end
    so_far = (
        Window.partitionBy(*route, "hour")
        .orderBy("at", F.col("sign") == 0)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = events.join(hours, [*route, "hour"]).select(
        *TRIP_KEY,
        "duration_seconds",
        "sign",
        *((F.col("sign") * (F.col(f"{c}_before") + F.sum(c).over(so_far))).alias(c) for c in ("n", "seconds")),
    )
    found = (
        totals.where("sign <> 0")
        .groupBy(*TRIP_KEY, "duration_seconds")
        .agg(F.sum("n").alias("n_recent"), F.sum("seconds").alias("seconds"))
        .withColumn("recent_avg_seconds", F.when(F.col("n_recent") > 0, F.col("seconds") / F.col("n_recent")))
    )
    ratio = F.when(F.col("duration_seconds") > 0, F.col("duration_seconds") / F.col("recent_avg_seconds"))
    return found.select(
        *TRIP_KEY, "duration_seconds", "n_recent", "recent_avg_seconds", ratio.alias("delay_ratio")
    )


def trips_route_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delays of a folder's cleansed trips against the last four weeks of their routes."""
    return route_delays(cleanse(TripWarehouse(spark, folder).conformed()))


TRIPS_ROUTE_DELAYS_SQL = sql.with_ctes(
    [
        *sql.CLEANSED_CHAIN,
        """timed AS (
    SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_seconds FROM cleansed)""",
    ],
    """SELECT t.VendorID, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.duration_seconds,
       count(r.duration_seconds) AS n_recent, avg(r.duration_seconds) AS recent_avg_seconds,
       CASE WHEN t.duration_seconds > 0 THEN CAST(t.duration_seconds AS DOUBLE) / avg(r.duration_seconds) END AS delay_ratio
FROM timed t LEFT JOIN timed r
  ON r.PULocationID = t.PULocationID AND r.DOLocationID = t.DOLocationID AND r.duration_seconds > 0
 AND r.tpep_dropoff_datetime < t.tpep_pickup_datetime
 AND r.tpep_dropoff_datetime >= t.tpep_pickup_datetime - INTERVAL 28 DAY
GROUP BY 1, 2, 3, 4, 5""",
)
