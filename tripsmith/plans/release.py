"""Trip figures fit for publication: as detailed as possible, none of them standing for a few rides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import PICKUP
from tripsmith.warehouse import TripWarehouse

FEWEST_TRIPS = 5
#: What a published group names at each level, the most detailed first. Each is part of the one before.
LEVELS = (
    ("day", "hour", "PULocationID", "DOLocationID"),
    ("day", "hour", "PULocationID"),
    ("day", "PULocationID"),
    ("day",),
)


def public_release(cleansed: DataFrame, fewest: int = FEWEST_TRIPS) -> DataFrame:
    """Counts, mean distance and mean fare of groups of at least ``fewest`` trips.

    Each trip counts once, at the first level where its group is large enough. The sums
    of groups that are too small are added up for the next level, so the trips themselves
    are read and shuffled once. A mean over fewer than ``fewest`` known fares is left out.
    """
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    left = cleansed.select(
        F.to_date(PICKUP).alias("day"),
        F.hour(PICKUP).alias("hour"),
        "PULocationID",
        "DOLocationID",
        F.lit(1).cast("long").alias("n_trips"),
        F.col("trip_distance").alias("miles"),
        fare.alias("fares"),
        F.when(fare.isNotNull(), 1).otherwise(0).cast("long").alias("n_fares"),
    )
    published = []
    for level, names in enumerate(LEVELS, 1):
        groups = left.groupBy(*names).agg(*(F.sum(c).alias(c) for c in ("n_trips", "miles", "fares", "n_fares")))
        left = groups.where(F.col("n_trips") < fewest)
        hour = F.col("hour") if "hour" in names else F.lit(0)
        zones = [
            (F.col(c) if c in names else F.lit(None).cast("long")).alias(c) for c in ("PULocationID", "DOLocationID")
        ]
        published.append(
            groups.where(F.col("n_trips") >= fewest).select(
                F.lit(level).alias("level"),
                (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=hour)).alias("period_start"),
                *zones,
                "n_trips",
                (F.col("miles") / F.col("n_trips")).alias("avg_distance"),
                F.when(F.col("n_fares") >= fewest, F.col("fares") / F.col("n_fares")).alias("avg_fare"),
            )
        )
    return reduce(DataFrame.unionByName, published)


def trips_public_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publishable figures of a folder's cleansed trips."""
    return public_release(cleanse(TripWarehouse(spark, folder).conformed()))


TRIPS_PUBLIC_RELEASE_SQL = sql.with_ctes(
    [
        *sql.CLEANSED_CHAIN,
        """first_level AS (
    SELECT *, date_trunc('hour', tpep_pickup_datetime) AS h, CAST(date_trunc('day', tpep_pickup_datetime) AS TIMESTAMP) AS d,
           count(*) OVER (PARTITION BY date_trunc('hour', tpep_pickup_datetime), PULocationID, DOLocationID) >= 5 AS in_1
    FROM cleansed)""",
        """second_level AS (
    SELECT *, in_1 OR count(*) FILTER (NOT in_1) OVER (PARTITION BY h, PULocationID) >= 5 AS in_2 FROM first_level)""",
        """third_level AS (
    SELECT *, in_2 OR count(*) FILTER (NOT in_2) OVER (PARTITION BY d, PULocationID) >= 5 AS in_3 FROM second_level)""",
        """levels AS (
    SELECT *, CAST(CASE WHEN in_1 THEN 1 WHEN in_2 THEN 2 WHEN in_3 THEN 3 ELSE 4 END AS INTEGER) AS level FROM third_level)""",
    ],
    """SELECT level, CASE WHEN level <= 2 THEN h ELSE d END AS period_start,
       CASE WHEN level <= 3 THEN PULocationID END AS PULocationID, CASE WHEN level = 1 THEN DOLocationID END AS DOLocationID,
       count(*) AS n_trips, avg(trip_distance) AS avg_distance,
       CASE WHEN count(fare_amount) FILTER (NOT isnan(fare_amount)) >= 5
            THEN avg(fare_amount) FILTER (NOT isnan(fare_amount)) END AS avg_fare
FROM levels GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5""",
)
