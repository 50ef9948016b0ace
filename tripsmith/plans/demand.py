"""Forecasting pickups by zone and hour from earlier months."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsmith.functions.measures import month_key, whole_seconds
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import PICKUP
from tripsmith.warehouse import TripWarehouse

FORECAST_START = dt.date(2023, 12, 1)
FORECAST_DAYS = 28
#: So many pickups are trusted as much as what the level above expects.
PRIOR_PICKUPS = 20
EPOCH = dt.date(1970, 1, 1)


def drawn_to_one(n: Column, expected: Column) -> Column:
    """How many times as many pickups there were as expected, nearer to 1 the fewer there are."""
    return (n + PRIOR_PICKUPS) / (expected + PRIOR_PICKUPS)


def days_to_learn_from(conformed: DataFrame, start: dt.date) -> list[dt.date]:
    """The days of those months of the year before ``start`` that have a monthly file of their own."""
    month = F.regexp_extract("source_file", rf"_{start.year}-(\d\d)\.parquet$", 1)
    delivered = {int(r[0]) for r in conformed.select(month).distinct().collect() if r[0]}
    delivered = {m for m in delivered if m < start.month}
    first = dt.date(start.year, 1, 1)
    days = (first + dt.timedelta(days=i) for i in range((start - first).days))
    return [d for d in days if d.month in delivered]


def demand_forecast(conformed: DataFrame, start: dt.date = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """Actual and predicted pickups per zone and hour for ``days`` days from ``start``.

    Learns from whole months that were delivered; a missing month says nothing about demand.
    A zone's pickups at an hour of day are drawn towards what its total and the city's daily
    profile lead one to expect, the more so the fewer there are. The city's pattern of weekdays
    scales the result. Zones without a pickup in those months have no forecast.
    """
    learnt_days = days_to_learn_from(conformed, start)
    months = sorted({d.year * 100 + d.month for d in learnt_days})
    hour_index = F.floor(whole_seconds(PICKUP) / 3600)
    pickups = cleanse(conformed).select("PULocationID", PICKUP, hour_index.alias("hour_index"))
    # 1970-01-01 was a Thursday; weekdays count from Monday as 0
    weekday, hour = F.pmod(F.floor(F.col("hour_index") / 24) + 3, F.lit(7)), F.pmod("hour_index", F.lit(24))
    known = (
        pickups.where(month_key(PICKUP).isin(months))
        .groupBy("PULocationID", weekday.alias("weekday"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n_days = max(1, len(learnt_days))
    of_weekday = Counter(d.weekday() for d in learnt_days)
    share_of_days = F.element_at(F.array(*(F.lit(of_weekday[i] / n_days) for i in range(7))), F.col("weekday").cast("int") + 1)

    all_hours = Window.partitionBy(F.lit(1))  # 24 rows
    city_hours = (
        known.groupBy("hour")
        .agg(F.sum("n").alias("city_hour"))
        .withColumn("hour_share", F.col("city_hour") / F.sum("city_hour").over(all_hours))
    )
    weekdays = (
        known.groupBy("weekday", "hour")
        .agg(F.sum("n").alias("city_weekday"))
        .join(city_hours, "hour")
        .select("weekday", "hour", drawn_to_one(F.col("city_weekday"), F.col("city_hour") * share_of_days).alias("weekday_factor"))
    )
    zones = known.groupBy("PULocationID").agg(F.sum("n").alias("zone"))
    zone_hours = known.groupBy("PULocationID", "hour").agg(F.sum("n").alias("zone_hour"))
    first = (start - EPOCH).days * 24
    actual = (
        pickups.where(F.col("hour_index").between(first, first + days * 24 - 1))
        .groupBy("PULocationID", "hour_index")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    expected = F.col("zone") * F.coalesce("hour_share", F.lit(0.0))
    zone_factor = drawn_to_one(F.coalesce("zone_hour", F.lit(0)), expected)
    return (
        zones.withColumn("hour_index", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(first + days * 24 - 1).cast("long"))))
        .withColumns({"weekday": weekday, "hour": hour})
        .join(zone_hours, ["PULocationID", "hour"], "left")
        .join(city_hours, "hour", "left")
        .join(weekdays, ["weekday", "hour"], "left")
        .join(actual, ["PULocationID", "hour_index"], "left")
        .select(
            "PULocationID",
            (F.lit(str(EPOCH)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour_index").cast("int"))).alias("window_start"),
            F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"),
            (expected / n_days * zone_factor * F.coalesce("weekday_factor", F.lit(1.0))).alias("predicted_trips"),
        )
    )


def trips_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast for December 2023 from a folder's earlier trips."""
    return demand_forecast(TripWarehouse(spark, folder).conformed())
