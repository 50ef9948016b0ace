"""Estimating how long a trip takes from what is known when it starts."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.functions import duration_whole
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import PICKUP, TRIP_KEY
from tripsmith.warehouse import TripWarehouse

SPLIT_DATE = "2023-10-01"
#: Distances outside these miles count as the nearer bound.
SHORTEST_MILES, LONGEST_MILES = 0.05, 1000.0
#: A zone or zone pair with so many trips is trusted as much as what holds without it.
PRIOR_TRIPS = 20
#: Speed assumed where there are no trips to learn from.
ASSUMED_MPH = 12.0


def log_miles() -> Column:
    return F.ln(F.greatest(F.lit(SHORTEST_MILES), F.least(F.lit(LONGEST_MILES), F.col("trip_distance"))))


@dataclass(frozen=True)
class DurationModel:
    """Log duration as a line over log distance, shifted by pickup zone and by zone pair.

    ``zones`` holds the shift of each pickup zone, ``pairs`` that of each pair, the zone's
    included. Both grow with the zones, not with the trips.
    """

    slope: float
    intercept: float
    zones: DataFrame
    pairs: DataFrame


def fit_durations(trips: DataFrame) -> DurationModel:
    """Learn from ``trips`` with a positive ``duration_seconds``.

    The line and the shifts follow from sums that are combined before the shuffle. A shift
    is the mean of what the level above leaves unexplained, drawn towards zero where there
    are few trips.
    """
    known = trips.select("PULocationID", "DOLocationID", log_miles().alias("x"), F.ln("duration_seconds").alias("y"))
    line = known.agg(F.regr_slope("y", "x").alias("slope"), F.avg("x").alias("x"), F.avg("y").alias("y")).first()
    slope = line.slope if line.slope is not None else 1.0
    at, level = (line.x, line.y) if line.y is not None else (0.0, math.log(3600 / ASSUMED_MPH))
    intercept = level - slope * at
    pairs = known.groupBy("PULocationID", "DOLocationID").agg(
        F.sum(F.col("y") - slope * F.col("x") - intercept).alias("rest"), F.count(F.lit(1)).alias("n")
    )
    zones = pairs.groupBy("PULocationID").agg(
        (F.sum("rest") / (F.sum("n") + PRIOR_TRIPS)).alias("zone_shift")
    )
    own = (F.col("rest") - F.col("n") * F.col("zone_shift")) / (F.col("n") + PRIOR_TRIPS)
    shifted = pairs.join(zones, "PULocationID").select(
        "PULocationID", "DOLocationID", (F.col("zone_shift") + own).alias("pair_shift")
    )
    return DurationModel(slope, intercept, zones, shifted)


def predict_durations(trips: DataFrame, model: DurationModel) -> DataFrame:
    """``trips`` with ``predicted_seconds``: by zone pair, else by pickup zone, else by distance alone."""
    shift = F.coalesce("pair_shift", "zone_shift", F.lit(0.0))
    return (
        trips.join(model.pairs, ["PULocationID", "DOLocationID"], "left")
        .join(model.zones, "PULocationID", "left")
        .withColumn("predicted_seconds", F.exp(model.intercept + model.slope * log_miles() + shift))
        .select(*trips.columns, "predicted_seconds")
    )


def duration_estimates(cleansed: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """Actual and estimated duration of each trip picked up on or after ``split``, learnt from earlier ones."""
    trips = cleansed.withColumn("duration_seconds", duration_whole()).where("duration_seconds > 0")
    start = F.lit(split).cast("timestamp_ntz")
    later = trips.where(F.col(PICKUP) >= start)
    return predict_durations(later, fit_durations(trips.where(F.col(PICKUP) < start))).select(
        *TRIP_KEY, "duration_seconds", "predicted_seconds"
    )


def trips_duration_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated durations of a folder's cleansed trips from October 2023 on."""
    return duration_estimates(cleanse(TripWarehouse(spark, folder).conformed()))
