"""Trips that were reported twice with slightly different times and distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsmith.functions.measures import whole_seconds
from tripsmith.schema import DROPOFF, PICKUP

MAX_SECONDS = 30
MAX_MILES = 0.05
SIDES = {PICKUP: "pickup", DROPOFF: "dropoff", "trip_distance": "distance", "VendorID": "vendor"}


def near_copies(trips: DataFrame, seconds: int = MAX_SECONDS, miles: float = MAX_MILES) -> DataFrame:
    """Every pair of rows between the same zones whose times and distances are close.

    Pickups and dropoffs may each differ by ``seconds``, distances by ``miles``, compared
    to four decimals; vendors don't matter. Rows are put into spans of ``seconds`` by their
    pickup, and each is compared with the rows of its own span and of the next one, so no
    row meets more than those near it in time. Equal rows are compared once and counted.
    The first of a pair comes first by pickup, dropoff, distance and vendor, NULL first.
    """
    zones = ["PULocationID", "DOLocationID"]
    span = F.floor(whole_seconds(PICKUP) / F.lit(seconds))
    rows = (
        trips.groupBy(*zones, *SIDES)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*zones, F.struct(*SIDES).alias("row"), "n", span.alias("span"))
    )
    first = rows.withColumnsRenamed({"row": "a", "n": "n_a"})
    second = rows.withColumnsRenamed({"row": "b", "n": "n_b"}).withColumn(
        "span", F.explode(F.array(F.col("span"), F.col("span") - 1))
    )

    def close(column: str) -> Column:
        limit = F.make_dt_interval(secs=F.lit(seconds))
        return F.col(f"b.{column}").between(F.col(f"a.{column}") - limit, F.col(f"a.{column}") + limit)

    apart = F.round(F.abs(F.col("a.trip_distance") - F.col("b.trip_distance")), 4)
    pairs = F.when(F.col("a").eqNullSafe(F.col("b")), F.expr("n_a * (n_a - 1) div 2")).otherwise(F.col("n_a") * F.col("n_b"))
    return (
        first.join(second, [*zones, "span"])
        .where((F.col("a") <= F.col("b")) & close(PICKUP) & close(DROPOFF) & (apart <= miles))
        .withColumn("pairs", pairs)
        .where("pairs > 0")
        .withColumn("pair", F.explode(F.expr("sequence(1L, pairs)")))
        .select(
            *zones,
            *(F.col(f"a.{c}").alias(f"first_{SIDES[c]}") for c in ("VendorID", PICKUP, DROPOFF, "trip_distance")),
            *(F.col(f"b.{c}").alias(f"second_{SIDES[c]}") for c in ("VendorID", PICKUP, DROPOFF, "trip_distance")),
        )
    )
