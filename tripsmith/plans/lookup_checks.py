"""Checks of the zone lookup against itself and against the trips that use it.

Trips are counted per zone id before they meet the lookup, so every join here
is between small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse
from tripsmith.sources.lookup import parse_id
from tripsmith.warehouse import ZONE_LOOKUP, TripWarehouse


def _n() -> Column:
    return F.count(F.lit(1))


def unmatched_zones(conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips, per role, that no lookup row has.

    Trips are counted per (role, id) first; only those few rows meet the lookup.
    """
    used = conformed.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("u")
    ).select("u.role", "u.location_id")
    counts = used.where(F.col("location_id").isNotNull()).groupBy("role", "location_id").agg(
        _n().alias("n_rows")
    )
    known = zones.where(F.col("LocationID").isNotNull()).select(F.col("LocationID").alias("location_id"))
    return counts.join(known.distinct(), "location_id", "left_anti").select("role", "location_id", "n_rows")


def lookup_conflicts(raw_lookup: DataFrame) -> DataFrame:
    """Lookup rows whose id is unreadable or shared with another row."""
    parsed = raw_lookup.select(
        F.col("LocationID").cast("string").alias("raw_id"),
        parse_id("LocationID").alias("location_id"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
    )
    per_id = parsed.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        _n().alias("_rows")
    )
    repeated = (
        parsed.join(per_id.where(F.col("_rows") > 1), "location_id", "left_semi")
        .withColumn("issue", F.lit("repeated"))
    )
    unreadable = parsed.where(F.col("location_id").isNull()).withColumn("issue", F.lit("unreadable"))
    return unreadable.unionByName(repeated).select("raw_id", "location_id", "Borough", "Zone", "issue")


def join_fanout(cleansed: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup ids listed more than once, and the extra rows they add to the keyed result."""
    listed = zones.where(F.col("LocationID").isNotNull()).groupBy(F.col("LocationID").alias("location_id")).agg(
        _n().alias("lookup_rows")
    )
    repeated = listed.where(F.col("lookup_rows") > 1)
    pickups = cleansed.groupBy(F.col("PULocationID").alias("location_id")).agg(_n().alias("pickup_trips"))
    dropoffs = cleansed.groupBy(F.col("DOLocationID").alias("location_id")).agg(_n().alias("dropoff_trips"))
    out = repeated.join(pickups, "location_id", "left").join(dropoffs, "location_id", "left")
    pu = F.coalesce(F.col("pickup_trips"), F.lit(0)).cast("long")
    do = F.coalesce(F.col("dropoff_trips"), F.lit(0)).cast("long")
    return out.select(
        "location_id",
        "lookup_rows",
        pu.alias("pickup_trips"),
        do.alias("dropoff_trips"),
        ((pu + do) * (F.col("lookup_rows") - 1)).alias("extra_rows"),
    )


# --- Reports over a data folder -----------------------------------------------------


def trips_unmatched_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids used by trips that the lookup lacks."""
    wh = TripWarehouse(spark, folder)
    return unmatched_zones(wh.conformed(), wh.zones())


def zone_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows with unreadable or repeated ids."""
    return lookup_conflicts(TripWarehouse(spark, folder).table(ZONE_LOOKUP))


def trips_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trips multiplied by repeated lookup ids."""
    wh = TripWarehouse(spark, folder)
    return join_fanout(cleanse(wh.conformed()), wh.zones())


# --- DuckDB statements of the same results, for checks ----------------------------

TRIPS_UNMATCHED_ZONES_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE, sql.ZONES_CTE],
    """SELECT role, location_id, count(*) AS n_rows FROM (
    SELECT 'pickup' AS role, PULocationID AS location_id FROM conformed
    UNION ALL SELECT 'dropoff', DOLocationID FROM conformed
) u WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
GROUP BY ALL""",
)

ZONE_LOOKUP_CONFLICTS_SQL = sql.with_ctes(
    [sql.ZONES_CTE],
    """SELECT raw_id, LocationID AS location_id, Borough, Zone,
       CASE WHEN LocationID IS NULL THEN 'unreadable' ELSE 'repeated' END AS issue
FROM zones
WHERE LocationID IS NULL
   OR LocationID IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)""",
)

TRIPS_JOIN_FANOUT_SQL = sql.with_ctes(
    list(sql.CLEANSED_CHAIN) + [sql.ZONES_CTE],
    """SELECT r.location_id, r.lookup_rows, coalesce(p.n, 0) AS pickup_trips, coalesce(d.n, 0) AS dropoff_trips,
       (coalesce(p.n, 0) + coalesce(d.n, 0)) * (r.lookup_rows - 1) AS extra_rows
FROM (SELECT LocationID AS location_id, count(*) AS lookup_rows FROM zones
      WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r
LEFT JOIN (SELECT PULocationID AS id, count(*) AS n FROM cleansed GROUP BY 1) p ON p.id = r.location_id
LEFT JOIN (SELECT DOLocationID AS id, count(*) AS n FROM cleansed GROUP BY 1) d ON d.id = r.location_id""",
)

