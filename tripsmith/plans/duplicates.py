"""Duplicate analysis: how trip copies differ and what each dedup keeps or loses.

Every report reads the trips once and groups them in steps, from equal rows of a file
up to whole identities, so a hot identity is reduced before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.operators import drop_incomplete, is_positive, keep_positive
from tripsmith.plans import sql_common as sql
from tripsmith.schema import CANONICAL_COLUMNS, SOURCE_FILE, TRIP_KEY
from tripsmith.warehouse import TripWarehouse


def _n() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """Trip identities with more than one valid row: rows, distinct rows and files.

    An identity's files are gathered as a set, which the number of monthly files bounds.
    """
    files = F.array_distinct(F.flatten(F.collect_set("files")))
    return (
        valid.groupBy(*CANONICAL_COLUMNS)
        .agg(_n().alias("n"), F.collect_set(SOURCE_FILE).alias("files"))
        .groupBy(*TRIP_KEY)
        .agg(F.sum("n").alias("n_rows"), _n().alias("n_distinct_rows"), F.size(files).cast("long").alias("n_files"))
        .where(F.col("n_rows") > 1)
    )


def dedup_gap_causes(valid: DataFrame) -> DataFrame:
    """The row gap between per-file row dedup and identity dedup, split by cause.

    An identity has ``r`` rows once each file's repeats are gone, and ``d`` distinct ones
    among them; ``r - d`` are copies in other files and ``d - 1`` differ in values.
    """
    identities = (
        valid.select(*CANONICAL_COLUMNS, SOURCE_FILE)
        .distinct()
        .groupBy(*CANONICAL_COLUMNS)
        .agg(_n().alias("in_files"))
        .groupBy(*TRIP_KEY)
        .agg(F.sum("in_files").alias("r"), _n().alias("d"))
    )
    sums = identities.agg(
        F.coalesce(F.sum(F.col("r") - F.col("d")), F.lit(0)).alias("copy_in_other_file"),
        F.coalesce(F.sum(F.col("d") - 1), F.lit(0)).alias("differing_values"),
    )
    return sums.unpivot([], ["copy_in_other_file", "differing_values"], "cause", "n_rows")


def survivor_risk(complete: DataFrame) -> DataFrame:
    """Identities with both a positive and a non-positive complete row."""
    return (
        complete.groupBy(*TRIP_KEY)
        .agg(_n().alias("n_rows"), _count_if(is_positive()).alias("n_valid"))
        .where((F.col("n_valid") > 0) & (F.col("n_valid") < F.col("n_rows")))
    )


# --- Reports over a data folder -----------------------------------------------------


def trips_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Trip identities repeated among valid rows, and how their copies differ."""
    return duplicate_groups(keep_positive(TripWarehouse(spark, folder).conformed()))


def trips_dedup_gap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The gap between the two dedups split into its two causes."""
    return dedup_gap_causes(keep_positive(TripWarehouse(spark, folder).conformed()))


def trips_survivor_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Identities a dedup before the positive filter could lose."""
    return survivor_risk(drop_incomplete(TripWarehouse(spark, folder).conformed()))


# --- DuckDB statements of the same results, for checks ----------------------------

TRIPS_DUPLICATE_GROUPS_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE, sql.COMPLETE_CTE, sql.VALID_CTE],
    """SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, count(*) AS n_rows,
       count(DISTINCT (tpep_dropoff_datetime, passenger_count, trip_distance, payment_type,
                       fare_amount, total_amount, tip_amount)) AS n_distinct_rows,
       count(DISTINCT source_file) AS n_files
FROM valid GROUP BY ALL HAVING count(*) > 1""",
)

TRIPS_DEDUP_GAP_CAUSES_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE, sql.COMPLETE_CTE, sql.VALID_CTE],
    """SELECT cause, CAST(sum(n) AS BIGINT) AS n_rows FROM (
    SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID,
           count(*) - count(DISTINCT (tpep_dropoff_datetime, passenger_count, trip_distance, payment_type,
                                      fare_amount, total_amount, tip_amount)) AS r_minus_d,
           count(DISTINCT (tpep_dropoff_datetime, passenger_count, trip_distance, payment_type,
                           fare_amount, total_amount, tip_amount)) - 1 AS d_minus_1
    FROM (SELECT DISTINCT * FROM valid) GROUP BY ALL
) UNPIVOT (n FOR cause IN (r_minus_d AS 'copy_in_other_file', d_minus_1 AS 'differing_values'))
GROUP BY cause""",
)

TRIPS_SURVIVOR_RISK_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE, sql.COMPLETE_CTE],
    f"""SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, count(*) AS n_rows,
       count(*) FILTER (WHERE {sql.POSITIVE_SQL}) AS n_valid
FROM complete GROUP BY ALL
HAVING count(*) FILTER (WHERE {sql.POSITIVE_SQL}) > 0 AND count(*) FILTER (WHERE {sql.POSITIVE_SQL}) < count(*)""",
)
