"""Row checks of the cleanse step.

A trip is complete when pickup, dropoff, both zone ids, distance and passenger
count are present (for the two doubles, also not NaN), and positive when distance
and passenger count are above zero.  Money columns, ``VendorID`` and the sign of
the duration never reject a trip.  The checks are plain column predicates, so the
filters reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsmith.schema import DROPOFF, PICKUP

_NUMERIC_REQUIRED = ("trip_distance", "passenger_count")

# Reject reasons in the order checks are applied; a row gets the first it fails.
REJECT_REASONS = (
    "missing_pickup",
    "missing_dropoff",
    "missing_pickup_zone",
    "missing_dropoff_zone",
    "missing_distance",
    "missing_passengers",
    "nonpositive_distance",
    "nonpositive_passengers",
)


def _failed_checks() -> list[tuple[str, Column]]:
    def missing(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c)

    conditions = [
        F.col(PICKUP).isNull(),
        F.col(DROPOFF).isNull(),
        F.col("PULocationID").isNull(),
        F.col("DOLocationID").isNull(),
        missing("trip_distance"),
        missing("passenger_count"),
        F.col("trip_distance") <= 0,
        F.col("passenger_count") <= 0,
    ]
    return list(zip(REJECT_REASONS, conditions, strict=True))


def is_complete(
    required: Sequence[str] = (PICKUP, DROPOFF, "PULocationID", "DOLocationID"),
    numeric: Sequence[str] = _NUMERIC_REQUIRED,
) -> Column:
    """True when every required column is non-NULL and the numeric ones are not NaN."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for c in numeric:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def is_positive(columns: Sequence[str] = _NUMERIC_REQUIRED) -> Column:
    """True when each column is above zero (NaN is not, although Spark orders it above all)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0) & ~F.isnan(c)
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep complete trips; values unchanged, repeats kept."""
    return df.where(is_complete())


def keep_positive(df: DataFrame) -> DataFrame:
    """Keep trips with positive distance and passenger count (complete ones only)."""
    return df.where(is_complete() & is_positive())


def reject_reason() -> Column:
    """Name of the first check a trip fails, NULL when it passes them all."""
    out = None
    for name, failed in _failed_checks():
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def rejects(df: DataFrame) -> DataFrame:
    """Every trip that :func:`keep_positive` leaves out, with the first check it fails."""
    return df.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())
