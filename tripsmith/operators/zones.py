"""Attaching zone names to trips, the lookup playing a pickup or a dropoff role.

The lookup is a left join: unmatched or NULL ids keep the trip with NULL names,
and an id listed k times gives k rows (the fan-out is kept on purpose and reported
by the join fan-out report).  The lookup is broadcast only after a check of its
size; above the bound the join falls back to a shuffle join, where adaptive query
execution splits the partitions of hot pickup zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for shipping the lookup to every executor.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def zone_names(zones: DataFrame) -> DataFrame:
    """The lookup's non-NULL ids with their names, as both roles join it.

    Both roles join this same projection and rename afterwards, so a plan with
    both roles broadcasts the lookup once and reuses the exchange.
    """
    return zones.where(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").alias("_zone_key"), "Zone", "Borough"
    )


def zones_are_broadcastable(
    zones: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Whether the lookup fits the broadcast bounds, measured by one small aggregate."""
    row = zones.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(
            F.sum(
                F.coalesce(F.octet_length("Zone"), F.lit(0))
                + F.coalesce(F.octet_length("Borough"), F.lit(0))
                + F.lit(_ROW_OVERHEAD_BYTES)
            ),
            F.lit(0),
        ).alias("bytes"),
    ).first()
    return row.n <= max_rows and row.bytes <= max_bytes


def attach_zone(trips: DataFrame, zones: DataFrame, prefix: str, broadcast: bool) -> DataFrame:
    """Left-join zone and borough names for the ``{prefix}LocationID`` column of ``trips``.

    Adds ``{prefix}Zone`` and ``{prefix}Borough`` after the trip columns, whose order
    is kept.
    """
    key = f"{prefix}LocationID"
    names = zone_names(zones)
    side = (F.broadcast(names) if broadcast else names).alias(f"_{prefix}")
    joined = trips.alias("_trips").join(side, F.col(f"_trips.{key}") == F.col(f"_{prefix}._zone_key"), "left")
    return joined.select(
        "_trips.*",
        F.col(f"_{prefix}.Zone").alias(f"{prefix}Zone"),
        F.col(f"_{prefix}.Borough").alias(f"{prefix}Borough"),
    )
