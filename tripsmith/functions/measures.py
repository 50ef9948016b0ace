"""Derived trip measures as native Spark column expressions.

All of them work on ``timestamp_ntz`` wall-clock values, so none depends on the
session time zone, and all stay inside whole-stage code generation.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsmith.schema import DROPOFF, PICKUP


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock time, truncated down to the whole second."""
    return F.floor((_col(ts) - _epoch()).cast("decimal(18,6)")).cast("long")


def duration_whole(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Dropoff minus pickup in whole seconds, each time truncated to the second first.

    ``00:00:00.9`` to ``00:00:01.1`` gives 1.  Zero and negative values are kept;
    NULL when either time is NULL.
    """
    return whole_seconds(dropoff) - whole_seconds(pickup)


def duration_exact(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Dropoff minus pickup in seconds as a double, microseconds kept."""
    return (_col(dropoff) - _col(pickup)).cast("decimal(18,6)").cast("double")


def pickup_hour(pickup: Column | str = PICKUP) -> Column:
    """Hour of day 0-23 of the pickup wall-clock time."""
    return F.hour(_col(pickup)).cast("int")


def avg_speed_mph(distance: Column | str, duration_seconds: Column | str) -> Column:
    """``distance / (duration_seconds / 3600.0)``; NULL unless the duration is positive.

    The operation order is fixed so results are identical bit for bit wherever the
    same rule is evaluated.  No rounding and no cap; a NaN distance gives NaN.
    """
    d = _col(duration_seconds)
    return F.when(d > 0, _col(distance) / (d / F.lit(3600.0)))


def month_key(ts: Column | str) -> Column:
    """``year * 100 + month`` of a wall-clock time: a cheap integer to group by."""
    c = _col(ts)
    return F.year(c) * 100 + F.month(c)


def month_key_text(key: Column | str) -> Column:
    """``'YYYY-MM'`` of a :func:`month_key`; meant for aggregated rows, not every trip."""
    k = _col(key)
    return F.format_string("%04d-%02d", F.floor(k / 100).cast("int"), (k % 100).cast("int"))
