"""Duplicate removal, written as aggregations so Spark combines map-side.

Every dedup here is a hash aggregate with a partial stage before the shuffle: a
key or row repeated a million times is reduced to one row per map task before any
data moves, so a hot trip identity (or a group of identical copies holding a third
of the table) never lands whole in one task.

The identity dedup keeps the greatest row with ``max(struct(...))``.  Struct
ordering compares fields in order, with NULL below every value and NaN above every
number, which is exactly "each column descending, NULLs last, NaN greatest".
Grouping treats NULL keys as equal, and NaN as equal to NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsmith.schema import SURVIVOR_ORDER, TRIP_KEY

_SURVIVOR = "_survivor"


def dedup_by_key(
    df: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    order: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (descending, NULLs last).

    Columns not in ``key`` or ``order`` break remaining ties, in schema order, so
    the survivor is fixed whatever the partitioning or file order.  Output columns
    keep the input order.
    """
    key = _selective_first(df, key)
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = list(order) + rest
    survivor = F.max(F.struct(*[F.col(c) for c in ranked])).alias(_SURVIVOR)
    out = df.groupBy(*key).agg(survivor)
    return out.select(*[F.col(c) if c in key else F.col(f"{_SURVIVOR}.{c}").alias(c) for c in df.columns])


def _selective_first(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Grouping keys with time columns first.

    The aggregation sorts by its keys, and a leading time column (nearly unique)
    lets the sort decide most comparisons on its prefix alone, where a leading
    vendor code (two or three values) would not.
    """
    types = dict(df.dtypes)
    timed = [k for k in key if types.get(k, "").startswith("timestamp")]
    return timed + [k for k in key if k not in timed]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def dedup_rows_within(df: DataFrame, scope: str, drop_scope: bool = True) -> DataFrame:
    """Rows equal in every column are kept once per value of ``scope``.

    Equal rows in different scopes (copies re-sent in a later monthly file) all stay.
    """
    out = df.distinct()
    return out.drop(scope) if drop_scope else out
