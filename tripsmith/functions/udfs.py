"""Hooks for a user's own Python logic, shown on the speed rule and on enrichment.

The built-in job never needs them (its speed and enrichment are native Spark
expressions); they are the extension points for logic Spark cannot express:

* :func:`row_function_udf` wraps a function called once per row;
* :func:`vector_function_udf` wraps a function over whole pandas columns
  (Arrow batches, typically 10-100x cheaper than per-row calls);
* :func:`map_batches` runs a frame-to-frame function over batches of rows with a
  side table shipped to each executor once, through a broadcast variable.

The example functions are built by factories, so they are serialised by value and
Python workers need not import this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def speed_per_row() -> Callable[[float | None, int | None], float | None]:
    """A plain Python speed rule: miles per hour, or None unless the duration is positive."""

    def speed(distance, duration_seconds):
        if distance is None or duration_seconds is None:
            return None
        if duration_seconds <= 0:
            return None
        hours = duration_seconds / 3600.0
        return float(distance / hours)

    return speed


def speed_per_batch() -> Callable[[pd.Series, pd.Series], pd.Series]:
    """The same speed rule over whole columns; undefined speeds are missing, never NaN."""

    def speed(distance: pd.Series, duration_seconds: pd.Series) -> pd.Series:
        d = duration_seconds.astype("Float64")
        out = distance.astype("Float64") / (d / 3600.0)
        return out.where(d > 0, pd.NA).astype("Float64")

    return speed


def row_function_udf(fn: Callable, return_type="double") -> Callable[..., Column]:
    """Wrap a per-row Python function as a Spark UDF."""
    return F.udf(fn, return_type)


def vector_function_udf(fn: Callable, return_type=DoubleType()) -> Callable[..., Column]:
    """Wrap a pandas Series function as an Arrow-batched pandas UDF."""
    return F.pandas_udf(fn, return_type)


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: StructType | str,
    side: pd.DataFrame | None = None,
) -> DataFrame:
    """Apply ``fn(batch, side)`` to every Arrow batch of ``df``.

    Batches are pandas frames whose columns keep their Arrow types, so NULL and NaN
    stay apart and large ids and far dates stay exact.  ``side`` is shipped to each
    executor once, as a broadcast variable, and read from there by every batch.
    ``fn`` must treat rows independently so the result does not depend on how rows
    are split into batches.
    """
    shipped = df.sparkSession.sparkContext.broadcast(side)
    result = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped.value
        for batch in batches:
            out = fn(batch.to_pandas(types_mapper=pd.ArrowDtype), table)
            yield from pa.Table.from_arrays(
                [pa.array(out[f.name].array).cast(f.type) for f in result], schema=result
            ).to_batches()

    return df.mapInArrow(run, schema)


def zone_enricher() -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A batch function adding zone names for both roles, whole-second duration, hour and speed.

    It gives the same rows and values as the native enrich step: a left match per
    lookup row (k rows for an id listed k times), NULL names when none matches.
    """
    whole = pd.ArrowDtype(pa.int64())
    text = pd.ArrowDtype(pa.string())

    def enrich_batch(batch: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        out = batch
        for prefix in ("PU", "DO"):
            key = f"{prefix}LocationID"
            role = pd.DataFrame(
                {
                    key: zones["LocationID"].astype(whole),
                    f"{prefix}Zone": zones["Zone"].astype(text),
                    f"{prefix}Borough": zones["Borough"].astype(text),
                }
            )
            out = out.astype({key: whole}).merge(role, on=key, how="left")
        # wall-clock times are microseconds, which floor to whole seconds
        pickup, dropoff = (out[f"tpep_{x}_datetime"].astype(whole) // 1_000_000 for x in ("pickup", "dropoff"))
        d = dropoff - pickup
        out["duration_seconds"] = d
        out["pickup_hour"] = pickup // 3600 - pickup // 86_400 * 24
        out["avg_speed_mph"] = out["trip_distance"] / (d.where((d > 0).fillna(False)) / 3600.0)
        return out

    return enrich_batch
