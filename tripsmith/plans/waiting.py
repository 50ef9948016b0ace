"""Pickups that a cab freed in the same zone shortly before could serve."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.functions import duration_exact
from tripsmith.functions.measures import whole_seconds
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import DROPOFF, PICKUP
from tripsmith.warehouse import TripWarehouse

SECOND = 1_000_000
LONGEST_WAIT_SECONDS = 15 * 60
#: Zones are worked through in spans of an hour, or of the longest wait if that is more.
SHORTEST_SPAN_SECONDS = 3600
BATCH_ROWS = 10_000

Event = tuple[int, int, int | None, int | None, int | None]


def micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time."""
    whole = whole_seconds(ts)
    fraction = F.col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.make_dt_interval(secs=whole)
    return whole * SECOND + (fraction.cast("decimal(18,6)") * SECOND).cast("long")


def date_of(at: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(at / F.lit(86_400 * SECOND)).cast("int"))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def long_batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], names)


def drop_expired(cabs: deque, at: int, wait: int) -> None:
    while cabs and cabs[0] < at - wait:
        cabs.popleft()


def span_effects(events: Iterable[Event], span_length: int, wait: int) -> Iterator[tuple]:
    """How each span of a zone changes the number of waiting cabs: (zone, span, least, most, change).

    Who waits longest is taken or leaves first, so the cabs still waiting are always the
    latest freed ones, and their number tells which. The number at a span's end is the one
    at its start plus ``change``, but at least ``least`` and at most ``most``: what remains
    if none, or if all, of the cabs carried over were still free.
    """
    for (zone, span), rows in groupby(events, key=lambda e: e[:2]):
        none_free, all_free, change = deque(), deque(), 0
        for _, _, at, is_pickup, _ in rows:
            own = at >= span * span_length
            for cabs in (none_free, all_free):
                drop_expired(cabs, at, wait)
                if is_pickup and cabs:
                    cabs.popleft()
                elif not is_pickup and (own or cabs is all_free):
                    cabs.append(at)
            change += 0 if not own else -1 if is_pickup else 1
        for cabs in (none_free, all_free):
            drop_expired(cabs, (span + 1) * span_length, wait)
        yield zone, span, len(none_free), len(all_free), change


def waiting_at_start(effects: pd.DataFrame) -> pd.DataFrame:
    """The number of cabs waiting when each span of one zone begins."""
    effects = effects.sort_values("span")
    waiting, expected, found = 0, None, []
    for span, least, most, change in effects[["span", "least", "most", "change"]].itertuples(index=False):
        waiting = waiting if span == expected else 0
        found.append(waiting)
        waiting, expected = min(most, max(least, waiting + change)), span + 1
    return effects[["zone_id", "span"]].assign(waiting=found)


def served_pickups(events: Iterable[Event], span_length: int, wait: int) -> Iterator[tuple]:
    """(zone, freed, picked up) for each pickup that takes a cab. A span's first row says how many wait."""
    for (zone, span), rows in groupby(events, key=lambda e: e[:2]):
        cabs = deque(maxlen=next(rows)[4])
        for _, _, at, is_pickup, _ in rows:
            if cabs.maxlen is not None and at >= span * span_length:
                cabs = deque(cabs)
            drop_expired(cabs, at, wait)
            if not is_pickup:
                cabs.append(at)
            elif cabs:
                yield zone, cabs.popleft(), at


def match_waiting_cabs(trips: DataFrame, wait_seconds: int = LONGEST_WAIT_SECONDS) -> DataFrame:
    """Which freed cab each pickup takes: zone_id, freed_at and picked_up_at in microseconds.

    A trip frees a cab where it ends. Each pickup takes the cab waiting longest in its zone,
    if one was freed at most ``wait_seconds`` before. A zone's hours are worked through
    in parallel: a first pass finds how each hour changes the number of waiting cabs, one row
    an hour is chained for each zone, and a second pass assigns the cabs. So a busy zone is
    spread over many tasks, and a task holds only the cabs waiting in one zone.
    """
    wait = wait_seconds * SECOND
    length = max(SHORTEST_SPAN_SECONDS * SECOND, wait)

    def event(zone: str, at: Column, is_pickup: int, later: int = 0) -> Column:
        span = F.floor(at / F.lit(length)) + later
        return F.struct(
            F.col(zone).alias("zone_id"), span.alias("span"), at.alias("at"), F.lit(is_pickup).cast("long").alias("is_pickup")
        )

    freed, picked_up = F.col("freed"), F.col("picked_up")
    carried = F.when(length - F.pmod(freed, F.lit(length)) <= wait, event("DOLocationID", freed, 0, later=1))
    events = (
        trips.select("PULocationID", "DOLocationID", micros(DROPOFF).alias("freed"), micros(PICKUP).alias("picked_up"))
        .select(F.explode(F.array(event("PULocationID", picked_up, 1), event("DOLocationID", freed, 0), carried)).alias("e"))
        .where("e is not null")
        .select("e.*", F.lit(None).cast("long").alias("waiting"))
    )

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition("zone_id", "span").sortWithinPartitions("zone_id", "span", "at", "is_pickup")

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return long_batches(span_effects(rows_of(batches), length, wait), ["zone_id", "span", "least", "most", "change"])

    def served(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return long_batches(served_pickups(rows_of(batches), length, wait), ["zone_id", "freed_at", "picked_up_at"])

    starts = (
        in_order(events)
        .mapInArrow(effects, "zone_id long, span long, least long, most long, change long")
        .groupBy("zone_id")
        .applyInPandas(waiting_at_start, "zone_id long, span long, waiting long")
    )
    nothing = F.lit(None).cast("long")
    # a null time comes first in its span
    first_rows = starts.select("zone_id", "span", nothing.alias("at"), nothing.alias("is_pickup"), "waiting")
    return in_order(events.unionByName(first_rows)).mapInArrow(
        served, "zone_id long, freed_at long, picked_up_at long"
    )


def waiting_cabs(cleansed: DataFrame, wait_seconds: int = LONGEST_WAIT_SECONDS) -> DataFrame:
    """Per zone and date: pickups, those a waiting cab could serve, cabs freed, and those never taken."""
    trips = cleansed.where(duration_exact() > 0)
    names = ["n_pickups", "n_served", "waited", "n_freed", "n_taken"]

    def counted(zone: str, date: Column, **values: Column | int) -> Column:
        counts = [F.lit(values.get(n, 0)).cast("long").alias(n) for n in names]
        return F.struct(F.col(zone).alias("zone_id"), date.alias("trip_date"), *counts)

    ends = trips.select(
        F.inline(
            F.array(
                counted("PULocationID", F.to_date(PICKUP), n_pickups=1),
                counted("DOLocationID", F.to_date(DROPOFF), n_freed=1),
            )
        )
    )
    waited = F.col("picked_up_at") - F.col("freed_at")
    matches = match_waiting_cabs(trips, wait_seconds).select(
        F.inline(
            F.array(
                counted("zone_id", date_of(F.col("picked_up_at")), n_served=1, waited=waited),
                counted("zone_id", date_of(F.col("freed_at")), n_taken=1),
            )
        )
    )
    sums = ends.unionByName(matches).groupBy("zone_id", "trip_date").agg(*(F.sum(n).alias(n) for n in names))
    return sums.select(
        "zone_id",
        "trip_date",
        "n_pickups",
        "n_served",
        F.when(F.col("n_served") > 0, F.col("waited") / SECOND / F.col("n_served")).alias("avg_wait_seconds"),
        "n_freed",
        (F.col("n_freed") - F.col("n_taken")).alias("n_unused"),
    )


def trips_waiting_cabs(spark: SparkSession, folder: str) -> DataFrame:
    """Cabs waiting up to a quarter of an hour, by zone and date, over a folder's cleansed trips."""
    return waiting_cabs(cleanse(TripWarehouse(spark, folder).conformed()))
