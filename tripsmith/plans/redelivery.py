"""Corrected monthly files: taking back the rows of an earlier delivery.

A :class:`TripStore` keeps the conformed trips of every monthly file and the keyed result
built from them. A file that is delivered again replaces its earlier rows, and only the
trips that the old or the new delivery reports are worked out anew: one that only the old
delivery had disappears, or falls back to the best copy in another file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.changes import ChangeTable
from tripsmith.functions import month_key
from tripsmith.operators import dedup_by_key, keep_positive
from tripsmith.plans.jobs import keyed_from_clean
from tripsmith.schema import CONFORMED_DDL, KEYED_DDL, PICKUP, SOURCE_FILE, TRIP_KEY

MONTH = "pickup_month"


class TripStore:
    """Stored conformed trips and their keyed result in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame, broadcast: bool | None = None):
        self.spark, self.lookup, self.broadcast = spark, zones, broadcast
        self.trips = ChangeTable(
            spark, f"{folder}/trips", f"{CONFORMED_DDL}, {MONTH} int", (SOURCE_FILE,), partition=MONTH, few_keys=True
        )
        self.keyed = ChangeTable(spark, f"{folder}/keyed", KEYED_DDL, TRIP_KEY)

    def deliver(self, trips: DataFrame, files: list[str], delivery: str | None = None) -> None:
        """Take in all rows of the monthly files named ``files``, in place of what they held before.

        ``trips`` are conformed rows of these files; a file without rows there loses all its
        trips. The keyed result is brought up to date before the stored trips change for
        readers, so a delivery that was cut off can be repeated: under the same ``delivery``
        name it goes on, and under another it gives the same result.
        """
        delivery = delivery or uuid.uuid4().hex
        before = self.trips.read()
        names = self.spark.createDataFrame([(f,) for f in files], f"{SOURCE_FILE} string")
        new = self.trips.stage(trips.withColumn(MONTH, month_key(PICKUP)), delivery, removed=names)
        if new is None:
            return
        new = keep_positive(new)
        old = keep_positive(before.where(F.col(SOURCE_FILE).isin(files)))
        touched = new.select(*TRIP_KEY, MONTH).union(old.select(*TRIP_KEY, MONTH))
        # one row for each month; the trips of all other months stay unread
        months = [r[0] for r in touched.select(MONTH).distinct().collect()]
        others = keep_positive(before.where(F.col(MONTH).isin(months) & ~F.col(SOURCE_FILE).isin(files)))
        copies = others.join(touched.alias("t"), [others[k].eqNullSafe(F.col(f"t.{k}")) for k in TRIP_KEY], "left_semi")
        best = dedup_by_key(copies.union(new).drop(SOURCE_FILE, MONTH))
        # trips of the new delivery are all among the best copies, so only old ones can disappear
        gone = old.select(*TRIP_KEY).distinct()
        self.keyed.apply(keyed_from_clean(best, self.lookup, self.broadcast), delivery, removed=gone)
        self.trips.publish(delivery)
