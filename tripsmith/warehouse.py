"""Named access to the trip tables of one data folder.

A data folder holds the trip tables as Parquet: ``taxi_trips`` (current monthly
layout), ``trips_legacy`` (older layout), ``zone_lookup`` (the lookup as text) and
``trip_files`` (the listing of the landing folder).  :class:`TripWarehouse` turns
a folder into the DataFrames every job starts from, building each lazily and
reusing the small planning facts (file layouts, the lookup's size check) across
the DataFrames of one session.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripsmith.operators import zones_are_broadcastable
from tripsmith.sources import parse_zone_lookup, read_zone_lookup
from tripsmith.sources.landing import (
    FileLayout,
    group_by_layout,
    read_parquet,
)
from tripsmith.sources.trips import conform, conform_all_columns, scan_trips

CURRENT_TRIPS = "taxi_trips"
LEGACY_TRIPS = "trips_legacy"
ZONE_LOOKUP = "zone_lookup"
TRIP_FILES = "trip_files"
TRIP_TABLES = (CURRENT_TRIPS, LEGACY_TRIPS)


class TripWarehouse:
    """The trip tables stored as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return os.path.join(self.folder, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """A table exactly as stored."""
        return read_parquet(self.spark, self.path(table))

    @cached_property
    def layouts(self) -> list[FileLayout]:
        """The layouts of each trip table."""
        return [g for t in TRIP_TABLES for g in group_by_layout(self.spark, [self.path(t)])]

    def _read_layouts(self, conformer) -> DataFrame:
        parts = [conformer(scan_trips(self.spark, g)) for g in self.layouts]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def conformed(self) -> DataFrame:
        """Both layouts as the 11 canonical columns plus ``source_file``."""
        return self._read_layouts(conform)

    def all_columns(self) -> DataFrame:
        """Both layouts with every source column kept, plus ``source_file``."""
        from tripsmith.schema import SOURCE_COLUMNS, SOURCE_FILE

        out = self._read_layouts(conform_all_columns)
        rest = [c for c in out.columns if c not in SOURCE_COLUMNS and c != SOURCE_FILE]
        return out.select(*SOURCE_COLUMNS, *rest, SOURCE_FILE)

    def zones(self) -> DataFrame:
        """The zone lookup with integer ids."""
        return self._zones

    @cached_property
    def _zones(self) -> DataFrame:
        return parse_zone_lookup(read_zone_lookup(self.spark, self.path(ZONE_LOOKUP)))

    @cached_property
    def broadcast_zones(self) -> bool:
        """Whether the lookup passed the broadcast size check.

        One small aggregate over the lookup measures it.
        """
        return zones_are_broadcastable(self.zones())
