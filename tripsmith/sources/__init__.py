"""Readers for the landing folder, the trip layouts and the zone lookup."""

from tripsmith.sources.landing import (
    FileLayout,
    group_by_layout,
    list_parquet_files,
    list_parquet_sizes,
    monthly_file_name,
    select_month_files,
)
from tripsmith.sources.lookup import parse_zone_lookup, read_zone_lookup
from tripsmith.sources.trips import conform, read_trip_files, read_trips_all_columns

__all__ = [
    "FileLayout",
    "conform",
    "group_by_layout",
    "list_parquet_files",
    "list_parquet_sizes",
    "monthly_file_name",
    "parse_zone_lookup",
    "read_trip_files",
    "read_trips_all_columns",
    "read_zone_lookup",
    "select_month_files",
]
