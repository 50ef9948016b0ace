"""Choosing monthly files by year and month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripsmith.sources import read_trip_files
from tripsmith.sources.landing import list_parquet_files, select_month_files

ALL_MONTHS = tuple(range(1, 13))


def read_months(
    spark: SparkSession, landing_dir: str, year: int = 2023, months: Iterable[int] = ALL_MONTHS
) -> DataFrame:
    """Conformed trips of the chosen months' files in a landing folder; only those files are read.

    A chosen month without a file is skipped with a warning.
    """
    chosen = select_month_files(list_parquet_files(spark, landing_dir), year, months)
    if not chosen:
        raise FileNotFoundError(f"No trip file for {year} months {list(months)} in {landing_dir}")
    return read_trip_files(spark, chosen)
