"""Monthly trip files written from the test tables into a test's own folder."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F


def write_month(spark, data_dir: str, folder: str, name: str, table: str) -> str:
    """Write the rows of monthly file ``name`` from ``table`` as ``folder/name``, without source_file."""
    rows = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).where(F.col("source_file") == name)
    staging = os.path.join(folder, "_staging", name)
    rows.drop("source_file").coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    os.replace(part, target)
    return target


def landing_folder(spark, data_dir: str, folder: str) -> list[str]:
    """A landing folder with two current-layout months, one legacy month and two other files."""
    paths = [
        write_month(spark, data_dir, folder, "yellow_tripdata_2023-04.parquet", "taxi_trips"),
        write_month(spark, data_dir, folder, "yellow_tripdata_2023-05.parquet", "taxi_trips"),
        write_month(spark, data_dir, folder, "yellow_tripdata_2023-02.parquet", "trips_legacy"),
    ]
    # Made-up files that sit beside the trip files and must be ignored.
    with open(os.path.join(folder, "taxi_zone_lookup.csv"), "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,North,Field,Airport\n")
    with open(os.path.join(folder, "yellow_tripdata_2023-10.parquet.incomplete"), "wb") as f:
        f.write(b"PAR1")
    return paths
