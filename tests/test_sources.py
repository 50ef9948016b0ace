"""Landing folders, layouts, month selection and the lookup readers."""

from __future__ import annotations

import os
import warnings

import pytest
from pyspark.sql import functions as F

from tests.files import landing_folder
from tripsmith.plans.months import read_months
from tripsmith.plans.steps import scan_parquet_folder
from tripsmith.sources import (
    group_by_layout,
    list_parquet_files,
    read_trip_files,
    read_trips_all_columns,
    read_zone_lookup,
    select_month_files,
)
from tripsmith.sources.trips import conform


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    landing_folder(spark, sf0001, folder)
    return folder


def test_listing_takes_only_parquet_files(spark, landed):
    names = sorted(os.path.basename(p) for p in list_parquet_files(spark, landed))
    assert names == [
        "yellow_tripdata_2023-02.parquet",
        "yellow_tripdata_2023-04.parquet",
        "yellow_tripdata_2023-05.parquet",
    ]


def test_folder_without_parquet_raises(spark, scratch):
    with open(os.path.join(scratch, "readme.txt"), "w") as f:
        f.write("nothing here")
    with pytest.raises(FileNotFoundError):
        list_parquet_files(spark, scratch)
    with pytest.raises(FileNotFoundError):
        list_parquet_files(spark, os.path.join(scratch, "absent"))


def test_layouts_group_files(spark, landed):
    layouts = group_by_layout(spark, list_parquet_files(spark, landed))
    sizes = sorted(len(g.paths) for g in layouts)
    assert sizes == [1, 2]


def test_finding_layouts_takes_few_jobs(spark, scratch):
    paths = []
    for i in range(40):  # the layout changes once, after the 15th release
        kind = "int" if i < 15 else "long"
        paths.append(os.path.join(scratch, f"release-{i:02d}"))
        spark.range(1).selectExpr(f"cast(id as {kind}) as n").coalesce(1).write.parquet(paths[-1])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = set(jobs())
    layouts = group_by_layout(spark, paths)
    assert [len(g.paths) for g in layouts] == [15, 25]
    assert 0 < len(set(jobs()) - before) <= 13  # two halves in conflict at each of log2(40) steps at most, and a listing


def test_any_number_of_files_and_any_path(spark, scratch):
    many = os.path.join(scratch, "many files")
    for i in range(40):
        kind = "int" if i % 2 else "long"
        spark.range(i, i + 1, 1, 1).selectExpr(f"cast(id as {kind}) as n").write.mode("append").parquet(many)
    with open(os.path.join(many, "readme.txt"), "w") as f:
        f.write("not a table")
    assert sorted(len(g.paths) for g in group_by_layout(spark, [many])) == [20, 20]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.trips.link./in", f"file://{scratch}")
    for path in (many, f"file:{many}", os.path.relpath(many), "viewfs://trips/in/many files"):
        assert sorted(r.n for r in scan_parquet_folder(spark, path).collect()) == list(range(40))


def test_mixed_layouts_conform_to_all_rows(spark, landed, sf0001):
    trips = read_trip_files(spark, list_parquet_files(spark, landed))
    expected = (
        spark.read.parquet(os.path.join(sf0001, "taxi_trips.parquet"))
        .where(F.col("source_file").isin("yellow_tripdata_2023-04.parquet", "yellow_tripdata_2023-05.parquet"))
        .count()
        + spark.read.parquet(os.path.join(sf0001, "trips_legacy.parquet"))
        .where(F.col("source_file") == "yellow_tripdata_2023-02.parquet")
        .count()
    )
    assert trips.count() == expected
    assert dict(trips.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    files = {r.source_file for r in trips.select("source_file").distinct().collect()}
    assert files == {
        "yellow_tripdata_2023-02.parquet",
        "yellow_tripdata_2023-04.parquet",
        "yellow_tripdata_2023-05.parquet",
    }


def test_all_columns_keep_source_columns(spark, landed):
    trips = read_trips_all_columns(spark, list_parquet_files(spark, landed))
    assert trips.columns[-1] == "source_file"
    legacy = trips.where(F.col("source_file") == "yellow_tripdata_2023-02.parquet")
    assert legacy.where(F.col("airport_fee").isNotNull()).count() == 0
    assert dict(trips.dtypes)["RatecodeID"] == "bigint"


def test_missing_canonical_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "VendorID long")
    with pytest.raises(ValueError, match="canonical"):
        conform(df)


def test_scan_reads_files_as_stored(spark, landed):
    df = scan_parquet_folder(spark, landed)
    assert "store_and_fwd_flag" in df.columns
    files = [spark.read.parquet(path).count() for path in list_parquet_files(spark, landed)]
    assert len(df.collect()) == sum(files)


def test_month_selection_warns_and_reads_only_chosen(spark, landed):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        trips = read_months(spark, landed, 2023, [2, 5, 9])
    assert any("2023-09" in str(w.message) for w in caught)
    assert {r.source_file for r in trips.select("source_file").distinct().collect()} == {
        "yellow_tripdata_2023-02.parquet",
        "yellow_tripdata_2023-05.parquet",
    }


def test_select_month_files_by_name():
    with warnings.catch_warnings(record=True):
        warnings.simplefilter("always")
        chosen = select_month_files(["/x/yellow_tripdata_2023-01.parquet", "/x/other.parquet"], 2023, [1, 2])
    assert chosen == ["/x/yellow_tripdata_2023-01.parquet"]


def test_lookup_csv_keeps_text(spark, scratch):
    # A made-up lookup file for the test.
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,N/A,Field,Airport\n x ,Unknown,Yard,\n")
    rows = read_zone_lookup(spark, path).collect()
    assert rows[0].Borough == "N/A" and rows[1].Borough == "Unknown"


def test_listing_sizes_and_shuffle_partitions(spark, landed):
    from tripsmith.cli import shuffle_partitions
    from tripsmith.sources import list_parquet_sizes

    sizes = list_parquet_sizes(spark, landed)
    assert all(v > 0 for v in sizes.values()) and len(sizes) == 3
    assert shuffle_partitions(10) == 200
    assert shuffle_partitions(10 * 1024**4) == 10 * 1024**4 * 2 // (256 * 1024**2)
    assert shuffle_partitions(100 * 1024**4) == 100 * 1024**4 * 2 // (256 * 1024**2)


def test_lookup_null_tokens(spark, scratch):
    # A made-up lookup file for the test.
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,N/A,Field,Airport\n2,Unknown,Yard,Core\n")
    rows = read_zone_lookup(spark, path, null_tokens=("N/A",)).collect()
    assert rows[0].Borough is None and rows[1].Borough == "Unknown"
