"""The streaming jobs over a landing folder whose files arrive between runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.files import write_month
from tests.rows import CONFORMED, trip
from tripsmith.plans.jobs import keyed_from_clean
from tripsmith.schema import SOURCE_SCHEMA
from tripsmith.sources import read_trip_files
from tripsmith.streaming import jobs as streams

APRIL = "yellow_tripdata_2023-04.parquet"
MAY = "yellow_tripdata_2023-05.parquet"
FEB = "yellow_tripdata_2023-02.parquet"
SOURCE_TYPES = [(f.name, f.dataType) for f in SOURCE_SCHEMA]


def _run(query):
    query.awaitTermination()


@pytest.fixture()
def work(scratch):
    paths = {k: os.path.join(scratch, k) for k in ("landing", "out", "out2", "ckpt")}
    for layout in ("current", "legacy"):
        os.makedirs(os.path.join(paths["landing"], f"layout={layout}"))
    return paths


def _land(spark, sf0001, landing, name, table, layout):
    return write_month(spark, sf0001, os.path.join(landing, f"layout={layout}"), name, table)


def test_incremental_ingest_takes_each_file_once(spark, sf0001, work):
    land, out, ckpt = work["landing"], work["out"], work["ckpt"]
    _land(spark, sf0001, land, MAY, "taxi_trips", "current")
    _run(streams.start_incremental_ingest(spark, land, out, ckpt))
    first = streams.read_ingested(spark, out).count()
    _land(spark, sf0001, land, FEB, "trips_legacy", "legacy")
    with open(os.path.join(land, "layout=current", "notes.txt"), "w") as f:
        f.write("ignored")
    _run(streams.start_incremental_ingest(spark, land, out, ckpt))
    _run(streams.start_incremental_ingest(spark, land, out, ckpt))
    got = streams.read_ingested(spark, out)
    paths = [os.path.join(land, "layout=current", MAY), os.path.join(land, "layout=legacy", FEB)]
    expected = read_trip_files(spark, paths)
    assert 0 < first < got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_new_checkpoint_over_an_existing_table_repeats_and_loses_nothing(spark, sf0001, work):
    land, out = work["landing"], work["out"]
    _land(spark, sf0001, land, MAY, "taxi_trips", "current")
    _run(streams.start_incremental_ingest(spark, land, out, work["ckpt"]))
    _land(spark, sf0001, land, FEB, "trips_legacy", "legacy")
    _run(streams.start_incremental_ingest(spark, land, out, work["ckpt"]))
    before = streams.read_ingested(spark, out).groupBy("source_file").count().collect()
    _run(streams.start_incremental_ingest(spark, land, out, work["ckpt"] + "-new", files_per_batch=1))
    after = streams.read_ingested(spark, out).groupBy("source_file").count().collect()
    assert len(before) == 2 and sorted(before) == sorted(after)


def test_quarantine_routes_every_row_once(spark, sf0001, work):
    land, rejected, passed, ckpt = work["landing"], work["out"], work["out2"], work["ckpt"]
    _land(spark, sf0001, land, APRIL, "taxi_trips", "current")
    _run(streams.start_quarantine(spark, land, rejected, passed, ckpt))
    _land(spark, sf0001, land, FEB, "trips_legacy", "legacy")
    _run(streams.start_quarantine(spark, land, rejected, passed, ckpt))
    _run(streams.start_quarantine(spark, land, rejected, passed, ckpt))
    bad = streams.read_quarantine(spark, rejected)
    good = streams.read_passed(spark, passed)
    total = read_trip_files(
        spark, [os.path.join(land, "layout=current", APRIL), os.path.join(land, "layout=legacy", FEB)]
    ).count()
    assert bad.where(F.col("reject_reason").isNull()).count() == 0
    assert bad.count() + good.count() == total


def test_landed_files_are_written_without_a_sort(spark, sf0001, work, monkeypatch):
    """A task that may keep several files open needn't sort its rows by landed file, holding all of them."""
    name, write, open_files = "spark.sql.maxConcurrentOutputFileWriters", streams.write_files, []

    def recorded(trips, folder):
        open_files.append(int(trips.sparkSession.conf.get(name)))
        write(trips, folder)

    monkeypatch.setattr(streams, "write_files", recorded)
    before, land = spark.conf.get(name), work["landing"]
    _land(spark, sf0001, land, APRIL, "taxi_trips", "current")
    _land(spark, sf0001, land, FEB, "trips_legacy", "legacy")
    _run(streams.start_incremental_ingest(spark, land, work["out"], work["ckpt"]))
    _run(streams.start_quarantine(spark, land, work["out2"], work["out2"] + "-passed", work["ckpt"] + "-2"))
    assert len(open_files) == 3 and min(open_files) > 1 and spark.conf.get(name) == before


def _write_trips(spark, folder, name, rows):
    write_rows(spark.createDataFrame(rows, CONFORMED).drop("source_file"), folder, name)


def write_rows(df, folder, name):
    staging = os.path.join(folder, "_staging", name)
    df.coalesce(1).write.parquet(staging)
    import glob

    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    os.replace(part, os.path.join(folder, name))


def test_second_output_gets_every_file_too(spark, sf0001, work):
    _land(spark, sf0001, work["landing"], MAY, "taxi_trips", "current")
    for out in (work["out"], work["out2"]):
        _run(streams.start_incremental_ingest(spark, work["landing"], out))
    counts = [streams.read_ingested(spark, work[out]).count() for out in ("out", "out2")]
    assert counts[0] == counts[1] > 0


def test_command_line_runs_hourly_stream(spark, sf0001, work, restore_session_settings):
    from tripsmith.cli import main

    land, out, ckpt = work["landing"], work["out"], work["ckpt"]
    _land(spark, sf0001, land, MAY, "taxi_trips", "current")
    args = ["hourly-stream", "--current-dir", os.path.join(land, "layout=current"),
            "--legacy-dir", os.path.join(land, "layout=legacy"), "--output", out, "--checkpoint", ckpt]
    assert main(args) == 0
    assert streams.read_hourly_counts(spark, out).count() > 0


LOOKUP_DDL = "LocationID long, Borough string, Zone string, service_zone string"


def _keyed(spark, *rows):
    lookup = spark.createDataFrame([(10, "A", "Z", None), (10, "A", "Y", None)], LOOKUP_DDL)
    return keyed_from_clean(spark.createDataFrame(list(rows), CONFORMED).drop("source_file"), lookup)


def test_streamed_rowwise_result_over_portions_and_restarts(spark, sf0001, work):
    land, out = work["landing"], work["out"]
    current, legacy = (os.path.join(land, f"layout={x}") for x in ("current", "legacy"))
    zones = os.path.join(sf0001, "zone_lookup.parquet")

    def take(checkpoint=work["ckpt"]):
        _run(streams.start_clean_rowwise(spark, land, zones, out, checkpoint))
        return sorted((r.PULocationID, r.fare_amount) for r in streams.read_clean_rowwise(spark, out).collect())

    def rows(*trips):
        known = spark.createDataFrame(list(trips), CONFORMED).drop("source_file")
        return known.select(*(known[c] if c in known.columns else F.lit(None).cast(t).alias(c) for c, t in SOURCE_TYPES))

    # Made-up trips: one monthly file arrives in two portions, one of them in either folder.
    write_rows(rows(trip(), trip(), trip(fare_amount=float("nan"), PULocationID=77)), current, MAY)
    assert take()[0] == (10, 12.5) and len(take()) == 2
    write_rows(rows(trip(), trip(PULocationID=11), trip(fare_amount=float("nan"), PULocationID=77)), legacy, MAY)
    write_rows(rows(trip()), current, APRIL)
    want = [10, 10, 11, 77]
    assert [r[0] for r in take()] == want and [r[0] for r in take()] == want
    assert [r[0] for r in take(work["ckpt"] + "-new")] == want


def _uses_rocksdb(query):
    states = [s for p in query.recentProgress for s in p.stateOperators]
    return bool(states) and all(any(m.startswith("rocksdb") for m in s.customMetrics) for s in states)
