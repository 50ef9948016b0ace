"""Running the two job profiles end to end, with their sinks and stage counts."""

from __future__ import annotations

import os

import pytest

from tests.files import landing_folder
from tripsmith.operators import keep_positive
from tripsmith.plans.jobs import KEYED_COLUMNS, ROWWISE_COLUMNS, cleanse, run_keyed, run_rowwise
from tripsmith.sources import list_parquet_files, read_trip_files


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("jobs-landing"))
    landing_folder(spark, sf0001, folder)
    return folder


def test_keyed_run_replaces_output_and_counts_stages(spark, landed, sf0001, scratch):
    out = os.path.join(scratch, "keyed")
    spark.createDataFrame([(1,)], "stale long").write.parquet(out)
    paths = list_parquet_files(spark, landed)
    zones = os.path.join(sf0001, "zone_lookup.parquet")
    first = run_keyed(spark, paths, zones, out)
    second = run_keyed(spark, paths, zones, out)
    written = spark.read.parquet(out)
    assert written.columns == list(KEYED_COLUMNS)
    assert written.count() == second.final == first.final
    raw = read_trip_files(spark, paths)
    assert first.raw == raw.count()
    assert first.clean == cleanse(raw).count()
    assert first.raw >= first.clean and first.final >= first.clean


def test_keyed_run_quarantines_what_it_rejects(spark, landed, sf0001, scratch):
    out, quarantine = os.path.join(scratch, "keyed"), os.path.join(scratch, "rejected")
    paths = list_parquet_files(spark, landed)
    run_keyed(spark, paths, os.path.join(sf0001, "zone_lookup.parquet"), out, quarantine)
    rejected, raw = spark.read.parquet(quarantine), read_trip_files(spark, paths)
    assert set(rejected.columns) == {*raw.columns, "reject_reason"}
    assert rejected.where("reject_reason is null").isEmpty() and not rejected.isEmpty()
    whole = rejected.drop("reject_reason").unionByName(keep_positive(raw))
    assert whole.exceptAll(raw).isEmpty() and raw.exceptAll(whole).isEmpty()


def test_rowwise_run_appends(spark, landed, sf0001, scratch):
    out = os.path.join(scratch, "rowwise", "new")
    paths = list_parquet_files(spark, landed)
    zones = os.path.join(sf0001, "zone_lookup.parquet")
    counts = run_rowwise(spark, paths, zones, out)
    run_rowwise(spark, paths, zones, out)
    written = spark.read.parquet(out)
    assert written.columns == list(ROWWISE_COLUMNS)
    assert written.count() == 2 * counts.final


def test_export_rejects_unknown_mode(spark, scratch):
    from tripsmith.plans.jobs import export

    with pytest.raises(ValueError):
        export(spark.range(1), os.path.join(scratch, "x"), "ignore")
