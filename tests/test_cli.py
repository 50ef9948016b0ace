"""The command line runs both profiles from arguments or environment variables."""

from __future__ import annotations

import json
import os

import pytest

from tests.files import landing_folder
from tripsmith.cli import main


@pytest.fixture(autouse=True)
def _session_settings(restore_session_settings):
    yield


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cli-landing"))
    landing_folder(spark, sf0001, folder)
    return folder


def test_keyed_from_arguments(spark, landed, sf0001, scratch, capsys):
    out = os.path.join(scratch, "keyed")
    zones = os.path.join(sf0001, "zone_lookup.parquet")
    assert main(["keyed", "--data-dir", landed, "--zone-lookup", zones, "--output", out]) == 0
    record = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert record["profile"] == "keyed"
    assert spark.read.parquet(out).count() == record["row_counts"]["final"]


def test_rowwise_from_environment(spark, landed, sf0001, scratch, capsys, monkeypatch):
    out = os.path.join(scratch, "rowwise")
    monkeypatch.setenv("DATA_DIR", landed)
    monkeypatch.setenv("ZONE_LOOKUP", os.path.join(sf0001, "zone_lookup.parquet"))
    monkeypatch.setenv("OUTPUT_DIR", out)
    assert main(["rowwise"]) == 0
    record = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert spark.read.parquet(out).count() == record["row_counts"]["final"]


def test_missing_arguments_are_reported(monkeypatch):
    for name in ("DATA_DIR", "ZONE_LOOKUP", "OUTPUT_DIR"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit):
        main(["keyed"])


def test_month_selection(spark, landed, sf0001, scratch, capsys):
    out = os.path.join(scratch, "keyed-months")
    zones = os.path.join(sf0001, "zone_lookup.parquet")
    args = ["keyed", "--data-dir", landed, "--zone-lookup", zones, "--output", out, "--year", "2023", "--months", "2", "9"]
    assert main(args) == 0
    record = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    from tripsmith.sources import read_trip_files

    feb = read_trip_files(spark, [os.path.join(landed, "yellow_tripdata_2023-02.parquet")]).count()
    assert record["row_counts"]["raw"] == feb
