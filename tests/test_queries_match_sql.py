"""Every query over the data folders equals its DuckDB statement of the same result."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tripsmith.plans import (
    audit,
    jobs,
)


@pytest.mark.parametrize(
    "query,sql",
    [
        (jobs.trips_clean_keyed, jobs.TRIPS_CLEAN_KEYED_SQL),
        (jobs.trips_clean_rowwise, jobs.TRIPS_CLEAN_ROWWISE_SQL),
        (audit.trips_stage_counts, audit.TRIPS_STAGE_COUNTS_SQL),
    ],
    ids=["keyed", "rowwise", "stage_counts"],
)
def test_flagship_matches_sql_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
