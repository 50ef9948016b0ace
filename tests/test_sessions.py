"""The keyed result does not depend on the session's time zone or ANSI mode."""

from __future__ import annotations

import pytest

from tripsmith.plans.jobs import trips_clean_keyed


def _rows(df):
    def norm(v):
        if v is None:
            return (0, "")
        if isinstance(v, float) and v != v:
            return (1, "")
        return (2, str(v))

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.session.timeZone": "America/New_York"},
        {"spark.sql.session.timeZone": "Asia/Kolkata", "spark.sql.ansi.enabled": "false"},
    ],
    ids=["new_york", "kolkata_ansi_off"],
)
def test_keyed_result_is_session_independent(spark, sf0001, settings):
    base = _rows(trips_clean_keyed(spark, sf0001))
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        other = _rows(trips_clean_keyed(spark, sf0001))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert other == base
