"""The physical plan of the keyed job: what it scans, joins and shuffles."""

from __future__ import annotations

import contextlib
import io

from tripsmith.plans.jobs import trips_clean_keyed


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_keyed_plan_shape(spark, sf0001):
    plan = _plan(trips_clean_keyed(spark, sf0001))
    # Two size-checked broadcast lookups, one shuffle for the identity dedup.
    assert plan.count("BroadcastHashJoin") >= 2
    exchanges = [line for line in plan.splitlines() if line.startswith("(") and ") Exchange" in line]
    assert len(exchanges) == 1
    assert "Arguments: hashpartitioning(tpep_pickup_datetime" in plan
    # No Python in the plan.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Required-field filters reach the scans; the dropped column is never read.
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert "IsNotNull(PULocationID)" in plan
    for line in plan.splitlines():
        if line.strip().startswith("ReadSchema") and "timestamp_ntz" in line:
            assert "source_file" not in line and "RatecodeID" not in line


def test_reports_aggregate_before_ranking(spark, sf0001):
    from tripsmith.plans.reports import trips_top_destinations

    tree = _plan(trips_top_destinations(spark, sf0001)).split("\n\n")[0]
    # The tree prints the root first: the pair counts sit below the ranking window.
    assert tree.index("Window") < tree.index("HashAggregate")


def test_both_zone_roles_share_one_broadcast(spark, sf0001):
    df = trips_clean_keyed(spark, sf0001)
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert final.count("ReusedExchange") >= 1
