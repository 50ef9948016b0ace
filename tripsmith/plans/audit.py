"""Row counts per stage of both job profiles, and the comparison between profiles.

The two profiles keep different rows: the keyed profile keeps one row per trip
identity, the rowwise profile removes only rows repeated inside one file.  These
queries count each stage and find the identities behind the difference.  All of
them are unions of partial aggregates; none joins trips to trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import (
    KEYED_COLUMNS,
    cleanse,
    keyed_from_clean,
    keyed_result,
    rowwise_clean,
    rowwise_from_clean,
    rowwise_result,
)
from tripsmith.schema import TRIP_KEY
from tripsmith.warehouse import TripWarehouse

STAGES = ("raw", "clean", "final")


def stage_counts(stages: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``(profile, stage, n_rows)`` for each ``(profile, stage) -> DataFrame`` given."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(profile).alias("profile"), F.lit(stage).alias("stage"), "n_rows"
        )
        for (profile, stage), df in stages.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def parity(counts: DataFrame, left: str = "keyed", right: str = "rowwise") -> DataFrame:
    """Compare two profiles' counts stage by stage; a stage missing on one side is a mismatch."""
    sides = counts.where(F.col("profile").isin(left, right))
    wide = sides.groupBy("stage").agg(
        F.max(F.when(F.col("profile") == left, F.col("n_rows"))).alias("left_rows"),
        F.max(F.when(F.col("profile") == right, F.col("n_rows"))).alias("right_rows"),
    )
    return wide.select(
        "stage",
        "left_rows",
        "right_rows",
        (F.col("left_rows") - F.col("right_rows")).alias("diff"),
        F.coalesce(F.col("left_rows") == F.col("right_rows"), F.lit(False)).alias("is_match"),
    )


def profile_gap(keyed: DataFrame, rowwise: DataFrame) -> DataFrame:
    """Trip identities whose row count differs between the two results.

    Both sides are tagged, unioned and counted per identity in one aggregation,
    which groups NULL parts together and combines map-side.
    """
    tagged = keyed.select(*TRIP_KEY, F.lit(1).alias("_k"), F.lit(0).alias("_r")).unionByName(
        rowwise.select(*TRIP_KEY, F.lit(0).alias("_k"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*TRIP_KEY).agg(
        F.sum("_k").cast("long").alias("keyed_rows"), F.sum("_r").cast("long").alias("rowwise_rows")
    )
    return counts.where(F.col("keyed_rows") != F.col("rowwise_rows"))


def value_parity(keyed: DataFrame, rowwise: DataFrame) -> DataFrame:
    """For each column that both results have: trips in both, and those whose values differ.

    A trip's values are a set in either result: NULL equals NULL, numbers compare by value
    whatever their type, and how often one occurs doesn't matter. Both results' rows meet in
    one shuffle by trip. Most trips have the same values in all their rows, which settles
    every column at once; only the rows of the others become (trip, column, value) with the
    result they came from, and these are grouped where they already are.
    """
    columns = [c for c in keyed.columns if c in rowwise.columns]
    compared = [c for c in columns if c not in TRIP_KEY]

    kinds, others = dict(keyed.dtypes), dict(rowwise.dtypes)

    def comparable(name: str) -> Column:
        value = F.col(name)
        if kinds[name] != others[name]:
            value = value.cast("double")
        # adding zero turns -0 into 0
        return (value + F.lit(0.0) if "double" in (kinds[name], others[name]) else value).alias(name)

    def tagged(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(*TRIP_KEY, F.struct(*map(comparable, compared)).alias("row"), F.lit(side).alias("side"))

    trip = Window.partitionBy(*TRIP_KEY)
    rows = (
        tagged(keyed, 1)
        .union(tagged(rowwise, 2))
        .select(
            "*",
            F.bit_or("side").over(trip).alias("found"),
            (F.min("row").over(trip) == F.max("row").over(trip)).alias("alike"),
        )
        .where("found = 3")
    )
    cells = F.array(*(F.struct(F.lit(i).alias("i"), F.col("row")[c].cast("string").alias("v")) for i, c in enumerate(compared)))
    settled = F.array(F.struct(F.lit(0).alias("i"), F.lit(None).cast("string").alias("v")))
    differs = F.when(F.col("sides") != 3, F.expr("shiftleft(1L, i)")).otherwise(F.lit(0).cast("long"))
    trips = (
        rows.select(*TRIP_KEY, "side", F.inline(F.when(F.col("alike"), settled).otherwise(cells)))
        .groupBy(*TRIP_KEY, "i", "v")
        .agg(F.bit_or("side").alias("sides"))
        .groupBy(*TRIP_KEY)
        .agg(F.bit_or(differs).alias("differing"))
    )
    counts = trips.agg(
        F.count(F.lit(1)).alias("n_trips"),
        *(F.count_if(F.expr(f"differing & {1 << i}L <> 0")).alias(f"n_{i}") for i in range(len(compared))),
    )
    found = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"n_{compared.index(c)}") if c in compared else F.lit(0).cast("long")).alias("n_differing"),
        )
        for c in columns
    ]
    return counts.select("n_trips", F.inline(F.array(*found))).select(
        "column_name", "n_trips", "n_differing", (F.col("n_differing") == 0).alias("is_match")
    )


def lookup_fanout_counts(clean: DataFrame, zones: DataFrame, broadcast: bool = True) -> DataFrame:
    """One row: ``clean`` rows and the rows their zone lookup yields (``final``).

    A trip matching k lookup rows in a role becomes k rows (one when none match),
    so the enriched row count is the sum over trips of the product of both roles'
    multiplicities.  Only the per-id lookup counts meet the trips, never the names.
    """
    per_id = zones.where(F.col("LocationID").isNotNull()).groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("n")
    )
    pu = per_id.select(F.col("LocationID").alias("_pu"), F.col("n").alias("_pu_n"))
    do = per_id.select(F.col("LocationID").alias("_do"), F.col("n").alias("_do_n"))
    if broadcast:
        pu, do = F.broadcast(pu), F.broadcast(do)
    ids = clean.select("PULocationID", "DOLocationID")
    joined = ids.join(pu, ids["PULocationID"] == pu["_pu"], "left").join(do, ids["DOLocationID"] == do["_do"], "left")
    multiplicity = F.coalesce(F.col("_pu_n"), F.lit(1)) * F.coalesce(F.col("_do_n"), F.lit(1))
    return joined.agg(
        F.count(F.lit(1)).alias("clean"), F.coalesce(F.sum(multiplicity), F.lit(0)).cast("long").alias("final")
    )


def profile_stage_counts(raw: DataFrame, keyed_clean: DataFrame, rowwise_clean_rows: DataFrame,
                         zones: DataFrame, broadcast: bool = True) -> DataFrame:
    """Six ``(profile, stage, n_rows)`` rows from three aggregations.

    Both profiles start from the same raw rows, so they are counted once; each
    profile's clean and final counts come from one pass over its cleansed rows.
    """
    raw_n = raw.agg(F.count(F.lit(1)).alias("n"))
    parts = [
        raw_n.select(F.lit(p).alias("profile"), F.lit("raw").alias("stage"), F.col("n").alias("n_rows"))
        for p in ("keyed", "rowwise")
    ]
    for profile, clean in (("keyed", keyed_clean), ("rowwise", rowwise_clean_rows)):
        counts = lookup_fanout_counts(clean, zones, broadcast)
        parts.append(
            counts.select(
                F.lit(profile).alias("profile"),
                F.explode(
                    F.array(
                        F.struct(F.lit("clean").alias("stage"), F.col("clean").alias("n_rows")),
                        F.struct(F.lit("final").alias("stage"), F.col("final").alias("n_rows")),
                    )
                ).alias("c"),
            ).select("profile", "c.stage", "c.n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = TripWarehouse(spark, folder)
    conformed = wh.conformed()
    return profile_stage_counts(
        conformed, cleanse(conformed), rowwise_clean(wh.all_columns()), wh.zones(), wh.broadcast_zones
    )


def _profiles(spark: SparkSession, folder: str) -> dict[tuple[str, str], DataFrame]:
    wh = TripWarehouse(spark, folder)
    zones, broadcast = wh.zones(), wh.broadcast_zones
    keyed_raw = wh.conformed()
    keyed_clean = cleanse(keyed_raw)
    rowwise_raw = wh.all_columns()
    rw_clean = rowwise_clean(rowwise_raw)
    return {
        ("keyed", "raw"): keyed_raw,
        ("keyed", "clean"): keyed_clean,
        ("keyed", "final"): keyed_from_clean(keyed_clean, zones, broadcast),
        ("rowwise", "raw"): rowwise_raw,
        ("rowwise", "clean"): rw_clean,
        ("rowwise", "final"): rowwise_from_clean(rw_clean, zones, broadcast),
    }


def trips_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after ingest, cleanse and enrich for both profiles."""
    return _counts(spark, folder)


def trips_parity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed and rowwise counts side by side, per stage."""
    return parity(_counts(spark, folder))


def trips_parity_values(spark: SparkSession, folder: str) -> DataFrame:
    """Whether both profiles give the same values for the same trips, column by column."""
    wh = TripWarehouse(spark, folder)
    return value_parity(
        keyed_result(wh.conformed(), wh.zones(), wh.broadcast_zones),
        rowwise_result(wh.all_columns(), wh.zones(), wh.broadcast_zones),
    )


def trips_profile_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Identities behind the row gap between the profiles."""
    p = _profiles(spark, folder)
    return profile_gap(p[("keyed", "final")], p[("rowwise", "final")])


# --- DuckDB statements of the same results, for checks ----------------------------

_ALL_CTES = list(sql.KEYED_CHAIN) + list(sql.ROWWISE_CHAIN)
_COUNTS = """SELECT 'keyed' AS profile, 'raw' AS stage, count(*) AS n_rows FROM conformed
    UNION ALL SELECT 'keyed', 'clean', count(*) FROM cleansed
    UNION ALL SELECT 'keyed', 'final', count(*) FROM keyed
    UNION ALL SELECT 'rowwise', 'raw', count(*) FROM all_columns
    UNION ALL SELECT 'rowwise', 'clean', count(*) FROM rowwise_clean
    UNION ALL SELECT 'rowwise', 'final', count(*) FROM rowwise"""

TRIPS_STAGE_COUNTS_SQL = sql.with_ctes(_ALL_CTES, _COUNTS)
TRIPS_PARITY_COUNTS_SQL = sql.with_ctes(
    _ALL_CTES,
    f"""SELECT stage, left_rows, right_rows, left_rows - right_rows AS diff,
       coalesce(left_rows = right_rows, false) AS is_match FROM (
    SELECT stage, max(n_rows) FILTER (WHERE profile = 'keyed') AS left_rows,
           max(n_rows) FILTER (WHERE profile = 'rowwise') AS right_rows
    FROM ({_COUNTS}) GROUP BY stage
)""",
)
_VALUE_SETS = "SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, " + ", ".join(
    f"list_sort(list(DISTINCT {'CAST(duration_seconds AS DOUBLE)' if c == 'duration_seconds' else c})) AS s_{c}"
    for c in KEYED_COLUMNS
)
TRIPS_PARITY_VALUES_SQL = sql.with_ctes(
    [
        *_ALL_CTES,
        f"""matched AS (
    SELECT k.*, r.* FROM ({_VALUE_SETS} FROM keyed GROUP BY 1, 2, 3, 4) k
    JOIN ({_VALUE_SETS.replace(" AS s_", " AS r_")} FROM rowwise GROUP BY 1, 2, 3, 4) r
    ON k.VendorID IS NOT DISTINCT FROM r.VendorID AND k.tpep_pickup_datetime = r.tpep_pickup_datetime
       AND k.PULocationID = r.PULocationID AND k.DOLocationID = r.DOLocationID
)""",
    ],
    "\nUNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS n_trips,
       count(*) FILTER (WHERE s_{c} IS DISTINCT FROM r_{c}) AS n_differing,
       count(*) FILTER (WHERE s_{c} IS DISTINCT FROM r_{c}) = 0 AS is_match FROM matched"""
        for c in KEYED_COLUMNS
    ),
)
TRIPS_PROFILE_GAP_SQL = sql.with_ctes(
    _ALL_CTES,
    """SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID,
       CAST(sum(k) AS BIGINT) AS keyed_rows, CAST(sum(r) AS BIGINT) AS rowwise_rows FROM (
    SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, 1 AS k, 0 AS r FROM keyed
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, 0, 1 FROM rowwise
) GROUP BY ALL HAVING sum(k) <> sum(r)""",
)
