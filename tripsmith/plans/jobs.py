"""The trip job in its two profiles, and the steps it is built from.

``keyed`` (the default) conforms the 11 canonical columns, rejects incomplete and
non-positive trips, keeps one row per trip identity with a fixed survivor, adds
zone names, whole-second duration, pickup hour and speed, and replaces the output
folder.  ``rowwise`` keeps every source column, removes only rows repeated inside
one monthly file, uses the exact fractional duration and appends to the output.

Each profile is one lazy plan: one scan per file layout, one shuffle for the
dedup (combined map-side), a broadcast of the size-checked lookup, and no Python
in the plan.  Stage row counts ride on the single write through observations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripsmith.operators import dedup_by_key, dedup_rows_within, enrich, keep_positive
from tripsmith.operators.cleanse import rejects
from tripsmith.plans import sql_common as _sql
from tripsmith.schema import (
    CANONICAL_COLUMNS,
    DERIVED_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_FILE,
    ZONE_COLUMNS,
)
from tripsmith.warehouse import TripWarehouse

KEYED_COLUMNS = CANONICAL_COLUMNS + ZONE_COLUMNS + DERIVED_COLUMNS
ROWWISE_COLUMNS = SOURCE_COLUMNS + ZONE_COLUMNS + DERIVED_COLUMNS


def cleanse(conformed: DataFrame) -> DataFrame:
    """Reject incomplete and non-positive trips, then keep one row per trip identity.

    Filtering comes first, so an invalid twin never removes a valid trip, and the
    filters reach the scan.  Running it on its own output changes nothing.
    """
    trips = conformed.drop(SOURCE_FILE)
    return dedup_by_key(keep_positive(trips))


def keyed_from_clean(clean: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The keyed result from cleansed trips: zone names and the derived measures."""
    return enrich(clean, zones, exact_duration=False, broadcast=broadcast).select(*KEYED_COLUMNS)


def keyed_result(conformed: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The keyed profile's output: 11 trip columns, 4 zone names, 3 measures."""
    return keyed_from_clean(cleanse(conformed), zones, broadcast)


def rowwise_clean(all_columns: DataFrame) -> DataFrame:
    """Rowwise cleanse: complete, positive, and rows repeated inside a file kept once."""
    return dedup_rows_within(keep_positive(all_columns), SOURCE_FILE)


def rowwise_from_clean(clean: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    out = enrich(clean, zones, exact_duration=True, broadcast=broadcast)
    extras = [c for c in clean.columns if c not in SOURCE_COLUMNS]
    return out.select(*SOURCE_COLUMNS, *extras, *ZONE_COLUMNS, *DERIVED_COLUMNS)


def rowwise_result(all_columns: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The rowwise profile's output: every source column, then zone names and measures."""
    return rowwise_from_clean(rowwise_clean(all_columns), zones, broadcast)


@dataclass
class StageCounts:
    """Rows after ingest, cleanse and enrich of one run."""

    raw: int
    clean: int
    final: int


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def export(df: DataFrame, output_dir: str, mode: str) -> None:
    """Write unpartitioned Parquet: ``overwrite`` replaces the folder, ``append`` adds files.

    Append creates the folder when it is absent and keeps earlier files.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    df.write.mode(mode).parquet(output_dir)


def _run(raw: DataFrame, clean_step, finish_step, output_dir: str, mode: str) -> StageCounts:
    raw, raw_obs = _counted(raw, "raw")
    clean, clean_obs = _counted(clean_step(raw), "clean")
    final, final_obs = _counted(finish_step(clean), "final")
    export(final, output_dir, mode)
    return StageCounts(
        raw=raw_obs.get["n_rows"], clean=clean_obs.get["n_rows"], final=final_obs.get["n_rows"]
    )


def run_keyed(
    spark: SparkSession,
    trip_paths: list[str],
    zone_path: str,
    output_dir: str,
    quarantine_dir: str | None = None,
) -> StageCounts:
    """Run the keyed profile over the given trip files and replace ``output_dir``.

    One action: the write.  Row counts after ingest, cleanse and enrich come back
    from observations filled by that write.  With ``quarantine_dir``, a second write
    replaces that folder with the rejected trips, each with the first check it fails and
    its file; together with the trips passed to the dedup they are the whole input.
    """
    from tripsmith.sources import parse_zone_lookup, read_trip_files, read_zone_lookup
    from tripsmith.operators import zones_are_broadcastable

    zones = parse_zone_lookup(read_zone_lookup(spark, zone_path))
    broadcast = zones_are_broadcastable(zones)
    trips = read_trip_files(spark, trip_paths)
    if quarantine_dir:
        export(rejects(trips), quarantine_dir, "overwrite")
    return _run(
        trips,
        cleanse,
        lambda clean: keyed_from_clean(clean, zones, broadcast),
        output_dir,
        "overwrite",
    )


def run_rowwise(
    spark: SparkSession, trip_paths: list[str], zone_path: str, output_dir: str
) -> StageCounts:
    """Run the rowwise profile over the given trip files, appending to ``output_dir``."""
    from tripsmith.sources import parse_zone_lookup, read_trips_all_columns, read_zone_lookup
    from tripsmith.operators import zones_are_broadcastable

    zones = parse_zone_lookup(read_zone_lookup(spark, zone_path))
    broadcast = zones_are_broadcastable(zones)
    return _run(
        read_trips_all_columns(spark, trip_paths),
        rowwise_clean,
        lambda clean: rowwise_from_clean(clean, zones, broadcast),
        output_dir,
        "append",
    )


# --- Jobs over a data folder of trip tables --------------------------------------


def trips_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Both monthly layouts as one table of the 11 canonical columns plus source file."""
    return TripWarehouse(spark, folder).conformed()


def trips_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """The cleanse step alone: one deterministic valid row per trip identity."""
    return cleanse(TripWarehouse(spark, folder).conformed())


def trips_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The enrich step alone over every conformed (uncleansed) row."""
    wh = TripWarehouse(spark, folder)
    trips = wh.conformed().drop(SOURCE_FILE)
    return enrich(trips, wh.zones(), broadcast=wh.broadcast_zones).select(*KEYED_COLUMNS)


def trips_clean_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship result: cleansed, deduplicated trips with zones and measures."""
    wh = TripWarehouse(spark, folder)
    return keyed_result(wh.conformed(), wh.zones(), wh.broadcast_zones)


def trips_clean_rowwise(spark: SparkSession, folder: str) -> DataFrame:
    """The second profile's result: all source columns, per-file dedup, exact duration."""
    wh = TripWarehouse(spark, folder)
    return rowwise_result(wh.all_columns(), wh.zones(), wh.broadcast_zones)


# --- DuckDB statements of the same results, for checks ----------------------------

TRIPS_CONFORM_SQL = _sql.with_ctes([_sql.CONFORMED_CTE], "SELECT * FROM conformed")
TRIPS_CLEANSE_SQL = _sql.with_ctes(_sql.CLEANSED_CHAIN, "SELECT * FROM cleansed")
TRIPS_CLEAN_KEYED_SQL = _sql.with_ctes(_sql.KEYED_CHAIN, "SELECT * FROM keyed")
TRIPS_CLEAN_ROWWISE_SQL = _sql.with_ctes(_sql.ROWWISE_CHAIN, "SELECT * FROM rowwise")
TRIPS_ENRICH_SQL = _sql.with_ctes(
    [_sql.CONFORMED_CTE, _sql.ZONES_CTE],
    f"""SELECT t.* EXCLUDE (source_file), pu.Zone AS PUZone, pu.Borough AS PUBorough,
           dz.Zone AS DOZone, dz.Borough AS DOBorough,
           {_sql.measures_sql(_sql.WHOLE_DURATION_SQL)}
    FROM conformed t
    LEFT JOIN zones pu ON t.PULocationID = pu.LocationID
    LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID""",
)
