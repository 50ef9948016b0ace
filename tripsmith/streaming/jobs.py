"""The streaming jobs: incremental ingest, quarantine, hourly counts and dedups.

Every job returns a started :class:`~pyspark.sql.streaming.StreamingQuery`.  With
``available_now=True`` (the default) it takes every file landed so far and stops,
which suits scheduled runs; otherwise it keeps polling every ``interval``.  All
progress lives in ``checkpoint_dir`` (by default a folder of the job and its output
under the session's ``spark.checkpoint.dir``), so a stopped job resumes after the last file
it took, and no file is taken twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripsmith.changes import COMPACT_AFTER, ChangeTable
from tripsmith.operators import is_complete, is_positive, keep_positive
from tripsmith.operators.cleanse import rejects
from tripsmith.operators.zones import zones_are_broadcastable
from tripsmith.plans.jobs import ROWWISE_COLUMNS, keyed_from_clean, rowwise_from_clean
from tripsmith.schema import (
    CANONICAL_COLUMNS,
    CONFORMED_DDL,
    KEYED_DDL,
    PICKUP,
    SOURCE_COLUMNS,
    SOURCE_FILE,
    SOURCE_SCHEMA,
    SURVIVOR_ORDER,
    TRIP_KEY,
)
from tripsmith.sources import parse_zone_lookup, read_trip_files, read_zone_lookup
from tripsmith.sources.trips import read_trips_all_columns
from tripsmith.streaming.landing import (
    FILE_COLUMN,
    LANDED_PATH,
    LandingSource,
    conformed_stream,
    default_checkpoint,
    landed_files,
    write_files,
)

HOURLY_DDL = "window_start timestamp_ntz, n_rows bigint"

# Default lateness limit of the watermarked dedup, in landing time.
DEDUP_LATENESS = "45 days"
# Tasks over which the copies of one trip are spread.
SALTS = 16

# State with an entry for every trip outgrows the executors' heap. RocksDB keeps it on their disks,
# and each trigger saves only what it changed.
_STORE = "spark.sql.streaming.stateStore"
TRIP_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Rows go straight to the open file of their landed file. Otherwise each task first sorts its rows by
# landed file, holding all of them. Spark reads at most about this many small files in one task.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _start(
    spark: SparkSession,
    job: str,
    output_dir: str,
    stream,
    checkpoint_dir: str | None,
    available_now: bool,
    interval: str,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``stream``; ``settings`` hold for this query alone, which copies the session's when it starts."""
    checkpoint = checkpoint_dir or default_checkpoint(spark, job, output_dir)
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    before = {name: spark.conf.get(name, None) for name in settings or {}}
    try:
        for name, value in (settings or {}).items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _batch_paths(batch: DataFrame) -> list[str]:
    # One row per landed file in this micro-batch: a bounded listing, not data.
    return sorted(r.path for r in batch.select("path").collect())


# --- Incremental ingest ------------------------------------------------------------


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the conformed rows of each newly landed file to ``table_dir``, each file once.

    Files of any layout may land in any order; each micro-batch groups its files
    by layout.  Non-Parquet files are ignored.  Rows are neither filtered nor
    deduplicated.  The table keeps each file's rows apart, so a new checkpoint over an
    existing table takes the files again without repeating a row.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if paths:
            write_files(read_trip_files(batch.sparkSession, paths, LANDED_PATH), table_dir)

    stream = landed_files(spark, landing_dir, files_per_batch).writeStream.foreachBatch(ingest)
    return _start(spark, "ingest", table_dir, stream, checkpoint_dir, available_now, interval, UNSORTED_WRITES)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The conformed trip table built by the incremental ingest."""
    return _read_files(spark, table_dir, CONFORMED_DDL)


def _read_files(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows of a table that keeps landed files apart; empty if none landed yet."""
    table = _existing(spark, table_dir, f"{schema}, {FILE_COLUMN} string")
    return spark.createDataFrame([], schema) if table is None else table.drop(FILE_COLUMN)


# --- Quarantine ----------------------------------------------------------------------


def start_quarantine(
    spark: SparkSession,
    landing_dir: str,
    rejected_dir: str,
    passed_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Route each landed trip to the quarantine table (with its reason) or the passed table.

    Each table is written from the landed files themselves, so nothing is held on the
    executors between the two writes.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if not paths:
            return
        trips = read_trip_files(batch.sparkSession, paths, LANDED_PATH)
        write_files(rejects(trips), rejected_dir)
        write_files(keep_positive(trips), passed_dir)

    stream = landed_files(spark, landing_dir, files_per_batch).writeStream.foreachBatch(route)
    return _start(spark, "quarantine", passed_dir, stream, checkpoint_dir, available_now, interval, UNSORTED_WRITES)


def read_quarantine(spark: SparkSession, rejected_dir: str) -> DataFrame:
    """Rejected trips with their reason."""
    return _read_files(spark, rejected_dir, CONFORMED_DDL + ", reject_reason string")


def read_passed(spark: SparkSession, passed_dir: str) -> DataFrame:
    """Trips that passed every check."""
    return _read_files(spark, passed_dir, CONFORMED_DDL)


# --- Hourly counts ---------------------------------------------------------------------


def valid_stream(spark: SparkSession, sources: list[LandingSource], files_per_batch: int | None = None) -> DataFrame:
    """Complete, positive conformed trips from every layout's landing folder."""
    return conformed_stream(spark, sources, files_per_batch).where(is_complete() & is_positive())


def start_hourly_counts(
    spark: SparkSession,
    sources: list[LandingSource],
    output_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Running count of valid trips per one-hour pickup window, late rows included.

    No watermark: a file landing months late still updates its windows.  The
    state holds one row per window; each trigger writes the windows whose counts
    changed, and readers take each window's newest count (:class:`ChangeTable`).
    """
    counts = (
        valid_stream(spark, sources, files_per_batch)
        .groupBy(F.window(PICKUP, "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("window.start").alias("window_start"), "n_rows")
    )

    table = ChangeTable(spark, output_dir, HOURLY_DDL, ("window_start",))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, _update_name(batch, batch_id))
        table.compact(compact_after)

    stream = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(spark, "hourly_counts", output_dir, stream, checkpoint_dir, available_now, interval)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current hourly counts."""
    return ChangeTable(spark, output_dir, HOURLY_DDL, ("window_start",)).read()


# --- Watermarked dedup -----------------------------------------------------------------


def start_watermarked_dedup(
    spark: SparkSession,
    sources: list[LandingSource],
    output_dir: str,
    checkpoint_dir: str | None = None,
    lateness: str = DEDUP_LATENESS,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Drop repeated trip identities among valid trips, keeping the first copy to land.

    State is bounded by the watermark on landing time: an identity is remembered
    for ``lateness`` after its last copy landed, and a copy landing later than that
    is no longer removed.  Landing time, not pickup time, drives the watermark, so
    pickups dated years away cannot advance it past the rows still arriving.
    Output is appended through the Parquet file sink, exactly once.

    Copies are first removed among those that drew the same of ``SALTS`` numbers, so a
    trip with very many copies is spread over as many tasks before its last copies meet.
    """
    deduped = (
        valid_stream(spark, sources, files_per_batch)
        .withWatermark("arrived_at", lateness)
        .withColumn("_salt", (F.rand() * SALTS).cast("int"))
        .dropDuplicatesWithinWatermark([*TRIP_KEY, "_salt"])
        .dropDuplicatesWithinWatermark(list(TRIP_KEY))
        .select(*CANONICAL_COLUMNS, SOURCE_FILE)
    )
    stream = deduped.writeStream.format("parquet").option("path", output_dir)
    return _start(spark, "watermarked_dedup", output_dir, stream, checkpoint_dir, available_now, interval, TRIP_STATE)


# --- Keyed job, continuously -------------------------------------------------------------


def _existing(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder; every other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _update_name(batch: DataFrame, batch_id: int) -> str:
    """A name that a replay of the same micro-batch gets again, and no other batch of any stream."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("the micro-batch doesn't say which streaming query it belongs to")
    return f"{query}-{batch_id}"


def start_clean_keyed(
    spark: SparkSession,
    sources: list[LandingSource],
    zone_path: str,
    output_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Keep the keyed result current as monthly files land.

    The survivor of each trip identity is a streaming ``max`` aggregate held in the
    state store, so a greater copy landing later replaces the earlier survivor and
    late rows are never dropped.  Each trigger enriches the identities it touched with
    zones and measures and writes only these; readers take each identity's newest rows
    (:class:`ChangeTable`).  After ``compact_after`` triggers the table is written as a
    whole.
    """
    zones = parse_zone_lookup(read_zone_lookup(spark, zone_path))
    broadcast = zones_are_broadcastable(zones)
    rest = [c for c in CANONICAL_COLUMNS if c not in TRIP_KEY and c not in SURVIVOR_ORDER]
    survivors = (
        valid_stream(spark, sources, files_per_batch)
        .groupBy(*TRIP_KEY)
        .agg(F.max(F.struct(*SURVIVOR_ORDER, *rest)).alias("_survivor"))
    )

    table = ChangeTable(spark, output_dir, KEYED_DDL, TRIP_KEY)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*TRIP_KEY, "_survivor.*").select(*CANONICAL_COLUMNS)
        table.apply(keyed_from_clean(changed, zones, broadcast), _update_name(batch, batch_id))
        table.compact(compact_after)

    stream = survivors.writeStream.outputMode("update").foreachBatch(publish)
    return _start(spark, "clean_keyed", output_dir, stream, checkpoint_dir, available_now, interval, TRIP_STATE)


def read_clean_keyed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current keyed result kept by :func:`start_clean_keyed`."""
    return ChangeTable(spark, output_dir, KEYED_DDL, TRIP_KEY).read()


# --- Rowwise job, continuously -----------------------------------------------------------


ROWWISE_DDL = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMA)
    + ", PUZone string, PUBorough string, DOZone string, DOBorough string"
    + ", duration_seconds double, pickup_hour int, avg_speed_mph double"
)


def start_clean_rowwise(
    spark: SparkSession,
    landing_dir: str,
    zone_path: str,
    output_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the rowwise result of each landed file, rows repeated within a monthly file once.

    What was already taken of a monthly file is known from the output table, which keeps
    the rows of each ``source_file`` apart: a later portion of the file is compared with
    those rows alone, however large the table is, and only new rows are added.  So the
    duplicate state needs no limit in time and outlives restarts and lost checkpoints.  A
    replayed trigger replaces its own rows.  Columns beyond the known ones are left out.
    """
    zones = parse_zone_lookup(read_zone_lookup(spark, zone_path))
    broadcast = zones_are_broadcastable(zones)
    columns = [*SOURCE_COLUMNS, SOURCE_FILE]

    def publish(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if not paths:
            return
        update = _update_name(batch, batch_id)
        trips = keep_positive(read_trips_all_columns(spark, paths).select(*columns)).distinct()
        stored = _existing(spark, output_dir, f"{ROWWISE_DDL}, taken string, {SOURCE_FILE} string")
        if stored is not None:
            # one name for each monthly file of the trigger
            names = [r[0] for r in trips.select(SOURCE_FILE).distinct().collect()]
            earlier = stored.where(F.col(SOURCE_FILE).isin(names) & (F.col("taken") != update))
            if not earlier.isEmpty():
                trips = trips.subtract(earlier.select(*columns))
        found = rowwise_from_clean(trips, zones, broadcast)
        found.write.mode("overwrite").partitionBy(SOURCE_FILE).parquet(f"{output_dir.rstrip('/')}/taken={update}")

    stream = landed_files(spark, landing_dir, files_per_batch).writeStream.foreachBatch(publish)
    return _start(spark, "clean_rowwise", output_dir, stream, checkpoint_dir, available_now, interval)


def read_clean_rowwise(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rowwise result kept by :func:`start_clean_rowwise`."""
    table = _existing(spark, output_dir, f"{ROWWISE_DDL}, taken string, {SOURCE_FILE} string")
    return (spark.createDataFrame([], ROWWISE_DDL) if table is None else table).select(*ROWWISE_COLUMNS)
