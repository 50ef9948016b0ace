"""Data-quality reports: what the cleanse step rejects and why, and where the data is dirty.

All reports aggregate before anything is joined, ranked or formatted, so the work
that crosses a shuffle is one partial row per group and task; the only join is
between per-file counts and the small file listing.  Duplicate analysis lives in
:mod:`tripsmith.plans.duplicates`, checks of the zone lookup in
:mod:`tripsmith.plans.lookup_checks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsmith.functions import avg_speed_mph, duration_whole, month_key, month_key_text, parse_time_text
from tripsmith.functions.timetext import strip_space
from tripsmith.operators import is_complete, is_positive
from tripsmith.operators.cleanse import rejects
from tripsmith.plans import sql_common as sql
from tripsmith.plans.jobs import cleanse
from tripsmith.schema import CANONICAL, DROPOFF, PICKUP, SOURCE_FILE, TRIP_KEY
from tripsmith.sources.trips import to_type
from tripsmith.warehouse import CURRENT_TRIPS, LEGACY_TRIPS, TRIP_FILES, TripWarehouse

FILE_MONTH_PATTERN = r"(\d{4}-\d{2})"


def _n() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def file_month(source: Column | str = SOURCE_FILE) -> Column:
    """The ``YYYY-MM`` in a monthly file name."""
    c = F.col(source) if isinstance(source, str) else source
    return F.regexp_extract(c, FILE_MONTH_PATTERN, 1)


def file_month_key(source: Column | str = SOURCE_FILE) -> Column:
    """The ``YYYY-MM`` of a monthly file name as ``year * 100 + month`` (NULL if absent)."""
    text = file_month(source)
    return F.when(text != "", F.substring(text, 1, 4).cast("int") * 100 + F.substring(text, 6, 2).cast("int"))


def rejects_by_reason(conformed: DataFrame) -> DataFrame:
    """Rejected rows per source file and first failed check."""
    return rejects(conformed).groupBy(SOURCE_FILE, "reject_reason").agg(_n().alias("n_rows"))


def quality_by_file(conformed: DataFrame) -> DataFrame:
    """Per source file: raw, incomplete, non-positive, valid and late rows.

    Rows are first counted per file and pickup month (an integer key), so the
    file-name month is read once per group rather than once per trip.
    """
    complete = is_complete()
    per_month = conformed.groupBy(SOURCE_FILE, month_key(PICKUP).alias("_month")).agg(
        _n().alias("raw_rows"),
        _count_if(~complete).alias("missing_rows"),
        _count_if(complete & ~is_positive()).alias("nonpositive_rows"),
        _count_if(complete & is_positive()).alias("valid_rows"),
    )
    late = F.col("_month").isNotNull() & (F.col("_month") != F.coalesce(file_month_key(), F.lit(-1)))
    return per_month.groupBy(SOURCE_FILE).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "missing_rows", "nonpositive_rows", "valid_rows")],
        F.coalesce(F.sum(F.when(late, F.col("raw_rows"))), F.lit(0)).cast("long").alias("late_rows"),
    )


def late_rows(conformed: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and pickup month."""
    per_month = (
        conformed.where(F.col(PICKUP).isNotNull())
        .groupBy(SOURCE_FILE, month_key(PICKUP).alias("_month"))
        .agg(_n().alias("n_rows"))
    )
    late = per_month.where(F.col("_month") != F.coalesce(file_month_key(), F.lit(-1)))
    return late.select(
        SOURCE_FILE,
        file_month().alias("file_month"),
        month_key_text("_month").alias("pickup_month"),
        "n_rows",
    )


def file_reconcile(listing: DataFrame, conformed: DataFrame, year: int = 2023) -> DataFrame:
    """Per month of ``year``: its file in the listing, when it landed, and rows read from it.

    The month calendar has twelve rows, and trips are counted per source file
    before they meet it.
    """
    spark = listing.sparkSession
    months = spark.range(1, 13).select(
        F.format_string("%04d-%02d", F.lit(year), F.col("id").cast("int")).alias("period"),
    ).withColumn("_name", F.concat(F.lit("yellow_tripdata_"), F.col("period"), F.lit(".parquet")))
    files = listing.select(F.col("file_name").alias("_name"), "file_name", "landed_at")
    counts = conformed.groupBy(F.col(SOURCE_FILE).alias("_name")).agg(_n().alias("n_rows"))
    joined = months.join(files, "_name", "left").join(counts, "_name", "left")
    listed = F.col("file_name").isNotNull()
    rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    later = Window.orderBy("period").rowsBetween(1, Window.unboundedFollowing)
    first_later_landing = F.min(F.when(listed, F.col("landed_at"))).over(later)
    return joined.select(
        "period",
        "file_name",
        "landed_at",
        rows.alias("n_rows"),
        F.when(listed & (rows > 0), "ok")
        .when(~listed & (rows == 0), "missing_file")
        .when(listed, "file_without_rows")
        .otherwise("rows_without_file")
        .alias("status"),
        F.coalesce(listed & (F.col("landed_at") > first_later_landing), F.lit(False)).alias("landed_late"),
    )


def duration_anomalies(conformed: DataFrame) -> DataFrame:
    """Per source file: zero, negative, sub-second and over-a-day durations."""
    pu, do = F.col(PICKUP), F.col(DROPOFF)
    one_second = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1))
    one_day = F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    timed = conformed.where(pu.isNotNull() & do.isNotNull())
    return timed.groupBy(SOURCE_FILE).agg(
        _n().alias("timed_rows"),
        _count_if(do == pu).alias("zero_rows"),
        _count_if(do < pu).alias("negative_rows"),
        _count_if((do > pu) & (do < pu + one_second)).alias("subsecond_rows"),
        _count_if(do > pu + one_day).alias("overday_rows"),
    )


def speed_outliers(cleansed: DataFrame, limit_mph: float = 100.0) -> DataFrame:
    """Cleansed trips faster than ``limit_mph``."""
    timed = cleansed.select(
        *TRIP_KEY, "trip_distance", duration_whole().alias("duration_seconds")
    ).withColumn("avg_speed_mph", avg_speed_mph("trip_distance", "duration_seconds"))
    return timed.where(F.col("avg_speed_mph") > F.lit(float(limit_mph))).select(
        "VendorID", PICKUP, "PULocationID", "DOLocationID", "trip_distance", "duration_seconds", "avg_speed_mph"
    )


def amount_anomalies(conformed: DataFrame) -> DataFrame:
    """Per source file: missing fares and negative fares, totals and tips."""
    fare = F.col("fare_amount")
    return conformed.groupBy(SOURCE_FILE).agg(
        _count_if(fare.isNull() | F.isnan(fare)).alias("null_fare_rows"),
        _count_if(fare < 0).alias("negative_fare_rows"),
        _count_if(F.col("total_amount") < 0).alias("negative_total_rows"),
        _count_if(F.col("tip_amount") < 0).alias("negative_tip_rows"),
    )


def time_text_failures(legacy: DataFrame) -> DataFrame:
    """Stored time texts that read as NULL, per file, column and text."""
    texts = legacy.select(
        SOURCE_FILE,
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("column_name"), F.col(PICKUP).alias("raw_text")),
                F.struct(F.lit("dropoff").alias("column_name"), F.col(DROPOFF).alias("raw_text")),
            )
        ).alias("t"),
    ).select(SOURCE_FILE, "t.column_name", "t.raw_text")
    failed = texts.where(F.col("raw_text").isNotNull() & parse_time_text("raw_text").isNull())
    return failed.groupBy(SOURCE_FILE, "column_name", "raw_text").agg(_n().alias("n_rows"))


def type_drift(stored: DataFrame, table_name: str) -> DataFrame:
    """Per canonical column of one layout: stored type, canonical type, values lost when conformed."""
    lost = []
    for f in CANONICAL.fields:
        if f.name in stored.columns:
            conformed = to_type(stored, f)
            lost.append(_count_if(F.col(f.name).isNotNull() & conformed.isNull()).alias(f.name))
        else:
            lost.append(F.lit(0).cast("long").alias(f.name))
    counts = stored.agg(*lost)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(stored.schema[f.name].dataType.simpleString() if f.name in stored.columns else None)
            .cast("string")
            .alias("stored_type"),
            F.lit(f.dataType.simpleString()).alias("canonical_type"),
            F.col(f.name).cast("long").alias("lost_values"),
        )
        for f in CANONICAL.fields
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.stored_type", "e.canonical_type", "e.lost_values"
    )


def store_forward_share(raw_trips: DataFrame) -> DataFrame:
    """Share of trips held in the vehicle before sending, per vendor.

    Rows are counted per vendor and stored flag text first; the few distinct
    texts are then normalised (white space stripped, upper case) and summed.
    """
    per_text = raw_trips.groupBy(F.col("VendorID").cast("long").alias("VendorID"), "store_and_fwd_flag").agg(
        _n().alias("n")
    )
    flag = F.upper(strip_space(F.col("store_and_fwd_flag")))
    agg = per_text.groupBy("VendorID").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(flag == "Y", F.col("n"))), F.lit(0)).cast("long").alias("n_flagged"),
        F.coalesce(F.sum(F.when(flag.isNull() | ~flag.isin("Y", "N"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("n_unknown"),
    )
    known = F.col("n_rows") - F.col("n_unknown")
    return agg.withColumn("flagged_share", F.when(known > 0, F.col("n_flagged") / known))


# --- Reports over a data folder -----------------------------------------------------


def trips_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected conformed trips with the first reason they fail."""
    return rejects(TripWarehouse(spark, folder).conformed())


def trips_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected conformed rows per monthly file and reason."""
    return rejects_by_reason(TripWarehouse(spark, folder).conformed())


def trips_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, incomplete, non-positive, valid and late rows per monthly file."""
    return quality_by_file(TripWarehouse(spark, folder).conformed())


def trips_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows filed in a month other than their pickup month."""
    return late_rows(TripWarehouse(spark, folder).conformed())


def trip_files_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of 2023: landed file, landing time and rows read from it."""
    wh = TripWarehouse(spark, folder)
    return file_reconcile(wh.table(TRIP_FILES), wh.conformed(), 2023)


def trips_duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Zero, negative, sub-second and over-a-day durations per monthly file."""
    return duration_anomalies(TripWarehouse(spark, folder).conformed())


def trips_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trips above 100 mph."""
    return speed_outliers(cleanse(TripWarehouse(spark, folder).conformed()), 100.0)


def trips_amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and negative money amounts per monthly file."""
    return amount_anomalies(TripWarehouse(spark, folder).conformed())


def trips_time_text_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable legacy time texts per file, column and text."""
    return time_text_failures(TripWarehouse(spark, folder).table(LEGACY_TRIPS))


def trips_type_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and canonical types per layout and column, with values lost to conversion."""
    wh = TripWarehouse(spark, folder)
    return type_drift(wh.table(CURRENT_TRIPS), CURRENT_TRIPS).unionByName(
        type_drift(wh.table(LEGACY_TRIPS), LEGACY_TRIPS)
    )


def trips_store_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of store-and-forward trips per vendor over both layouts."""
    wh = TripWarehouse(spark, folder)
    parts = [
        wh.table(t).select(F.col("VendorID").cast("long").alias("VendorID"), "store_and_fwd_flag")
        for t in (CURRENT_TRIPS, LEGACY_TRIPS)
    ]
    return store_forward_share(parts[0].unionByName(parts[1]))


# --- DuckDB statements of the same results, for checks ----------------------------

_FILE_MONTH = r"regexp_extract(source_file, '(\d{4}-\d{2})', 1)"
_PICKUP_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"

REJECT_REASON_CASE = """CASE
        WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
        WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
        WHEN PULocationID IS NULL THEN 'missing_pickup_zone'
        WHEN DOLocationID IS NULL THEN 'missing_dropoff_zone'
        WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'missing_distance'
        WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 'missing_passengers'
        WHEN trip_distance <= 0 THEN 'nonpositive_distance'
        WHEN passenger_count <= 0 THEN 'nonpositive_passengers'
    END"""
TRIPS_REJECTS_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"""SELECT * FROM (SELECT *, {REJECT_REASON_CASE} AS reject_reason FROM conformed)
WHERE reject_reason IS NOT NULL""",
)
TRIPS_REJECTS_BY_REASON_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"""SELECT source_file, reject_reason, count(*) AS n_rows
FROM (SELECT source_file, {REJECT_REASON_CASE} AS reject_reason FROM conformed)
WHERE reject_reason IS NOT NULL GROUP BY ALL""",
)
TRIPS_QUALITY_BY_FILE_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"""SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (WHERE NOT ({sql.COMPLETE_SQL})) AS missing_rows,
       count(*) FILTER (WHERE ({sql.COMPLETE_SQL}) AND NOT ({sql.POSITIVE_SQL})) AS nonpositive_rows,
       count(*) FILTER (WHERE ({sql.COMPLETE_SQL}) AND ({sql.POSITIVE_SQL})) AS valid_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND {_PICKUP_MONTH} <> {_FILE_MONTH}) AS late_rows
FROM conformed GROUP BY source_file""",
)
TRIPS_LATE_ROWS_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    f"""SELECT source_file, {_FILE_MONTH} AS file_month, {_PICKUP_MONTH} AS pickup_month, count(*) AS n_rows
FROM conformed WHERE tpep_pickup_datetime IS NOT NULL AND {_PICKUP_MONTH} <> {_FILE_MONTH}
GROUP BY ALL""",
)
TRIP_FILES_RECONCILE_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    """SELECT period, file_name, landed_at, n_rows,
       CASE WHEN file_name IS NOT NULL AND n_rows > 0 THEN 'ok'
            WHEN file_name IS NULL AND n_rows = 0 THEN 'missing_file'
            WHEN file_name IS NOT NULL THEN 'file_without_rows'
            ELSE 'rows_without_file' END AS status,
       coalesce(file_name IS NOT NULL AND landed_at > min(CASE WHEN file_name IS NOT NULL THEN landed_at END)
                OVER (ORDER BY period ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS landed_late
FROM (
    SELECT m.period, f.file_name, f.landed_at, coalesce(c.n, 0) AS n_rows
    FROM (SELECT printf('2023-%02d', i) AS period FROM range(1, 13) t(i)) m
    LEFT JOIN trip_files f ON f.file_name = 'yellow_tripdata_' || m.period || '.parquet'
    LEFT JOIN (SELECT source_file, count(*) AS n FROM conformed GROUP BY 1) c
           ON c.source_file = 'yellow_tripdata_' || m.period || '.parquet'
)""",
)
TRIPS_DURATION_ANOMALIES_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    """SELECT source_file, count(*) AS timed_rows,
       count(*) FILTER (WHERE d = 0) AS zero_rows, count(*) FILTER (WHERE d < 0) AS negative_rows,
       count(*) FILTER (WHERE d > 0 AND d < 1000000) AS subsecond_rows,
       count(*) FILTER (WHERE d > 86400000000) AS overday_rows
FROM (SELECT source_file, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS d
      FROM conformed WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)
GROUP BY source_file""",
)
TRIPS_SPEED_OUTLIERS_SQL = sql.with_ctes(
    sql.CLEANSED_CHAIN,
    """SELECT * FROM (
    SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, d AS duration_seconds,
           CASE WHEN d > 0 THEN trip_distance / (CAST(d AS DOUBLE) / CAST(3600.0 AS DOUBLE)) END AS avg_speed_mph
    FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d FROM cleansed)
) WHERE avg_speed_mph > 100.0""",
)
TRIPS_AMOUNT_ANOMALIES_SQL = sql.with_ctes(
    [sql.CONFORMED_CTE],
    """SELECT source_file,
       count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS null_fare_rows,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare_rows,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total_rows,
       count(*) FILTER (WHERE tip_amount < 0) AS negative_tip_rows
FROM conformed GROUP BY source_file""",
)
TRIPS_TIME_TEXT_FAILURES_SQL = f"""SELECT source_file, column_name, raw_text, count(*) AS n_rows FROM (
    SELECT source_file, 'pickup' AS column_name, tpep_pickup_datetime AS raw_text,
           {sql.time_text_sql('tpep_pickup_datetime')} AS parsed FROM trips_legacy
    UNION ALL
    SELECT source_file, 'dropoff', tpep_dropoff_datetime, {sql.time_text_sql('tpep_dropoff_datetime')} FROM trips_legacy
) WHERE raw_text IS NOT NULL AND parsed IS NULL GROUP BY ALL"""
TRIPS_STORE_FORWARD_SHARE_SQL = r"""SELECT VendorID, count(*) AS n_rows, count(*) FILTER (WHERE flag = 'Y') AS n_flagged,
       count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('Y', 'N')) AS n_unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('Y', 'N')) > 0
            THEN count(*) FILTER (WHERE flag = 'Y')
                 / (count(*) - count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('Y', 'N'))) END AS flagged_share
FROM (
    SELECT CAST(VendorID AS BIGINT) AS VendorID,
           upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) AS flag FROM taxi_trips
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g'))
    FROM trips_legacy
) GROUP BY VendorID"""


def _type_drift_sql() -> str:
    names = {
        "BIGINT": "bigint",
        "INTEGER": "int",
        "DOUBLE": "double",
        "VARCHAR": "string",
        "TIMESTAMP": "timestamp_ntz",
    }
    type_case = (
        "CASE typeof({c}) "
        + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in names.items())
        + " ELSE CASE WHEN typeof({c}) LIKE 'TIMESTAMP%' THEN 'timestamp_ntz' END END"
    )
    parts = []
    for table, legacy in (("taxi_trips", False), ("trips_legacy", True)):
        for f in CANONICAL.fields:
            c = f.name
            if legacy and c in (PICKUP, DROPOFF):
                lost = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sql.time_text_sql(c)} IS NULL)"
            else:
                lost = "CAST(0 AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, any_value({type_case.format(c=c)})"
                f" AS stored_type, '{f.dataType.simpleString()}' AS canonical_type, {lost} AS lost_values"
                f" FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TRIPS_TYPE_DRIFT_REPORT_SQL = _type_drift_sql()
