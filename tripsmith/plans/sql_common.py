"""DuckDB SQL for the shared inputs of the jobs, used to check Spark results.

Each constant is one common table expression over the stored tables
(``taxi_trips``, ``trips_legacy``, ``zone_lookup``, ``trip_files``); a query's
check SQL chains the ones it needs with :func:`with_ctes`.  They state the rules
in plain SQL, independently of the Spark plans.
"""

from __future__ import annotations

_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$"


def time_text_sql(column: str) -> str:
    """DuckDB expression reading a time text column as the library does."""
    s = f"trim({column})"
    p = f"'{_TIME_PATTERN}'"
    off = f"regexp_extract({s}, {p}, 4)"
    local = (
        f"TRY_CAST(regexp_extract({s}, {p}, 1) || ' ' || regexp_extract({s}, {p}, 2)"
        f" || left(regexp_extract({s}, {p}, 3), 7) AS TIMESTAMP)"
    )
    minutes = (
        f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN left({off}, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)"
    )
    return (
        f"(CASE WHEN regexp_matches({s}, {p}) AND left({s}, 4) <> '0000'"
        f" THEN {local} - to_minutes({minutes}) END)"
    )


def _conformed_select(table: str, legacy: bool) -> str:
    def t(c: str) -> str:
        return time_text_sql(c) if legacy else f"CAST({c} AS TIMESTAMP)"

    return f"""SELECT CAST(VendorID AS BIGINT) AS VendorID,
           {t('tpep_pickup_datetime')} AS tpep_pickup_datetime,
           {t('tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count,
           CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(PULocationID AS BIGINT) AS PULocationID,
           CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(payment_type AS BIGINT) AS payment_type,
           CAST(fare_amount AS DOUBLE) AS fare_amount,
           CAST(total_amount AS DOUBLE) AS total_amount,
           CAST(tip_amount AS DOUBLE) AS tip_amount,
           source_file
    FROM {table}"""


def _all_columns_select(table: str, legacy: bool) -> str:
    def t(c: str) -> str:
        return time_text_sql(c) if legacy else f"CAST({c} AS TIMESTAMP)"

    fee = "CAST(NULL AS DOUBLE)" if legacy else "CAST(airport_fee AS DOUBLE)"
    return f"""SELECT CAST(VendorID AS BIGINT) AS VendorID,
           {t('tpep_pickup_datetime')} AS tpep_pickup_datetime,
           {t('tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count,
           CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(RatecodeID AS BIGINT) AS RatecodeID,
           store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS PULocationID,
           CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(payment_type AS BIGINT) AS payment_type,
           CAST(fare_amount AS DOUBLE) AS fare_amount,
           CAST(extra AS DOUBLE) AS extra,
           CAST(mta_tax AS DOUBLE) AS mta_tax,
           CAST(tip_amount AS DOUBLE) AS tip_amount,
           CAST(tolls_amount AS DOUBLE) AS tolls_amount,
           CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
           CAST(total_amount AS DOUBLE) AS total_amount,
           CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
           {fee} AS airport_fee,
           source_file
    FROM {table}"""


# Both layouts as the 11 canonical columns plus source_file.
CONFORMED_CTE = (
    "conformed AS (\n    "
    + _conformed_select("taxi_trips", False)
    + "\n    UNION ALL\n    "
    + _conformed_select("trips_legacy", True)
    + "\n)"
)

# Both layouts with every source column.
ALL_COLUMNS_CTE = (
    "all_columns AS (\n    "
    + _all_columns_select("taxi_trips", False)
    + "\n    UNION ALL\n    "
    + _all_columns_select("trips_legacy", True)
    + "\n)"
)

# The zone lookup with integer ids.
ZONES_CTE = r"""zones AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '^[+-]?\d+$')
                THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS LocationID,
           Borough, Zone, service_zone, LocationID AS raw_id
    FROM zone_lookup
)"""

COMPLETE_SQL = """tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)"""
POSITIVE_SQL = "trip_distance > 0 AND passenger_count > 0"

# Complete rows (source_file kept).
COMPLETE_CTE = f"""complete AS (
    SELECT * FROM conformed WHERE {COMPLETE_SQL}
)"""

# Complete and positive rows (source_file kept).
VALID_CTE = f"""valid AS (
    SELECT * FROM complete WHERE {POSITIVE_SQL}
)"""

# One valid row per trip identity: the greatest by the survivor order.
CLEANSED_CTE = """cleansed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * EXCLUDE (source_file), row_number() OVER (
            PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
            ORDER BY tpep_dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST,
                     trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST,
                     fare_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
                     tip_amount DESC NULLS LAST) AS rn
        FROM valid
    ) WHERE rn = 1
)"""


def measures_sql(duration: str) -> str:
    return f"""{duration} AS duration_seconds,
           CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CASE WHEN {duration} > 0
                THEN t.trip_distance / (CAST({duration} AS DOUBLE) / CAST(3600.0 AS DOUBLE)) END AS avg_speed_mph"""


WHOLE_DURATION_SQL = "date_diff('second', t.tpep_pickup_datetime, t.tpep_dropoff_datetime)"
EXACT_DURATION_SQL = (
    "(CAST(date_diff('microsecond', t.tpep_pickup_datetime, t.tpep_dropoff_datetime) AS DOUBLE)"
    " / CAST(1000000.0 AS DOUBLE))"
)

# The keyed profile's result.
KEYED_CTE = f"""keyed AS (
    SELECT t.*, pu.Zone AS PUZone, pu.Borough AS PUBorough, dz.Zone AS DOZone, dz.Borough AS DOBorough,
           {measures_sql(WHOLE_DURATION_SQL)}
    FROM cleansed t
    LEFT JOIN zones pu ON t.PULocationID = pu.LocationID
    LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
)"""

# The rowwise profile before and after enrichment.
ROWWISE_CLEAN_CTE = f"""rowwise_clean AS (
    SELECT DISTINCT * FROM all_columns WHERE {COMPLETE_SQL} AND {POSITIVE_SQL}
)"""
ROWWISE_CTE = f"""rowwise AS (
    SELECT t.* EXCLUDE (source_file), pu.Zone AS PUZone, pu.Borough AS PUBorough,
           dz.Zone AS DOZone, dz.Borough AS DOBorough,
           {measures_sql(EXACT_DURATION_SQL)}
    FROM rowwise_clean t
    LEFT JOIN zones pu ON t.PULocationID = pu.LocationID
    LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
)"""

KEYED_CHAIN = (CONFORMED_CTE, COMPLETE_CTE, VALID_CTE, CLEANSED_CTE, ZONES_CTE, KEYED_CTE)
CLEANSED_CHAIN = (CONFORMED_CTE, COMPLETE_CTE, VALID_CTE, CLEANSED_CTE)
ROWWISE_CHAIN = (ALL_COLUMNS_CTE, ROWWISE_CLEAN_CTE, ZONES_CTE, ROWWISE_CTE)


def with_ctes(ctes, select: str) -> str:
    """``WITH`` the given expressions (duplicates dropped, order kept), then ``select``."""
    seen: list[str] = []
    for c in ctes:
        if c not in seen:
            seen.append(c)
    return "WITH " + ",\n".join(seen) + "\n" + select
