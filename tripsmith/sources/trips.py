"""Reading monthly trip files of any layout into the canonical trip table.

Each physical layout is read with one scan and conformed column by column:
integers widen to ``bigint``, counts become ``double``, time text is parsed and
stored times are kept as wall-clock ``timestamp_ntz``.  Conversions use
``try_cast``, so a malformed value becomes NULL (and the cleanse step rejects the
trip) instead of failing the job under ANSI mode.  The conformed layouts are then
unioned by name; repeats stay.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripsmith.functions.timetext import parse_time_text
from tripsmith.schema import CANONICAL, CANONICAL_COLUMNS, SOURCE_FILE, SOURCE_SCHEMA
from tripsmith.sources.landing import FileLayout, group_by_layout, read_layout


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _utc_wall_clock(instant: Column) -> Column:
    """An instant (``timestamp``) as its wall-clock time at offset zero, whatever the session zone."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = micros - days.cast("long") * F.lit(86_400_000_000)
    seconds = (rest.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)


def to_type(df: DataFrame | StructType, field: StructField) -> Column:
    """Column ``field.name`` of ``df`` converted to ``field.dataType``; bad values become NULL.

    ``df`` may be the DataFrame's schema, fetched once for many columns.
    """
    schema = df if isinstance(df, StructType) else df.schema
    stored: DataType = schema[field.name].dataType
    c = F.col(field.name)
    target = field.dataType
    if stored == target:
        out = c
    elif isinstance(target, TimestampNTZType) and isinstance(stored, StringType):
        out = parse_time_text(c)
    elif isinstance(target, TimestampNTZType) and isinstance(stored, TimestampType):
        out = _utc_wall_clock(c)
    else:
        out = c.try_cast(target)
    return out.alias(field.name)


def source_file_column(df: DataFrame | StructType) -> Column:
    """The stored ``source_file`` if the data carries it, else the name of the file read."""
    names = df.fieldNames() if isinstance(df, StructType) else df.columns
    if SOURCE_FILE in names:
        return F.col(SOURCE_FILE).cast("string").alias(SOURCE_FILE)
    return F.col("_metadata.file_name").alias(SOURCE_FILE)


def conform(df: DataFrame, with_source: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 11 canonical trip columns with canonical types, plus ``source_file``.

    Other source columns are dropped, except those named in ``keep``.  A missing
    canonical column is an error.
    """
    schema = df.schema
    names = schema.fieldNames()
    missing = [c for c in CANONICAL_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"trip data lacks canonical columns {missing}; has {names}")
    cols = [to_type(schema, f) for f in CANONICAL.fields]
    if with_source:
        cols.append(source_file_column(schema))
    cols += [F.col(c) for c in keep]
    return df.select(*cols)


def conform_all_columns(df: DataFrame) -> DataFrame:
    """Every source column kept: known ones at their canonical type, others as stored.

    A known column absent from this layout (``airport_fee`` in the older one) is NULL.
    """
    schema = df.schema
    names = schema.fieldNames()
    missing = [c for c in CANONICAL_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"trip data lacks canonical columns {missing}; has {names}")
    cols = []
    for f in SOURCE_SCHEMA.fields:
        if f.name in names:
            cols.append(to_type(schema, f))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    known = set(SOURCE_SCHEMA.fieldNames()) | {SOURCE_FILE}
    extras = [F.col(c) for c in names if c not in known]
    return df.select(*cols, *extras, source_file_column(schema))


def scan_trips(spark: SparkSession, layout: FileLayout) -> DataFrame:
    """One scan over the files of a layout; rows without a stored source file name get their file's."""
    rows = read_layout(spark, layout)
    if SOURCE_FILE not in layout.names:
        return rows
    return rows.withColumn(SOURCE_FILE, F.coalesce(F.col(SOURCE_FILE).cast("string"), F.col("_metadata.file_name")))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_trip_files(spark: SparkSession, paths: Iterable[str], path_column: str | None = None) -> DataFrame:
    """Conformed trips from Parquet files of any mix of layouts: one scan per layout.

    ``path_column`` names an added column with the full path of each row's file.
    """
    parts = [scan_trips(spark, g) for g in group_by_layout(spark, paths)]
    if path_column is None:
        return _union([conform(p) for p in parts])
    located = [p.select("*", F.col("_metadata.file_path").alias(path_column)) for p in parts]
    return _union([conform(p, keep=(path_column,)) for p in located])


def read_trips_all_columns(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Trips with every source column kept (the rowwise profile's input)."""
    layouts = group_by_layout(spark, paths)
    parts = [conform_all_columns(scan_trips(spark, g)) for g in layouts]
    out = _union(parts)
    ordered = list(SOURCE_SCHEMA.fieldNames())
    rest = [c for c in out.columns if c not in ordered and c != SOURCE_FILE]
    return out.select(*ordered, *rest, SOURCE_FILE)
