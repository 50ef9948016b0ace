"""The landing folder: listing its Parquet files and grouping them by physical layout.

Monthly files arrive in one folder beside other files (the zone lookup CSV, a
readme, unfinished uploads).  Only names ending in ``.parquet`` are trip files.
Their physical types drift between releases (32- versus 64-bit integers, integer
versus double counts, times as text), and Parquet schema merging fails on such
conflicts, so files are grouped by the types in their footers and each group is read
with one scan of its own.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

PARQUET_GLOB = "*.parquet"


@dataclass(frozen=True)
class FileLayout:
    """Files that can be read with one schema, given as ``(column, type)`` pairs.

    ``schema`` is Spark's read schema of the files, so reading them infers nothing again.
    """

    columns: tuple[tuple[str, str], ...]
    paths: tuple[str, ...]
    schema: StructType

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.columns)


def list_parquet_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Path and size in bytes of each Parquet file in ``folder``, listed through Spark's file index.

    The listing uses the ``binaryFile`` source with only its ``path`` and
    ``length`` columns, so no file content is read and remote storage works as
    well as local disks.  Raises ``FileNotFoundError`` when the folder is absent
    or holds no Parquet file.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", PARQUET_GLOB)
            .load(folder)
            .select("path", "length")
        )
        sizes = {row.path: row.length for row in listing.collect()}
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"No Parquet files found in {folder}") from exc
        raise
    if not sizes:
        raise FileNotFoundError(f"No Parquet files found in {folder}")
    return dict(sorted(sizes.items()))


def list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the Parquet files in ``folder`` (see :func:`list_parquet_sizes`)."""
    return list(list_parquet_sizes(spark, folder))


#: Groups of files whose schemas are merged side by side.
MERGES_AT_ONCE = 16


def parquet_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The Parquet files at ``paths``, each a file or a folder, by name; no Spark job is needed."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", PARQUET_GLOB)
    try:
        found = reader.load(paths).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No Parquet files found in {paths}") from exc
        raise
    if not found:
        raise FileNotFoundError(f"No Parquet files found in {paths}")
    return sorted(map(unquote, found))


def merged_schema(spark: SparkSession, files: list[str]) -> StructType | None:
    """One schema for all ``files``, from a single job over their footers; None if types conflict."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*files).schema
    except (PySparkException, Py4JJavaError) as exc:
        if len(files) > 1 and "CANNOT_MERGE_SCHEMAS" in str(exc):
            return None
        raise


def group_by_layout(spark: SparkSession, paths: Iterable[str]) -> list[FileLayout]:
    """Group Parquet files so that the types of each group agree; a column may be missing in some files.

    A path may be a file or a folder of files. The schemas of all files are merged in one
    job. Only if types conflict are the files, in order of name, cut in half and each half
    is tried again, so the number of jobs follows from how often the layout changes along
    the names, not from how many files there are. Groups with equal schemas are one.
    """
    paths = list(paths)
    if not paths:
        raise FileNotFoundError("No Parquet files given")
    waiting = [parquet_files(spark, paths)]
    found: list[tuple[list[str], StructType]] = []
    with ThreadPoolExecutor(MERGES_AT_ONCE) as pool:
        while waiting:
            tried = list(zip(waiting, pool.map(lambda files: merged_schema(spark, files), waiting), strict=True))
            found += [(files, schema) for files, schema in tried if schema is not None]
            halves = [(files, len(files) // 2) for files, schema in tried if schema is None]
            waiting = [part for files, half in halves for part in (files[:half], files[half:])]
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for files, schema in sorted(found, key=lambda f: f[0]):
        groups.setdefault(schema.simpleString(), (schema, []))[1].extend(files)
    return [
        FileLayout(tuple((f.name, f.dataType.simpleString()) for f in schema.fields), tuple(files), schema)
        for schema, files in groups.values()
    ]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a Parquet file, or of the Parquet files in a folder.

    Other files in the folder are ignored. Files that differ in layout are united by
    column name: numbers in the wider type, any other mix of types as text.
    """
    layouts = group_by_layout(spark, [path])
    kinds: dict[str, dict[str, bool]] = {}
    for field in (f for layout in layouts for f in layout.schema):
        kinds.setdefault(field.name, {})[field.dataType.simpleString()] = isinstance(field.dataType, NumericType)
    text = [name for name, found in kinds.items() if len(found) > 1 and not all(found.values())]
    parts = [
        (part := read_layout(spark, layout)).withColumns(
            {name: part[name].cast("string") for name in text if name in part.columns}
        )
        for layout in layouts
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_layout(spark: SparkSession, layout: FileLayout) -> DataFrame:
    """One scan over all files of a layout."""
    return spark.read.schema(layout.schema).parquet(*layout.paths)


def monthly_file_name(year: int, month: int) -> str:
    """Name of a monthly trip file, ``yellow_tripdata_YYYY-MM.parquet``."""
    return f"yellow_tripdata_{year:04d}-{month:02d}.parquet"


def select_month_files(
    available: Iterable[str], year: int = 2023, months: Iterable[int] = range(1, 13)
) -> list[str]:
    """Names (or paths) among ``available`` of the chosen months' files.

    A month may have a file in each of several folders; all of them are taken.
    A chosen month without a file gives a warning, not an error.
    """
    by_name: dict[str, list[str]] = {}
    for path in available:
        by_name.setdefault(str(path).rstrip("/").rsplit("/", 1)[-1], []).append(path)
    chosen = []
    for month in months:
        name = monthly_file_name(year, int(month))
        if name in by_name:
            chosen += by_name[name]
        else:
            warnings.warn(f"no trip file for {year:04d}-{int(month):02d} ({name})", stacklevel=2)
    return chosen
