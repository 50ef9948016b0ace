"""The zone lookup: a small text table of zone id, borough, zone name and service class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.functions.timetext import strip_space
from tripsmith.sources.landing import read_parquet

LOOKUP_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")
INTEGER_TEXT = r"^[+-]?\d+$"


def read_zone_lookup(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read the lookup as text from a CSV with a header, or from a Parquet table.

    Every column stays a string: by default ``N/A`` and ``Unknown`` are values,
    not NULLs.  Text equal to one of ``null_tokens`` is read as NULL instead.
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = read_parquet(spark, path)
    if not null_tokens:
        return raw
    return raw.select(
        *[
            F.when(F.col(c).isin(*null_tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if t == "string"
            else F.col(c)
            for c, t in raw.dtypes
        ]
    )


def parse_id(text: str = "LocationID") -> F.Column:
    """The id text, white space stripped, read as a base-10 integer; otherwise NULL."""
    s = strip_space(F.col(text).cast("string"))
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("long"))


def parse_zone_lookup(raw: DataFrame) -> DataFrame:
    """Lookup rows with an integer ``LocationID``; names exactly as stored.

    Repeated ids and repeated lines stay: the jobs keep the fan-out they cause.
    """
    service = F.col("service_zone") if "service_zone" in raw.columns else F.lit(None)
    return raw.select(
        parse_id("LocationID").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        service.cast("string").alias("service_zone"),
    )
