"""How many distinct trips any run of monthly files holds, from one stored summary for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.changes import ChangeTable
from tripsmith.operators import keep_positive
from tripsmith.schema import SOURCE_FILE, TRIP_KEY

#: Logarithm of a sketch's registers: 16,384 of them, for a standard error of about 0.8 %.
SKETCH_SIZE = 14


class TripSummaries:
    """A HyperLogLog sketch of each monthly file's trip identities, kept in ``folder``.

    Sketches of several files merge into that of their union, so a trip that came in two
    files counts once. A summary takes some kilobytes, however many trips its file has.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = ChangeTable(spark, folder, f"{SOURCE_FILE} string, trips binary", (SOURCE_FILE,))

    def add(self, conformed: DataFrame, update: str) -> None:
        """Summarise the valid trips of the files in ``conformed``, in place of what was known of them."""
        sketch = F.hll_sketch_agg(F.xxhash64(*TRIP_KEY), F.lit(SKETCH_SIZE)).alias("trips")
        self.table.apply(keep_positive(conformed).groupBy(SOURCE_FILE).agg(sketch), update)

    def spans(self) -> DataFrame:
        """(first_file, last_file, n_files, approx_trips) of every run of files, in order of name.

        Only summaries are read. The number of runs grows with the square of the files'
        number, never with the trips.
        """
        files = self.table.read()
        names = files.select(SOURCE_FILE)
        first, last = names.toDF("first_file"), names.toDF("last_file")
        runs = first.join(last, F.col("first_file") <= F.col("last_file"))
        return (
            runs.join(files, F.col(SOURCE_FILE).between(F.col("first_file"), F.col("last_file")))
            .groupBy("first_file", "last_file")
            .agg(
                F.count(F.lit(1)).alias("n_files"),
                F.hll_sketch_estimate(F.hll_union_agg("trips")).cast("double").alias("approx_trips"),
            )
        )
