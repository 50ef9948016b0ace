"""tripsmith: prepare metered taxi trip records at scale with Spark.

The library reads monthly trip files whose physical types drift into one canonical
table, rejects incomplete and non-positive trips, removes duplicates with a fixed
survivor, attaches pickup and dropoff zone names from a lookup, derives duration,
pickup hour and average speed, and writes Parquet.  Around that job sit data-quality
reports, trip analytics, approximate summaries and Structured Streaming versions of
the ingest and cleanse steps.

Every operator is a ``DataFrame -> DataFrame`` function on Spark's public API, so
Catalyst plans the whole job; no operator collects rows to the driver.
"""

__version__ = "0.1.0"
