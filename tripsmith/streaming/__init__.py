"""Structured Streaming versions of the trip job, fed by monthly files as they land.

Two kinds of stream are used:

* **File streams** (:func:`landed_files`) emit the paths of newly landed Parquet
  files; each micro-batch reads its files with the batch readers, grouped by
  physical layout, so one landing folder may mix layouts.  Each table keeps the rows
  of a file or a batch apart and replaces them on a replay, so a restart never
  duplicates rows.
* **Row streams** (:func:`conformed_stream`) read landed files as rows, one
  typed stream per layout, conform them and union them, so stateful operators
  (dedup, windowed counts) keep their state in Spark's state store and resume
  from the checkpoint.
"""

__all__ = [
]
