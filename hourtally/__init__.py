"""hourtally: per-user spend analytics on Spark.

Purchases arrive as JSON messages, CSV staging files, typed Parquet rows or
dumps of a key-value store.  The package turns them into three stored
datasets (purchases, hourly sums per user, per-user totals) and answers
time-range questions over them -- which purchases, how much per hour, how
much in total -- for one user or for a whole table of logged requests.

Everything is a ``DataFrame -> DataFrame`` transform built from Spark's
built-in functions, so Catalyst can push filters into the Parquet scans and
plan partial aggregation; the same transforms serve batch and streaming.
"""

__all__ = ["schema", "session", "tables"]
