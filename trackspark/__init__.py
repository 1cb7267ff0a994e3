"""trackspark: GPS activity analytics on Spark.

Recordings (GPX files, ZIP exports, or a point export) become a typed point table,
an enriched per-activity time series, a one-row-per-activity summary, and the
dashboard's reports, all as DataFrame functions that Spark plans and runs.
"""

__all__ = ["params", "schemas", "session"]
