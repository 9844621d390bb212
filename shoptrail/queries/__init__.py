"""Report entry points: ``query(spark, data)`` runs a report with default settings on a directory of input tables.

Queries that write output use a scratch directory under ``spark.checkpoint.dir``, which exists for the lifetime
of the application. Use :mod:`shoptrail.jobs` and :mod:`shoptrail.streaming` to persist results.
"""
