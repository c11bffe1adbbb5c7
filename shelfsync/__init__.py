"""shelfsync: publish a MARC library catalogue to a public copy and keep it in step, on Spark.

Records are nested DataFrames (one row per record, ordered arrays of fields and subfields).
Every operator is a function from DataFrames to DataFrames; the jobs in ``shelfsync.plans``
compose them into export, sync, alert, orphan-report and backfill runs.
"""

__version__ = "0.1.0"
