"""Jobs and queries built from the operators.

Every query is a function ``(spark, folder) -> DataFrame`` where ``folder``
holds the lake's tables as ``<name>.parquet``. Jobs that write take an output
folder; the queries that report on a job run it into a fresh folder under the
session's shared working folder (``spark.checkpoint.dir``).
"""
