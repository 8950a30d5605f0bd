"""tidewater: incremental ELT and repository analytics on Apache Spark.

Layers, each a set of DataFrame operators:

* ``sources``   - reading landed API pages, raw tables and a live paged API.
* ``operators`` - reusable transformations: page walks, cursors, upserts,
  normalisation, staging casts, marts, history and data-quality checks.
* ``functions`` - column expressions shared by the operators (time parsing,
  exact rounding, strict casts).
* ``plans``     - the jobs and queries built from the operators; each takes a
  ``SparkSession`` and the folder holding the lake's tables.
* ``streaming`` - Structured Streaming versions of the load-by-load jobs.
"""

__version__ = "0.1.0"
