"""waferscope: semiconductor-fab analytics on Spark DataFrames.

Subpackages:

- ``sources``: readers for the wafer, step, yield, run and trace tables.
- ``functions``: column expressions (p-values, name cleaning, file names, weights).
- ``operators``: DataFrame-to-DataFrame building blocks (moments, fits, scores,
  neighbours, catalog upserts, tick routing, yield models).
- ``plans``: end-to-end jobs that take ``(spark, data_dir)`` and return a table.
- ``streaming``: Structured Streaming versions of the hourly ingest jobs.
"""

__version__ = "0.1.0"
