"""carelens: hospital encounter analytics on Apache Spark.

The library turns exported hospital records (encounters, patients, payers,
procedures and an encounter change feed) into utilisation, revenue, insurance
coverage, readmission, length-of-stay and demographic reports.  Every report
is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan the shuffles.

Packages:

* ``carelens.sources``   declared schemas, table readers and validating loaders
* ``carelens.functions`` column expressions shared by the reports
* ``carelens.operators`` reusable DataFrame operators (measures, time-ordered
  scans, readmission windows, change-feed merges, graph components)
* ``carelens.plans``     the reports themselves, one function per report
* ``carelens.streaming`` Structured Streaming jobs over the same tables
* ``carelens.jobs``      runnable jobs of ``(spark, data_dir)`` that read the
  tables from a folder and return the report
"""

__version__ = "0.1.0"
