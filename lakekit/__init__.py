"""lakekit: batch and streaming jobs for an online shop's data lake, built on PySpark.

The package turns raw exports (orders, customers, catalogue), the application log and the
database change feed into clean, queryable tables and reports. Everything is expressed with
DataFrames, Spark SQL and Structured Streaming so that Catalyst plans the work and it scales
out with the cluster.

Layout:
  sources    readers and writers (CSV, JSON Lines, text, Parquet, partitioned layouts, JDBC)
  functions  column expressions (text cleaning, money, dates, log fields)
  operators  reusable DataFrame -> DataFrame operators (dedupe, joins, quality checks)
  plans      the jobs: shop reports, log analysis, change-data-capture lake
  streaming  Structured Streaming jobs over log files and change topics
"""

__version__ = "0.1.0"
