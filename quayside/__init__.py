"""quayside: validate supplier file deliveries and load partitioned tables with Spark.

The package is a set of plain functions: DataFrames and Columns in, DataFrames
and Columns out.  Nothing here creates a SparkSession, changes global state at
import time, or collects data rows to the driver.

Subpackages
-----------
functions   Column expressions: file-name tokens, strict text parsing, user code.
sources     Readers and writers: delivered CSV files, file listings, tables, sinks.
operators   Reusable relational building blocks: value-set comparison.
plans       Whole jobs: delivery validation, routing, loading, backfill, reports.
streaming   The same jobs over arriving data with Structured Streaming.
"""

__version__ = "0.1.0"
