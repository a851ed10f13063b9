"""Batch and streaming analytics over a car-rental operational database, on Spark.

The library lands relational tables in a three-layer Parquet lake
(ingestion, organization, query), cleanses them with schema-driven rules,
and publishes extracts, star schemas and analytic reports.  Every
transformation is a DataFrame plan; jobs add the reads and writes.
"""

__version__ = "0.1.0"
