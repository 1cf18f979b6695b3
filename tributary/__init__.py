"""tributary: turn raw exported files into clean, current analytical tables on Apache Spark.

The package is a set of DataFrame jobs:

* ``functions``  – column expressions that parse and decode raw exported text.
* ``sources``    – readers and writers: CSV, JSON, JDBC, catalog tables, folder listings.
* ``operators``  – row-change capture, change feeds, merge, keyed upsert, duplicate counts.
* ``plans``      – the business jobs over card statements, employees, profiles and products.
* ``streaming``  – incremental, schema-evolving file ingestion and stream-fed table upkeep.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
