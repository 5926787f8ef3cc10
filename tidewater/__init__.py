"""tidewater: warehouse, reporting and event-stream jobs written on Spark's DataFrame,
SQL and Structured Streaming APIs.

Subpackages:

* ``sources``   – readers and writers for Parquet, Avro, CSV, JSON, text and JDBC.
* ``functions`` – column expressions: tolerant casts, date parsing, payload schemas.
* ``operators`` – reusable relational building blocks: top-k, ranks, ratios,
  hierarchy levels, tree traversals, graph reachability and text search.
* ``plans``     – the reports and loads (HR, retail, failed banks, crime, warehouse,
  ingestion, trees, rooms, text), each a function of DataFrames plus a runner that
  reads the tables from a data folder.
* ``streaming`` – the RSVP feed jobs: archive, parse, windowed counts, keyed upsert.
"""

__all__ = ["session", "tables"]
