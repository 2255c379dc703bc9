"""aerolap: flight-punctuality analytics on Apache Spark.

The package turns raw on-time flight records into a cleaned analysis set, a
validated star schema and a family of punctuality and quality reports.  Every
job is a declarative DataFrame plan, so Catalyst prunes columns, pushes filters
into the Parquet scans and picks the join strategies.

Layout:

* ``sources``   -- readers for the flight tables, CSV text and ZIP archives, and
  the snapshot sink that replaces outputs without deleting earlier files.
* ``functions`` -- column expressions: clocks, time zones, calendars, holidays,
  delay bands and text cleaning.
* ``operators`` -- DataFrame to DataFrame building blocks: cleaning, sampling,
  profiling, statistics and report shapes.
* ``plans``     -- named jobs taking ``(spark, tables_dir)``: the reports, the
  warehouse load and the delivery ingestion.
* ``streaming`` -- Structured Streaming ingestion of delivered files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
