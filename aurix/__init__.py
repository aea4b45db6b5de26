"""aurix: price-tick analytics on Spark.

Ingests buy/sell quotes for any number of price series from JSON snapshots,
raw text files, stored web pages and relational tables; cleans, deduplicates
and loads them incrementally; maintains daily marts; and turns price changes
into alert deliveries, in batch or with Structured Streaming.

Layout:

* ``functions``  -- ``Column -> Column`` expressions (price and stamp parsing,
  time formatting, percent change, alert text).
* ``sources``    -- readers for tables, snapshots, CSV, pages and JDBC.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (cleaning,
  loading, marts, ordered per-series windows, alerts, audits).
* ``sinks``      -- writers (appends, partition overwrites for upserts, CSV and
  JSON-lines exports).
* ``storage``    -- run folders and reliable checkpoints.
* ``plans``      -- end-to-end jobs, one per query, each taking
  ``(spark, data_dir)``: marts, cleaning and loading, alerts, history,
  snapshots, the older pipeline, streams and monitoring.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
