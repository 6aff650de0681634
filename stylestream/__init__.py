"""Retail personalization analytics on Apache Spark.

The package turns a fashion shop's raw inputs -- clickstream landing files, a
product catalog with its change feed, loyalty-member profiles and shopper chat
requests -- into category-interest tables, a keyed product vector index and
personalized recommendation replies.  Every job is a DataFrame or Structured
Streaming plan; per-customer and per-request logic works on all customers and
requests at once.

Layout:

* ``functions``  -- Column -> Column building blocks (time parsing, scoring,
  text rendering, id extraction).
* ``operators``  -- DataFrame -> DataFrame transforms (enrichment, interest,
  context, vector index, search, prompts, recommendations, data quality).
* ``sources``    -- readers and writers (landing CSV, catalog and profile CSV,
  JSON Lines, versioned Parquet tables).
* ``streaming``  -- checkpointed incremental jobs (bronze/silver refresh,
  running interest, stream de-duplication, index sync, request answering).
* ``plans``      -- one job per reported table, each taking
  ``(spark, data_dir)`` where ``data_dir`` holds the input Parquet tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
