"""welldeck: oil-and-gas operations and finance jobs on Apache Spark.

The package turns raw operational feeds (well master sources, daily production
allocations, downtime, the general ledger, receivables, ownership decks,
drilling reports and decline forecasts) into cleaned, keyed warehouse tables.

Layout:

* ``sources``   explicit schemas and readers for the raw feeds
* ``functions`` Column-level helpers (normalisation, unit conversion, parsing)
* ``operators`` generic DataFrame operators (latest-version pick, joins with
  fallback tiers, gaps-and-islands, versioned table storage, data checks)
* ``plans``     the business jobs, each ``(spark, source_dir) -> DataFrame``
* ``streaming`` Structured Streaming versions of the change-feed jobs
"""

__version__ = "0.1.0"
