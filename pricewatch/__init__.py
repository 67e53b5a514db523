"""pricewatch: competitor price analytics on Spark.

The package turns product catalogs, landed search responses and shop pages into
one table of offers, normalises their prices, compares our prices with the market
per day, ranks sellers per day and per product, runs what-if repricing scenarios,
and produces report series and rank-change alerts, in batch or incrementally.

Layout:

* ``sources``   - table readers and writers with declared schemas (Parquet, CSV).
* ``functions`` - column expressions (price parsing, rounding, dates, text) and the
  per-page HTML field extractor used inside ``mapInPandas``.
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, ranks,
  normalisation, collection, scenarios, alerts, gapless numbering).
* ``plans``     - named jobs ``(spark, tables_dir) -> DataFrame`` that compose the
  operators over the stored tables, plus the scheduled end-to-end run.
* ``streaming`` - Structured Streaming jobs that keep history, positions, rank
  change logs and collected offers up to date as files land.
"""

OWN_SELLER = "Our company"
