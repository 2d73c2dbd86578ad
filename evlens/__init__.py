"""evlens: market-adoption analytics for electric-vehicle sales on Spark.

The library turns raw monthly sales reports (by maker and by state) into a
clean fact, then answers adoption questions over it: leaders and laggards,
penetration, growth, projections, seasonality, revenue and data quality.

Layout:

* ``evlens.sources``   - table readers with declared schemas, the fiscal
  calendar, CSV ingest/export and a versioned table store.
* ``evlens.functions`` - ``Column -> Column`` helpers (exact rounded ratios,
  growth rates, name keys, upload-line parsing).
* ``evlens.operators`` - lazy ``DataFrame -> DataFrame`` analyses.
* ``evlens.streaming`` - Structured Streaming jobs over arriving reports.
* ``evlens.plans``     - named jobs that read a folder of tables, apply the
  operators with their standard parameters and return a DataFrame.
"""

__version__ = "0.1.0"
