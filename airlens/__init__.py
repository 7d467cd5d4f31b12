"""airlens: air-quality analytics on Apache Spark.

The package turns a raw delivery of daily air-quality readings into cleaned
tables, summaries, quality-band reports, trends, correlations and forecasts.
Every operator takes and returns Spark DataFrames; nothing is collected to
the driver except small model metadata.

Layout:
    sources    reading the delivery, the correction feed and the registries;
               writing result tables
    functions  column expressions (text parsing, bands, calendar terms)
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end jobs that read a folder of tables and return a result
    streaming  incremental versions of the cleaning and feed jobs
"""

__version__ = "0.1.0"
