"""adlens: advertising-log analytics on Spark DataFrames.

The package turns raw comma-separated ad logs into typed tables, reports the
request-to-spend funnel by any dimension, tags events into audience profiles,
merges profiles across device identifiers with distributed connected
components, and analyses stored reverse-geocoding responses.

Layout:
  functions/  column expressions (parsing, blank tests, geohash, tags, measures)
  sources/    readers for the log, dictionaries and geocoding responses
  operators/  DataFrame -> DataFrame building blocks (reports, tagging, graph)
  plans/      whole jobs: read inputs, run operators, return or store results
  streaming/  Structured Streaming versions of the incremental jobs
  sinks/      writers (JDBC append, partitioned JSON, Parquet tables)
"""

__version__ = "0.1.0"
