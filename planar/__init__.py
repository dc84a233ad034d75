"""planar: Spark-native jobs for planar point data and brace-framed records.

The package turns raw delivered text lines (points, rectangles, k-means seed
files, query windows and brace-record exports) into validated DataFrames and
runs the analytics on them with the DataFrame API:

* spatial point-in-rectangle joins, optionally inside a query window,
* k-means (Lloyd's algorithm) with per-round history, early stopping,
  convergence status and point labelling,
* framing of multi-line ``{...}`` records and counting by a raw field,
* data-quality, approximate and incremental/streaming variants of those jobs.

Sub-packages:

``functions``  column expressions (line cleaning, number rules, distances, text layouts)
``sources``    readers of the raw tables, record framing, text sinks, generators
``operators``  DataFrame-in, DataFrame-out building blocks (joins, aggregates, k-means)
``plans``      complete jobs: take a folder of tables and parameters, return a DataFrame
``streaming``  Structured Streaming and incremental versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
