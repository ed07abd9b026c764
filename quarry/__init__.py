"""quarry: Spark jobs for web access logs, song-year regression and ordered lists.

The library is a set of functions that take and return DataFrames:

* ``quarry.functions``  column expressions (log fields, number parsing, vector math, k-grams)
* ``quarry.operators``  table operators built from those expressions (reports, splits, models)
* ``quarry.sources``    readers and writers for the raw tables, text folders and keyed merges
* ``quarry.plans``      whole jobs over a folder of input tables (ingest, reports, model runs)
* ``quarry.streaming``  Structured Streaming versions of the log jobs
"""

__version__ = "0.1.0"
