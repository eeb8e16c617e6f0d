"""cinelink: clean a film catalogue and an abstract dump, link them by title and report on
budget against revenue, written as Spark DataFrame jobs.

Layout:

- ``functions``  Column -> Column expressions (text keys, amounts, dates, lists, scores).
- ``sources``    readers and writers: Parquet tables, headed CSV, XML, JDBC, Parquet folders.
- ``operators``  DataFrame -> DataFrame steps: validation, preparation, linkage, reports,
  reconciliation, profiling, fuzzy matching and classification.
- ``plans``      whole jobs that take a session and an input folder and return a DataFrame.
- ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
