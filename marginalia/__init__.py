"""marginalia: bibliography, host-log and cell-store analytics on Spark DataFrames.

Subpackages:

* ``functions``  column expressions (name matching, title words, entity decoding,
  uptime parsing, cell value decoding, venue tests)
* ``sources``    readers and writers (XML dump ingestion, versioned tables, reports,
  sharded writes and copies, log file metadata)
* ``operators``  DataFrame -> DataFrame building blocks (rankings, lookups, graph
  traversal, approximate aggregates, log statistics, cell merges)
* ``plans``      whole jobs over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming versions of the request, ranking, log and
  cell jobs
"""

__version__ = "0.1.0"
