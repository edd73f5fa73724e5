"""Batch and streaming analytics over delivered text, delimited and citation files, on Spark.

The package is organised by role:

* ``sources``   -- reading delivery manifests and line tables, and the text sinks;
* ``functions`` -- column expressions (tokens, signatures, comma fields, folding);
* ``operators`` -- DataFrame -> DataFrame building blocks (word statistics,
  anagram groups, key joins, citation graph, typed ingest, account rollups);
* ``plans``     -- whole queries over a folder of tables, and the command-line jobs;
* ``streaming`` -- Structured Streaming and incremental (resumable) jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
