"""Daily snapshot lake on Spark: land paged JSON listings as dated bronze
snapshots, conform them into partitioned silver Parquet, publish gold counts,
and report on the health of the jobs that move them.

Subpackages:
  functions  column expressions (JSON envelopes, day labels, name rules)
  operators  DataFrame -> DataFrame transforms (conform, aggregate, history, ...)
  sources    readers and writers (REST pages, bronze text, silver/gold Parquet)
  plans      jobs over a folder of tables, one function per published result
  streaming  Structured Streaming versions of the landing and health jobs
"""

__version__ = "0.1.0"
