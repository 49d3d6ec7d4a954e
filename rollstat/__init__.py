"""rollstat: metric window statistics and hourly rollups on Spark.

The package turns raw host-metric records (JSON text from a sharded stream or
a line feed, or rows of a nested history table) into

* per-name tumbling-window statistics (maximum, minimum, mean) for the live
  and socket jobs, in processing time or event time,
* hourly rollups of the history table, written as partitioned JSON,
* documents for a search index, written through a pluggable bulk transport.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch jobs and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
