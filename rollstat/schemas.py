"""Declared schemas of the input tables and of the job outputs.

No job infers a schema: the history table is nested, the stream and line
feeds are raw text plus arrival metadata, and stored documents are JSON text.
"""

from pyspark.sql import types as T

TAG_NAMES = ("clustername", "cpu", "dcname", "esxhostname", "host", "moid", "source", "vcenter")

HISTORY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("fields", T.StructType([T.StructField("usage_average", T.DoubleType())])),
    T.StructField("tags", T.StructType([T.StructField(t, T.StringType()) for t in TAG_NAMES])),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
])

STREAM_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

SOCKET_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

METRIC_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("source", T.StringType()),
])

# The flat layout the history table is mapped to before aggregation.
FLAT_METRIC = T.StructType(
    [T.StructField("usage_average", T.DoubleType()), T.StructField("name", T.StringType())]
    + [T.StructField(t, T.StringType()) for t in TAG_NAMES]
    + [T.StructField("timestamp", T.IntegerType())]
    + [T.StructField(p, T.StringType()) for p in ("year", "month", "day", "hour")]
)

# One window document as the live jobs emit it.
WINDOW_DOCUMENT = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("maxCPU", T.DoubleType()),
    T.StructField("minCPU", T.DoubleType()),
    T.StructField("avgCPU", T.DoubleType()),
])

INDEX_REPLIES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

HOURLY_ROLLUP = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("min", T.StringType()),
    T.StructField("max", T.StringType()),
    T.StructField("avg", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

# The index's declared mapping: a keyword, three whole-number statistics and a date.
INDEX_MAPPING = {
    "mappings": {
        "properties": {
            "name": {"type": "keyword"},
            "maxCPU": {"type": "long"},
            "minCPU": {"type": "long"},
            "avgCPU": {"type": "long"},
            "timestamp": {"type": "date"},
        }
    }
}
