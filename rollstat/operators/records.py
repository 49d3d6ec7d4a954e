"""From raw stream rows and feed lines to accepted metric samples and rejects.

Stream rows that share ``(shard_id, seq)`` are copies of one record and count
once; feed lines count once per ``line_id``.  Decoding happens before the
de-duplication so that only the narrow decoded columns cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstat.functions.decode import MISSING_TIME, decode_metrics
from rollstat.sinks.files import task_count

RECORD_KEY = ("shard_id", "seq")
SAMPLE_COLUMNS = ("name", "event_time", "usage_average", "tags")


def decode_stream(raw: DataFrame) -> DataFrame:
    """Decode every stream row: ``shard_id, seq, arrival_time, data`` plus decoded columns and ``reason``."""
    return decode_metrics(raw.select("shard_id", "seq", "arrival_time", "data"), "data")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode every feed line: ``line_id, arrival_time, line`` plus decoded columns and ``reason``."""
    return decode_metrics(lines.select("line_id", "arrival_time", "line"), "line")


def accepted_stream_records(raw: DataFrame, columns=SAMPLE_COLUMNS) -> DataFrame:
    """One row per distinct accepted record: shard_id, seq, arrival_time and ``columns``.

    Only the columns a caller needs cross the de-duplication shuffle.  Rows
    that share ``(shard_id, seq)`` are copies of one record, so their decoded
    columns are equal too: without the ``tags`` map (which cannot be a
    grouping key) the copies are removed by a hash aggregate over all columns,
    which avoids the sort a first-value aggregate would need.
    """
    decoded = decode_stream(raw).where(F.col("reason").isNull())
    narrow = decoded.select(*RECORD_KEY, "arrival_time", *columns)
    if "tags" in columns:
        return narrow.dropDuplicates(list(RECORD_KEY))
    return narrow.distinct()


def rejected_stream_records(raw: DataFrame) -> DataFrame:
    """One row per distinct rejected record: shard_id, seq, arrival_time, data, reason."""
    decoded = decode_stream(raw).where(F.col("reason").isNotNull())
    return decoded.select(*RECORD_KEY, "arrival_time", "data", "reason").dropDuplicates(list(RECORD_KEY))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted feed lines: line_id, arrival_time, name, event_time, usage_average, tags."""
    decoded = decode_lines(lines).where(F.col("reason").isNull())
    return decoded.select("line_id", "arrival_time", *SAMPLE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected feed lines with their reason: line_id, arrival_time, line, reason."""
    decoded = decode_lines(lines).where(F.col("reason").isNotNull())
    return decoded.select("line_id", "arrival_time", "line", "reason")


def with_time_reason(decoded: DataFrame) -> DataFrame:
    """For event-time processing: accepted records without an event time become ``missing_time``."""
    return decoded.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("event_time").isNull(), F.lit(MISSING_TIME))
         .otherwise(F.col("reason")))


def tag(name: str):
    """The value of one tag from the ``tags`` map, null when the map or the key is absent."""
    return F.col("tags").getItem(name)


def without_retries(raw: DataFrame, seconds: int = 30, rows: int = 0) -> DataFrame:
    """Distinct stream records without producer retries, with the number of ``retries`` that followed each.

    A record with the producer and text of another that came at most
    ``seconds`` before is a retry of it, and so on along the chain.  A chain is
    a session whose gap is a microsecond longer, as sessions end before their gap does.
    Give the number of ``rows`` when there can be many: more rows are then
    shared by more tasks, as both steps sort whole records.
    """
    tasks = task_count(raw.sparkSession, rows)
    distinct = raw.repartition(tasks, *RECORD_KEY).dropDuplicates(list(RECORD_KEY)).repartition(tasks, "partition_key", "data")
    chain = F.session_window("arrival_time", f"{seconds} seconds 1 microsecond")
    first = F.min(F.struct("arrival_time", "shard_id", "seq")).alias("first")
    return distinct.groupBy("partition_key", "data", chain).agg(first, F.count("*").alias("records")).select(
        "first.seq", "first.shard_id", "partition_key", "first.arrival_time", "data", (F.col("records") - 1).alias("retries"))
