"""Queries answered by running the streaming jobs over a stored stream to its end.

Each run gets a fresh output folder under the checkpoint folder; the stream
is read as new files of the table, processed with ``availableNow`` and read
back from the job's own output.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstat.operators import records
from rollstat.operators.documents import STAT_FIELDS, parse_stored
from rollstat.operators.rollup import PARTITION_COLUMNS
from rollstat.plans import live
from rollstat.plans.index import folder_index_options, read_folder_index
from rollstat.schemas import INDEX_MAPPING, TAG_NAMES
from rollstat.session import work_path
from rollstat.sinks import versioned
from rollstat.sinks.index import create_index
from rollstat.sources import tables
from rollstat.streaming import event_time, jobs

# A backlog is worked off in micro-batches of at most this many files.
FILES_PER_TRIGGER = 1000

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("shard_id", T.StringType()), T.StructField("seq", T.LongType()),
     T.StructField("name", T.StringType()), T.StructField("timestamp", T.IntegerType()),
     T.StructField("usage_average", T.DoubleType())]
    + [T.StructField(t, T.StringType()) for t in TAG_NAMES]
    + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS])


def stream_hourly_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the streaming hourly rollup over the whole stream and read the upserted table."""
    root = work_path(spark, "stream_hourly_rollup", fresh=True)
    jobs.run_until_idle(jobs.hourly_rollup_job(tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER), root,
                                               available_now=True))
    return jobs.read_hourly(spark, f"{root}/hourly")


def stream_window_stats_5s(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the live job over the stream, with quarantine, counters and index, and read its documents."""
    return _run_live(spark, warehouse, ("name",))


def stream_window_stats_by_cluster(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the live job with the cluster tag in the key and read its documents."""
    return _run_live(spark, warehouse, ("name", "clustername"))


def _run_live(spark: SparkSession, warehouse: str, keys: tuple[str, ...]) -> DataFrame:
    return jobs.read_documents(spark, _live_job(spark, warehouse, keys), keys)


def _live_job(spark: SparkSession, warehouse: str, keys: tuple[str, ...] = ("name",)) -> str:
    root = work_path(spark, "live_windows", fresh=True)
    raw = tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER)
    jobs.run_until_idle(jobs.live_window_job(raw, root, keys=keys, index_options=folder_index_options(f"{root}/index"),
                                             available_now=True))
    return root


def ingest_counters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the live job over the stream and add up the counters that it published with each micro-batch."""
    return jobs.read_counters(spark, _live_job(spark, warehouse))


def event_time_window_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the event-time mode over the stream, with quarantine, late records and index, and read its documents."""
    root = work_path(spark, "event_time_windows", fresh=True)
    raw = tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER)
    jobs.run_until_idle(event_time.event_time_window_job(raw, root, index_options=folder_index_options(f"{root}/index"),
                                                         available_now=True))
    return event_time.read_event_time_documents(spark, root)


def sharded_log_offsets(spark: SparkSession, warehouse: str, opened: str = "2024-05-09 12:00:00") -> DataFrame:
    """The live job's documents after a stop and a new start from saved sequence numbers, for two openings.

    ``earliest`` reads every shard from its first record, ``latest`` only what
    came after the last record before ``opened``.  The first run of each sees
    the log as it was midway; the second opens it anew and goes on behind the
    last sequence number of each shard.
    """
    log = tables.read_table(spark, warehouse, "stream_records")
    stream = tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER)
    arrival = F.unix_micros("arrival_time")
    results = []
    for start, positions in (("earliest", None), ("latest", jobs.positions_before(log, opened))):
        rest = log if positions is None else jobs.after_positions(log, positions)
        midway = F.timestamp_micros(F.lit(rest.agg(((F.min(arrival) + F.max(arrival)) / 2).cast("bigint")).first()[0]))
        root = work_path(spark, "resumed_windows", fresh=True)
        for run, part in enumerate((stream.where(F.col("arrival_time") < midway), stream)):
            jobs.run_until_idle(jobs.live_window_job(part, root, available_now=True, positions=positions, run=run))
        results.append(jobs.read_documents(spark, root).select(F.lit(start).alias("start"), "*"))
    return results[0].unionByName(results[1])


def socket_window_stats_10s(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the socket job over the line feed, with quarantine, counters and index, and read its documents."""
    root = work_path(spark, "socket_windows", fresh=True)
    lines = tables.stream_table(spark, warehouse, "socket_lines", FILES_PER_TRIGGER)
    jobs.run_until_idle(jobs.socket_window_job(lines, root, index_options=folder_index_options(f"{root}/index"),
                                               available_now=True))
    return jobs.read_documents(spark, root)


def window_custom_agg(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run a caller-supplied window function over the stream: count, statistics, spread and first value of each window."""
    root = work_path(spark, "window_functions", fresh=True)
    jobs.run_until_idle(jobs.window_function_job(
        tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER), root, live.window_summary_frames, live.WINDOW_SUMMARY,
        live.window_summary_partial_frames, live.WINDOW_SUMMARY_PARTIAL, live.LIVE_WINDOW_SECONDS, vectorized=True, available_now=True))
    return versioned.read_latest(spark, f"{root}/documents", ("timestamp", "name"))


def host_latest_usage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the current-state job over the stream: the latest usage of every host, metric and CPU instance."""
    root = work_path(spark, "latest_usage", fresh=True)
    jobs.run_until_idle(jobs.latest_usage_job(tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER), root,
                                              available_now=True))
    return versioned.read_latest(spark, f"{root}/latest", jobs.LATEST_KEYS)


def stream_archive_parquet(spark: SparkSession, warehouse: str) -> DataFrame:
    """Land the stream as Parquet by arrival hour and read the archive back (partition values as strings)."""
    root = work_path(spark, "stream_archive", fresh=True)
    jobs.run_until_idle(jobs.archive_job(tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER), root,
                                         available_now=True))
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/archive").select(*ARCHIVE_SCHEMA.fieldNames())


def stream_retry_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Land the stream, write it without producer retries as a table the live jobs can read, and return that."""
    root = work_path(spark, "retry_free_stream", fresh=True)
    jobs.run_until_idle(jobs.landing_job(tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER), root, available_now=True))
    landed = spark.read.schema(tables.TABLE_SCHEMAS["stream_records"]).parquet(f"{root}/landed")
    clean = records.without_retries(landed, rows=landed.count())
    clean.write.parquet(tables.table_path(root, "stream_records"))
    return spark.read.schema(clean.schema).parquet(tables.table_path(root, "stream_records")).select(
        "shard_id", "seq", "partition_key", "arrival_time", "data", "retries")


def processing_time_live_windows(spark: SparkSession, warehouse: str, window_seconds: int = 5) -> DataFrame:
    """Run the wall-clock job over the stream until its windows have closed; read what it sent to the index.

    Records are stamped with the time they are processed, so the rows depend
    on when the query runs: the whole stored stream is one micro-batch and
    falls into the window(s) of that moment.  The heartbeat closes those
    windows although no more input arrives.
    """
    root = work_path(spark, "processing_time_windows", fresh=True)
    raw = tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER)
    options = folder_index_options(f"{root}/index")
    create_index(options, INDEX_MAPPING)
    query = jobs.wall_clock_window_job(raw, options, f"{root}/_checkpoint", window_seconds)
    try:
        _wait_for_closed_windows(query, window_seconds)
    finally:
        query.stop()
    records_ = F.try_variant_get(F.try_parse_json("source"), "$.records", "bigint").alias("records")
    return parse_stored(read_folder_index(spark, f"{root}/index")).select("timestamp", "name", *STAT_FIELDS, records_)


def _file_rows(progress: dict) -> int:
    return sum(int(s.get("numInputRows") or 0) for s in progress.get("sources", [])
               if str(s.get("description", "")).startswith("FileStreamSource"))


def _wait_for_closed_windows(query, window_seconds: int) -> None:
    """Poll progress until the stored input is processed and the windows it fell into are emitted.

    The stream never ends (the heartbeat keeps ticking), so completion is
    read from progress: the last micro-batch that read file rows fixes the
    latest processing time of any record; once the watermark is a window past
    it and one more batch has committed, every such window has been written.
    """
    last_data_at, seen_idle_after_data, closing_batch = None, False, None
    while True:
        if query.exception():
            raise query.exception()
        for p in query.recentProgress:
            batch_time = _epoch(p["timestamp"])
            if _file_rows(p) > 0:
                last_data_at = max(last_data_at or 0.0, batch_time)
            elif last_data_at is not None and batch_time > last_data_at:
                seen_idle_after_data = True
        progress = query.lastProgress or {}
        watermark = (progress.get("eventTime") or {}).get("watermark")
        if seen_idle_after_data and watermark and _epoch(watermark) >= last_data_at + window_seconds:
            if closing_batch is None:
                closing_batch = progress.get("batchId", 0)
            elif progress.get("batchId", 0) > closing_batch:
                return
        time.sleep(0.5)


def _epoch(iso: str) -> float:
    from datetime import datetime
    return datetime.fromisoformat(iso.replace("Z", "+00:00")).timestamp()
