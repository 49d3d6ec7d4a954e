"""Structured Streaming versions of the jobs.

All jobs read a stream with a declared schema, decode it with the same
expressions as the batch plans and keep their progress in a checkpoint, so a
stop and restart resumes where it left off.

The jobs on arrival time land each micro-batch (see ``landing``) and reduce its
new records to mergeable statistics per window.  Those of the windows it touches
are merged with earlier ones and upserted into a versioned table and into the
index (deterministic ids); landed records are not read again.  A window
therefore shows up as soon as it has two records, no record is dropped for
lateness, and the last window is there when the input ends.  The wall-clock job
instead runs in ``append`` mode and closes its windows with a heartbeat.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstat.functions.decode import REJECT_REASONS, decode_metrics
from rollstat.functions.timefmt import hour_floor
from rollstat.operators import custom, documents, records, windows
from rollstat.operators.counters import COUNTERS
from rollstat.operators.rollup import PARTITION_COLUMNS
from rollstat.schemas import TAG_NAMES
from rollstat.sinks import versioned
from rollstat.sinks.files import task_count, together
from rollstat.sinks.index import stream_actions, write_actions
from rollstat.streaming.landing import BATCH, Span, hour_of, land, read_hours, span_of, write_hours


# Window statistics are fewer rows than records, so they lie in folders by arrival day.
DAY = "arrival_day"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 second")


# ---------------------------------------------------------------- parts of the jobs

def counters_of(landed: DataFrame, documents: DataFrame, rows_read: int) -> DataFrame:
    """One row of counters for a micro-batch, which add up over all of them.

    ``documents`` are those of the windows it touched; a window counts as emitted
    by the micro-batch that brings its second record.  ``positions`` lists the
    last sequence number of each shard.
    """
    shard = "shard_id" if "shard_id" in landed.columns else F.lit("lines").alias("shard_id")
    sequence = F.max("seq") if "seq" in landed.columns else F.lit(None).cast("bigint")
    kinds = {"records": F.count("*"), "accepted": F.count_if(F.col("reason").isNull()),
             **{f"rejected_{r}": F.count_if(F.col("reason") == r) for r in REJECT_REASONS}}
    by_shard = landed.groupBy(shard).agg(sequence.alias("seq"), *[count.alias(name) for name, count in kinds.items()])
    records_ = by_shard.agg(F.lit(rows_read).cast("bigint").alias("rows_read"),
                            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in kinds],
                            F.collect_list(F.struct("shard_id", "seq")).alias("positions"))
    known = F.when(F.col("known") >= 2, F.col("known")).otherwise(0)
    return records_.crossJoin(documents.agg(
        F.count_if(known == 0).alias("windows_emitted"),
        F.coalesce(F.sum(F.col("records") - known), F.lit(0)).alias("records_in_emitted_windows")))


def write_documents(docs: DataFrame, keys: Sequence[str], seconds: int, index_options: dict[str, str] | None) -> None:
    """Write window documents to the index, if there is one."""
    if index_options is not None:
        fields = ("timestamp", *keys, "maxCPU", "minCPU", "avgCPU", "window_seconds")
        write_actions(documents.index_actions(documents.window_document_ids(docs, seconds, keys), fields), index_options)


def positions_before(log: DataFrame, time: str) -> DataFrame:
    """``shard_id, seq``: the last record of each shard that arrived before ``time``."""
    return log.where(F.col("arrival_time") < F.lit(time).cast("timestamp")).groupBy("shard_id").agg(F.max("seq").alias("seq"))


def after_positions(raw: DataFrame, positions: DataFrame) -> DataFrame:
    """The records of each shard after its position; a shard without one is read from its first record."""
    last = positions.groupBy("shard_id").agg(F.max("seq").alias("_last"))
    return raw.join(last, "shard_id", "left").where(F.col("_last").isNull() | (F.col("seq") > F.col("_last"))).select(raw.columns)


def _with_earlier_parts(parts: DataFrame, end: str, seconds: int, path: str, batch_id: int, span: Span) -> DataFrame:
    """Store what a micro-batch adds to its windows; return all parts of the windows in its time span.

    ``end`` names the column with the window's end.  The newest ``batch_id`` of
    a window's parts shows whether this micro-batch touched it.  There can be as
    many parts as records, so those of a busy day are shared by several tasks.
    """
    day = F.floor(hour_of(F.timestamp_millis(F.col(end) - 1000 * seconds)) / 24)
    share = F.pmod(F.xxhash64("name", end), F.lit(span.files_per_day))
    tasks = task_count(parts.sparkSession, span.total)
    write_hours(parts.withColumn(DAY, day).repartition(tasks, DAY, share), path, batch_id, DAY)
    days = sorted({hour // 24 for hour in span.rows if hour is not None})
    return read_hours(parts.sparkSession, path, parts, days, DAY).where(
        (F.col(BATCH) <= batch_id) & F.col(end).between(*span.window_ends(seconds)))


# ---------------------------------------------------------------- jobs

def _window_job(raw: DataFrame, decode: Callable[[DataFrame], DataFrame], record: Sequence[str], text: str,
                out_root: str, seconds: int, keys: Sequence[str], index_options: dict[str, str] | None,
                available_now: bool, interval: str | None, run: int = 0) -> dict[str, StreamingQuery]:
    def handle(batch: DataFrame, number: int) -> None:
        batch_id = (run << 32) + number
        span = span_of(batch)
        landed = land(batch, decode, batch_id, f"{out_root}/landed", record, span).persist()
        rejects = landed.where(F.col("reason").isNotNull()).select(*record, "arrival_time", text, "reason")
        versioned.write_version(rejects, f"{out_root}/rejects", batch_id)

        accepted = landed.where(F.col("reason").isNull())
        if "clustername" in keys:
            accepted = accepted.withColumn("clustername", records.tag("clustername"))
        partials = windows.window_partials(accepted, "arrival_time", seconds, keys)
        near = _with_earlier_parts(partials, "timestamp", seconds, f"{out_root}/windows", batch_id, span)
        merged = windows.merged_windows(near, keys, extra={
            "known": F.coalesce(F.sum(F.when(F.col(BATCH) < batch_id, F.col("records"))), F.lit(0)),
            "newest": F.max(BATCH)}).where(F.col("newest") == batch_id).drop("newest")
        docs = versioned.write_version(merged, f"{out_root}/documents", batch_id)
        write_documents(docs, keys, seconds, index_options)
        versioned.write_version(counters_of(landed, docs, sum(span.rows.values())), f"{out_root}/counters", batch_id)
        landed.unpersist()

    writer = raw.writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/documents-{run}").foreachBatch(handle)
    return {"documents": _trigger(writer, available_now, interval).start()}


def live_window_job(raw: DataFrame, out_root: str, window_seconds: int = 5, keys: Sequence[str] = ("name",),
                    index_options: dict[str, str] | None = None, available_now: bool = False,
                    interval: str | None = None, positions: DataFrame | None = None, run: int = 0) -> dict[str, StreamingQuery]:
    """The live job: decode, quarantine rejects, window statistics per key on arrival time, upsert.

    ``raw`` is a stream of ``shard_id, seq, arrival_time, data``.  Outputs land
    under ``out_root``: ``documents``, ``rejects`` and ``counters`` (one folder
    per micro-batch), ``landed``, ``windows`` and the checkpoint.

    A restart with the same ``run`` goes on from Spark's checkpoint.  A higher
    ``run`` opens the stream anew, for instance after the log has moved, and
    reads each shard right after the last sequence number that earlier runs
    saved; windows that were open then go on.  ``positions`` (``shard_id, seq``)
    names records to start after; without it, shards are read from their first.
    """
    saved = [positions] if positions is not None else []
    if run:
        counters = raw.sparkSession.read.parquet(f"{out_root}/counters").where(F.col("batch_id") < run << 32)
        saved.append(counters.select(F.inline("positions")))
    if saved:
        raw = after_positions(raw, functools.reduce(DataFrame.unionByName, saved))
    return _window_job(raw, records.decode_stream, records.RECORD_KEY, "data", out_root, window_seconds, keys,
                       index_options, available_now, interval, run)


def read_documents(spark: SparkSession, out_root: str, keys: Sequence[str] = ("name",)) -> DataFrame:
    """The documents of a window job as of its last micro-batch."""
    return versioned.read_latest(spark, f"{out_root}/documents", ("timestamp", *keys)).select(
        "timestamp", *keys, "maxCPU", "minCPU", "avgCPU")


def read_counters(spark: SparkSession, out_root: str) -> DataFrame:
    """``counter, value`` rows: what a window job has published, added up over its micro-batches."""
    published = spark.read.parquet(f"{out_root}/counters")
    totals = published.withColumn("duplicate_rows", F.col("rows_read") - F.col("records")).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS])
    return totals.unpivot([], list(COUNTERS), "counter", "value")


def socket_window_job(lines: DataFrame, out_root: str, window_seconds: int = 10,
                      index_options: dict[str, str] | None = None, available_now: bool = False,
                      interval: str | None = None) -> dict[str, StreamingQuery]:
    """The socket job on a stream of ``line_id, arrival_time, line``: every line is its own record."""
    return _window_job(lines, records.decode_lines, ("line_id",), "line", out_root, window_seconds, ("name",),
                       index_options, available_now, interval)


def window_function_job(raw: DataFrame, out_root: str, fn: custom.WindowFn, schema: str, partial: custom.WindowFn,
                        partial_schema: str, window_seconds: int = 5, vectorized: bool = False, available_now: bool = False,
                        interval: str | None = None) -> StreamingQuery:
    """Apply a caller-supplied function to every name and arrival-time window of the stream.

    ``partial`` and ``fn`` are those of ``custom.window_apply``; ``fn`` must
    return ``timestamp`` (the window's end) and ``name``, and once it has
    returned a row for a window, also one when more records come.  Each
    micro-batch keeps what ``partial`` makes of its records and calls ``fn``
    anew for the windows that it touches, so no record is dropped for lateness.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        span = span_of(batch)
        landed = land(batch, lambda raw: records.decode_stream(raw).drop("tags", "data"), batch_id, f"{out_root}/landed",
                      records.RECORD_KEY, span)
        accepted = landed.where("reason IS NULL").select(*records.RECORD_KEY, "arrival_time", "name", "usage_average")
        parts = custom.window_parts(accepted, partial, partial_schema, "arrival_time", window_seconds, salt_col="seq",
                                    vectorized=vectorized)
        near = _with_earlier_parts(parts, "window_end", window_seconds, f"{out_root}/windows", batch_id, span)
        newest = F.max(BATCH).over(Window.partitionBy("name", "window_end"))
        touched = near.withColumn("newest", newest).where(F.col("newest") == batch_id).select(*parts.columns)
        versioned.write_version(custom.combine_parts(touched, fn, schema, vectorized=vectorized), f"{out_root}/documents", batch_id)

    writer = raw.writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/functions").foreachBatch(handle)
    return _trigger(writer, available_now, interval).start()


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A line-delimited text feed as ``line_id, arrival_time, line``.

    New text files in ``folder`` become micro-batches; the arrival time is the
    micro-batch time and the line id a hash of the file name, the text and the
    row's position in the micro-batch, so equal lines stay separate records.
    """
    raw = spark.readStream.text(folder)
    return raw.select(
        F.xxhash64(F.input_file_name(), F.col("value"), F.monotonically_increasing_id()).alias("line_id"),
        F.current_timestamp().alias("arrival_time"),
        F.col("value").alias("line"),
    )


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A TCP text feed (Spark's development socket source) as ``line_id, arrival_time, line``.

    The socket source keeps no offsets and cannot replay, so it suits
    development only; production feeds land as files (``line_stream``).
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return raw.select(
        F.xxhash64(F.current_timestamp(), F.col("value"), F.monotonically_increasing_id()).alias("line_id"),
        F.current_timestamp().alias("arrival_time"),
        F.col("value").alias("line"),
    )


HOURLY_KEYS = ("name", "hour_start")
LATEST_KEYS = ("moid", "name", "cpu")


def hourly_partials(decoded: DataFrame) -> DataFrame:
    """Per name and UTC hour of event time: what is needed to merge statistics of several micro-batches."""
    timed = decoded.where(F.col("reason").isNull() & F.col("event_time").isNotNull())
    hour = F.timestamp_seconds(hour_floor(F.unix_seconds("event_time")))
    return timed.groupBy("name", hour.alias("hour_start")).agg(
        F.min("usage_average").alias("min_value"), F.max("usage_average").alias("max_value"),
        F.sum("usage_average").alias("total"), F.count(F.lit(1)).alias("records"))


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """The hourly rollup as of the last micro-batch: minimum, maximum, mean and count."""
    merged = spark.read.parquet(path).groupBy(*HOURLY_KEYS).agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"), F.sum("records").alias("records"))
    return merged.select(*HOURLY_KEYS, "min_value", "max_value",
                         windows.mean_within(F.col("total") / F.col("records"), "min_value", "max_value").alias("avg_value"),
                         "records")


def hourly_rollup_job(raw: DataFrame, out_root: str, available_now: bool = False,
                      interval: str | None = None) -> StreamingQuery:
    """Keep an hourly rollup of the stream up to date: each micro-batch adds its partial statistics."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = land(batch, lambda raw: records.decode_stream(raw).drop("tags", "data"), batch_id, f"{out_root}/landed",
                      records.RECORD_KEY, span_of(batch))
        versioned.write_version(hourly_partials(landed), f"{out_root}/hourly", batch_id)

    writer = raw.writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/hourly").foreachBatch(handle)
    return _trigger(writer, available_now, interval).start()


def archive_layout(accepted: DataFrame) -> DataFrame:
    """Accepted records in the history table's flat layout, partitioned by UTC arrival hour."""
    arrival = F.unix_seconds("arrival_time")
    date = F.date_from_unix_date(F.floor(arrival / 86400).cast("int"))
    return accepted.select(
        "shard_id", "seq", "name",
        F.floor(F.unix_micros("event_time") / 1_000_000).try_cast("int").alias("timestamp"),
        "usage_average",
        *[records.tag(t).alias(t) for t in TAG_NAMES],
        F.date_format(date, "yyyy").alias("year"),
        F.date_format(date, "MM").alias("month"),
        F.date_format(date, "dd").alias("day"),
        F.lpad((F.pmod(arrival, F.lit(86400)) / 3600).cast("int").cast("string"), 2, "0").alias("hour"),
    )


def archive_job(raw: DataFrame, out_root: str, available_now: bool = False,
                interval: str | None = None) -> dict[str, StreamingQuery]:
    """Land accepted records as Parquet partitioned by arrival hour; quarantine the rest.

    Below each hour, every micro-batch has a folder of its own, which a replay
    replaces, so a restart writes no record twice.  Event times that the
    table's integer seconds can't hold are null.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        span = span_of(batch)
        landed = land(batch, records.decode_stream, batch_id, f"{out_root}/landed", records.RECORD_KEY, span)
        rejects = landed.where(F.col("reason").isNotNull()).select(*records.RECORD_KEY, "arrival_time", "data", "reason")
        versioned.write_version(rejects, f"{out_root}/rejects", batch_id)
        archived = archive_layout(landed.where(F.col("reason").isNull())).withColumn(BATCH, F.lit(batch_id))
        together(archived, [*PARTITION_COLUMNS, "shard_id"], rows=span.total).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS, BATCH).parquet(f"{out_root}/archive")

    writer = raw.writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/archive").foreachBatch(handle)
    return {"archive": _trigger(writer, available_now, interval).start()}


def latest_usage_job(raw: DataFrame, out_root: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep a table of the latest usage of every host, metric and CPU instance up to date.

    Streaming state holds one record for each of them, so it grows with the
    fleet, not with the stream.  There is no watermark: a record counts however
    late it comes, and a copy or an older record changes nothing.
    """
    decoded = decode_metrics(raw.select(*records.RECORD_KEY, "partition_key", "arrival_time", "data"), "data")
    newest = F.max(F.struct("event_time", "arrival_time", "shard_id", "seq", "usage_average")).alias("newest")
    latest = decoded.where("reason IS NULL AND event_time IS NOT NULL").groupBy(
        F.col("partition_key").alias("moid"), "name", records.tag("cpu").alias("cpu")).agg(newest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*LATEST_KEYS, "newest.usage_average", "newest.event_time", "newest.arrival_time")
        versioned.write_version(changed, f"{out_root}/latest", batch_id)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", f"{out_root}/_checkpoints/latest").foreachBatch(handle)
    return _trigger(writer, available_now, interval).start()


def landing_job(raw: DataFrame, out_root: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Land the raw records of the stream, each once, under ``out_root/landed``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land(batch, lambda raw: raw, batch_id, f"{out_root}/landed", records.RECORD_KEY, span_of(batch))

    writer = raw.writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/landing").foreachBatch(handle)
    return _trigger(writer, available_now, interval).start()


def heartbeat(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """One row per tick with no shard, no name and no value; it keeps the wall-clock watermark moving."""
    return spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load().select(
        F.lit(None).cast("string").alias("shard_id"), F.col("value").alias("seq"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("usage_average"))


def wall_clock_window_job(raw: DataFrame, index_options: dict[str, str], checkpoint: str, window_seconds: int = 5,
                          interval: str = "1 second") -> StreamingQuery:
    """The live job on the wall clock: windows cut by processing time, closed by a heartbeat.

    Each record is stamped with the time its micro-batch runs.  A heartbeat
    stream is unioned in so the watermark keeps moving when input stops; its
    rows have no value, so their windows never reach two records and emit
    nothing.  Windows go to the index once (append mode), as soon as they close.
    The one watermark is the processing time itself, so copies of a record are
    removed when they arrive in the same micro-batch; a copy delivered later
    counts as a new delivery.
    """
    spark = raw.sparkSession
    decoded = records.decode_stream(raw).where(F.col("reason").isNull())
    samples = decoded.select("shard_id", "seq", "name", "usage_average")
    ticks = (samples.unionByName(heartbeat(spark)).withColumn("processed_at", F.current_timestamp())
             .withWatermark("processed_at", "0 seconds").dropDuplicatesWithinWatermark(["shard_id", "seq"]))
    grouped = (ticks.groupBy("name", windows.window_column("processed_at", window_seconds).alias("window"))
               .agg(F.count("usage_average").alias("records"), F.max("usage_average").alias("maxCPU"),
                    F.min("usage_average").alias("minCPU"), F.avg("usage_average").alias("avgCPU")))
    docs = grouped.where(F.col("records") >= 2).select(
        F.unix_millis(F.col("window.end")).alias("timestamp"), "name", "maxCPU", "minCPU", "avgCPU", "records")
    identified = documents.window_document_ids(docs, window_seconds)
    fields = ("timestamp", "name", "maxCPU", "minCPU", "avgCPU", "window_seconds", "records")
    return stream_actions(documents.index_actions(identified, fields), index_options, checkpoint, interval)


def run_until_idle(queries: dict[str, StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish, however long their backlog is; raise their error if they fail."""
    for query in queries.values() if isinstance(queries, dict) else [queries]:
        query.awaitTermination()
