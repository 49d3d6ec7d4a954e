"""The event-time mode of the live job: windows on the record's own time, late records dropped.

A record is late when its window had ended by the largest event time of the
records before it, in the order of arrival.  Spark's watermark moves only
between micro-batches and follows the order in which files are read, so this
job keeps the largest event time of each arrival hour instead.  A micro-batch
judges the hours it brings records of, and later hours only if it changes the
largest event time before them.  Results are therefore the same for any order
of files and any cut into micro-batches, and the last window needs no later
record to be emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstat.operators import documents, records, watermark, windows
from rollstat.sinks import versioned
from rollstat.sinks.files import together
from rollstat.sinks.index import write_actions
from rollstat.streaming.jobs import _trigger, write_documents
from rollstat.streaming.landing import BATCH, HOUR, hour_of, land, read_hours, span_of, write_hours

EVENT_HOUR = "event_hour"
# One row per judged arrival hour and micro-batch: its largest event time, the
# event hours of its windows and its number of late records.
JUDGED = f"{HOUR} bigint, peak bigint, event_hours array<bigint>, late bigint"


def carried(peaks: dict[int, int | None]) -> dict[int, int | None]:
    """For each hour, the largest event time of all hours before it."""
    before, highest = {}, None
    for hour in sorted(peaks):
        before[hour] = highest
        if peaks[hour] is not None and (highest is None or peaks[hour] > highest):
            highest = peaks[hour]
    return before


def hours_to_judge(known: dict[int, int | None], new: dict[int, int | None]) -> dict[int, int | None]:
    """The hours whose lateness may have changed, with the largest event time before each."""
    both = {hour: max((peak for peak in (known.get(hour), new.get(hour)) if peak is not None), default=None)
            for hour in known.keys() | new.keys()}
    old, now = carried(known), carried(both)
    return {hour: now[hour] for hour in both if hour in new or old[hour] != now[hour]}


def _judged(spark: SparkSession, out_root: str, before: int | None = None) -> DataFrame:
    """What is known of each arrival hour, from its newest judgement before micro-batch ``before``."""
    rows = spark.read.schema(f"{JUDGED}, {BATCH} bigint").parquet(f"{out_root}/judged")
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    return rows.groupBy(HOUR).agg(F.max("peak").alias("peak"), F.max(BATCH).alias(BATCH),
                                  F.max_by("event_hours", BATCH).alias("event_hours"), F.max_by("late", BATCH).alias("late"))


def _valid(parts: DataFrame, judged: DataFrame) -> DataFrame:
    """The parts written by the newest judgement of their arrival hour."""
    return parts.join(judged.select(HOUR, BATCH), [HOUR, BATCH], "left_semi")


def event_time_window_job(raw: DataFrame, out_root: str, window_seconds: int = 5, index_options: dict[str, str] | None = None,
                          available_now: bool = False, interval: str | None = None) -> dict[str, StreamingQuery]:
    """Window statistics on event time; ``raw`` is a stream of ``shard_id, seq, arrival_time, data``.

    Records without an event time go to the quarantine ``rejects`` as
    ``missing_time``, late ones to ``late``.  A window that loses its records to
    lateness, because files came out of order, is deleted from the index.
    """
    def decode(rows: DataFrame) -> DataFrame:
        return records.with_time_reason(records.decode_stream(rows))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, span = batch.sparkSession, span_of(batch)
        landed = land(batch, decode, batch_id, f"{out_root}/landed", records.RECORD_KEY, span)
        rejects = landed.where(F.col("reason").isNotNull()).select(*records.RECORD_KEY, "arrival_time", "data", "reason")
        versioned.write_version(rejects, f"{out_root}/rejects", batch_id)

        earlier = {row[HOUR]: row for row in _judged(spark, out_root, batch_id).collect()} if batch_id else {}
        peaks = landed.where(F.col("reason").isNull()).groupBy(HOUR).agg(F.max(F.unix_micros("event_time")).alias("peak"))
        new = {row[HOUR]: row.peak for row in peaks.collect()}
        hours = hours_to_judge({hour: row.peak for hour, row in earlier.items()}, new)
        timed = read_hours(spark, f"{out_root}/landed", decode(batch), list(hours)).where(
            F.col("reason").isNull() & (F.col(BATCH) <= batch_id)).select(
            *records.RECORD_KEY, "arrival_time", "name", "event_time", "usage_average", HOUR)
        before = F.broadcast(spark.createDataFrame(list(hours.items()), f"{HOUR} bigint, before bigint"))
        marked = watermark.flag_late(watermark.with_watermark(timed).join(before, HOUR).withColumn(
            "watermark_us", F.greatest("watermark_us", "before")), window_seconds)

        late = watermark.late_report(marked, (HOUR,))
        write_hours(together(late, [HOUR]), f"{out_root}/late", batch_id)
        partials = windows.window_partials(marked.where(~F.col("late")), "event_time", window_seconds, ("name", HOUR))
        start = F.timestamp_millis(F.col("timestamp") - 1000 * window_seconds)
        write_hours(together(partials.withColumn(EVENT_HOUR, hour_of(start)), [EVENT_HOUR]), f"{out_root}/windows", batch_id, EVENT_HOUR)

        written = spark.read.schema(f"{EVENT_HOUR} bigint, {HOUR} bigint, {BATCH} bigint").parquet(f"{out_root}/windows")
        event_hours = {row[0]: row[1] for row in written.where(F.col(BATCH) == batch_id).groupBy(HOUR).agg(
            F.collect_set(EVENT_HOUR)).collect()}
        dropped = {row[0]: row[1] for row in late.groupBy(HOUR).count().collect()}
        versioned.write_version(spark.createDataFrame(
            [(hour, new.get(hour), event_hours.get(hour, []), dropped.get(hour, 0)) for hour in hours], JUDGED),
            f"{out_root}/judged", batch_id)

        if index_options is not None:
            touched = {hour for found in event_hours.values() for hour in found}
            touched |= {hour for arrival in hours if arrival in earlier for hour in earlier[arrival].event_hours}
            parts = read_hours(spark, f"{out_root}/windows", partials, list(touched), EVENT_HOUR).where(F.col(BATCH) <= batch_id)
            docs = windows.merged_windows(_valid(parts, _judged(spark, out_root, batch_id + 1)))
            write_documents(docs, ("name",), window_seconds, index_options)
            gone = parts.select("timestamp", "name").distinct().join(docs, ["timestamp", "name"], "left_anti")
            if batch_id:
                write_actions(documents.delete_actions(documents.window_document_ids(gone, window_seconds)), index_options)

    writer = raw.writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/event_time").foreachBatch(handle)
    return {"documents": _trigger(writer, available_now, interval).start()}


def read_event_time_documents(spark: SparkSession, out_root: str) -> DataFrame:
    """The documents of the event-time mode as of its last micro-batch."""
    parts = spark.read.parquet(f"{out_root}/windows")
    return windows.merged_windows(_valid(parts, _judged(spark, out_root))).drop("records")


def read_late_records(spark: SparkSession, out_root: str) -> DataFrame:
    """The records dropped as late, as of the last micro-batch."""
    return _valid(spark.read.parquet(f"{out_root}/late"), _judged(spark, out_root)).drop(HOUR, BATCH)


def late_count(spark: SparkSession, out_root: str) -> int:
    """How many records the event-time mode has dropped as late so far."""
    return _judged(spark, out_root).agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]
