"""The live and socket jobs' results computed over the stored stream tables.

The streaming queries in ``rollstat.streaming`` run the same transforms on
micro-batches; these functions compute the final result of a whole stream in
one batch plan (every window closed), which is what a replay or a backfill
needs and what the streaming output converges to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstat.functions.encode import conform_to_mapping, encode_documents
from rollstat.operators import counters, custom, records, watermark, windows
from rollstat.session import work_path
from rollstat.sinks.files import append_quarantine
from rollstat.sources import tables

STREAM_REJECT_SCHEMA = T.StructType([
    T.StructField("shard_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()), T.StructField("data", T.StringType()),
    T.StructField("reason", T.StringType())])
LINE_REJECT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("arrival_time", T.TimestampType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])

LIVE_WINDOW_SECONDS = 5
SOCKET_WINDOW_SECONDS = 10
DOCUMENT_FIELDS = ("timestamp", "name", "maxCPU", "minCPU", "avgCPU")
ARRIVAL_ORDER = ("arrival_time", "shard_id", "seq")


def live_documents(raw: DataFrame, seconds: int = LIVE_WINDOW_SECONDS, keys=("name",)) -> DataFrame:
    """Window documents of the live job from raw stream rows (processing time = arrival_time)."""
    columns = ("name", "usage_average", *(["tags"] if "clustername" in keys else []))
    accepted = records.accepted_stream_records(raw, columns)
    if "clustername" in keys:
        accepted = accepted.withColumn("clustername", records.tag("clustername"))
    return windows.window_stats(accepted, "arrival_time", seconds, keys)


def socket_documents(lines: DataFrame, seconds: int = SOCKET_WINDOW_SECONDS) -> DataFrame:
    """Window documents of the socket job from raw feed lines."""
    return windows.window_stats(records.accepted_lines(lines), "arrival_time", seconds)


def json_decode_typed(spark: SparkSession, warehouse: str) -> DataFrame:
    """One typed sample per distinct accepted stream record."""
    return records.accepted_stream_records(tables.stream_records(spark, warehouse)).select(
        "shard_id", "seq", "arrival_time", "name", "event_time", "usage_average", "tags")


def stream_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct rejected stream records with the first reason, written to a quarantine table and read back."""
    path = work_path(spark, "stream_quarantine", fresh=True)
    append_quarantine(records.rejected_stream_records(tables.stream_records(spark, warehouse)), path)
    return spark.read.schema(STREAM_REJECT_SCHEMA).parquet(path).select(*STREAM_REJECT_SCHEMA.fieldNames())


def socket_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected feed lines with the first reason, written to a quarantine table and read back."""
    path = work_path(spark, "socket_quarantine", fresh=True)
    append_quarantine(records.rejected_lines(tables.socket_lines(spark, warehouse)), path)
    return spark.read.schema(LINE_REJECT_SCHEMA).parquet(path).select(*LINE_REJECT_SCHEMA.fieldNames())


def stream_window_stats_5s(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per name and 5-second processing-time window: max, min and mean usage of windows with 2+ records."""
    return live_documents(tables.stream_records(spark, warehouse))


def stream_window_stats_by_cluster(spark: SparkSession, warehouse: str) -> DataFrame:
    """The live 5-second statistics with the cluster tag in the key."""
    accepted = records.accepted_stream_records(tables.stream_records(spark, warehouse),
                                               ("name", "usage_average", "tags"))
    accepted = accepted.select(*accepted.columns, records.tag("clustername").alias("clustername")).drop("tags")
    return windows.window_stats(accepted, "arrival_time", LIVE_WINDOW_SECONDS, ("name", "clustername")) \
        .select("timestamp", "name", "clustername", "maxCPU", "minCPU", "avgCPU")


def socket_window_stats_10s(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per name and 10-second processing-time window of the line feed."""
    return socket_documents(tables.socket_lines(spark, warehouse))


def window_first_value(spark: SparkSession, warehouse: str) -> DataFrame:
    """The usage value of each emitted window's first record (by arrival, shard, sequence)."""
    accepted = records.accepted_stream_records(tables.stream_records(spark, warehouse), ("name", "usage_average"))
    return windows.first_value_stats(accepted, "arrival_time", LIVE_WINDOW_SECONDS, ARRIVAL_ORDER)


def index_conform(spark: SparkSession, warehouse: str) -> DataFrame:
    """Live documents as the index mapping stores them: whole-number statistics, date-typed end.

    The index is created with the mapping derived from these columns (name a
    keyword, the statistics ``long``, the end a ``date``) before use.
    """
    from rollstat.sinks.index import create_index, mapping_for
    conformed = conform_to_mapping(stream_window_stats_5s(spark, warehouse))
    root = work_path(spark, "conformed_index", fresh=True)
    create_index({"transport": "folder", "path": root, "index": "metrics"}, mapping_for(conformed.schema))
    return conformed


def json_encode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Wire JSON of each live document, field names unchanged."""
    return encode_documents(stream_window_stats_5s(spark, warehouse), DOCUMENT_FIELDS)


def json_encode_snake(spark: SparkSession, warehouse: str) -> DataFrame:
    """Snake-case JSON of each live document (``maxCPU`` -> ``max_c_p_u``)."""
    return encode_documents(stream_window_stats_5s(spark, warehouse), DOCUMENT_FIELDS, snake=True)


def ingest_counters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Counters of the live job over the whole stream."""
    decoded = records.decode_stream(tables.stream_records(spark, warehouse))
    return counters.ingest_counters(decoded, LIVE_WINDOW_SECONDS)


def event_time_records(raw: DataFrame, seconds: int = LIVE_WINDOW_SECONDS) -> DataFrame:
    """Accepted records with an event time, marked late or not by the per-record watermark."""
    timed = records.accepted_stream_records(raw, ("name", "event_time", "usage_average")) \
        .where(F.col("event_time").isNotNull())
    return watermark.mark_late(timed, seconds)


def event_time_window_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """5-second event-time windows with an ascending watermark; late records are dropped."""
    marked = event_time_records(tables.stream_records(spark, warehouse))
    return windows.window_stats(marked.where(~F.col("late")), "event_time", LIVE_WINDOW_SECONDS)


def late_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Records the event-time mode drops because their window had already closed."""
    return watermark.late_report(event_time_records(tables.stream_records(spark, warehouse)))


# A whole-window function in two steps: per sub-group partial sums, then the
# window's statistics, spread and first value from the partials.
WINDOW_SUMMARY_PARTIAL = ("n long, total double, squares double, low double, high double, "
                          "first_at timestamp, first_shard string, first_seq long, first_value double")
WINDOW_SUMMARY = ("timestamp long, name string, records long, maxCPU double, minCPU double, avgCPU double, "
                  "stddevCPU double, first_value double")


def window_summary_partial(group: dict, rows: pd.DataFrame) -> dict | None:
    if rows.empty:
        return None
    v = rows["usage_average"].to_numpy(dtype="float64")
    at = rows["arrival_time"].to_numpy()
    i = int(np.lexsort((rows["seq"].to_numpy(), rows["shard_id"].to_numpy(), at))[0])
    return {"n": int(v.size), "total": float(v.sum()), "squares": float((v * v).sum()),
            "low": float(v.min()), "high": float(v.max()), "first_at": rows["arrival_time"].iloc[i],
            "first_shard": rows["shard_id"].iloc[i], "first_seq": int(rows["seq"].iloc[i]),
            "first_value": float(v[i])}


def window_summary(group: dict, parts: pd.DataFrame) -> dict | None:
    """Emit one row for windows of two or more records: the statistics, spread and first value."""
    n = int(parts["n"].sum())
    if n < 2:
        return None
    mean = float(parts["total"].sum()) / n
    variance = max(float(parts["squares"].sum()) / n - mean * mean, 0.0) * n / (n - 1)
    i = int(np.lexsort((parts["first_seq"].to_numpy(), parts["first_shard"].to_numpy(),
                        parts["first_at"].to_numpy()))[0])
    return {"timestamp": int(group["window_end"]), "name": group["name"], "records": n,
            "maxCPU": float(parts["high"].max()), "minCPU": float(parts["low"].min()), "avgCPU": mean,
            "stddevCPU": float(np.sqrt(variance)), "first_value": float(parts["first_value"].iloc[i])}


def window_summary_partial_frames(frame: pd.DataFrame) -> pd.DataFrame:
    """``window_summary_partial`` over a frame of many whole (window, salt) groups at once."""
    keys = ["name", "window_end", "_salt"]
    v = frame["usage_average"]
    stats = frame.assign(_sq=v * v).groupby(keys, sort=False, dropna=False).agg(
        n=("usage_average", "size"), total=("usage_average", "sum"), squares=("_sq", "sum"),
        low=("usage_average", "min"), high=("usage_average", "max"))
    first = (frame.sort_values(["arrival_time", "shard_id", "seq"], kind="mergesort")
             .groupby(keys, sort=False, dropna=False).head(1).set_index(keys))
    stats["first_at"] = first["arrival_time"]
    stats["first_shard"] = first["shard_id"]
    stats["first_seq"] = first["seq"]
    stats["first_value"] = first["usage_average"]
    return stats.reset_index()


def window_summary_frames(parts: pd.DataFrame) -> pd.DataFrame:
    """``window_summary`` over a frame of many windows' partial rows at once."""
    keys = ["name", "window_end"]
    sums = parts.groupby(keys, sort=False, dropna=False).agg(
        records=("n", "sum"), total=("total", "sum"), squares=("squares", "sum"),
        minCPU=("low", "min"), maxCPU=("high", "max"))
    first = (parts.sort_values(["first_at", "first_shard", "first_seq"], kind="mergesort")
             .groupby(keys, sort=False, dropna=False).head(1).set_index(keys))
    sums["first_value"] = first["first_value"]
    sums = sums[sums["records"] >= 2].reset_index()
    n = sums["records"].astype("float64")
    mean = sums["total"] / n
    variance = ((sums["squares"] / n - mean * mean).clip(lower=0.0) * n / (n - 1))
    return pd.DataFrame({"timestamp": sums["window_end"].astype("int64"), "name": sums["name"],
                         "records": sums["records"].astype("int64"), "maxCPU": sums["maxCPU"],
                         "minCPU": sums["minCPU"], "avgCPU": mean, "stddevCPU": np.sqrt(variance),
                         "first_value": sums["first_value"]})


def window_custom_agg(spark: SparkSession, warehouse: str) -> DataFrame:
    """A whole-window function per name and 5-second window: statistics, spread and first value.

    The function runs vectorized over frames of whole windows, in two salted
    steps, so a hot window is reduced in parts before its parts meet.
    """
    accepted = records.accepted_stream_records(tables.stream_records(spark, warehouse), ("name", "usage_average"))
    return custom.window_apply(accepted, window_summary_frames, WINDOW_SUMMARY, "arrival_time", LIVE_WINDOW_SECONDS,
                               partial=window_summary_partial_frames, partial_schema=WINDOW_SUMMARY_PARTIAL,
                               salt_col="seq", vectorized=True)


# Upper bounds (seconds, exclusive) of the arrival-lag buckets, in increasing order:
# early arrivals, then 1 s, 2 s, 4 s, 5 s, 10 s, 30 s, 1 min, 5 min, 1 h, 6 h; the last bucket is open.
LAG_BUCKET_BOUNDS = (0, 1, 2, 4, 5, 10, 30, 60, 300, 3600, 21600)


def lag_bucket(lag_seconds) -> "F.Column":
    """Index of the bucket holding ``lag_seconds`` (0 = before arrival, len(bounds) = open-ended)."""
    expr = F.lit(len(LAG_BUCKET_BOUNDS))
    for i, bound in reversed(list(enumerate(LAG_BUCKET_BOUNDS))):
        expr = F.when(lag_seconds < F.lit(bound), F.lit(i)).otherwise(expr)
    return expr


def arrival_lag_histogram(spark: SparkSession, warehouse: str) -> DataFrame:
    """How far event time trails arrival, per metric name, in fixed buckets.

    One row per name and non-empty bucket of ``arrival_time - event_time``
    (accepted records with an event time): the bucket's bounds in seconds,
    its record count, and the share of the name's records at or below the
    bucket's upper bound.  The cumulative share at a bound is the fraction of
    records an event-time watermark with that delay would keep.
    """
    timed = records.accepted_stream_records(tables.stream_records(spark, warehouse), ("name", "event_time")) \
        .where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1_000_000
    counts = timed.groupBy("name", lag_bucket(lag).alias("bucket")).agg(F.count(F.lit(1)).alias("records"))
    bounds = F.array(*[F.lit(float(b)) for b in LAG_BUCKET_BOUNDS])
    per_name = Window.partitionBy("name")
    running = per_name.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        "name",
        F.when(F.col("bucket") > 0, F.element_at(bounds, F.col("bucket"))).alias("lag_from_seconds"),
        F.when(F.col("bucket") < len(LAG_BUCKET_BOUNDS), F.element_at(bounds, F.col("bucket") + 1))
         .alias("lag_below_seconds"),
        "records",
        (F.sum("records").over(running) / F.sum("records").over(per_name)).alias("cumulative_share"),
    )
