"""Exact per-record event-time watermark and late-record detection.

The event-time mode takes records in a fixed order (arrival time, then shard,
then sequence).  A record's watermark is the largest event time of any record
earlier in that order; the record is late when the end of its tumbling window
is at or below that watermark (zero allowed delay).

A running maximum over a global order would put every record in one task.
Instead the records are range-partitioned on the order key into balanced
slices (the key is unique per record, so even a hot second of arrivals is
split), each slice's maximum is computed, and an exclusive prefix maximum over
the few slice maxima is joined back.  Inside a slice, whose rows are sorted
in place after the range shuffle, a vectorized running maximum finishes the
job without a second shuffle.  The slice table has one row per slice, so its
broadcast size is bounded by the slice count chosen here.

Range bounds come from a sample, and a sample of shuffled input can differ
between two evaluations, so the sliced records are written once with a
reliable checkpoint and both uses read the same slices.  The checkpoint also
cuts the lineage, so a lost executor does not recompute the upstream decode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollstat.session import checkpoint_root

DEFAULT_ORDER = ("arrival_time", "shard_id", "seq")


def _slice_count(df: DataFrame, slices: int | None) -> int:
    if slices:
        return int(slices)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _earlier_max_in_partition(batches):
    """Per row of a sorted partition: the largest ``_t`` of the rows before it (null for the first)."""
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    slice_id = TaskContext.get().partitionId()
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        t = pdf["_t"].to_numpy(dtype="int64")
        running = np.maximum.accumulate(t if best is None else np.maximum(t, best))
        before = pd.array(np.empty(len(t), dtype="int64"), dtype="Int64")
        before[1:] = running[:-1]
        before[0] = pd.NA if best is None else best
        best = int(running[-1])
        yield pdf.assign(_within=before, _slice=slice_id)


def with_watermark(records: DataFrame, time_col: str = "event_time",
                   order: Sequence[str] = DEFAULT_ORDER, slices: int | None = None) -> DataFrame:
    """Add ``watermark_us``: largest ``time_col`` (epoch micros) of all records earlier in ``order``.

    The range partitions are the slices: each is sorted and scanned once with
    a vectorized running maximum (carried across Arrow batches), so the
    records cross a single shuffle, the range partitioning itself.
    """
    from pyspark.sql import types as T

    from rollstat.session import ship_package
    spark = records.sparkSession
    n = _slice_count(records, slices)
    checkpoint_root(spark)
    ship_package(spark)
    timed = records.withColumn("_t", F.unix_micros(time_col))
    out = T.StructType(list(timed.schema.fields) + [T.StructField("_within", T.LongType()),
                                                    T.StructField("_slice", T.IntegerType())])
    ranged = (timed.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .mapInPandas(_earlier_max_in_partition, out)
              .checkpoint(eager=True))
    slice_max = ranged.groupBy("_slice").agg(F.max("_t").alias("_slice_max"))
    earlier_slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.select("_slice", F.max("_slice_max").over(earlier_slices).alias("_before"))
    joined = ranged.join(F.broadcast(prefix), "_slice")
    return (joined.withColumn("watermark_us", F.greatest(F.col("_before"), F.col("_within")))
            .drop("_slice", "_before", "_t", "_within"))


def flag_late(marked: DataFrame, seconds: int, time_col: str = "event_time") -> DataFrame:
    """Add ``window_end_us`` and ``late`` to records with their ``watermark_us``."""
    size = int(seconds) * 1_000_000
    window_end = (F.floor(F.unix_micros(time_col) / size) + 1) * size
    return (marked.withColumn("window_end_us", window_end.cast("bigint"))
            .withColumn("late", F.coalesce(F.col("window_end_us") <= F.col("watermark_us"), F.lit(False))))


def mark_late(records: DataFrame, seconds: int, time_col: str = "event_time",
              order: Sequence[str] = DEFAULT_ORDER, slices: int | None = None) -> DataFrame:
    """Add ``window_end_us``, ``watermark_us`` and ``late`` to records with an event time."""
    return flag_late(with_watermark(records, time_col, order, slices), seconds, time_col)


def late_report(marked: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Late records with their window end and the watermark that closed it, both in epoch ms, and ``others``."""
    return marked.where("late").select(
        "shard_id", "seq", "name", "event_time", "arrival_time",
        F.floor(F.col("window_end_us") / 1000).cast("bigint").alias("window_end"),
        F.floor(F.col("watermark_us") / 1000).cast("bigint").alias("watermark"),
        *others,
    )
