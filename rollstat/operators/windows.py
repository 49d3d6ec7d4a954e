"""Tumbling-window statistics per key, as the live jobs compute them.

Each window is ``[start, end)`` aligned to the epoch and stamped with its end
in epoch milliseconds.  Windows with fewer than ``min_count`` records emit
nothing.  The aggregation is a partial + final hash aggregate, so a hot key is
combined on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("timestamp", "name", "maxCPU", "minCPU", "avgCPU")


def window_column(time_col: str | Column, seconds: int) -> Column:
    """The tumbling window of ``seconds`` containing ``time_col`` (a struct of start and end)."""
    return F.window(time_col, f"{int(seconds)} seconds")


def mean_within(mean: Column, low: str, high: str) -> Column:
    """A mean that rounding has carried past the smallest or largest value is set back to it."""
    return F.greatest(F.least(mean, F.col(high)), F.col(low))


def window_stats(records: DataFrame, time_col: str | Column, seconds: int,
                 keys: Sequence[str] = ("name",), value: str = "usage_average",
                 min_count: int = 2, extra: dict[str, Column] | None = None) -> DataFrame:
    """Maximum, minimum and mean of ``value`` per ``keys`` and tumbling window.

    Output columns: ``timestamp`` (window end, epoch ms), the keys, ``maxCPU``,
    ``minCPU`` and ``avgCPU``, then any ``extra`` aggregates.  The statistics
    keep their ``CPU`` names whatever the metric, as the index documents do.
    """
    extra = extra or {}
    grouped = records.groupBy(*keys, window_column(time_col, seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(value).alias("maxCPU"),
        F.min(value).alias("minCPU"),
        F.avg(value).alias("avgCPU"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    return (grouped.where(F.col("records") >= min_count)
            .select(F.unix_millis(F.col("window.end")).alias("timestamp"), *keys, "maxCPU", "minCPU",
                    mean_within(F.col("avgCPU"), "minCPU", "maxCPU").alias("avgCPU"), *extra.keys()))


def window_partials(records: DataFrame, time_col: str, seconds: int, keys: Sequence[str] = ("name",),
                    value: str = "usage_average") -> DataFrame:
    """What is needed to merge the statistics of a window from several parts: its extremes, sum and count."""
    end = F.unix_millis(window_column(time_col, seconds)["end"]).alias("timestamp")
    return records.groupBy(*keys, end).agg(F.min(value).alias("low"), F.max(value).alias("high"),
                                           F.sum(value).alias("total"), F.count(F.lit(1)).alias("records"))


def merged_windows(partials: DataFrame, keys: Sequence[str] = ("name",), min_count: int = 2,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """``window_stats`` from the partials of all parts, with the number of ``records`` and any ``extra`` aggregates."""
    merged = partials.groupBy("timestamp", *keys).agg(
        F.max("high").alias("maxCPU"), F.min("low").alias("minCPU"), F.sum("total").alias("total"),
        F.sum("records").alias("records"), *[agg.alias(name) for name, agg in (extra or {}).items()])
    mean = mean_within(F.col("total") / F.col("records"), "minCPU", "maxCPU").alias("avgCPU")
    return merged.where(F.col("records") >= min_count).select(
        "timestamp", *keys, "maxCPU", "minCPU", mean, "records", *(extra or {}))


def first_value_stats(records: DataFrame, time_col: str, seconds: int, order: Sequence[str],
                      keys: Sequence[str] = ("name",), value: str = "usage_average",
                      min_count: int = 2) -> DataFrame:
    """The value of each window's first record by ``order`` (``first_value``), for windows of ``min_count``+.

    ``min_by`` over a struct of the order columns is a combinable aggregate, so
    the result does not depend on shuffle order and a hot window is merged
    partially before the exchange.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    return window_stats(records, time_col, seconds, keys, value, min_count,
                        extra={"first_value": F.min_by(F.col(value), ordering)}) \
        .select("timestamp", *keys, "first_value")
