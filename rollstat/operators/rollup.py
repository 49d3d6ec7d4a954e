"""Hourly rollup of the history table.

The history rows are flattened (the 15-column mapping), bucketed into the UTC
hour of their event time, and aggregated per name (plus optional tag keys) and
hour.  NaN and null measurements are ignored; groups of one row are kept.
The string form formats each statistic with two decimals as a last step, so
the numeric form stays available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstat.functions.timefmt import calendar_parts, hour_floor, hour_label, two_decimals
from rollstat.operators.windows import mean_within
from rollstat.schemas import TAG_NAMES

PARTITION_COLUMNS = ("year", "month", "day", "hour")


def flatten_history(history: DataFrame) -> DataFrame:
    """Map the nested history rows to the flat 15-column layout.

    ``fields.usage_average`` becomes ``usage_average``, each tag its own column,
    and ``name``, ``timestamp`` and the landing strings are kept as they are.  A
    null struct gives nulls in its columns.
    """
    return history.select(
        F.col("fields.usage_average").alias("usage_average"),
        F.col("name"),
        *[F.col(f"tags.{t}").alias(t) for t in TAG_NAMES],
        F.col("timestamp"),
        *[F.col(p) for p in PARTITION_COLUMNS],
    )


def usable_rows(flat: DataFrame) -> DataFrame:
    """Rows that can be placed in a group: non-null name and timestamp."""
    return flat.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())


def hourly_stats(flat: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """Numeric hourly statistics per ``keys`` and UTC hour.

    Columns: keys, ``hour_epoch`` (BIGINT), ``min_value``, ``max_value``,
    ``avg_value`` (NaN and null ignored; null when no value is left), ``sum_value``,
    ``samples`` (values used) and ``row_count`` (rows in the group).
    """
    value = F.col("usage_average")
    clean = F.when(~F.isnan(value), value)
    rows = usable_rows(flat).select(*keys, hour_floor(F.col("timestamp")).alias("hour_epoch"),
                                    clean.alias("_value"))
    return rows.groupBy(*keys, "hour_epoch").agg(
        F.min("_value").alias("min_value"),
        F.max("_value").alias("max_value"),
        F.avg("_value").alias("avg_value"),
        F.sum("_value").alias("sum_value"),
        F.count("_value").alias("samples"),
        F.count(F.lit(1)).alias("row_count"),
    ).withColumn("avg_value", mean_within(F.col("avg_value"), "min_value", "max_value"))


def numeric_rollup(stats: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """Numeric rollup rows: keys, hour_start, min/max/avg values, samples, row_count."""
    return stats.select(*keys, F.timestamp_seconds("hour_epoch").alias("hour_start"),
                        "min_value", "max_value", "avg_value", "samples", "row_count")


def formatted_rollup(stats: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """String rollup rows: keys, timestamp label, min, max, avg strings and integer year/month/day/hour."""
    hour = F.col("hour_epoch")
    return stats.select(
        *keys,
        hour_label(hour).alias("timestamp"),
        two_decimals(F.col("min_value")).alias("min"),
        two_decimals(F.col("max_value")).alias("max"),
        two_decimals(F.col("avg_value")).alias("avg"),
        *[c.alias(n) for n, c in calendar_parts(hour).items()],
    )


def hourly_rollup(history: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """The batch job's rollup of a history DataFrame, in string form."""
    return formatted_rollup(hourly_stats(flatten_history(history), keys), keys)
