"""Cleaning and capacity reports on the history table's samples."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstat.functions.timefmt import landing_hour
from rollstat.operators.rollup import PARTITION_COLUMNS, flatten_history, hourly_stats
from rollstat.schemas import TAG_NAMES
from rollstat.sinks.files import task_count

SAMPLE = ("name", "timestamp", "usage_average", *TAG_NAMES)
SECONDS_A_DAY = 86_400


def in_history_layout(flat: DataFrame) -> DataFrame:
    """Flat samples with their value and tags nested, as the history table holds them."""
    return flat.select("name", "timestamp", F.struct("usage_average").alias("fields"), F.struct(*TAG_NAMES).alias("tags"),
                       *PARTITION_COLUMNS)


def distinct_samples(history: DataFrame, rows: int = 0, by_time: bool = False) -> DataFrame:
    """One row per sample in the history table's own layout, with the number of its ``copies``.

    Copies agree in name, time, value and tags.  The sample keeps the earliest
    landing hour of its copies.  ``rows`` bounds the number of rows, for ``task_count``.

    Copies meet before they are compared: few rows of a scan are copies, so
    comparing them there first would only sort the whole table once more.
    With ``by_time``, each task gets a stretch of time, at the price of a look
    at the table beforehand.
    """
    flat, tasks = flatten_history(history), task_count(history.sparkSession, rows)
    meet = flat.repartitionByRange if by_time else flat.repartition
    flat = meet(tasks, "timestamp", "name", *TAG_NAMES)
    landing = F.struct(landing_hour(*(F.col(p) for p in PARTITION_COLUMNS)).alias("at"), *PARTITION_COLUMNS)
    samples = flat.groupBy(*SAMPLE).agg(F.min(landing).alias("landing"), F.count("*").alias("copies"))
    return samples.select("name", "timestamp", F.struct("usage_average").alias("fields"),
                          F.struct(*TAG_NAMES).alias("tags"), "copies", *(f"landing.{p}" for p in PARTITION_COLUMNS))


def missing_samples(samples: DataFrame, history: DataFrame) -> DataFrame:
    """The ``samples`` of which ``history`` has no copy; both in the history table's layout, each sample once."""
    columns = ["name", "timestamp", "fields.usage_average", *(f"tags.{tag}" for tag in TAG_NAMES)]
    new, known = samples.alias("new"), history.alias("known")
    same = functools.reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in columns])
    return new.join(known, same, "left_anti")


def reporting_gaps(history: DataFrame, longest: int = 900) -> DataFrame:
    """Stretches of more than ``longest`` seconds in which a host sent no sample, also those still open at the end.

    Each day of a host is searched by itself, so that a busy host is no single
    task; the stretches between days come from each day's first and last sample.
    """
    seen = history.select(F.col("tags.esxhostname").alias("esxhostname"), F.col("timestamp").cast("bigint").alias("at")) \
        .where("esxhostname IS NOT NULL AND at IS NOT NULL").distinct() \
        .withColumn("day", F.floor(F.col("at") / SECONDS_A_DAY))
    within = seen.select("esxhostname", F.col("at").alias("last"),
                         F.lead("at").over(Window.partitionBy("esxhostname", "day").orderBy("at")).alias("next")) \
        .where("next IS NOT NULL")
    days = seen.groupBy("esxhostname", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = days.select("esxhostname", "last", F.lead("first").over(Window.partitionBy("esxhostname").orderBy("day")).alias("next"))
    latest = seen.agg(F.max("at").alias("latest"))
    silent = F.coalesce("next", "latest") - F.col("last")
    return within.unionByName(between).join(F.broadcast(latest)).where(silent > longest).select(
        "esxhostname", F.timestamp_seconds("last").alias("last_seen"), F.timestamp_seconds("next").alias("seen_again"),
        silent.alias("silent_seconds"))


def usage_percentiles(history: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact percentiles of usage per name, host and UTC day: each is the least value that reaches its share.

    Equal values are counted first, so only different ones are sorted.
    """
    group = ["name", "esxhostname", "day"]
    values = history.select("name", F.col("tags.esxhostname").alias("esxhostname"),
                            F.date_from_unix_date(F.floor(F.col("timestamp") / SECONDS_A_DAY).cast("int")).alias("day"),
                            F.col("fields.usage_average").alias("value")) \
        .where("name IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("n"))
    rows = Window.partitionBy(*group)
    placed = counts.withColumn("samples", F.sum("n").over(rows)) \
        .withColumn("up_to", F.sum("n").over(rows.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
    return placed.groupBy(*group).agg(
        F.first("samples").alias("samples"),
        *[F.min(F.when(100 * F.col("up_to") >= percent * F.col("samples"), F.col("value"))).alias(f"p{percent}")
          for percent in percents])


def usage_anomalies(history: DataFrame, hours: int = 168, fewest: int = 24, limit: float = 3.0) -> DataFrame:
    """Hours in which a cluster's mean usage lay more than ``limit`` standard deviations from its usual level.

    The usual level comes from the hourly means of the same name and cluster in
    the ``hours`` before, of which there must be ``fewest``.  Hours after a
    stretch of constant usage have no deviation to measure by and are left out.
    """
    usable = flatten_history(history).where("clustername IS NOT NULL AND usage_average IS NOT NULL AND NOT isnan(usage_average)")
    before = Window.partitionBy("name", "clustername").orderBy("hour_epoch").rangeBetween(-3600 * hours, -1)
    means = hourly_stats(usable, ("name", "clustername")).select(
        "name", "clustername", "hour_epoch", "avg_value", F.count("avg_value").over(before).alias("known"),
        F.avg("avg_value").over(before).alias("usual_value"), F.stddev_samp("avg_value").over(before).alias("spread"))
    away = F.col("avg_value") - F.col("usual_value")
    return means.where((F.col("known") >= fewest) & (F.col("spread") > 1e-6 * F.abs("usual_value"))
                       & (F.abs(away) > limit * F.col("spread"))).select(
        "name", "clustername", F.timestamp_seconds("hour_epoch").alias("hour_start"), "avg_value", "usual_value",
        (away / F.col("spread")).alias("deviations"))
