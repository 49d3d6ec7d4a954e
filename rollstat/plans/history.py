"""Batch jobs over the history table: hourly rollups, archive, backfill and landing lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstat import schemas
from rollstat.functions.timefmt import hour_floor, landing_hour
from rollstat.operators import rollup, samples, windows
from rollstat.session import work_path
from rollstat.sinks.files import append_partitioned_parquet, together, write_partitioned_json
from rollstat.sources import tables

FLAT_COLUMNS = tuple(f.name for f in schemas.FLAT_METRIC.fields)
LANDING_DAY = ("year", "month", "day")
ROWS_PER_FILE = 250_000
PARTIALS = ("name string, hour_epoch long, min_value double, max_value double, total double, samples long, row_count long, "
            "landing_day string, event_day long")


def observed_history(spark: SparkSession, warehouse: str) -> tuple[DataFrame, Observation]:
    """The flattened history with an observation counting rows read and rows left out.

    Rows with a null name or timestamp cannot be placed in a group; the
    observation reports how many there were once the job has run.
    """
    obs = Observation("history_input")
    flat = rollup.flatten_history(tables.history(spark, warehouse)).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("name").isNull() | F.col("timestamp").isNull()).alias("rows_left_out"),
    )
    return flat, obs


def run_hourly_rollup(spark: SparkSession, warehouse: str, output: str,
                      keys: Sequence[str] = ("name",)) -> dict[str, int]:
    """The hourly rollup job: read, flatten, aggregate, format and write partitioned JSON.

    A rerun replaces the hour partitions it computes.  Returns the input counters.
    """
    flat, obs = observed_history(spark, warehouse)
    result = rollup.formatted_rollup(rollup.hourly_stats(flat, keys), keys)
    write_partitioned_json(result, output)
    return dict(obs.get)


def read_rollup(spark: SparkSession, path: str, keys: Sequence[str] = ("name",)) -> DataFrame:
    """Read a written rollup back with its declared schema (integer partition columns)."""
    key_fields = [T.StructField(k, T.StringType()) for k in keys]
    schema = T.StructType(key_fields + [f for f in schemas.HOURLY_ROLLUP.fields if f.name != "name"])
    return spark.read.schema(schema).json(path).select(
        *keys, "timestamp", "min", "max", "avg", "year", "month", "day", "hour")


def hourly_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per name and UTC event hour: min, max, avg as two-decimal strings, written and read back."""
    output = work_path(spark, "hourly_rollup", fresh=True)
    run_hourly_rollup(spark, warehouse, output)
    return read_rollup(spark, output)


def hourly_rollup_by_cluster(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hourly rollup with the cluster tag in the key, written and read back."""
    output = work_path(spark, "hourly_rollup_by_cluster", fresh=True)
    run_hourly_rollup(spark, warehouse, output, keys=("name", "clustername"))
    return read_rollup(spark, output, keys=("name", "clustername"))


def hourly_rollup_by_host(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hourly rollup per ESX host, written and read back.

    One host carries a large share of the rows; the partial aggregate folds
    its rows per task before the shuffle, so the hot key costs one row per
    task and hour rather than one per sample.
    """
    output = work_path(spark, "hourly_rollup_by_host", fresh=True)
    run_hourly_rollup(spark, warehouse, output, keys=("name", "esxhostname"))
    return read_rollup(spark, output, keys=("name", "esxhostname"))


def hourly_rollup_numeric(spark: SparkSession, warehouse: str) -> DataFrame:
    """The rollup kept numeric, with sample and row counts."""
    flat = rollup.flatten_history(tables.history(spark, warehouse))
    return rollup.numeric_rollup(rollup.hourly_stats(flat))


def landing_lag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row counts per (event hour, landing hour) and the lag between them in whole hours."""
    h = tables.history(spark, warehouse).where(F.col("timestamp").isNotNull())
    pairs = h.select(
        F.timestamp_seconds(hour_floor(F.col("timestamp"))).alias("event_hour"),
        landing_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour")).alias("landing_hour"),
    ).groupBy("event_hour", "landing_hour").agg(F.count(F.lit(1)).alias("row_count"))
    lag = ((F.unix_seconds("landing_hour") - F.unix_seconds("event_hour")) / 3600).cast("int")
    return pairs.select("event_hour", "landing_hour", lag.alias("lag_hours"), "row_count")


def backfill_documents(history: DataFrame, seconds: int = 5) -> DataFrame:
    """Event-time window documents from history rows, in the live job's shape.

    Rows need a name, a timestamp and a value that is neither null nor NaN;
    repeated rows count as often as they appear.
    """
    flat = rollup.flatten_history(history)
    usable = rollup.usable_rows(flat).where(
        F.col("usage_average").isNotNull() & ~F.isnan("usage_average"))
    timed = usable.select("name", F.timestamp_seconds("timestamp").alias("event_time"), "usage_average")
    return windows.window_stats(timed, "event_time", seconds)


def archive_history(spark: SparkSession, warehouse: str, archive: str) -> None:
    """Append the flattened, unaggregated history rows to a Parquet archive by landing partition."""
    stored = tables.history(spark, warehouse)
    append_partitioned_parquet(rollup.flatten_history(stored), archive, rows=stored.count())


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive back; the declared schema keeps partition values as strings ('04')."""
    return spark.read.schema(schemas.FLAT_METRIC).parquet(archive).select(*FLAT_COLUMNS)


def history_parquet_archive(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive the flat history rows as partitioned Parquet and read them back."""
    archive = work_path(spark, "history_archive", fresh=True)
    archive_history(spark, warehouse, archive)
    return read_archive(spark, archive)


def partition_by_landing_day(history: DataFrame, warehouse: str, files_per_day: int | None = None) -> None:
    """Write ``history`` as the history table of ``warehouse`` with a folder for each landing day, so that a daily run reads one.

    Unless ``files_per_day`` is given, a day has a file for every ROWS_PER_FILE rows of the busiest one.
    """
    days = history.groupBy(*LANDING_DAY).count().agg(F.sum("count").alias("rows"), F.max("count").alias("busiest")).first()
    append_partitioned_parquet(history, tables.table_path(warehouse, "metric_history"), LANDING_DAY,
                               files_per_day or (days.busiest or 0) // ROWS_PER_FILE + 1, days.rows or 0)


def landed_on(spark: SparkSession, warehouse: str, day: tuple[str, str, str]) -> DataFrame:
    """The history rows of one landing day."""
    year, month, day_ = day
    return tables.history(spark, warehouse).where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day_))


def landing_days(spark: SparkSession, warehouse: str) -> list[tuple[str, str, str]]:
    """The landing days of the history table (year, month, day strings) in date order."""
    h = tables.history(spark, warehouse)
    days = h.select(*LANDING_DAY).distinct().collect()
    return sorted(((r.year, r.month, r.day) for r in days), key=lambda d: tuple(int(x) for x in d))


def run_incremental_day(spark: SparkSession, warehouse: str, state: str, output: str,
                        day: tuple[str, str, str]) -> None:
    """One daily run of the incremental rollup.

    The day's rows are reduced to mergeable partials per name and hour (min,
    max, sum, count, rows) and stored under their landing day, replacing an
    earlier run of the same day.  The output hours those rows touch are then
    recomputed from the partials of every landed day and their partitions
    replaced; no other output partition is written.  Partials lie in folders by
    event day, and only those of the touched days are read.
    """
    stats = rollup.hourly_stats(rollup.flatten_history(landed_on(spark, warehouse, day)))
    label = "{:04d}-{:02d}-{:02d}".format(*map(int, day))
    partials = stats.select("name", "hour_epoch", "min_value", "max_value",
                            F.col("sum_value").alias("total"), "samples", "row_count",
                            F.floor(F.col("hour_epoch") / 86400).alias("event_day"))
    # The day's partials replace its own folder only, so a rerun of the day overwrites its earlier run.
    together(partials, ["event_day"]).write.mode("overwrite").partitionBy("event_day").parquet(f"{state}/partials/landing_day={label}")
    stored = spark.read.schema(PARTIALS).parquet(f"{state}/partials")
    own = stored.where(F.col("landing_day") == label)
    days = [row.event_day for row in own.select("event_day").distinct().collect()]
    merged = (stored.where(F.col("event_day").isin(days)).join(own.select("hour_epoch").distinct(), "hour_epoch", "left_semi")
              .groupBy("name", "hour_epoch").agg(
                  F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                  (F.sum("total") / F.sum("samples")).alias("avg_value"))
              .withColumn("avg_value", windows.mean_within(F.col("avg_value"), "min_value", "max_value")))
    write_partitioned_json(rollup.formatted_rollup(merged), output)


def run_incremental_rollup(spark: SparkSession, warehouse: str, state: str, output: str) -> int:
    """Run the incremental rollup once per landing day, in date order; returns the number of runs."""
    days = landing_days(spark, warehouse)
    for day in days:
        run_incremental_day(spark, warehouse, state, output, day)
    return len(days)


def hourly_rollup_incremental(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hourly rollup built one landing day at a time; the final output equals the full rollup.

    The history is laid out by landing day first, as a catalog table is.
    """
    root = work_path(spark, "hourly_rollup_incremental", fresh=True)
    partition_by_landing_day(tables.history(spark, warehouse), root)
    run_incremental_rollup(spark, root, f"{root}/state", f"{root}/output")
    return read_rollup(spark, f"{root}/output")


def clean_history(spark: SparkSession, warehouse: str, cleaned: str) -> None:
    """Write the history without repeated samples to the folder ``cleaned``, as a table the rollups can read instead."""
    stored = tables.history(spark, warehouse)
    rows = stored.count()
    append_partitioned_parquet(samples.distinct_samples(stored, rows), tables.table_path(cleaned, "metric_history"), rows=rows)


def history_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Clean the history of samples that landed more than once; each sample with its number of copies."""
    cleaned = work_path(spark, "clean_history", fresh=True)
    clean_history(spark, warehouse, cleaned)
    schema = T.StructType([*schemas.HISTORY.fields, T.StructField("copies", T.LongType())])
    rows = spark.read.schema(schema).parquet(tables.table_path(cleaned, "metric_history"))
    return rows.select("name", "timestamp", "fields.usage_average", *(f"tags.{tag}" for tag in schemas.TAG_NAMES),
                       landing_hour(*(F.col(p) for p in rollup.PARTITION_COLUMNS)).alias("landing_hour"), "copies")


def host_reporting_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stretch of more than 15 minutes in which a host sent no sample."""
    return samples.reporting_gaps(tables.history(spark, warehouse))


def host_usage_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Median, 95th and 99th percentile of usage per metric name, host and day."""
    return samples.usage_percentiles(tables.history(spark, warehouse))


def cluster_usage_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hours in which a cluster's usage of a metric was far from its level of the seven days before."""
    return samples.usage_anomalies(tables.history(spark, warehouse))
