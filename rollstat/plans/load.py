"""The nightly load: samples of the live stream go into the history table, and its hourly figures follow.

The loaded history is a table in the history's own layout with one more folder
level, ``load``: 0 for what was there at the start, then one number per load.
A load that is run again replaces its own folders, and samples that an earlier
one brought are not added again.  The hourly figures are kept as mergeable
statistics of each load, so only hours with new samples get new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstat import schemas
from rollstat.functions.timefmt import landing_hour
from rollstat.operators import rollup, samples, windows
from rollstat.operators.rollup import PARTITION_COLUMNS
from rollstat.plans.streams import ARCHIVE_SCHEMA, FILES_PER_TRIGGER
from rollstat.session import work_path
from rollstat.sinks import versioned
from rollstat.sinks.files import together
from rollstat.sources import tables
from rollstat.streaming import jobs

LOAD = "load"
LOADED_HISTORY = T.StructType([*schemas.HISTORY.fields, T.StructField(LOAD, T.IntegerType())])


def loaded_history(spark: SparkSession, target: str) -> DataFrame:
    """The loaded history with the number of the load that brought each sample."""
    return spark.read.schema(LOADED_HISTORY).parquet(tables.table_path(target, "metric_history"))


def _store(placed: DataFrame, target: str, load: int) -> None:
    """Write the samples of a load by landing hour, then the hourly statistics of what was written.

    Samples of one landing hour should lie in few tasks, as each of them writes a file.
    """
    placed.select(*schemas.HISTORY.fieldNames(), F.lit(load).alias(LOAD)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS, LOAD) \
        .parquet(tables.table_path(target, "metric_history"))
    written = loaded_history(placed.sparkSession, target).where(F.col(LOAD) == load)
    versioned.write_version(rollup.hourly_stats(rollup.flatten_history(written)), f"{target}/hourly", load)


def start_history(history: DataFrame, target: str, files_per_hour: int = 1) -> None:
    """Begin a loaded history in the folder ``target`` with the samples of ``history``, each once.

    Copies meet in tasks that hold a stretch of time each.  Samples that landed
    in their own hour or the next are written from there; only later ones are
    shuffled again, into ``files_per_hour`` files for each landing hour.
    """
    rows = history.count()
    clean = samples.distinct_samples(history, rows, by_time=True)
    delay = F.unix_seconds(landing_hour(*(F.col(p) for p in PARTITION_COLUMNS))) - F.col("timestamp")
    prompt = F.coalesce(delay.between(-3599, 3600), F.lit(False))
    _store(clean.where(prompt).unionByName(together(clean.where(~prompt), PARTITION_COLUMNS, files_per_hour, rows)), target, 0)


def load_samples(arrived: DataFrame, target: str, load: int, files_per_hour: int = 1) -> None:
    """Add the samples of ``arrived`` (history layout) that the loaded history lacks, as load number ``load``.

    They are compared only with samples of their own time span, so the scan of
    the history skips the rest.
    """
    first, last, rows = arrived.agg(F.min("timestamp"), F.max("timestamp"), F.count("*")).first()
    near = F.col("timestamp").isNull()
    if first is not None:
        near = near | F.col("timestamp").between(first, last)
    known = loaded_history(arrived.sparkSession, target).where((F.col(LOAD) < load) & near)
    new = samples.missing_samples(samples.distinct_samples(arrived, rows), known)
    _store(together(new, PARTITION_COLUMNS, files_per_hour, rows), target, load)


def hourly_figures(spark: SparkSession, target: str) -> DataFrame:
    """Per name and hour of the loaded history: statistics, number of samples and how many of them loads have added."""
    merged = spark.read.parquet(f"{target}/hourly").groupBy("name", "hour_epoch").agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        (F.sum("sum_value") / F.sum("samples")).alias("mean"), F.sum("row_count").alias("samples"),
        F.coalesce(F.sum(F.when(F.col("batch_id") > 0, F.col("row_count"))), F.lit(0)).alias("new_samples"))
    return merged.select("name", F.timestamp_seconds("hour_epoch").alias("hour_start"), "min_value", "max_value",
                         windows.mean_within(F.col("mean"), "min_value", "max_value").alias("avg_value"), "samples", "new_samples")


def history_stream_merge(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the stream into a copy of the history and return the hourly figures.

    The archive job decodes the stream, lays its samples out by arrival hour
    and quarantines rejected records with their reason.
    """
    root = work_path(spark, "history_stream_merge", fresh=True)
    start_history(tables.history(spark, warehouse), root)
    stream = tables.stream_table(spark, warehouse, "stream_records", FILES_PER_TRIGGER)
    jobs.run_until_idle(jobs.archive_job(stream, f"{root}/stream", available_now=True))
    archived = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/stream/archive")
    load_samples(samples.in_history_layout(archived), root, load=1)
    return hourly_figures(spark, root)
