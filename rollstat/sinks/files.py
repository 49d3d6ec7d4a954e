"""Partitioned file outputs.

Rows are shuffled once by the partition columns, so each output partition is
one file; large partitions can be spread over more.  Reruns
use dynamic partition overwrite: only the partitions present in the new
result are replaced, so a rerun never adds copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("year", "month", "day", "hour")
ROWS_PER_TASK, MOST_ROWS_PER_TASK = 50_000, 2_000_000
UNSORTED_TASKS = 200  # up to this many, Spark's shuffle writes rows without sorting them, so it spills nothing


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for a shuffle of ``rows`` rows: one for each core, and more when they would get many rows."""
    return max(spark.sparkContext.defaultParallelism, min(rows // ROWS_PER_TASK, UNSORTED_TASKS), rows // MOST_ROWS_PER_TASK)


def together(df: DataFrame, columns: Sequence[str], files: int = 1, rows: int = 0) -> DataFrame:
    """Shuffle rows with equal ``columns`` to one task, or to ``files`` tasks by a hash of the row.

    The explicit task count keeps adaptive execution from coalescing a small
    result into one task that would then write every partition alone.  Give
    the number of ``rows``, or a bound for it, when ``df`` can be large: more
    rows are then shared by more tasks.
    """
    part = [F.pmod(F.xxhash64(*(c for c, kind in df.dtypes if "map<" not in kind)), F.lit(files))] if files > 1 else []
    return df.repartition(task_count(df.sparkSession, rows), *columns, *part)


def write_partitioned_json(df: DataFrame, path: str, partition_cols: Sequence[str] = PARTITION_COLUMNS,
                           replace_partitions: bool = True, files_per_partition: int = 1) -> None:
    """Write JSON partitioned by ``partition_cols``; replace only the partitions written."""
    writer = together(df, partition_cols, files_per_partition).write.partitionBy(*partition_cols)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.json(path)


def append_partitioned_parquet(df: DataFrame, path: str, partition_cols: Sequence[str] = PARTITION_COLUMNS,
                               files_per_partition: int = 1, rows: int = 0) -> None:
    """Append Parquet partitioned by ``partition_cols``, at most ``files_per_partition`` files per partition and write.

    ``rows`` is that of ``together``.
    """
    together(df, partition_cols, files_per_partition, rows).write.mode("append").partitionBy(*partition_cols).parquet(path)


def append_quarantine(rejects: DataFrame, path: str, time_col: str = "arrival_time", files_per_day: int = 4) -> None:
    """Append rejected records with their reason to a quarantine table partitioned by UTC arrival date.

    The date partition lets old rejects expire by folder; each run appends.  A
    day's rejects are written by ``files_per_day`` tasks, split by a hash of the row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / 86400).cast("int")).cast("string")
    append_partitioned_parquet(rejects.withColumn("arrival_date", day), path, ["arrival_date"], files_per_day)
