"""Landing of micro-batches: each distinct record is stored once, however late its copies come.

Landed records lie in folders by arrival hour and micro-batch.  Copies of a
record share its arrival time, so a new micro-batch is compared only with
landed records of its own time span, and nothing has to be kept in streaming
state or dropped for lateness.  A replayed micro-batch replaces its own folders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstat.sinks.files import task_count

HOUR, BATCH = "arrival_hour", "batch_id"
ROWS_PER_FILE = 100_000


def hour_of(time: Column | str) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_seconds(time) / 3600).cast("bigint")


@dataclass
class Span:
    """What a micro-batch covers: its number of rows by arrival hour, and its first and last arrival in microseconds."""

    rows: dict[int, int]
    first: int | None
    last: int | None

    @property
    def total(self) -> int:
        return sum(self.rows.values())

    @property
    def files_per_day(self) -> int:
        """Files into which a day's rows go, so that even on the busiest day none gets many more than ROWS_PER_FILE."""
        days = Counter()
        for hour, n in self.rows.items():
            days[None if hour is None else hour // 24] += n
        return max(days.values(), default=0) // ROWS_PER_FILE + 1

    def holds(self, time: Column) -> Column:
        return time.between(F.timestamp_micros(F.lit(self.first)), F.timestamp_micros(F.lit(self.last)))

    def window_ends(self, seconds: int) -> tuple[int, int]:
        """Bounds in milliseconds for the ends of the windows in this span."""
        return (self.first or 0) // 1000, (self.last or 0) // 1000 + 1000 * seconds


def span_of(batch: DataFrame) -> Span:
    time = F.unix_micros("arrival_time")
    hours = batch.groupBy(hour_of("arrival_time").alias(HOUR)).agg(
        F.count("*").alias("n"), F.min(time).alias("first"), F.max(time).alias("last")).collect()
    return Span({row[HOUR]: row.n for row in hours}, min((row.first for row in hours), default=None),
                max((row.last for row in hours), default=None))


def write_hours(rows: DataFrame, path: str, batch_id: int, hour: str = HOUR) -> None:
    """Store the rows of a micro-batch in folders by hour; a replay replaces them.

    Rows of one hour should lie in few tasks, as each of them writes a file.
    """
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(hour, BATCH).parquet(path)


def read_hours(spark: SparkSession, path: str, like: DataFrame, hours: Sequence[int], hour: str = HOUR) -> DataFrame:
    """Stored rows of some hours, with the columns of ``like`` and their micro-batch."""
    schema = like.withColumns({hour: F.lit(0).cast("bigint"), BATCH: F.lit(0).cast("bigint")}).schema
    return spark.read.schema(schema).parquet(path).where(F.col(hour).isin(list(hours)))


def deal(batch: DataFrame, key: Sequence[str], span: Span) -> DataFrame:
    """Shuffle a micro-batch so that copies meet and all tasks get about equally many rows; adds their number ``_task``.

    Tasks take the hours in order.  An hour stays in one task, unless it has more
    than ROWS_PER_FILE rows: it is then cut into parts by a hash of ``key``.
    """
    tasks = task_count(batch.sparkSession, span.total)
    hours, before = [], 0
    for hour, n in sorted(span.rows.items(), key=lambda item: (item[0] is None, item[0])):
        hours.append((hour, n, before, n // ROWS_PER_FILE + 1))
        before += n
    sizes = batch.sparkSession.createDataFrame(hours, "_hour bigint, _rows bigint, _before bigint, _parts bigint")
    middle = F.col("_before") + (F.pmod(F.xxhash64(*key), F.col("_parts")) + 0.5) * F.col("_rows") / F.col("_parts")
    placed = batch.join(F.broadcast(sizes), hour_of("arrival_time").eqNullSafe(F.col("_hour")))
    task = F.floor(middle * tasks / max(span.total, 1)).cast("int").alias("_task")
    return placed.select(*batch.columns, task).repartitionById(tasks, F.col("_task"))


def land(batch: DataFrame, decode: Callable[[DataFrame], DataFrame], batch_id: int, path: str, key: Sequence[str],
         span: Span) -> DataFrame:
    """Decode and store the records of a micro-batch that no earlier one has landed, and return them.

    One shuffle brings copies together and each hour's records into few files.
    A large micro-batch is shared by more tasks, which get no more rows each.
    It comes before the decoding, which is then spread over the cluster and
    done once for each record.
    """
    spark = batch.sparkSession
    new = deal(batch, key, span).dropDuplicates(["_task", *key])
    like = decode(batch)
    if batch_id > 0:
        earlier = read_hours(spark, path, like, list(span.rows)).where((F.col(BATCH) < batch_id) & span.holds(F.col("arrival_time")))
        new = new.join(earlier.select(*key), list(key), "left_anti")
    write_hours(decode(new.drop("_task")).withColumn(HOUR, hour_of("arrival_time")), path, batch_id)
    return read_hours(spark, path, like, list(span.rows)).where(F.col(BATCH) == batch_id)
