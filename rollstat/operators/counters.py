"""Pipeline counters of the live job, computed in two aggregation levels.

Level one groups distinct records by (name, window) for accepted records and
by reason for rejected ones; level two folds those groups into one row of
totals.  Both levels are combinable aggregates, so the large group of rejects
is folded per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstat.functions.decode import REJECT_REASONS

COUNTERS = ("rows_read", "duplicate_rows", "records", "accepted",
            *[f"rejected_{r}" for r in REJECT_REASONS],
            "windows_emitted", "records_in_emitted_windows")


def ingest_counters(decoded: DataFrame, seconds: int = 5, min_count: int = 2) -> DataFrame:
    """``counter, value`` rows from decoded stream rows (shard_id, seq, arrival_time, name, reason)."""
    size = int(seconds) * 1_000_000
    per_record = decoded.groupBy("shard_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("reason").alias("reason"),
        F.first("name").alias("name"),
        F.first("arrival_time").alias("arrival_time"),
    )
    accepted = F.col("reason").isNull()
    keyed = per_record.select(
        F.when(accepted, F.col("name")).alias("_name"),
        F.when(accepted, F.floor(F.unix_micros("arrival_time") / size)).alias("_window"),
        F.coalesce(F.col("reason"), F.lit("")).alias("_reason"),
        "copies",
    )
    groups = keyed.groupBy("_name", "_window", "_reason").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("copies") - 1).alias("dups"))
    is_window = F.col("_window").isNotNull()
    emitted = is_window & (F.col("n") >= min_count)
    totals = groups.agg(
        F.sum("dups").alias("duplicate_rows"),
        F.sum("n").alias("records"),
        F.sum(F.when(is_window, F.col("n"))).alias("accepted"),
        *[F.sum(F.when(F.col("_reason") == r, F.col("n"))).alias(f"rejected_{r}") for r in REJECT_REASONS],
        F.count_if(emitted).alias("windows_emitted"),
        F.sum(F.when(emitted, F.col("n"))).alias("records_in_emitted_windows"),
    ).withColumn("rows_read", F.col("records") + F.col("duplicate_rows"))
    filled = totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])
    return filled.unpivot([], list(COUNTERS), "counter", "value")
