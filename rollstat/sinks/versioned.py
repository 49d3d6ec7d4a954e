"""An upsert table for streaming results without a table format.

Each micro-batch writes its changed rows to its own ``batch_id=<n>`` folder;
a replay of the same batch overwrites that folder, so a restart after a
failure neither loses nor doubles rows.  Readers keep, per key, the row of
the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the rows of a micro-batch and return them as written."""
    version = f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    df.write.mode("overwrite").parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """One row per key: the values written by the newest batch."""
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in (*keys, "batch_id")]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
