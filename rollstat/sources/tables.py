"""Batch and streaming readers for the metric tables.

A *warehouse* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Every reader declares its schema, so nothing is inferred
and Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollstat import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "metric_history": schemas.HISTORY,
    "stream_records": schemas.STREAM_RECORDS,
    "socket_lines": schemas.SOCKET_LINES,
    "metric_docs": schemas.METRIC_DOCS,
    "index_replies": schemas.INDEX_REPLIES,
}


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read one table of the warehouse as a batch DataFrame with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(warehouse, table))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table that may be one file or a folder of files.

    The stream source needs a folder or a glob; a one-character class turns a
    plain path into a glob that matches exactly that path.
    """
    path = path.rstrip("/")
    return path if path.endswith("]") else f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, warehouse: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream with its declared schema: new files become micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(warehouse, table)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task, which would
    then decode every record alone.  Rows are dealt round-robin rather than
    hashed, so even a record copied a million times cannot load one task; the
    later de-duplication folds copies on the map side before its own narrow
    shuffle.  A scan of many files already has enough partitions and is
    returned unchanged, so large inputs are never shuffled raw.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def history(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "metric_history")


def stream_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream rows, spread over the cluster when the scan is narrow."""
    return spread(read_table(spark, warehouse, "stream_records"))


def socket_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Feed lines, spread over the cluster when the scan is narrow."""
    return spread(read_table(spark, warehouse, "socket_lines"))


def metric_docs(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "metric_docs")


def catalog_table(spark: SparkSession, name: str, table: str = "metric_history") -> DataFrame:
    """A catalog table (``db.table``) projected onto a table's declared schema.

    Columns are selected by name and cast to the declared types, so a catalog
    table with extra or differently typed columns reads like the file tables.
    """
    schema = TABLE_SCHEMAS[table]
    source = spark.table(name)
    return source.select(*[source[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
