"""Helpers shared by the text operators: tables in, intermediate tables in the shared folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollstat.session import ship_package, work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a warehouse folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def field(value: Column | str) -> Column:
    """A value as text from which it can be told where it ends: ``-`` for null, else its bytes, a colon and itself."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes a query's shuffle files as soon as that query has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name, fresh=True)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """Make this package importable in the Python workers that ``df`` will use."""
    ship_package(df.sparkSession)
    return df


def release_memory() -> None:
    """Give freed memory back to the system, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow``, after which a task leaves no memory behind in its worker, which later stages use again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return python_ready(df).mapInArrow(run, schema)
