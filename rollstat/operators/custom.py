"""Caller-supplied whole-window functions.

``window_apply`` hands each (key, window) group's records to a pandas function
that returns zero or one row.  When the function can be split into a partial
step and a combine step, pass ``partial``: the records of a group are then
spread over ``salt`` sub-groups, each reduced to one partial row, and only the
partial rows of a group meet in one task.  That bounds the memory of a hot
window by ``salt`` partial rows instead of all its records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollstat.operators.windows import window_column
from rollstat.session import ship_package

WindowFn = Callable[[dict, pd.DataFrame], "dict | None"]


def _complete_groups(batches, group_cols: list[str]):
    """(key dict, frame) for every group of batches sorted by ``group_cols``.

    A group can span two Arrow batches; its rows are carried into the next
    batch, so every group reaches the caller whole.
    """
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        keys = pdf[group_cols].astype(object).where(pdf[group_cols].notna(), "\u0000")
        last = (keys == keys.iloc[-1]).all(axis=1)
        done, carry = pdf[~last], pdf[last]
        yield from _groups_of(done, group_cols)
    if carry is not None and len(carry):
        yield from _groups_of(carry, group_cols)


def _groups_of(pdf: pd.DataFrame, group_cols: list[str]):
    if pdf.empty:
        return
    for key, g in pdf.groupby(group_cols, sort=False, dropna=False):
        key = key if isinstance(key, tuple) else (key,)
        yield {c: (None if pd.isna(v) else v) for c, v in zip(group_cols, key)}, g


def _complete_frames(batches, group_cols: list[str]):
    """Frames holding only whole groups, from batches sorted by ``group_cols``."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        keys = pdf[group_cols].astype(object).where(pdf[group_cols].notna(), "\u0000")
        last = (keys == keys.iloc[-1]).all(axis=1)
        done, carry = pdf[~last], pdf[last]
        if len(done):
            yield done
    if carry is not None and len(carry):
        yield carry


def _apply_sorted(df: DataFrame, group_cols: list[str], fn, out: StructType, keep_keys: bool,
                  vectorized: bool = False) -> DataFrame:
    """Cluster and sort ``df`` by ``group_cols``; call ``fn`` per group, or per frame of whole groups."""
    names = [f.name for f in out.fields]

    def run_frames(batches):
        for frame in _complete_frames(batches, group_cols):
            result = fn(frame)
            if result is not None and len(result):
                yield result[names]

    def run(batches):
        rows = []
        for group, frame in _complete_groups(batches, group_cols):
            visible = {k: v for k, v in group.items() if k != "_salt"}
            result = fn(visible, frame.drop(columns=[c for c in ("_salt",) if c in frame.columns]))
            if result is not None:
                rows.append({**(group if keep_keys else {}), **result})
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    tasks = df.sparkSession.sparkContext.defaultParallelism
    clustered = df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
                               *group_cols).sortWithinPartitions(*group_cols)
    return clustered.mapInPandas(run_frames if vectorized else run, out)


def window_apply(records: DataFrame, fn: WindowFn, schema: StructType | str, time_col: str, seconds: int,
                 keys: Sequence[str] = ("name",), partial: WindowFn | None = None,
                 partial_schema: StructType | str | None = None, salt: int = 16,
                 salt_col: str | None = None, salt_span: int = 4096, vectorized: bool = False) -> DataFrame:
    """Apply ``fn(group, records)`` to every key and tumbling window.

    ``group`` holds the key values and ``window_end`` (epoch ms); ``records``
    is a pandas DataFrame of the group's rows (or of its partial rows when
    ``partial`` is given).  ``fn`` returns a dict of output columns, or None to
    emit nothing.  Rows are clustered and sorted by group, and each Python call
    handles a whole Arrow batch of groups, so the cost per group is a pandas
    slice rather than a round trip.

    ``salt_col`` names an increasing numeric column (such as a sequence
    number): records are salted by ``salt_span``-wide ranges of it, so a small
    window's records (close together) stay in one partial group while a hot
    window, spanning a wide range, spreads over all ``salt`` groups.  Without
    it, a hash of all columns spreads every window.

    With ``vectorized=True`` the functions take and return pandas frames
    instead: each call gets a frame of whole groups (group columns included,
    plus ``_salt`` in the partial step, which the partial frame must keep) and
    returns one row per group it emits, with the group columns.  That lets the
    caller use pandas group-by operations over thousands of windows at once.
    """
    if partial is not None:
        parts = window_parts(records, partial, partial_schema, time_col, seconds, keys, salt, salt_col, salt_span, vectorized)
        return combine_parts(parts, fn, schema, keys, vectorized)
    ship_package(records.sparkSession)
    staged = records.withColumn("window_end", F.unix_millis(window_column(time_col, seconds).end))
    return _apply_sorted(staged, [*keys, "window_end"], fn, _struct(schema), keep_keys=False, vectorized=vectorized)


def _struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def window_parts(records: DataFrame, partial: WindowFn, partial_schema: StructType | str, time_col: str, seconds: int,
                 keys: Sequence[str] = ("name",), salt: int = 16, salt_col: str | None = None, salt_span: int = 4096,
                 vectorized: bool = False) -> DataFrame:
    """The first step of ``window_apply``: keys, ``window_end`` and the columns of ``partial``, up to ``salt`` rows a window."""
    ship_package(records.sparkSession)
    group_cols = [*keys, "window_end"]
    staged = records.withColumn("window_end", F.unix_millis(window_column(time_col, seconds).end))
    if salt_col:
        spread = F.xxhash64(F.floor(F.col(salt_col) / F.lit(int(salt_span))))
    else:
        spread = F.xxhash64(*staged.columns)
    salted = staged.withColumn("_salt", F.pmod(spread, F.lit(int(salt))))
    schema = StructType([*staged.select(*group_cols).schema.fields, *_struct(partial_schema).fields, salted.schema["_salt"]])
    return _apply_sorted(salted, [*group_cols, "_salt"], partial, schema, keep_keys=True, vectorized=vectorized).drop("_salt")


def combine_parts(parts: DataFrame, fn: WindowFn, schema: StructType | str, keys: Sequence[str] = ("name",),
                  vectorized: bool = False) -> DataFrame:
    """The second step of ``window_apply``: ``fn`` over all parts of each window, whichever step or micro-batch made them."""
    ship_package(parts.sparkSession)
    return _apply_sorted(parts, [*keys, "window_end"], fn, _struct(schema), keep_keys=False, vectorized=vectorized)
