"""Large tables and micro-batches are shared by more tasks.  Rows are made up for the test."""

import datetime as dt
import glob
import re

import pytest
from pyspark.sql import functions as F

from rollstat.operators import records, samples
from rollstat.plans import history, load
from rollstat.sinks import files
from rollstat.sources import tables
from rollstat.streaming import jobs, landing
from tests.helpers import T0, record, stream_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_TASK", 1)


def hours(spark, n=48):
    """One sample in each of ``n`` landing hours."""
    start = dt.datetime(2024, 4, 1)
    landed = [start + dt.timedelta(hours=i) for i in range(n)]
    return spark.createDataFrame(
        [("cpu", T0 + i, (float(i),), ("c",) + (None,) * 7, f"{t:%Y}", f"{t:%m}", f"{t:%d}", f"{t:%H}") for i, t in enumerate(landed)],
        tables.TABLE_SCHEMAS["metric_history"])


def writing_tasks(path):
    """The numbers of the tasks that wrote the files below ``path``."""
    return {int(re.search(r"part-(\d+)", name)[1]) for name in glob.glob(f"{path}/**/part-*.parquet", recursive=True)}


def cores(spark):
    return spark.sparkContext.defaultParallelism


def test_task_count_follows_the_rows(spark):
    assert [files.task_count(spark, rows) for rows in (0, 1_000_000, 100_000_000, 1_000_000_000)] == [cores(spark), 20, 200, 500]


def stream(spark, n=48):
    return stream_rows(spark, [(T0 + 3600 * i, record("cpu", i, T0 + 3600 * i)) for i in range(n)])


def test_large_micro_batch_is_landed_by_more_tasks(spark, scratch, small_tasks):
    batch = stream(spark)
    landed = landing.land(batch, lambda raw: raw, 0, f"{scratch}/landed", ("shard_id", "seq"), landing.span_of(batch))
    assert landed.count() == 48
    assert len(writing_tasks(f"{scratch}/landed")) > cores(spark)


def test_landing_tasks_get_equally_many_records(spark, scratch, small_tasks, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 8)
    busy = [(T0 + i, record("cpu", i, T0)) for i in range(48)]
    batch = stream_rows(spark, [*busy, *((T0 + 3600 * i, record("cpu", i, T0)) for i in range(1, 49))])
    dealt = landing.deal(batch, ("shard_id", "seq"), landing.span_of(batch))
    tasks = dealt.groupBy("_task", F.spark_partition_id().alias("task")).count().collect()
    assert sum(row["count"] for row in tasks) == 96 and all(row._task == row.task for row in tasks)
    # The quiet hours have a task each; the busy one is shared by seven.
    assert sorted(row["count"] for row in tasks)[:48] == [1] * 48 and len(tasks) == 55


@pytest.mark.parametrize("keys", [("name",), ("name", "clustername")])
def test_windows_of_a_busy_day_are_stored_by_several_tasks(spark, scratch, small_tasks, monkeypatch, keys):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 8)
    start = T0 // 86400 * 86400
    stream_rows(spark, [(start + 5 * (i // 2), record("cpu", i, start)) for i in range(96)]).write.parquet(
        tables.table_path(scratch, "stream_records"))
    jobs.run_until_idle(jobs.live_window_job(tables.stream_table(spark, scratch, "stream_records"), f"{scratch}/out", keys=keys,
                                             available_now=True))
    documents = jobs.read_documents(spark, f"{scratch}/out", keys).collect()
    assert sorted((row.timestamp, row.minCPU, row.maxCPU) for row in documents) == [
        (1000 * (start + 5 * i + 5), 2 * i, 2 * i + 1) for i in range(48)]
    assert len(writing_tasks(f"{scratch}/out/windows")) > 1


def test_cleaning_retries_uses_more_tasks_for_more_records(spark, small_tasks):
    clean = records.without_retries(stream(spark), rows=48)
    assert clean.rdd.getNumPartitions() == 48 and clean.count() == 48


def test_large_micro_batch_is_archived_by_more_tasks(spark, scratch, small_tasks):
    stream(spark).write.parquet(tables.table_path(scratch, "stream_records"))
    jobs.run_until_idle(jobs.archive_job(tables.stream_table(spark, scratch, "stream_records"), f"{scratch}/out", available_now=True))
    assert len(writing_tasks(f"{scratch}/out/archive")) > cores(spark)


def test_large_history_is_archived_by_more_tasks(spark, scratch, small_tasks):
    hours(spark).write.parquet(tables.table_path(scratch, "metric_history"))
    history.archive_history(spark, scratch, f"{scratch}/archive")
    assert history.read_archive(spark, f"{scratch}/archive").count() == 48
    assert len(writing_tasks(f"{scratch}/archive")) > cores(spark)


def test_busy_landing_day_has_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_FILE", 6)
    history.partition_by_landing_day(hours(spark), scratch)
    assert tables.history(spark, scratch).count() == 48
    assert len(glob.glob(f"{tables.table_path(scratch, 'metric_history')}/*/*/day=01/part-*")) > 1


def test_large_history_is_cleaned_in_one_shuffle_by_more_tasks(spark, scratch, small_tasks):
    twice = hours(spark).unionByName(hours(spark))
    clean = samples.distinct_samples(twice, rows=96)
    assert {row.copies for row in clean.collect()} == {2} and clean.count() == 48
    assert clean.rdd.getNumPartitions() == 96
    load.start_history(twice, scratch)
    assert load.loaded_history(spark, scratch).count() == 48
    assert len(writing_tasks(tables.table_path(scratch, "metric_history"))) > cores(spark)


def test_only_late_samples_are_shuffled_by_landing_hour(spark, scratch, monkeypatch):
    shuffled = []

    def watched(df, *arguments):
        shuffled.extend(row.timestamp for row in df.collect())
        return files.together(df, *arguments)

    monkeypatch.setattr(load, "together", watched)
    landed = dt.datetime.fromtimestamp(T0, dt.UTC)
    parts = tuple(landed.strftime(f"%{c}") for c in "YmdH")
    hour = T0 // 3600 * 3600
    times = [hour, hour + 3599, hour - 1, hour - 3600, hour - 3601, hour + 3600, None]
    rows = [("cpu", t, (1.0,), ("c",) + (None,) * 7, *parts) for t in times]
    load.start_history(spark.createDataFrame(rows * 2, tables.TABLE_SCHEMAS["metric_history"]), scratch)
    assert set(shuffled) == {hour - 3601, hour + 3600, None} and len(shuffled) == 3
    assert load.loaded_history(spark, scratch).count() == 7
