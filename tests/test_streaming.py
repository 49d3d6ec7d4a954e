"""Streaming jobs over a folder of files: restart from the checkpoint, event-time lateness, archive, counters.

Records are made up for the test; each file becomes one micro-batch.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollstat.operators import watermark, windows
from rollstat.plans import live
from rollstat.sinks import versioned
from rollstat.sources import tables
from rollstat.streaming import event_time, jobs
from tests.helpers import T0, record, utc

SCHEMA = pa.schema([("seq", pa.int64()), ("shard_id", pa.string()), ("partition_key", pa.string()),
                    ("arrival_time", pa.timestamp("us", tz="UTC")), ("data", pa.string())])


def write_batch(warehouse, number, rows):
    """rows: (seq, arrival seconds, data).  File modification times follow the batch number."""
    folder = os.path.join(warehouse, "stream_records.parquet")
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "seq": [r[0] for r in rows], "shard_id": ["shardId-000000000000"] * len(rows),
        "partition_key": ["host-1"] * len(rows), "arrival_time": [utc(r[1]) for r in rows],
        "data": [r[2] for r in rows]}, schema=SCHEMA)
    path = os.path.join(folder, f"part-{number:05d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def golden_batches():
    values = [("cpu", 0, 10), ("cpu", 1, 20), ("cpu", 4, 45), ("cpu", 5, 7), ("cpu", 10, 50), ("cpu", 14, 0),
              ("mem", 2, 30), ("mem", 6, 1), ("mem", 9, 2)]
    rows = [(i + 1, T0 + s, record(n, v, T0 + s)) for i, (n, s, v) in enumerate(sorted(values, key=lambda x: x[1]))]
    rows.append(rows[3])                                     # an exact copy of a log row
    rows.append((99, T0 + 7, "{cut"))
    return [rows[:4], rows[4:8], rows[8:]]


def source(spark, warehouse):
    """The stream, one file per micro-batch."""
    return tables.stream_table(spark, warehouse, "stream_records", max_files_per_trigger=1)


def docs_of(spark, path, keys=("timestamp", "name")):
    return {tuple(r) for r in versioned.read_latest(spark, path, keys)
            .select("timestamp", "name", "maxCPU", "minCPU", "avgCPU").collect()}


def test_live_job_restart_equals_batch(spark, scratch):
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    batches = golden_batches()
    write_batch(wh, 0, batches[0])
    write_batch(wh, 1, batches[1])
    jobs.run_until_idle(jobs.live_window_job(source(spark, wh), out, available_now=True))
    write_batch(wh, 2, batches[2])
    jobs.run_until_idle(jobs.live_window_job(source(spark, wh), out, available_now=True))
    expected = {tuple(r) for r in live.live_documents(tables.read_table(spark, wh, "stream_records")).collect()}
    assert docs_of(spark, f"{out}/documents") == expected == {
        (1704067205000, "cpu", 45.0, 10.0, 25.0),
        (1704067210000, "mem", 2.0, 1.0, 1.5),
        (1704067215000, "cpu", 50.0, 0.0, 25.0)}
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.seq, r.reason) for r in rejects] == [(99, "malformed")]


def test_live_job_writes_index_with_stable_ids(spark, scratch):
    from rollstat.plans import index
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    for i, b in enumerate(golden_batches()):
        write_batch(wh, i, b)
    options = index.folder_index_options(f"{scratch}/idx")
    jobs.run_until_idle(jobs.live_window_job(source(spark, wh), out, index_options=options, available_now=True))
    stored = index.window_index_contents(spark, f"{scratch}/idx").collect()
    assert {(r.name, r.timestamp, r.maxCPU) for r in stored} == {
        ("cpu", 1704067205000, 45.0), ("mem", 1704067210000, 2.0), ("cpu", 1704067215000, 50.0)}


def run_event_time(spark, scratch, batches):
    """Windows (end, mean) and number of late records; each batch lists event times in the order of arrival."""
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    seq = 0
    for i, batch in enumerate(batches):
        rows = []
        for s in batch:
            seq += 1
            rows.append((seq, T0 + 1000 + seq, record("k", float(s), T0 + s)))
        write_batch(wh, i, rows)
        jobs.run_until_idle(event_time.event_time_window_job(source(spark, wh), out, available_now=True))
    docs = event_time.read_event_time_documents(spark, out).collect()
    return {(r.timestamp - T0 * 1000, r.avgCPU) for r in docs}, event_time.late_count(spark, out)


def test_event_time_last_window_is_emitted(spark, scratch):
    assert run_event_time(spark, scratch, [[100, 101, 104, 105, 110, 111]]) == (
        {(105000, (100 + 101 + 104) / 3), (115000, 110.5)}, 0)


def test_event_time_record_is_late_in_any_later_batch(spark, scratch):
    expected = {(105000, 100.5), (125000, 120.5)}, 1
    assert run_event_time(spark, f"{scratch}/next", [[100, 101, 120], [121, 102], [130]]) == expected
    assert run_event_time(spark, f"{scratch}/after", [[100, 101, 120], [121], [102], [130]]) == expected


def test_event_time_does_not_depend_on_the_order_of_files(spark, scratch, data_root):
    from rollstat.plans import index
    stored = f"{data_root}/sf0.001"
    stream = newest_first(spark, stored, f"{scratch}/wh", "stream_records")
    options = index.folder_index_options(f"{scratch}/idx")
    jobs.run_until_idle(event_time.event_time_window_job(stream, f"{scratch}/out", window_seconds=60, index_options=options,
                                                         available_now=True))
    marked = live.event_time_records(tables.stream_records(spark, stored), 60)
    expected = {tuple(r)[:4] for r in windows.window_stats(marked.where("not late"), "event_time", 60).collect()}
    found = event_time.read_event_time_documents(spark, f"{scratch}/out").collect()
    assert expected and {tuple(r)[:4] for r in found} == expected
    indexed = index.window_index_contents(spark, f"{scratch}/idx").collect()
    assert {(r.timestamp, r.name, r.maxCPU, r.minCPU) for r in indexed} == expected
    late = watermark.late_report(marked).collect()
    assert late and sorted(event_time.read_late_records(spark, f"{scratch}/out").collect()) == sorted(late)
    assert event_time.late_count(spark, f"{scratch}/out") == len(late)
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/out/rejects").select("reason").distinct().collect()}
    assert "missing_time" in reasons


def test_only_hours_with_another_maximum_before_them_are_judged_again():
    known = {1: 10, 2: 30, 3: None, 5: 40}
    assert event_time.hours_to_judge(known, {6: 50}) == {6: 40}
    assert event_time.hours_to_judge(known, {1: 20}) == {1: None, 2: 20}
    assert event_time.hours_to_judge(known, {4: 35, 2: 5}) == {2: 10, 4: 30, 5: 35}


def test_landed_records_are_not_read_again_for_later_batches(spark, scratch):
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    write_batch(wh, 0, [(1, T0, record("cpu", 10, T0)), (2, T0 + 1, record("cpu", 20, T0))])
    jobs.run_until_idle(jobs.live_window_job(source(spark, wh), out, available_now=True))
    # Spoil what has landed: only the key of a record may still be needed.
    landed = spark.read.parquet(f"{out}/landed").where("batch_id = 0").drop("arrival_hour", "batch_id").toPandas()
    assert len(landed) == 2
    hour = f"{out}/landed/arrival_hour={T0 // 3600}/batch_id=0"
    spoilt = spark.read.parquet(hour).withColumn("usage_average", F.lit(9999.0)).checkpoint()
    spoilt.write.mode("overwrite").parquet(hour)
    write_batch(wh, 1, [(3, T0 + 2, record("cpu", 60, T0)), (1, T0, record("cpu", 10, T0)), (4, T0 + 70, record("cpu", 1, T0))])
    jobs.run_until_idle(jobs.live_window_job(source(spark, wh), out, available_now=True))
    assert docs_of(spark, f"{out}/documents") == {((T0 + 5) * 1000, "cpu", 60.0, 10.0, 30.0)}
    counters = {r.counter: r.value for r in jobs.read_counters(spark, out).collect()}
    assert (counters["duplicate_rows"], counters["windows_emitted"], counters["records_in_emitted_windows"]) == (1, 1, 3)


def write_log(spark, path, rows):
    """Add ``rows`` of (shard, seq, arrival seconds, value) to a log."""
    data = [(seq, shard, "host-1", utc(T0 + at), record("cpu", value, T0)) for shard, seq, at, value in rows]
    spark.createDataFrame(data, tables.TABLE_SCHEMAS["stream_records"]).coalesce(1).write.mode("append").parquet(path)


def test_a_new_run_goes_on_behind_the_last_record_of_each_shard(spark, scratch):
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    path = tables.table_path(wh, "stream_records")
    write_log(spark, path, [("a", 1, 0, 1), ("a", 2, 20, 2), ("b", 7, 1, 3)])
    opened = jobs.positions_before(tables.read_table(spark, wh, "stream_records"), "2024-01-01 00:00:01")
    assert [tuple(r) for r in opened.collect()] == [("a", 1)]
    for name, positions in (("earliest", None), ("latest", opened)):
        jobs.run_until_idle(jobs.live_window_job(source(spark, wh), f"{out}/{name}", available_now=True, positions=positions))
    # The window of second 20 is open at the stop; shard c appears after it.
    write_log(spark, path, [("a", 2, 20, 2), ("a", 3, 21, 4), ("b", 8, 22, 9), ("c", 1, 2, 5), ("c", 2, 40, 6)])
    for name, positions in (("earliest", None), ("latest", opened)):
        jobs.run_until_idle(jobs.live_window_job(source(spark, wh), f"{out}/{name}", available_now=True, positions=positions, run=1))
    late = (T0 * 1000 + 25_000, "cpu", 9.0, 2.0, 5.0)
    assert docs_of(spark, f"{out}/earliest/documents") == {(T0 * 1000 + 5000, "cpu", 5.0, 1.0, 3.0), late}
    assert docs_of(spark, f"{out}/latest/documents") == {(T0 * 1000 + 5000, "cpu", 5.0, 3.0, 4.0), late}
    read = spark.read.parquet(f"{out}/earliest/counters").where(F.col("batch_id") >= 1 << 32).agg(F.sum("rows_read")).first()[0]
    assert read == 4


def test_archive_restart_writes_no_record_twice(spark, scratch):
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    batches = golden_batches()
    write_batch(wh, 0, batches[0])
    jobs.run_until_idle(jobs.archive_job(source(spark, wh), out, available_now=True))
    write_batch(wh, 1, batches[1])
    write_batch(wh, 2, batches[2])
    jobs.run_until_idle(jobs.archive_job(source(spark, wh), out, available_now=True))
    jobs.run_until_idle(jobs.archive_job(source(spark, wh), out, available_now=True))
    archive = spark.read.parquet(f"{out}/archive")
    assert archive.count() == 9
    assert archive.select("shard_id", "seq").distinct().count() == 9
    assert {r.month for r in archive.select("month").collect()} == {1}  # inferred; strings kept when declared


def test_hourly_stream_and_counters(spark, scratch):
    wh, out = f"{scratch}/wh", f"{scratch}/out"
    for i, b in enumerate(golden_batches()):
        write_batch(wh, i, b)
    jobs.run_until_idle(jobs.live_window_job(source(spark, wh), f"{out}/live", available_now=True))
    jobs.run_until_idle(jobs.hourly_rollup_job(source(spark, wh), f"{out}/hourly", available_now=True))
    counters = spark.read.parquet(f"{out}/live/counters").orderBy("batch_id").collect()
    assert [r.rows_read for r in counters] == [4, 4, 3]
    assert sum(r.records for r in counters) == 10 and sum(r.accepted for r in counters) == 9
    assert sum(r.rejected_malformed for r in counters) == 1
    hourly = jobs.read_hourly(spark, f"{out}/hourly/hourly").collect()
    assert [(r.name, r.records) for r in sorted(hourly)] == [("cpu", 6), ("mem", 3)]


def newest_first(spark, stored, target, table):
    """Split a stored table into three files, newest arrivals in the first."""
    rows = tables.read_table(spark, stored, table).toPandas().sort_values("arrival_time", ascending=False)
    folder = f"{target}/{table}.parquet"
    os.makedirs(folder)
    size = -(-len(rows) // 3)
    for i in range(3):
        part = pa.Table.from_pandas(rows[i * size:(i + 1) * size], preserve_index=False)
        pq.write_table(part, f"{folder}/part-{i}.parquet", coerce_timestamps="us")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return tables.stream_table(spark, target, table, max_files_per_trigger=1)


def test_no_record_is_lost_when_the_newest_arrive_first(spark, scratch, data_root):
    stored = f"{data_root}/sf0.001"
    stream = newest_first(spark, stored, f"{scratch}/wh", "stream_records")
    lines = newest_first(spark, stored, f"{scratch}/wh", "socket_lines")
    jobs.run_until_idle({**jobs.live_window_job(stream, f"{scratch}/live", available_now=True),
                         "hourly": jobs.hourly_rollup_job(stream, f"{scratch}/hourly", available_now=True),
                         **jobs.archive_job(stream, f"{scratch}/archive", available_now=True)})
    jobs.run_until_idle(jobs.socket_window_job(lines, f"{scratch}/socket", available_now=True))

    def ends(df):
        return {tuple(r) for r in df.select("timestamp", "name", "maxCPU", "minCPU").collect()}

    for name, expected in (("live", live.stream_window_stats_5s), ("socket", live.socket_window_stats_10s)):
        latest = versioned.read_latest(spark, f"{scratch}/{name}/documents", ("timestamp", "name"))
        assert ends(latest) == ends(expected(spark, stored))
    accepted = live.json_decode_typed(spark, stored)
    assert spark.read.parquet(f"{scratch}/archive/archive").count() == accepted.count()
    hourly = jobs.read_hourly(spark, f"{scratch}/hourly/hourly").groupBy().sum("records").first()[0]
    assert hourly == accepted.where("event_time IS NOT NULL").count()
    for name, expected in (("live", live.stream_rejects), ("archive", live.stream_rejects), ("socket", live.socket_rejects)):
        assert spark.read.parquet(f"{scratch}/{name}/rejects").count() == expected(spark, stored).count()


def test_socket_job_equals_batch(spark, scratch, data_root):
    from rollstat.plans import index
    warehouse = f"{data_root}/sf0.001"
    out = f"{scratch}/socket"
    options = index.folder_index_options(f"{scratch}/idx")
    jobs.run_until_idle(jobs.socket_window_job(tables.stream_table(spark, warehouse, "socket_lines"), out,
                                               index_options=options, available_now=True))
    got = docs_of(spark, f"{out}/documents")
    expected = {tuple(r) for r in live.socket_window_stats_10s(spark, warehouse).collect()}
    assert {(t, n) for t, n, *_ in got} == {(t, n) for t, n, *_ in expected}
    stored = index.window_index_contents(spark, f"{scratch}/idx")
    assert stored.where("window_seconds = 10").count() == len(expected)
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == live.socket_rejects(spark, warehouse).count()


def test_cluster_keyed_job_equals_batch(spark, scratch, data_root):
    warehouse = f"{data_root}/sf0.001"
    out = f"{scratch}/cluster"
    jobs.run_until_idle(jobs.live_window_job(tables.stream_table(spark, warehouse, "stream_records"), out,
                                             keys=("name", "clustername"), available_now=True))
    got = versioned.read_latest(spark, f"{out}/documents", ("timestamp", "name", "clustername"))
    expected = live.stream_window_stats_by_cluster(spark, warehouse)
    keys = ["timestamp", "name", "clustername"]
    got_rows = {tuple(r) for r in got.select(*keys, "maxCPU", "minCPU").collect()}
    expected_rows = {tuple(r) for r in expected.select(*keys, "maxCPU", "minCPU").collect()}
    assert got_rows == expected_rows


def test_window_function_sees_every_record_when_the_newest_arrive_first(spark, scratch, data_root):
    stored = f"{data_root}/sf0.001"
    stream = newest_first(spark, stored, f"{scratch}/wh", "stream_records")
    jobs.run_until_idle(jobs.window_function_job(
        stream, f"{scratch}/out", live.window_summary_frames, live.WINDOW_SUMMARY, live.window_summary_partial_frames,
        live.WINDOW_SUMMARY_PARTIAL, window_seconds=600, vectorized=True, available_now=True))
    columns = ["timestamp", "name", "records", "maxCPU", "minCPU", "first_value"]
    accepted = live.records.accepted_stream_records(tables.stream_records(spark, stored), ("name", "usage_average"))
    expected = live.custom.window_apply(accepted, live.window_summary, live.WINDOW_SUMMARY, "arrival_time", 600,
                                        partial=live.window_summary_partial, partial_schema=live.WINDOW_SUMMARY_PARTIAL)
    found = versioned.read_latest(spark, f"{scratch}/out/documents", ("timestamp", "name"))
    rows = found.select(*columns).collect()
    assert rows and sorted(rows) == sorted(expected.select(*columns).collect())
