"""Properties every result must satisfy, checked on the odd tables (nulls, repeats, repeated keys)."""

from pyspark.sql import functions as F

from rollstat.operators import records
from rollstat.plans import history, index, live
from rollstat.sources import tables


def odd(data_root):
    return f"{data_root}/odd"


def test_every_line_is_accepted_or_rejected(spark, data_root):
    lines = tables.socket_lines(spark, odd(data_root))
    accepted = records.accepted_lines(lines).select("line_id")
    rejected = live.socket_rejects(spark, odd(data_root)).select("line_id")
    assert accepted.count() + rejected.count() == lines.count()
    assert accepted.intersect(rejected).count() == 0


def test_counter_identities(spark, data_root):
    c = {r.counter: r.value for r in live.ingest_counters(spark, odd(data_root)).collect()}
    rejected = sum(v for k, v in c.items() if k.startswith("rejected_"))
    assert c["records"] == c["accepted"] + rejected
    assert c["rows_read"] == c["records"] + c["duplicate_rows"]
    assert c["records_in_emitted_windows"] >= 2 * c["windows_emitted"]
    assert c["windows_emitted"] == live.stream_window_stats_5s(spark, odd(data_root)).count()
    assert c["rows_read"] == tables.read_table(spark, odd(data_root), "stream_records").count()


def test_late_records_are_behind_their_watermark(spark, data_root):
    late = live.late_records(spark, odd(data_root))
    assert late.where(F.col("window_end") > F.col("watermark")).count() == 0


def test_statistics_are_ordered(spark, data_root):
    for df in (live.stream_window_stats_5s(spark, odd(data_root)),
               live.socket_window_stats_10s(spark, odd(data_root)),
               live.event_time_window_stats(spark, odd(data_root)),
               index.history_window_backfill(spark, odd(data_root))):
        assert df.where((F.col("minCPU") > F.col("avgCPU")) | (F.col("avgCPU") > F.col("maxCPU"))).count() == 0
    numeric = history.hourly_rollup_numeric(spark, odd(data_root))
    assert numeric.where((F.col("min_value") > F.col("avg_value")) | (F.col("avg_value") > F.col("max_value"))
                         | (F.col("samples") > F.col("row_count"))).count() == 0


def test_first_value_lies_within_its_window(spark, data_root):
    stats = live.stream_window_stats_5s(spark, odd(data_root))
    first = live.window_first_value(spark, odd(data_root))
    joined = first.join(stats, ["timestamp", "name"])
    assert joined.count() == stats.count()
    assert joined.where((F.col("first_value") < F.col("minCPU")) | (F.col("first_value") > F.col("maxCPU"))).count() == 0


def test_decoded_and_rejected_stream_records_partition_the_records(spark, data_root):
    decoded = live.json_decode_typed(spark, odd(data_root)).select("shard_id", "seq")
    rejected = live.stream_rejects(spark, odd(data_root)).select("shard_id", "seq")
    distinct = tables.read_table(spark, odd(data_root), "stream_records").select("shard_id", "seq").distinct()
    assert decoded.count() + rejected.count() == distinct.count()
    assert decoded.unionByName(rejected).distinct().count() == distinct.count()


def test_hourly_rollup_accounts_for_every_timed_row(spark, data_root):
    lag = history.landing_lag(spark, odd(data_root))
    timed = tables.history(spark, odd(data_root)).where(F.col("timestamp").isNotNull()).count()
    assert lag.agg(F.sum("row_count")).first()[0] == timed
    numeric = history.hourly_rollup_numeric(spark, odd(data_root))
    usable = tables.history(spark, odd(data_root)).where(
        F.col("name").isNotNull() & F.col("timestamp").isNotNull()).count()
    assert numeric.agg(F.sum("row_count")).first()[0] == usable
