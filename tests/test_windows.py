"""Tumbling-window statistics with the two-record minimum, on made-up records."""

from rollstat.operators import records, windows
from rollstat.plans import live
from tests.helpers import T0, record, stream_rows, utc

GOLDEN_INPUT = [
    ("cpu", 0, 10), ("cpu", 1, 20), ("cpu", 4, 45), ("cpu", 5, 7), ("cpu", 10, 50), ("cpu", 14, 0),
    ("mem", 2, 30), ("mem", 6, 1), ("mem", 9, 2),
]


def golden_stream(spark):
    return stream_rows(spark, [(T0 + s, record(n, v, T0 + s)) for n, s, v in GOLDEN_INPUT])


def as_set(df):
    return {tuple(r) for r in df.select("timestamp", "name", "maxCPU", "minCPU", "avgCPU").collect()}


def test_five_second_windows(spark):
    got = as_set(live.live_documents(golden_stream(spark), 5))
    assert got == {
        (1704067205000, "cpu", 45.0, 10.0, 25.0),
        (1704067210000, "mem", 2.0, 1.0, 1.5),
        (1704067215000, "cpu", 50.0, 0.0, 25.0),
    }


def test_ten_second_windows(spark):
    got = as_set(live.live_documents(golden_stream(spark), 10))
    assert got == {
        (1704067210000, "cpu", 45.0, 7.0, 20.5),
        (1704067210000, "mem", 30.0, 1.0, 11.0),
        (1704067220000, "cpu", 50.0, 0.0, 25.0),
    }


def test_rejected_records_never_count(spark):
    items = [(T0, record("cpu", 1, T0)), (T0 + 1, record("cpu", "NaN", T0)), (T0 + 2, "{bad")]
    assert live.live_documents(stream_rows(spark, items), 5).count() == 0


def test_names_are_exact_keys(spark):
    items = [(T0, record("cpu", 1)), (T0 + 1, record("cpu ", 2)), (T0 + 2, record("CPU", 3)),
             (T0 + 3, record("cpu", 5))]
    got = as_set(live.live_documents(stream_rows(spark, items), 5))
    assert got == {(1704067205000, "cpu", 5.0, 1.0, 3.0)}


def test_result_ignores_order_and_splitting(spark):
    df = golden_stream(spark)
    a = as_set(live.live_documents(df, 5))
    b = as_set(live.live_documents(df.orderBy("data").repartition(7), 5))
    assert a == b


def test_first_value_and_cluster_key(spark):
    items = [(T0 + 1, record("cpu", 3, tags={"clustername": "a"})),
             (T0 + 0, record("cpu", 9, tags={"clustername": "a"})),
             (T0 + 2, record("cpu", 4, tags={"clustername": "b"})),
             (T0 + 3, record("cpu", 6)),
             (T0 + 4, record("cpu", 8, tags={})),
             ]
    raw = stream_rows(spark, items)
    accepted = records.accepted_stream_records(raw, ("name", "usage_average"))
    first = windows.first_value_stats(accepted, "arrival_time", 5, live.ARRIVAL_ORDER).collect()
    assert [(r.name, r.first_value) for r in first] == [("cpu", 9.0)]
    tagged = records.accepted_stream_records(raw).withColumn("clustername", records.tag("clustername"))
    by_cluster = windows.window_stats(tagged, "arrival_time", 5, ("name", "clustername")).collect()
    assert {(r.clustername, r.minCPU, r.maxCPU) for r in by_cluster} == {("a", 3.0, 9.0), (None, 6.0, 8.0)}


def test_custom_window_function(spark):
    accepted = records.accepted_stream_records(golden_stream(spark), ("name", "usage_average"))
    out = live.window_summary
    from rollstat.operators.custom import window_apply
    rows = window_apply(accepted, out, live.WINDOW_SUMMARY, "arrival_time", 5, partial=live.window_summary_partial,
                        partial_schema=live.WINDOW_SUMMARY_PARTIAL, salt=3, salt_col="seq").collect()
    got = {(r.timestamp, r.name, r.records, r.maxCPU, r.minCPU, r.avgCPU, r.first_value) for r in rows}
    assert got == {
        (1704067205000, "cpu", 3, 45.0, 10.0, 25.0, 10.0),
        (1704067210000, "mem", 2, 2.0, 1.0, 1.5, 1.0),
        (1704067215000, "cpu", 2, 50.0, 0.0, 25.0, 50.0),
    }


def test_groups_spanning_batches_reach_the_function_whole():
    import pandas as pd

    from rollstat.operators.custom import _complete_groups
    frame = pd.DataFrame({"k": ["a", "a", "b", "b", "b", None, None, "c"], "v": range(8)})
    batches = [frame.iloc[0:3], frame.iloc[3:4], frame.iloc[4:6], frame.iloc[6:8]]
    got = [(g["k"], list(f["v"])) for g, f in _complete_groups(iter(batches), ["k"])]
    assert got == [("a", [0, 1]), ("b", [2, 3, 4]), (None, [5, 6]), ("c", [7])]


def test_hot_window_is_reduced_in_parts(spark):
    from pyspark.sql import functions as F

    from rollstat.operators.custom import window_apply
    # One made-up window holding 50,000 records from one shard, plus a small window.
    hot = spark.range(50_000).select(
        F.lit("shardId-0").alias("shard_id"), F.col("id").alias("seq"),
        F.timestamp_seconds(F.lit(T0) + F.col("id") % 5).alias("arrival_time"),
        F.lit("cpu").alias("name"), (F.col("id") % 100).cast("double").alias("usage_average"))
    small = spark.createDataFrame([("shardId-1", 1, utc(T0 + 7), "mem", 1.0), ("shardId-1", 2, utc(T0 + 8), "mem", 3.0)],
                                  hot.schema)
    rows = window_apply(hot.unionByName(small), live.window_summary_frames, live.WINDOW_SUMMARY, "arrival_time", 5,
                        partial=live.window_summary_partial_frames, partial_schema=live.WINDOW_SUMMARY_PARTIAL,
                        salt=8, salt_col="seq", salt_span=1000, vectorized=True).collect()
    got = {(r.name, r.records, r.maxCPU, r.minCPU, r.avgCPU, r.first_value) for r in rows}
    assert got == {("cpu", 50_000, 99.0, 0.0, 49.5, 0.0), ("mem", 2, 3.0, 1.0, 2.0, 1.0)}
