"""Encodings and other queries without reference SQL: round trips and brute-force checks."""

import json
import math

import pandas as pd
from rollstat.plans import index, live, streams
from rollstat.sources import tables

FIELDS = ("timestamp", "name", "maxCPU", "minCPU", "avgCPU")


def docs_frame(spark):
    # Names made up for the test: quotes, backslashes, control characters and non-ASCII letters.
    rows = [(1704067205000, 'cpu "quoted" \\ back', 45.0, 10.0, 25.0),
            (1704067210000, "mem\ttab\nnewline\u0001", 2.0, 1.0, None),
            (1704067215000, "clúster-producción ñ 名前", -1.5, -25.9, 1e300)]
    return spark.createDataFrame(rows, "timestamp long, name string, maxCPU double, minCPU double, avgCPU double")


def test_window_custom_agg_matches_pandas(spark, data_root):
    warehouse = f"{data_root}/sf0.01"
    got = live.window_custom_agg(spark, warehouse).toPandas()
    accepted = live.records.accepted_stream_records(tables.stream_records(spark, warehouse),
                                                    ("name", "usage_average")).toPandas()
    accepted["end"] = (accepted["arrival_time"].astype("int64") // 10**9 // 5 + 1) * 5000
    expected = []
    for (name, end), g in accepted.groupby(["name", "end"]):
        if len(g) < 2:
            continue
        g = g.sort_values(["arrival_time", "shard_id", "seq"])
        expected.append((end, name, len(g), g.usage_average.max(), g.usage_average.min(),
                         g.usage_average.mean(), g.usage_average.std(ddof=1), g.usage_average.iloc[0]))
    exp = pd.DataFrame(expected, columns=["timestamp", "name", "records", "maxCPU", "minCPU", "avgCPU",
                                          "stddevCPU", "first_value"])
    merged = got.merge(exp, on=["timestamp", "name"], suffixes=("", "_e"))
    assert len(merged) == len(got) == len(exp)
    assert (merged.records == merged.records_e).all()
    for col in ("maxCPU", "minCPU", "avgCPU", "first_value"):
        assert ((merged[col] - merged[col + "_e"]).abs() <= 1e-9 * merged[col].abs().clip(lower=1)).all(), col
    spread = (merged.stddevCPU - merged.stddevCPU_e).abs() <= 1e-6 * merged.stddevCPU_e.abs().clip(lower=1)
    assert spread.all()


def test_bulk_batches_respect_limits(spark, data_root):
    warehouse = f"{data_root}/sf0.01"
    bulks = index.index_bulk_batches(spark, warehouse, max_actions=50, max_bytes=8 * 1024).collect()
    docs = live.stream_window_stats_5s(spark, warehouse).count()
    assert sum(b.actions for b in bulks) == docs
    assert all(b.actions <= 50 for b in bulks)
    assert all(b.bytes <= 8 * 1024 or b.actions == 1 for b in bulks)
    assert {b.trigger for b in bulks} <= {"count", "bytes", "time", "end"}


def test_wall_clock_windows_hold_every_record(spark, data_root):
    warehouse = f"{data_root}/sf0.001"
    got = streams.processing_time_live_windows(spark, warehouse).toPandas()
    accepted = live.records.accepted_stream_records(tables.stream_records(spark, warehouse),
                                                    ("name", "usage_average")).toPandas()
    # The stored stream is one micro-batch, so each name's records share one processing-time window.
    per_name = accepted.groupby("name").usage_average.agg(["count", "max", "min"])
    per_name = per_name[per_name["count"] >= 2]
    assert sorted(got.name) == sorted(per_name.index)
    for r in got.itertuples():
        assert r.records == per_name.loc[r.name, "count"]
        assert math.isclose(r.maxCPU, per_name.loc[r.name, "max"]) and math.isclose(r.minCPU, per_name.loc[r.name, "min"])
