"""Per-record event-time watermark: checked against a plain sequential implementation."""

import random

from pyspark.sql import functions as F

from rollstat.operators import watermark
from rollstat.plans import live
from tests.helpers import T0, record, stream_rows


def brute_force(items, size=5):
    """Plain sequential implementation: items are (arrival, shard, seq, name, event seconds, value) in log order."""
    late, best = set(), None
    for arrival, shard, seq, name, ev, value in sorted(items):
        end = (ev // size + 1) * size
        if best is not None and end <= best:
            late.add(seq)
        best = ev if best is None else max(best, ev)
    return late


def test_matches_sequential_rule(spark):
    rng = random.Random(7)
    items = []
    for i in range(400):
        arrival = T0 + i * 0.5
        ev = int(arrival) - rng.choice([0, 0, 1, 2, 3, 8, 30])
        items.append((arrival, "s0", i + 1, "cpu", ev, float(i % 13)))
    rows = stream_rows(spark, [(a, record(n, v, ev)) for a, _, _, n, ev, v in items])
    expected = brute_force(items)
    for slices in (1, 3, 16):
        timed = live.records.accepted_stream_records(rows, ("name", "event_time", "usage_average"))
        marked = watermark.mark_late(timed, 5, slices=slices)
        got = {r.seq for r in marked.where("late").collect()}
        assert got == expected, slices


def test_sequences(spark):
    # Late by one record in the order: 102 arrives after 120 moved the watermark past 105.
    items = [(T0 + i, record("k", 1.0, T0 + s)) for i, s in enumerate([100, 101, 120, 102, 130])]
    raw = stream_rows(spark, items)
    marked = live.event_time_records(raw)
    report = watermark.late_report(marked).collect()
    assert [(r.seq, r.window_end, r.watermark) for r in report] == [(4, (T0 + 105) * 1000, (T0 + 120) * 1000)]
    docs = live.windows.window_stats(marked.where(~F.col("late")), "event_time", 5).collect()
    assert [(r.timestamp, r.maxCPU) for r in docs] == [((T0 + 105) * 1000, 1.0)]
