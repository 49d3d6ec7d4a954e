"""The nightly load and the current-state table across several runs.  Records are made up for the test."""

from pyspark.sql import functions as F

from rollstat.operators import samples
from rollstat.plans import load
from rollstat.sinks import versioned
from rollstat.sources import tables
from rollstat.streaming import jobs
from tests.helpers import T0, history_rows, record
from tests.test_streaming import source, write_batch


def figures(spark, target):
    return {tuple(r) for r in load.hourly_figures(spark, target).select(
        "name", (F.unix_seconds("hour_start") - T0).alias("start"), "min_value", "max_value", "avg_value", "samples", "new_samples").collect()}


def test_loads_add_only_what_is_missing(spark, scratch):
    target = f"{scratch}/loaded"
    nan = float("nan")
    load.start_history(history_rows(spark, [("cpu", T0, 1.0, "a"), ("cpu", T0, 1.0, "a"), ("cpu", T0 + 5, nan, None),
                                            (None, T0, 2.0, "a"), ("cpu", None, 2.0, "a")]), target)
    assert figures(spark, target) == {("cpu", 0, 1.0, 1.0, 1.0, 2, 0)}
    arrived = history_rows(spark, [("cpu", T0, 1.0, "a"), ("cpu", T0 + 5, nan, None), (None, T0, 2.0, "a"), ("cpu", None, 2.0, "a"),
                                   ("cpu", T0, 1.0, None), ("cpu", T0 + 9, 4.0, "a"), ("cpu", T0 + 9, 4.0, "a"),
                                   ("mem", T0 + 3600, None, "b")])
    expected = {("cpu", 0, 1.0, 4.0, 2.0, 4, 2), ("mem", 3600, None, None, None, 1, 1)}
    # The first load is run again, as after a failure; the second brings nothing new.
    for number in (1, 1, 2):
        load.load_samples(arrived, target, number)
        assert figures(spark, target) == expected
        assert load.loaded_history(spark, target).groupBy("load").count().orderBy("load").collect() == [(0, 4), (1, 3)]
    # The history's own reader takes the loaded table.
    assert samples.distinct_samples(tables.history(spark, target)).count() == 7


def test_latest_usage_survives_a_restart_and_late_records(spark, scratch):
    wh, out = f"{scratch}/wh", f"{scratch}/out"

    def latest():
        jobs.run_until_idle(jobs.latest_usage_job(source(spark, wh), out, available_now=True))
        return {(r["name"], r.cpu, r.usage_average) for r in versioned.read_latest(spark, f"{out}/latest", jobs.LATEST_KEYS).collect()}

    write_batch(wh, 0, [(1, T0, record("cpu", 1, T0 + 50)), (2, T0 + 1, record("cpu", 2, T0, tags={"cpu": "0"})), (3, T0, record("cpu", 9))])
    assert latest() == {("cpu", None, 1.0), ("cpu", "0", 2.0)}
    write_batch(wh, 1, [(4, T0 + 900, record("cpu", 3, T0 + 49)), (5, T0 + 901, record("cpu", 4, T0 + 1, tags={"cpu": "0"}))])
    write_batch(wh, 2, [(1, T0, record("cpu", 1, T0 + 50)), (2, T0 + 1, record("cpu", 2, T0, tags={"cpu": "0"}))])
    assert latest() == {("cpu", None, 1.0), ("cpu", "0", 4.0)}
