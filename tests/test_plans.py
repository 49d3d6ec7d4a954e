"""Plan shape: no Python in the hot transforms, pruned scans, few shuffles."""

from rollstat.plans import history, live


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_window_stats_plan(spark, data_root):
    df = live.stream_window_stats_5s(spark, f"{data_root}/sf0.001")
    text = optimized_text(df) + plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The scan reads only the columns the job uses.
    assert "partition_key" not in plan_text(df).split("ReadSchema")[-1].split("\n")[0]
    # One hash exchange serves both the de-duplication and nothing else; one more for the windows.
    physical = df._jdf.queryExecution().executedPlan()
    assert physical.toString().count("Exchange hashpartitioning") <= 2


def test_hourly_rollup_plan(spark, data_root):
    flat, _ = history.observed_history(spark, f"{data_root}/sf0.001")
    from rollstat.operators import rollup
    df = rollup.formatted_rollup(rollup.hourly_stats(flat))
    text = plan_text(df)
    assert "Python" not in text
    assert text.count("Exchange") == 1
    assert "HashAggregate" in text
    scan = text.split("ReadSchema: ")[-1].split("\n")[0] if "ReadSchema" in text else text
    assert "tags" not in scan


def test_decoded_filter_stays_above_the_decoder(spark, data_root):
    from rollstat.operators import records
    from rollstat.sources import tables
    decoded = records.decode_stream(tables.stream_records(spark, f"{data_root}/sf0.001"))
    text = optimized_text(decoded.where("reason IS NULL"))
    filter_line = [line for line in text.split("\n") if "Filter" in line][0]
    assert "parse_json" not in filter_line and "variant" not in filter_line.lower()


def test_work_paths_live_under_the_checkpoint_folder(spark):
    from rollstat.session import checkpoint_root, work_path
    root = checkpoint_root(spark)
    first, second = work_path(spark, "job", fresh=True), work_path(spark, "job", fresh=True)
    assert first != second
    assert first.replace("file:", "").startswith(root.replace("file:", ""))


def test_spread_only_narrow_scans(spark):
    from rollstat.sources.tables import spread
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_out.count() == 1000


def test_a_daily_run_reads_one_landing_day(spark, scratch, data_root):
    stored = history.tables.history(spark, f"{data_root}/sf0.001")
    history.partition_by_landing_day(stored, scratch)
    days = history.landing_days(spark, scratch)
    assert days == history.landing_days(spark, f"{data_root}/sf0.001")
    rows = history.landed_on(spark, scratch, days[0])
    filters = plan_text(rows).split("PartitionFilters: [")[1].split("]")[0]
    assert all(column in filters for column in history.LANDING_DAY)
    assert rows.count() == stored.where(" AND ".join(f"{c} = '{v}'" for c, v in zip(history.LANDING_DAY, days[0]))).count()
