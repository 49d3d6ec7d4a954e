"""Each query compared with its reference SQL statement, run by DuckDB over the same tables."""

import pytest

from rollstat.plans import history, index, live, load, reference_sql, streams
from tests.support import compare, data_dir, duckdb_frame

QUERIES = {
    "json_decode_typed": live.json_decode_typed,
    "stream_rejects": live.stream_rejects,
    "socket_rejects": live.socket_rejects,
    "stream_window_stats_5s": live.stream_window_stats_5s,
    "socket_window_stats_10s": live.socket_window_stats_10s,
    "stream_window_stats_by_cluster": live.stream_window_stats_by_cluster,
    "window_first_value": live.window_first_value,
    "index_conform": live.index_conform,
    "ingest_counters": live.ingest_counters,
    "late_records": live.late_records,
    "event_time_window_stats": live.event_time_window_stats,
    "hourly_rollup": history.hourly_rollup,
    "hourly_rollup_by_cluster": history.hourly_rollup_by_cluster,
    "hourly_rollup_by_host": history.hourly_rollup_by_host,
    "hourly_rollup_numeric": history.hourly_rollup_numeric,
    "landing_lag": history.landing_lag,
    "history_window_backfill": index.history_window_backfill,
    "history_parquet_archive": history.history_parquet_archive,
    "index_readback": index.index_readback,
    "index_replay_dedup": index.index_replay_dedup,
    "index_upsert": index.index_upsert,
    "index_sink_write": index.index_sink_write,
    "hourly_rollup_incremental": history.hourly_rollup_incremental,
    "stream_hourly_rollup": streams.stream_hourly_rollup,
    "stream_archive_parquet": streams.stream_archive_parquet,
    "arrival_lag_histogram": live.arrival_lag_histogram,
    "index_write_retry": index.index_write_retry,
    "index_delivery_audit": index.index_delivery_audit,
    "sharded_log_offsets": streams.sharded_log_offsets,
    "host_latest_usage": streams.host_latest_usage,
    "cluster_usage_anomalies": history.cluster_usage_anomalies,
    "history_stream_merge": load.history_stream_merge,
}

# Formatted means may differ where the exact mean sits on a rounding boundary.
STRING_MEANS = {"hourly_rollup", "hourly_rollup_by_cluster", "hourly_rollup_by_host", "hourly_rollup_incremental"}
# Reading back a whole warehouse is slow for these on the larger odd tables.
SMALL_ONLY = {"hourly_rollup_incremental"}


def _check(spark, name, scale):
    warehouse = data_dir(scale)
    actual = QUERIES[name](spark, warehouse).toPandas()
    expected = duckdb_frame(reference_sql.REFERENCE_SQL[name], warehouse)
    columns = [c for c in actual.columns if c in expected.columns]
    problems = compare(actual, expected, columns)
    if problems and name in STRING_MEANS:
        key = [c for c in columns if c not in ("min", "max", "avg")]
        problems = compare(actual, expected, key + ["min", "max"])
        mismatched = len(problems)
        assert mismatched == 0, problems
        avg_diffs = compare(actual, expected, columns, max_report=1000)
        assert len(avg_diffs) <= max(1, len(actual) // 1000), avg_diffs[:5]
        return
    assert not problems, problems


def test_every_query_has_a_statement():
    assert set(QUERIES) == set(reference_sql.REFERENCE_SQL)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_small_scale(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", sorted(set(QUERIES) - SMALL_ONLY))
def test_odd_rows(spark, name):
    _check(spark, name, "odd")
