"""Reference SQL (DuckDB dialect) stating what each query returns.

The tables are expected as views under their own names.  The statements are
written independently of the Spark code, from the definitions of the
results, and the test suite compares each query with its statement.  Queries
whose output has no single right answer (JSON spelling, wall-clock windows,
bulk grouping) have none.
"""

_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_SPACE = "' ' || chr(9) || chr(13) || chr(10)"


def _decode(source: str, text: str, keep: str) -> str:
    """CTEs ``src`` -> ``decoded``: one row per record of ``source`` with name, event_time, v, tags, reason."""
    return f"""
txt AS (
    SELECT {keep}, {text}, trim({text}, {_SPACE}) AS t FROM {source}
), obj AS (
    SELECT *, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM txt
), parts AS (
    SELECT *,
        json_type(j -> 'name') AS name_type,
        json_type(j -> 'fields' -> 'usage_average') AS value_type,
        trim(j -> 'fields' ->> 'usage_average') AS value_text,
        json_type(j -> 'timestamp') AS ts_type,
        trim(j ->> 'timestamp') AS ts_text
    FROM obj
), typed AS (
    SELECT *,
        CASE WHEN value_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(value_text AS DOUBLE)
             WHEN value_type = 'VARCHAR' AND regexp_full_match(value_text, '{_NUMBER}')
             THEN TRY_CAST(value_text AS DOUBLE) END AS v,
        coalesce(value_type = 'VARCHAR' AND regexp_full_match(lower(value_text), '[+-]?(nan|inf|infinity)'), false)
            AS v_non_finite_text,
        CASE WHEN ts_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                  OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '{_NUMBER}'))
             THEN TRY_CAST(ts_text AS DECIMAL(38, 6)) END AS ts_num,
        CASE WHEN ts_type = 'VARCHAR' AND NOT regexp_full_match(ts_text, '{_NUMBER}')
             THEN TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts_iso
    FROM parts
), decoded AS (
    SELECT *,
        CASE WHEN j IS NULL THEN 'malformed'
             WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('name', 'timestamp', 'fields', 'tags'))) > 0
             THEN 'unknown_key'
             WHEN name_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_name'
             WHEN v IS NULL AND NOT v_non_finite_text THEN 'missing_value'
             WHEN v IS NULL OR isnan(v) OR isinf(v) THEN 'non_finite' END AS reason,
        CASE WHEN name_type = 'VARCHAR' THEN j ->> 'name' END AS name,
        coalesce(CASE WHEN ts_num < 100000000000 THEN make_timestamp(floor(ts_num * 1000000)::BIGINT)
                      WHEN ts_num IS NOT NULL THEN make_timestamp(floor(ts_num * 1000)::BIGINT) END,
                 ts_iso) AS event_time,
        CASE WHEN json_type(j -> 'tags') = 'OBJECT' THEN CAST(j -> 'tags' AS MAP(VARCHAR, VARCHAR)) END AS tags
    FROM typed
)"""


_RECORDS = "(SELECT shard_id, seq, any_value(arrival_time) AS arrival_time, any_value(data) AS data " \
           "FROM stream_records GROUP BY shard_id, seq)"
STREAM_DECODE = "WITH " + _decode(_RECORDS, "data", "shard_id, seq, arrival_time AT TIME ZONE 'UTC' AS arrival_time")
LINE_DECODE = "WITH " + _decode("socket_lines", "line", "line_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time")


def _window_stats(decode: str, size_ms: int, keys: str = "name", key_select: str = "name") -> str:
    return f"""{decode}, accepted AS (SELECT *, {key_select} FROM decoded WHERE reason IS NULL)
SELECT (epoch_us(arrival_time) // {size_ms * 1000} + 1) * {size_ms} AS "timestamp", {keys},
       max(v) AS "maxCPU", min(v) AS "minCPU", avg(v) AS "avgCPU"
FROM accepted
GROUP BY 1, {keys}
HAVING count(*) >= 2"""


JSON_DECODE_TYPED_SQL = STREAM_DECODE + """
SELECT shard_id, seq, arrival_time, name, event_time, v AS usage_average, tags
FROM decoded WHERE reason IS NULL"""

STREAM_REJECTS_SQL = STREAM_DECODE + """
SELECT shard_id, seq, arrival_time, data, reason FROM decoded WHERE reason IS NOT NULL"""

SOCKET_REJECTS_SQL = LINE_DECODE + """
SELECT line_id, arrival_time, line, reason FROM decoded WHERE reason IS NOT NULL"""

STREAM_WINDOW_STATS_5S_SQL = _window_stats(STREAM_DECODE, 5000)

SOCKET_WINDOW_STATS_10S_SQL = _window_stats(LINE_DECODE, 10000)

STREAM_WINDOW_STATS_BY_CLUSTER_SQL = _window_stats(
    STREAM_DECODE, 5000, keys="name, clustername", key_select="tags['clustername'] AS clustername")

WINDOW_FIRST_VALUE_SQL = STREAM_DECODE + """, accepted AS (SELECT * FROM decoded WHERE reason IS NULL)
SELECT (epoch_us(arrival_time) // 5000000 + 1) * 5000 AS "timestamp", name,
       arg_min(v, (arrival_time, shard_id, seq)) AS first_value
FROM accepted
GROUP BY 1, 2
HAVING count(*) >= 2"""

INDEX_CONFORM_SQL = f"""WITH docs AS ({STREAM_WINDOW_STATS_5S_SQL})
SELECT name, make_timestamp("timestamp" * 1000) AS "timestamp",
       trunc("maxCPU")::BIGINT AS "maxCPU", trunc("minCPU")::BIGINT AS "minCPU", trunc("avgCPU")::BIGINT AS "avgCPU"
FROM docs"""

INGEST_COUNTERS_SQL = """WITH
raw_rows AS (SELECT count(*) AS n FROM stream_records),
""" + STREAM_DECODE[len("WITH "):] + """,
windows AS (
    SELECT count(*) AS n FROM decoded WHERE reason IS NULL
    GROUP BY name, epoch_us(arrival_time) // 5000000
),
totals AS (
    SELECT (SELECT n FROM raw_rows) AS rows_read,
           count(*) AS records,
           count(*) FILTER (WHERE reason IS NULL) AS accepted,
           count(*) FILTER (WHERE reason = 'malformed') AS rejected_malformed,
           count(*) FILTER (WHERE reason = 'unknown_key') AS rejected_unknown_key,
           count(*) FILTER (WHERE reason = 'missing_name') AS rejected_missing_name,
           count(*) FILTER (WHERE reason = 'missing_value') AS rejected_missing_value,
           count(*) FILTER (WHERE reason = 'non_finite') AS rejected_non_finite,
           (SELECT count(*) FROM windows WHERE n >= 2) AS windows_emitted,
           (SELECT coalesce(sum(n), 0) FROM windows WHERE n >= 2) AS records_in_emitted_windows
    FROM decoded
)
SELECT counter, value::BIGINT AS value FROM (
    UNPIVOT (SELECT *, rows_read - records AS duplicate_rows FROM totals)
    ON COLUMNS(*) INTO NAME counter VALUE value
)"""

_EVENT_TIME_MARKED = STREAM_DECODE + """,
timed AS (
    SELECT *, epoch_us(event_time) AS t_us, (epoch_us(event_time) // 5000000 + 1) * 5000000 AS end_us
    FROM decoded WHERE reason IS NULL AND event_time IS NOT NULL
),
marked AS (
    SELECT *, max(t_us) OVER (ORDER BY arrival_time, shard_id, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_us
    FROM timed
)"""

LATE_RECORDS_SQL = _EVENT_TIME_MARKED + """
SELECT shard_id, seq, name, event_time, arrival_time, end_us // 1000 AS window_end, wm_us // 1000 AS watermark
FROM marked WHERE end_us <= wm_us"""

EVENT_TIME_WINDOW_STATS_SQL = _EVENT_TIME_MARKED + """
SELECT end_us // 1000 AS "timestamp", name, max(v) AS "maxCPU", min(v) AS "minCPU", avg(v) AS "avgCPU"
FROM marked WHERE wm_us IS NULL OR end_us > wm_us
GROUP BY 1, 2 HAVING count(*) >= 2"""

_HISTORY_ROWS = """WITH hist AS (
    SELECT name, esxhostname_or_cluster, (floor("timestamp" / 3600) * 3600)::BIGINT AS h,
           CASE WHEN NOT isnan(fields.usage_average) THEN fields.usage_average END AS v
    FROM (SELECT *, {tag} AS esxhostname_or_cluster FROM metric_history)
    WHERE name IS NOT NULL AND "timestamp" IS NOT NULL
)"""


def _hourly(tag: str | None) -> str:
    key = f", esxhostname_or_cluster AS {tag}" if tag else ""
    group = ", esxhostname_or_cluster" if tag else ""
    return _HISTORY_ROWS.format(tag=f"tags.{tag}" if tag else "NULL") + f"""
SELECT name{key}, strftime(make_timestamp(h * 1000000), '%Y-%m-%d %H:00:00') AS "timestamp",
       format('{{:,.2f}}', min(v)) AS "min", format('{{:,.2f}}', max(v)) AS "max",
       format('{{:,.2f}}', avg(v)) AS "avg",
       year(make_timestamp(h * 1000000))::INT AS "year", month(make_timestamp(h * 1000000))::INT AS "month",
       day(make_timestamp(h * 1000000))::INT AS "day", hour(make_timestamp(h * 1000000))::INT AS "hour"
FROM hist GROUP BY name{group}, h"""


HOURLY_ROLLUP_SQL = _hourly(None)
HOURLY_ROLLUP_BY_CLUSTER_SQL = _hourly("clustername")
HOURLY_ROLLUP_BY_HOST_SQL = _hourly("esxhostname")

HOURLY_ROLLUP_NUMERIC_SQL = _HISTORY_ROWS.format(tag="NULL") + """
SELECT name, make_timestamp(h * 1000000) AS hour_start, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS avg_value, count(v) AS samples, count(*) AS row_count
FROM hist GROUP BY name, h"""

LANDING_LAG_SQL = """WITH pairs AS (
    SELECT make_timestamp((floor("timestamp" / 3600) * 3600)::BIGINT * 1000000) AS event_hour,
           make_timestamp(year::INT, month::INT, day::INT, hour::INT, 0, 0) AS landing_hour
    FROM metric_history WHERE "timestamp" IS NOT NULL
)
SELECT event_hour, landing_hour, (datediff('hour', event_hour, landing_hour))::INT AS lag_hours,
       count(*) AS row_count
FROM pairs GROUP BY event_hour, landing_hour"""

HISTORY_WINDOW_BACKFILL_SQL = """SELECT ("timestamp"::BIGINT // 5 + 1) * 5000 AS "timestamp", name,
       max(fields.usage_average) AS "maxCPU", min(fields.usage_average) AS "minCPU",
       avg(fields.usage_average) AS "avgCPU"
FROM metric_history
WHERE name IS NOT NULL AND "timestamp" IS NOT NULL AND fields.usage_average IS NOT NULL
  AND NOT isnan(fields.usage_average)
GROUP BY 1, 2 HAVING count(*) >= 2"""

HISTORY_PARQUET_ARCHIVE_SQL = """SELECT fields.usage_average AS usage_average, name,
       tags.clustername AS clustername, tags.cpu AS cpu, tags.dcname AS dcname, tags.esxhostname AS esxhostname,
       tags.host AS host, tags.moid AS moid, tags.source AS source, tags.vcenter AS vcenter,
       "timestamp", year, month, day, hour
FROM metric_history"""

_STAT = """CASE WHEN json_exists(j, '$.{camel}') THEN TRY_CAST(j ->> '{camel}' AS DOUBLE)
             ELSE TRY_CAST(j ->> '{snake}' AS DOUBLE) END AS "{camel}\""""

INDEX_READBACK_SQL = f"""SELECT doc_id, index_name, doc_type, j ->> 'name' AS name,
       CASE WHEN json_type(j -> 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(j ->> 'timestamp' AS DOUBLE)::BIGINT
            WHEN json_type(j -> 'timestamp') = 'VARCHAR'
            THEN epoch_ms(TRY_CAST(j ->> 'timestamp' AS TIMESTAMPTZ)) END AS "timestamp",
       {_STAT.format(camel="maxCPU", snake="max_c_p_u")},
       {_STAT.format(camel="minCPU", snake="min_c_p_u")},
       {_STAT.format(camel="avgCPU", snake="avg_c_p_u")}
FROM (SELECT *, source::JSON AS j FROM metric_docs)"""

INDEX_REPLAY_DEDUP_SQL = f"""WITH docs AS ({INDEX_READBACK_SQL})
SELECT min(doc_id) AS doc_id, name, "timestamp", "maxCPU", "minCPU", "avgCPU", count(*) AS copies
FROM docs GROUP BY name, "timestamp", "maxCPU", "minCPU", "avgCPU\""""

INDEX_UPSERT_SQL = f"""WITH new_docs AS ({STREAM_WINDOW_STATS_5S_SQL}),
stored AS ({INDEX_READBACK_SQL})
SELECT name, "timestamp", "maxCPU", "minCPU", "avgCPU", 'new' AS origin FROM new_docs
UNION ALL
SELECT name, "timestamp", "maxCPU", "minCPU", "avgCPU", 'stored' AS origin FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM new_docs n WHERE n.name = s.name AND n."timestamp" = s."timestamp")"""

INDEX_SINK_WRITE_SQL = f"""WITH docs AS (
    SELECT 5 AS window_seconds, * FROM ({STREAM_WINDOW_STATS_5S_SQL})
    UNION ALL
    SELECT 10 AS window_seconds, * FROM ({SOCKET_WINDOW_STATS_10S_SQL})
)
SELECT substr(sha256(to_json([window_seconds::VARCHAR, name, "timestamp"::VARCHAR])), 1, 40) AS doc_id, *
FROM docs"""

STREAM_HOURLY_ROLLUP_SQL = STREAM_DECODE + """
SELECT name, date_trunc('hour', event_time) AS hour_start, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS avg_value, count(*) AS records
FROM decoded WHERE reason IS NULL AND event_time IS NOT NULL
GROUP BY 1, 2"""

STREAM_ARCHIVE_PARQUET_SQL = STREAM_DECODE + """
SELECT shard_id, seq, name, floor(epoch_us(event_time) / 1000000)::INT AS "timestamp", v AS usage_average,
       tags['clustername'] AS clustername, tags['cpu'] AS cpu, tags['dcname'] AS dcname,
       tags['esxhostname'] AS esxhostname, tags['host'] AS host, tags['moid'] AS moid, tags['source'] AS source,
       tags['vcenter'] AS vcenter,
       strftime(arrival_time, '%Y') AS year, strftime(arrival_time, '%m') AS month,
       strftime(arrival_time, '%d') AS day, strftime(arrival_time, '%H') AS hour
FROM decoded WHERE reason IS NULL"""

ARRIVAL_LAG_HISTOGRAM_SQL = STREAM_DECODE + """,
lags AS (
    SELECT name, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag
    FROM decoded WHERE reason IS NULL AND event_time IS NOT NULL
),
bucketed AS (
    SELECT name, CASE WHEN lag < 0 THEN 0 WHEN lag < 1 THEN 1 WHEN lag < 2 THEN 2 WHEN lag < 4 THEN 3
                      WHEN lag < 5 THEN 4 WHEN lag < 10 THEN 5 WHEN lag < 30 THEN 6 WHEN lag < 60 THEN 7
                      WHEN lag < 300 THEN 8 WHEN lag < 3600 THEN 9 WHEN lag < 21600 THEN 10 ELSE 11 END AS bucket
    FROM lags
),
counts AS (SELECT name, bucket, count(*) AS records FROM bucketed GROUP BY ALL)
SELECT name,
       CASE WHEN bucket > 0 THEN ([0, 1, 2, 4, 5, 10, 30, 60, 300, 3600, 21600])[bucket]::DOUBLE END
           AS lag_from_seconds,
       CASE WHEN bucket < 11 THEN ([0, 1, 2, 4, 5, 10, 30, 60, 300, 3600, 21600])[bucket + 1]::DOUBLE END
           AS lag_below_seconds,
       records,
       sum(records) OVER (PARTITION BY name ORDER BY bucket) / sum(records) OVER (PARTITION BY name)
           AS cumulative_share
FROM counts"""

# The first reply that isn't an overload settles a document; five resends are allowed.
INDEX_WRITE_RETRY_SQL = """
WITH replies AS (SELECT DISTINCT doc_id, attempt, status, error FROM index_replies WHERE attempt <= 6),
open AS (
    SELECT *, count(*) FILTER (status <> 429) OVER (
        PARTITION BY doc_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS settled
    FROM replies
)
SELECT doc_id, count(*) AS attempts, arg_max(status, attempt) AS status,
       nullif(arg_max(coalesce(error, ''), attempt), '') AS error,
       CASE WHEN arg_max(status, attempt) IN (200, 201) THEN 'stored'
            WHEN arg_max(status, attempt) <> 429 THEN 'refused'
            WHEN max(attempt) = 6 THEN 'given_up' ELSE 'pending' END AS outcome
FROM open WHERE settled = 0 GROUP BY doc_id"""

INDEX_DELIVERY_AUDIT_SQL = """
WITH last AS (
    SELECT doc_id, max(attempt) AS last_attempt, arg_max(status, attempt) AS last_status FROM index_replies GROUP BY doc_id
)
SELECT doc_id, 'missing' AS finding, last_attempt, last_status, NULL AS source
FROM last WHERE last_status IN (200, 201) AND doc_id NOT IN (SELECT doc_id FROM metric_docs)
UNION ALL
SELECT d.doc_id, CASE WHEN l.doc_id IS NULL THEN 'unlogged' ELSE 'unconfirmed' END, last_attempt, last_status, source
FROM metric_docs d LEFT JOIN last l ON l.doc_id = d.doc_id
WHERE l.doc_id IS NULL OR last_status NOT IN (200, 201)"""

# Each start reads a shard after a position: none, or its last record before the stream was opened.
SHARDED_LOG_OFFSETS_SQL = STREAM_DECODE + """, positions AS (
    SELECT 'earliest' AS start, shard_id, NULL AS last FROM decoded GROUP BY shard_id
    UNION ALL
    SELECT 'latest', shard_id, max(seq) FILTER (arrival_time < TIMESTAMP '2024-05-09 12:00:00') FROM decoded GROUP BY shard_id
)
SELECT start, (epoch_us(arrival_time) // 5000000 + 1) * 5000 AS "timestamp", name,
       max(v) AS "maxCPU", min(v) AS "minCPU", avg(v) AS "avgCPU"
FROM decoded JOIN positions USING (shard_id)
WHERE reason IS NULL AND (last IS NULL OR seq > last)
GROUP BY ALL HAVING count(*) >= 2"""

HOST_LATEST_USAGE_SQL = "WITH " + _decode(
    "(SELECT shard_id, seq, any_value(partition_key) AS moid, any_value(arrival_time) AS arrival_time, any_value(data) AS data "
    "FROM stream_records GROUP BY shard_id, seq)", "data", "shard_id, seq, moid, arrival_time AT TIME ZONE 'UTC' AS arrival_time") + """,
ranked AS (
    SELECT *, tags['cpu'] AS cpu, row_number() OVER (
        PARTITION BY moid, name, tags['cpu'] ORDER BY event_time DESC, arrival_time DESC, shard_id DESC, seq DESC) AS place
    FROM decoded WHERE reason IS NULL AND event_time IS NOT NULL
)
SELECT moid, name, cpu, v AS usage_average, event_time, arrival_time FROM ranked WHERE place = 1"""

CLUSTER_USAGE_ANOMALIES_SQL = """WITH hours AS (
    SELECT name, tags.clustername AS clustername, "timestamp"::BIGINT // 3600 AS h, avg(fields.usage_average) AS avg_value
    FROM metric_history
    WHERE name IS NOT NULL AND "timestamp" IS NOT NULL AND tags.clustername IS NOT NULL AND NOT isnan(fields.usage_average)
    GROUP BY ALL
), compared AS (
    SELECT a.name, a.clustername, a.h, a.avg_value, avg(b.avg_value) AS usual_value, stddev_samp(b.avg_value) AS spread
    FROM hours a JOIN hours b ON a.name = b.name AND a.clustername = b.clustername AND b.h BETWEEN a.h - 168 AND a.h - 1
    GROUP BY ALL HAVING count(*) >= 24
)
SELECT name, clustername, make_timestamp(h * 3600000000) AS hour_start, avg_value, usual_value,
       (avg_value - usual_value) / spread AS deviations
FROM compared WHERE spread > 1e-6 * abs(usual_value) AND abs(avg_value - usual_value) > 3 * spread"""

HISTORY_STREAM_MERGE_SQL = f"""WITH arrived AS ({STREAM_ARCHIVE_PARQUET_SQL}), landed AS ({HISTORY_PARQUET_ARCHIVE_SQL}),
once AS (
    SELECT name, "timestamp", usage_average, clustername, cpu, dcname, esxhostname, host, moid, source, vcenter, min(new) AS new
    FROM (SELECT *, 0 AS new FROM landed UNION ALL BY NAME SELECT * EXCLUDE (shard_id, seq), 1 AS new FROM arrived)
    GROUP BY ALL
), hours AS (
    SELECT name, "timestamp"::BIGINT // 3600 AS h, new, CASE WHEN NOT isnan(usage_average) THEN usage_average END AS v
    FROM once WHERE name IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT name, make_timestamp(h * 3600000000) AS hour_start, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value,
       count(*) AS samples, sum(new)::BIGINT AS new_samples
FROM hours GROUP BY name, h"""

# Query name -> statement.
REFERENCE_SQL = {
    "json_decode_typed": JSON_DECODE_TYPED_SQL,
    "stream_rejects": STREAM_REJECTS_SQL,
    "socket_rejects": SOCKET_REJECTS_SQL,
    "stream_window_stats_5s": STREAM_WINDOW_STATS_5S_SQL,
    "socket_window_stats_10s": SOCKET_WINDOW_STATS_10S_SQL,
    "stream_window_stats_by_cluster": STREAM_WINDOW_STATS_BY_CLUSTER_SQL,
    "window_first_value": WINDOW_FIRST_VALUE_SQL,
    "index_conform": INDEX_CONFORM_SQL,
    "ingest_counters": INGEST_COUNTERS_SQL,
    "late_records": LATE_RECORDS_SQL,
    "event_time_window_stats": EVENT_TIME_WINDOW_STATS_SQL,
    "hourly_rollup": HOURLY_ROLLUP_SQL,
    "hourly_rollup_by_cluster": HOURLY_ROLLUP_BY_CLUSTER_SQL,
    "hourly_rollup_by_host": HOURLY_ROLLUP_BY_HOST_SQL,
    "hourly_rollup_numeric": HOURLY_ROLLUP_NUMERIC_SQL,
    "landing_lag": LANDING_LAG_SQL,
    "history_window_backfill": HISTORY_WINDOW_BACKFILL_SQL,
    "history_parquet_archive": HISTORY_PARQUET_ARCHIVE_SQL,
    "index_readback": INDEX_READBACK_SQL,
    "index_replay_dedup": INDEX_REPLAY_DEDUP_SQL,
    "index_upsert": INDEX_UPSERT_SQL,
    "index_sink_write": INDEX_SINK_WRITE_SQL,
    "hourly_rollup_incremental": HOURLY_ROLLUP_SQL,
    "stream_hourly_rollup": STREAM_HOURLY_ROLLUP_SQL,
    "stream_archive_parquet": STREAM_ARCHIVE_PARQUET_SQL,
    "arrival_lag_histogram": ARRIVAL_LAG_HISTOGRAM_SQL,
    "index_write_retry": INDEX_WRITE_RETRY_SQL,
    "index_delivery_audit": INDEX_DELIVERY_AUDIT_SQL,
    "sharded_log_offsets": SHARDED_LOG_OFFSETS_SQL,
    "host_latest_usage": HOST_LATEST_USAGE_SQL,
    "cluster_usage_anomalies": CLUSTER_USAGE_ANOMALIES_SQL,
    "history_stream_merge": HISTORY_STREAM_MERGE_SQL,
}
