"""Builders of small made-up inputs for the tests."""

import datetime as dt
import json

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def utc(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def record(name, value, event_seconds=None, **extra):
    body = {"name": name, "fields": {"usage_average": value}}
    if event_seconds is not None:
        body["timestamp"] = event_seconds
    body.update(extra)
    return json.dumps(body)


def stream_rows(spark, items, shard="shardId-000000000000"):
    """``items``: (arrival seconds, data text); sequence numbers follow the list order."""
    rows = [(i + 1, shard, "host-1", utc(a), d) for i, (a, d) in enumerate(items)]
    return spark.createDataFrame(
        rows, "seq long, shard_id string, partition_key string, arrival_time timestamp, data string")


def history_rows(spark, items):
    """``items``: (name, timestamp, value, clustername)."""
    rows = []
    for name, ts, value, cluster in items:
        fields = None if value == "no-fields" else (value,)
        tags = (cluster, None, "dc", "esx", "h", "moid", "src", "vc")
        rows.append((name, ts, fields, tags, "2024", "01", "01", "00"))
    schema = ("name string, timestamp int, fields struct<usage_average: double>, "
              "tags struct<clustername: string, cpu: string, dcname: string, esxhostname: string, host: string, "
              "moid: string, source: string, vcenter: string>, year string, month string, day string, hour string")
    return spark.createDataFrame(rows, schema)
