"""Sample cleaning and capacity reports against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from rollstat.plans import history, streams
from rollstat.schemas import TAG_NAMES
from rollstat.sources import tables


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return tables.history(spark, f"{data_root}/odd").collect()


def comparable(value):
    return "nan" if value is not None and value != value else value


def test_each_sample_is_kept_once(spark, data_root, rows):
    expected = Counter((row["name"], row.timestamp, comparable(row.fields and row.fields.usage_average),
                        *(row.tags and row.tags[tag] for tag in TAG_NAMES)) for row in rows)
    found = history.history_dedup(spark, f"{data_root}/odd").collect()
    assert {(*r[:2], comparable(r[2]), *r[3:11]): r.copies for r in found} == dict(expected)
    assert len(found) == len(expected)


def test_gaps_match_the_sorted_times(spark, data_root, rows):
    times = defaultdict(set)
    for row in rows:
        if row.timestamp is not None and row.tags and row.tags.esxhostname is not None:
            times[row.tags.esxhostname].add(row.timestamp)
    latest, expected = max(max(t) for t in times.values()), set()
    for host, seen in times.items():
        ordered = sorted(seen)
        expected |= {(host, a, b, b - a) for a, b in zip(ordered, ordered[1:]) if b - a > 900}
        if latest - ordered[-1] > 900:
            expected.add((host, ordered[-1], None, latest - ordered[-1]))
    found = history.host_reporting_gaps(spark, f"{data_root}/odd").selectExpr(
        "esxhostname", "unix_seconds(last_seen)", "unix_seconds(seen_again)", "silent_seconds").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_percentiles_occur_and_reach_their_share(spark, data_root, rows):
    groups = defaultdict(list)
    for row in rows:
        value = row.fields and row.fields.usage_average
        if row["name"] is not None and row.timestamp is not None and value is not None and value == value:
            day = dt.datetime.fromtimestamp(row.timestamp, dt.timezone.utc).date()
            groups[row["name"], row.tags and row.tags.esxhostname, day].append(value)
    expected = {key: (len(v), *(sorted(v)[-(-p * len(v) // 100) - 1] for p in (50, 95, 99))) for key, v in groups.items()}
    found = history.host_usage_percentiles(spark, f"{data_root}/odd").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


def test_retries_are_chained(spark, data_root):
    warehouse = f"{data_root}/odd"
    stream = tables.read_table(spark, warehouse, "stream_records").dropDuplicates(["shard_id", "seq"]).toPandas()
    stream = stream.sort_values(["partition_key", "data", "arrival_time", "shard_id", "seq"])
    same = (stream[["partition_key", "data"]] == stream[["partition_key", "data"]].shift()).all(axis=1)
    retry = same & (stream["arrival_time"].diff() <= pd.Timedelta(seconds=30))
    chains = stream.assign(chain=(~retry).cumsum()).groupby("chain").agg(
        shard_id=("shard_id", "first"), seq=("seq", "first"), n=("seq", "size"))
    found = streams.stream_retry_dedup(spark, warehouse).collect()
    assert {(r.shard_id, r.seq): r.retries for r in found} == {(r.shard_id, r.seq): r.n - 1 for r in chains.itertuples()}
    assert sum(r.retries for r in found) > 0
