"""Decoding of metric records: acceptance, reject reasons, values, event times and tags.

All records here are made up for the test.
"""

import datetime as dt

import pytest

from rollstat.functions.decode import decode_metrics
from rollstat.operators import records

UTC = dt.timezone.utc


def decode_one(spark, text):
    row = decode_metrics(spark.createDataFrame([(text,)], "data string"), "data").collect()[0]
    return row


@pytest.mark.parametrize("text,reason", [
    ('{"name":"cpu","timestamp":1704067200,"fields":{"usage_average":10},"tags":{"clustername":"c0"}}', None),
    ('  {"name":"cpu","fields":{"usage_average":10}}\t\r\n', None),
    ('', "malformed"),
    ('   ', "malformed"),
    ('[1]', "malformed"),
    ('null', "malformed"),
    ('"text"', "malformed"),
    ('{"name":"cpu","fields":{"usage_average":3', "malformed"),
    ('{"name":"cpu","fields":{"usage_average":1}} trailing', "malformed"),
    ('{"name":"cpu","fields":{"usage_average":1}}{"name":"mem"}', "malformed"),
    ('{"name":"cpu","fields":{"usage_average":NaN}}', "malformed"),
    ('{"name":"cpu","fields":{"usage_average":1},"collector_version":"2"}', "unknown_key"),
    ('{"Name":"cpu","fields":{"usage_average":1}}', "unknown_key"),
    ('{"collector_version":"2","fields":{"usage_average":"NaN"}}', "unknown_key"),
    ('{"fields":{"usage_average":1}}', "missing_name"),
    ('{"name":null,"fields":{"usage_average":1}}', "missing_name"),
    ('{"name":5,"fields":{"usage_average":1}}', "missing_name"),
    ('{"name":"cpu"}', "missing_value"),
    ('{"name":"cpu","fields":null}', "missing_value"),
    ('{"name":"cpu","fields":{"usage_maximum":3}}', "missing_value"),
    ('{"name":"cpu","fields":{"usage_average":null}}', "missing_value"),
    ('{"name":"cpu","fields":{"usage_average":"abc"}}', "missing_value"),
    ('{"name":"cpu","fields":{"usage_average":true}}', "missing_value"),
    ('{"name":"cpu","fields":{"usage_average":[1]}}', "missing_value"),
    ('{"name":"cpu","fields":[1,2]}', "missing_value"),
    ('{"name":"cpu","fields":{"usage_average":"NaN"}}', "non_finite"),
    ('{"name":"cpu","fields":{"usage_average":"-Infinity"}}', "non_finite"),
    ('{"name":"cpu","fields":{"usage_average":1e400}}', "non_finite"),
    ('{"name":"cpu","fields":{"usage_average":"1e400"}}', "non_finite"),
])
def test_reject_reasons(spark, text, reason):
    assert decode_one(spark, text).reason == reason


def test_accepted_values(spark):
    row = decode_one(spark, '{"name":"cpu ","fields":{"usage_average":"7.5","usage_maximum":9},'
                            '"tags":{"clustername":"Clúster","n":5},"timestamp":1715409991.8}')
    assert row.reason is None
    assert row.name == "cpu "
    assert row.usage_average == 7.5
    assert row.tags == {"clustername": "Clúster", "n": "5"}
    assert row.event_time.replace(tzinfo=UTC) == dt.datetime(2024, 5, 11, 6, 46, 31, 800000, tzinfo=UTC)


@pytest.mark.parametrize("stamp,expected", [
    ("1715409991", dt.datetime(2024, 5, 11, 6, 46, 31, tzinfo=UTC)),
    ("1715409991123", dt.datetime(2024, 5, 11, 6, 46, 31, 123000, tzinfo=UTC)),
    ('"1715409991.25"', dt.datetime(2024, 5, 11, 6, 46, 31, 250000, tzinfo=UTC)),
    ('"2024-05-10T12:09:05Z"', dt.datetime(2024, 5, 10, 12, 9, 5, tzinfo=UTC)),
    ('"2024-05-10T14:09:05+02:00"', dt.datetime(2024, 5, 10, 12, 9, 5, tzinfo=UTC)),
    ("99999999999", dt.datetime.fromtimestamp(99999999999, UTC)),
    ("100000000000", dt.datetime.fromtimestamp(100000000, UTC)),
    ("null", None),
    ('"soon"', None),
    ("true", None),
])
def test_event_time_forms(spark, stamp, expected):
    row = decode_one(spark, '{"name":"cpu","fields":{"usage_average":1},"timestamp":%s}' % stamp)
    assert row.reason is None
    got = row.event_time.replace(tzinfo=UTC) if row.event_time else None
    assert got == expected


def test_missing_timestamp_and_tags_are_accepted(spark):
    row = decode_one(spark, '{"name":"cpu","fields":{"usage_average":2}}')
    assert row.reason is None and row.event_time is None and row.tags is None


def test_copies_count_once_and_retries_stay(spark):
    arrival = dt.datetime(2024, 5, 6, 0, 0, 1)
    text = '{"name":"cpu","fields":{"usage_average":2}}'
    raw = spark.createDataFrame([
        (1, "shard-0", "p", arrival, text),
        (1, "shard-0", "p", arrival, text),          # exact repeat of the log row
        (2, "shard-0", "p", arrival, text),          # producer retry under a new sequence
        (1, "shard-1", "p", arrival, "[1]"),
        (1, "shard-1", "p", arrival, "[1]"),
    ], "seq long, shard_id string, partition_key string, arrival_time timestamp, data string")
    accepted = records.accepted_stream_records(raw).collect()
    rejected = records.rejected_stream_records(raw).collect()
    assert sorted((r.shard_id, r.seq) for r in accepted) == [("shard-0", 1), ("shard-0", 2)]
    assert [(r.shard_id, r.seq, r.reason) for r in rejected] == [("shard-1", 1, "malformed")]


def test_every_record_is_accepted_or_rejected(spark, data_root):
    from rollstat.sources import tables
    raw = tables.stream_records(spark, f"{data_root}/odd")
    distinct = raw.select("shard_id", "seq").distinct().count()
    accepted = records.accepted_stream_records(raw)
    rejected = records.rejected_stream_records(raw)
    assert accepted.count() + rejected.count() == distinct
    assert accepted.join(rejected, ["shard_id", "seq"]).count() == 0


def test_generic_decode_and_measurement_lookup(spark):
    from pyspark.sql import functions as F

    from rollstat.functions.decode import measurement, parse_generic
    texts = [' {"a": 1} ', "{cut", '{"a":1} x', '{"a":1}] x', '{"a":1},[1', '1,"b":2', '1} x', '[{"a":[{}]}]']
    df = spark.createDataFrame([(text,) for text in texts], "data string")
    got = [r[0] for r in df.select(F.to_json(parse_generic(F.col("data")))).collect()]
    assert got == ['{"a":1}', *[None] * 6, '[{"a":[{}]}]']
    m = spark.createDataFrame([({"usage_average": 2.5},), ({},)], "fields map<string,double>")
    assert [r[0] for r in m.select(measurement(F.col("fields"))).collect()] == [2.5, None]


def test_catalog_table_reads_declared_columns(spark, data_root):
    from rollstat.sources import tables
    tables.history(spark, f"{data_root}/sf0.001").withColumn("extra", F_lit()).createOrReplaceTempView("vcenter")
    got = tables.catalog_table(spark, "vcenter")
    assert got.columns == tables.TABLE_SCHEMAS["metric_history"].fieldNames()
    assert got.count() == tables.history(spark, f"{data_root}/sf0.001").count()


def F_lit():
    from pyspark.sql import functions as F
    return F.lit(1)


def test_text_after_the_object_is_malformed(spark):
    good = '{"name":"a}]","fields":{"usage_average":1}}'
    texts = [good, good + "] x", good + "],[1", good + "]", good + "} x", good + "," + good, f"[{good}]"]
    raw = spark.createDataFrame([(i, "s", None, text) for i, text in enumerate(texts)],
                                "seq long, shard_id string, arrival_time timestamp, data string")
    assert [r.seq for r in records.accepted_stream_records(raw, ("name",)).collect()] == [0]


def test_only_full_date_times_are_event_times(spark):
    texts = {"2024-05-06T01:02:03Z": 1714957323, "2024-05-06 01:02:03": 1714957323, "2024-05-06T03:02:03.5+02:00": 1714957323,
             "2024-05-06T01:02": 1714957320, "12:30": None, "2024-05": None, "2024-05-06": None, "soon": None}
    raw = spark.createDataFrame(
        [(i, "s", None, '{"name":"a","fields":{"usage_average":1},"timestamp":"%s"}' % text) for i, text in enumerate(texts)],
        "seq long, shard_id string, arrival_time timestamp, data string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = records.accepted_stream_records(raw, ("event_time",)).selectExpr("seq", "unix_seconds(event_time) AS at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["at"] for r in sorted(rows)] == list(texts.values())
