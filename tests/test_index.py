"""Index writer: bulk grouping, failure policy, deterministic ids and folder-backed readback."""

import pytest

from rollstat.operators import documents
from rollstat.plans import index


def test_readback_and_replay_sets(spark):
    # Stored documents made up for the test: a replay copy, a snake-case one and an ISO time.
    stored = spark.createDataFrame([
        ("1", "metrics", "cpu", '{"name":"cpu","maxCPU":45,"minCPU":10.0,"avgCPU":25.0,"timestamp":1704067205000}'),
        ("2", "metrics", "cpu", '{"name":"cpu","maxCPU":45.0,"minCPU":10,"avgCPU":25,"timestamp":1704067205000}'),
        ("3", "metrics", "_doc", '{"name":"cpu","max_c_p_u":1.5,"min_c_p_u":1,"avg_c_p_u":1.2,'
                                 '"timestamp":"2024-01-01T00:00:10Z"}'),
        ("4", "metrics", "cpu", '{"name":"cpu","maxCPU":2,"minCPU":1,"timestamp":1704067205000}'),
    ], "doc_id string, index_name string, doc_type string, source string")
    typed = documents.stored_documents(stored)
    rows = {r.doc_id: r for r in typed.collect()}
    assert rows["3"].timestamp == 1704067210000 and rows["3"].maxCPU == 1.5
    assert rows["4"].avgCPU is None
    sets = {(r.doc_id, r.copies) for r in documents.replay_sets(typed).collect()}
    assert sets == {("1", 2), ("3", 1), ("4", 1)}
    deletes = [r.doc_id for r in documents.replay_deletes(typed, documents.replay_sets(typed)).collect()]
    assert deletes == ["2"]


def test_upsert_keeps_unmatched_and_null_times(spark):
    cols = "name string, timestamp long, maxCPU double, minCPU double, avgCPU double"
    stored = spark.createDataFrame([("cpu", 5000, 1.0, 1.0, 1.0), ("cpu", 5000, 2.0, 2.0, 2.0),
                                    ("cpu", None, 3.0, 3.0, 3.0), ("mem", 5000, 4.0, 4.0, 4.0)], cols)
    new = spark.createDataFrame([("cpu", 5000, 9.0, 9.0, 9.0)], cols)
    got = sorted((r.name, r.timestamp, r.maxCPU, r.origin) for r in documents.upsert(stored, new).collect()
                 if r.timestamp is not None)
    assert got == [("cpu", 5000, 9.0, "new"), ("mem", 5000, 4.0, "stored")]
    assert documents.upsert(stored, new).where("timestamp IS NULL").count() == 1


def test_upsert_and_replay_jobs_send_actions(spark, scratch, data_root):
    warehouse = f"{data_root}/sf0.001"
    options = index.folder_index_options(f"{scratch}/idx")
    index.apply_upsert(spark, warehouse, options)
    written = index.window_index_contents(spark, f"{scratch}/idx")
    assert written.count() == live_docs_count(spark, warehouse)
    index.clean_replays(spark, warehouse, options)
    actions = spark.read.schema(index.FOLDER_ACTION_SCHEMA).json(f"{scratch}/idx/metrics")
    stored = index.index_readback(spark, warehouse)
    copies = stored.count() - index.index_replay_dedup(spark, warehouse).count()
    assert actions.where("op = 'delete'").select("doc_id").distinct().count() >= copies


def live_docs_count(spark, warehouse):
    from rollstat.plans import live
    return live.stream_window_stats_5s(spark, warehouse).count()


def test_upsert_into_an_index_that_has_the_new_ids_loses_nothing(spark, scratch, data_root):
    import os
    source, warehouse = f"{data_root}/sf0.001", f"{scratch}/wh"
    os.makedirs(warehouse)
    os.symlink(f"{source}/stream_records.parquet", f"{warehouse}/stream_records.parquet")
    first = index.index_upsert(spark, source)
    new = index.live_documents_with_ids(spark, source)
    index.documents.index_actions(new, index.WINDOW_FIELDS).selectExpr(
        "doc_id", "'metrics' AS index_name", "'_doc' AS doc_type", "source").write.parquet(f"{warehouse}/metric_docs.parquet")
    again = index.index_upsert(spark, warehouse)
    assert again.count() == first.where("origin = 'new'").count() == new.count()
    assert again.where("origin != 'new'").count() == 0
