"""Jobs that read, clean and write the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstat.operators import delivery, documents
from rollstat.plans import live
from rollstat.session import checkpoint_root, work_path
from rollstat.schemas import INDEX_MAPPING
from rollstat.sinks.index import create_index, write_actions
from rollstat.sources import tables

FOLDER_ACTION_SCHEMA = "op string, index string, doc_id string, doc_type string, source string, seq string"
REPORT_SCHEMA = ("task string, doc_id string, op string, bulk long, trigger string, bulk_actions_bytes long, "
                 "attempts long, status long, error string")
WINDOW_FIELDS = ("timestamp", "name", "maxCPU", "minCPU", "avgCPU", "window_seconds")


def folder_index_options(root: str, index: str = "metrics", **policy) -> dict[str, str]:
    return {"transport": "folder", "path": root, "index": index, **{k: str(v) for k, v in policy.items()}}


def read_folder_index(spark: SparkSession, root: str, index: str = "metrics") -> DataFrame:
    """Contents of a folder-backed index: the last action per id, where it is an ``index`` action.

    Columns are those of a match-all read: doc_id, index_name, doc_type, source.
    """
    actions = spark.read.schema(FOLDER_ACTION_SCHEMA).json(f"{root.rstrip('/')}/{index}")
    latest = actions.groupBy("doc_id").agg(
        F.max_by(F.struct("op", "index", "doc_type", "source"), "seq").alias("a"))
    return latest.where(F.col("a.op") == "index").select(
        "doc_id", F.col("a.index").alias("index_name"), F.col("a.doc_type").alias("doc_type"),
        F.col("a.source").alias("source"))


def index_readback(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stored document of the index as typed columns (the whole index, not a first page)."""
    return documents.stored_documents(tables.metric_docs(spark, warehouse))


def load_stored_index(spark: SparkSession, warehouse: str, options: dict[str, str]) -> None:
    """Copy the stored documents, with their ids and sources, into the index described by ``options``."""
    stored = tables.metric_docs(spark, warehouse)
    write_actions(stored.select("doc_id", F.lit("index").alias("op"), "source"), options)


def stored_contents(spark: SparkSession, root: str) -> DataFrame:
    """A folder index read back like the stored table: doc_id plus typed document columns."""
    return documents.stored_documents(read_folder_index(spark, root))


def index_replay_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Collapse replay copies in the index and return the documents left, with their copy counts.

    The stored documents are copied into a fresh folder index, every copy but
    one of each set is deleted through the bulk writer, and the documents
    left are read back and matched with the size of their set.
    """
    root = work_path(spark, "replay_dedup", fresh=True)
    options = folder_index_options(root)
    load_stored_index(spark, warehouse, options)
    clean_replays(spark, warehouse, options)
    sets = documents.replay_sets(index_readback(spark, warehouse)).select("doc_id", "copies")
    left = stored_contents(spark, root).select("doc_id", "name", "timestamp", *documents.STAT_FIELDS)
    return left.join(sets, "doc_id")


def clean_replays(spark: SparkSession, warehouse: str, options: dict[str, str]) -> None:
    """Delete every replay copy but one from the index described by ``options``."""
    write_actions(replay_cleanup_actions(spark, warehouse), options)


def replay_cleanup_actions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Delete actions removing every replay copy but the kept one of each set."""
    stored = index_readback(spark, warehouse)
    return documents.replay_deletes(stored, documents.replay_sets(stored))


def live_documents_with_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    docs = live.live_documents(tables.stream_records(spark, warehouse))
    return documents.window_document_ids(docs, live.LIVE_WINDOW_SECONDS)


def socket_documents_with_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    docs = live.socket_documents(tables.socket_lines(spark, warehouse))
    return documents.window_document_ids(docs, live.SOCKET_WINDOW_SECONDS)


def index_upsert_actions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Delete actions for superseded stored documents and index actions for the new ones.

    A stored document whose id is written anew is overwritten, not deleted:
    actions on one id have no order.  The new documents are computed once.
    """
    checkpoint_root(spark)
    stored = index_readback(spark, warehouse)
    new = live_documents_with_ids(spark, warehouse).checkpoint(eager=True)
    replaced = documents.superseded(stored, new).join(new.select("doc_id"), "doc_id", "left_anti")
    deletes = documents.delete_actions(replaced)
    return deletes.unionByName(documents.index_actions(new, WINDOW_FIELDS))


def apply_upsert(spark: SparkSession, warehouse: str, options: dict[str, str]) -> None:
    """Remove superseded stored documents and write the new ones (ids from window size, name and end)."""
    write_actions(index_upsert_actions(spark, warehouse), options)


def index_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the live 5-second documents into a copy of the stored index; return what it then holds.

    Stored documents go into a fresh folder index under their own ids; the
    upsert deletes every stored document whose (name, window end) a new one
    has and writes the new ones with ids from window size, name and end.
    The contents are read back; ``origin`` tells the new documents (by id)
    from the stored ones that were kept.
    """
    root = work_path(spark, "upsert", fresh=True)
    options = folder_index_options(root)
    load_stored_index(spark, warehouse, options)
    actions = index_upsert_actions(spark, warehouse).checkpoint(eager=True)
    write_actions(actions, options)
    new_ids = actions.where(F.col("op") == "index").select("doc_id", F.lit("new").alias("origin"))
    contents = stored_contents(spark, root).join(new_ids, "doc_id", "left")
    return contents.select("name", "timestamp", *documents.STAT_FIELDS,
                           F.coalesce("origin", F.lit("stored")).alias("origin"))


def write_window_documents(spark: SparkSession, warehouse: str, options: dict[str, str]) -> None:
    """Send both window jobs' documents to the index with deterministic ids."""
    actions = documents.index_actions(live_documents_with_ids(spark, warehouse), WINDOW_FIELDS).unionByName(
        documents.index_actions(socket_documents_with_ids(spark, warehouse), WINDOW_FIELDS))
    write_actions(actions, options)


def window_index_contents(spark: SparkSession, root: str) -> DataFrame:
    """Window documents read back from a folder index, with their window size."""
    stored = read_folder_index(spark, root)
    parsed = documents.parse_stored(stored).withColumn(
        "window_seconds", F.try_variant_get(F.try_parse_json("source"), "$.window_seconds", "int"))
    return parsed.select("doc_id", "window_seconds", "name", "timestamp", *documents.STAT_FIELDS)


def index_sink_write(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create the index, write the 5 s and 10 s documents to it and return its contents."""
    root = work_path(spark, "index", fresh=True)
    options = folder_index_options(root)
    create_index(options, INDEX_MAPPING)
    write_window_documents(spark, warehouse, options)
    return window_index_contents(spark, root)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Delivery-report rows of the last attempt of every writer task.

    A task that failed and ran again leaves a report per attempt; only the
    latest attempt of each (stage, partition) describes what the index holds.
    """
    report = spark.read.schema(REPORT_SCHEMA).json(report_path)
    parts = F.regexp_extract("task", r"^(p\d+-s\d+)-a(\d+)", 1)
    attempt = F.regexp_extract("task", r"^(p\d+-s\d+)-a(\d+)", 2).cast("int")
    staged = report.withColumns({"_part": parts, "_attempt": attempt})
    last = staged.groupBy("_part").agg(F.max("_attempt").alias("_attempt"))
    return staged.join(last, ["_part", "_attempt"]).drop("_part", "_attempt")


def bulk_report(spark: SparkSession, report_path: str) -> DataFrame:
    """One row per bulk request sent: task, bulk number, flush trigger, actions, bytes and retries."""
    report = read_report(spark, report_path)
    return report.groupBy("task", "bulk").agg(
        F.first("trigger").alias("trigger"),
        F.count(F.lit(1)).alias("actions"),
        F.first("bulk_actions_bytes").alias("bytes"),
        F.max("attempts").alias("max_attempts"),
    )


def index_bulk_batches(spark: SparkSession, warehouse: str, max_actions: int = 200,
                       max_bytes: int = 32 * 1024, flush_seconds: float = 1.0) -> DataFrame:
    """Send the live documents in bulk requests bounded by count, bytes and time; report each bulk."""
    root = work_path(spark, "bulk_batches", fresh=True)
    options = folder_index_options(f"{root}/index", max_actions=max_actions, max_bytes=max_bytes,
                                   flush_seconds=flush_seconds, report_path=f"{root}/report")
    write_actions(documents.index_actions(live_documents_with_ids(spark, warehouse), WINDOW_FIELDS), options)
    return bulk_report(spark, f"{root}/report")


def backfill_index(spark: SparkSession, warehouse: str, options: dict[str, str], seconds: int = 5) -> None:
    """Write the history backfill documents with ids from window size, name and window end."""
    from rollstat.plans.history import backfill_documents
    docs = documents.window_document_ids(backfill_documents(tables.history(spark, warehouse), seconds), seconds)
    write_actions(documents.index_actions(docs, WINDOW_FIELDS), options)


def history_window_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill a fresh index from the history table and return the documents it holds."""
    root = work_path(spark, "backfill_index", fresh=True)
    options = folder_index_options(root)
    create_index(options, INDEX_MAPPING)
    backfill_index(spark, warehouse, options)
    return window_index_contents(spark, root).select("timestamp", "name", *documents.STAT_FIELDS)


def index_write_retry(spark: SparkSession, warehouse: str) -> DataFrame:
    """How each document sent to the index fares under the writer's retry limit, from the logged replies."""
    return delivery.delivery_outcomes(tables.read_table(spark, warehouse, "index_replies"))


def index_delivery_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Documents that are missing from the index, stored although rejected, or never logged."""
    return delivery.delivery_audit(tables.metric_docs(spark, warehouse), tables.read_table(spark, warehouse, "index_replies"))
