"""Index documents on the Spark side: ids, bulk actions, readback, replay clean-up and upsert.

Documents are encoded and given ids by Spark expressions, so the executor
writer only moves bytes.  An id is a hash of (window size, key values,
window end): the same window always gets the same id, so a replayed or
restarted write overwrites instead of duplicating, and a 5-second and a
10-second window with the same end get different ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstat.functions.decode import NUMBER_PATTERN
from rollstat.functions.encode import json_object

STAT_FIELDS = ("maxCPU", "minCPU", "avgCPU")
SNAKE_FIELDS = {"maxCPU": "max_c_p_u", "minCPU": "min_c_p_u", "avgCPU": "avg_c_p_u"}
ACTION_COLUMNS = ("doc_id", "op", "source")


def document_id(*parts: Column | str) -> Column:
    """A 40-hex-character id that is a deterministic function of ``parts`` (SHA-256 of their JSON)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.substring(F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256), 1, 40)


def window_document_ids(docs: DataFrame, window_seconds: int, keys: Sequence[str] = ("name",)) -> DataFrame:
    """Add ``window_seconds`` and ``doc_id`` = hash(window size, keys, window end)."""
    staged = docs.withColumn("window_seconds", F.lit(int(window_seconds)))
    return staged.withColumn("doc_id", document_id("window_seconds", *keys, "timestamp"))


def index_actions(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``doc_id, op='index', source`` rows for documents that already carry a ``doc_id``."""
    return docs.select("doc_id", F.lit("index").alias("op"), json_object(fields).alias("source"))


def delete_actions(doc_ids: DataFrame) -> DataFrame:
    return doc_ids.select("doc_id", F.lit("delete").alias("op"), F.lit(None).cast("string").alias("source"))


def parse_stored(stored: DataFrame, source_col: str = "source") -> DataFrame:
    """Typed columns from stored JSON sources: name, timestamp (epoch ms), maxCPU, minCPU, avgCPU.

    Statistics come from the camel-case key, or from the snake-case key when
    the camel-case one is absent; whole numbers become doubles.  ``timestamp``
    is a number taken as is, or an ISO-8601 string read as that instant.
    A missing key gives null.
    """
    v = F.try_parse_json(F.col(source_col))
    staged = stored.withColumn("_src", v)
    src = F.col("_src")

    def stat(camel: str) -> Column:
        present = F.try_variant_get(src, f"$.{camel}", "variant").isNotNull()
        return F.when(present, F.try_variant_get(src, f"$.{camel}", "double")) \
                .otherwise(F.try_variant_get(src, f"$.{SNAKE_FIELDS[camel]}", "double"))

    ts_v = F.try_variant_get(src, "$.timestamp", "variant")
    ts_kind = F.schema_of_variant(ts_v)
    ts_text = F.try_variant_get(ts_v, "$", "string")
    timestamp = (F.when(ts_kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"),
                        F.try_variant_get(ts_v, "$", "bigint"))
                 .when((ts_kind == "STRING") & ts_text.rlike(NUMBER_PATTERN), ts_text.try_cast("bigint"))
                 .when(ts_kind == "STRING", F.unix_millis(ts_text.try_cast("timestamp"))))
    return staged.withColumns({
        "name": F.try_variant_get(src, "$.name", "string"),
        "timestamp": timestamp,
        **{c: stat(c) for c in STAT_FIELDS},
    }).drop("_src")


def stored_documents(metric_docs: DataFrame) -> DataFrame:
    """Every stored document with typed columns: doc_id, index_name, doc_type, name, timestamp, stats."""
    return parse_stored(metric_docs).select("doc_id", "index_name", "doc_type", "name", "timestamp", *STAT_FIELDS)


def replay_sets(documents: DataFrame) -> DataFrame:
    """Collapse documents equal in name, timestamp and statistics (nulls equal) to one row with ``copies``."""
    identity = ["name", "timestamp", *STAT_FIELDS]
    return documents.groupBy(*identity).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")) \
        .select("doc_id", *identity, "copies")


def replay_deletes(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """Delete actions for every document that is not the kept one of its set."""
    return delete_actions(documents.select("doc_id").join(kept.select("doc_id"), "doc_id", "left_anti"))


def upsert(stored: DataFrame, new: DataFrame, identity: Sequence[str] = ("name", "timestamp")) -> DataFrame:
    """The index after writing ``new``: new documents plus stored ones whose identity no new one has.

    A null in the identity never matches, so stored documents without a
    timestamp are always kept.  Columns: identity, statistics, ``origin``.
    """
    cols = [*identity, *[c for c in STAT_FIELDS if c not in identity]]
    new_ids = new.select(*identity).distinct()
    kept = stored.join(new_ids, list(identity), "left_anti").select(*cols, F.lit("stored").alias("origin"))
    return new.select(*cols, F.lit("new").alias("origin")).unionByName(kept)


def superseded(stored: DataFrame, new: DataFrame, identity: Sequence[str] = ("name", "timestamp")) -> DataFrame:
    """Stored documents replaced by a new one with the same identity (to delete from the index)."""
    return stored.join(new.select(*identity).distinct(), list(identity), "left_semi")
