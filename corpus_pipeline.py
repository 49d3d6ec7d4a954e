"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstat.llm import language_id, near_duplicates, queries, repeats
from rollstat.llm.common import read_named, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in a script that no labelled language uses.

    Texts of a few letters stay in any script, and so do documents without an id.  If no document has a language, only those
    without a letter would be told apart, so all stay.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles:
        return docs
    judged = language_id.identify_languages(docs, profiles, scripts=language_id.fit_scripts(docs))
    rejected = judged.where(F.col("lang_pred") == language_id.UNKNOWN)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id count as one document, of which one row stays.  Rows
    without an id stay, but for repeats of the same text.
    """
    judged = near_duplicates.near_duplicates(docs)
    kept = docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti")
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("_nameless", nameless).dropDuplicates(["doc_id", "_nameless"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 100 bytes and more that came in an earlier document; documents left empty go."""
    cut = repeats.without_repeats(docs, whole_characters=True).where("n_removed > 0") \
        .select("doc_id", F.col("kept").cast("string").alias("_kept"))
    text = F.coalesce("_kept", "text")
    changed = F.col("_kept").isNotNull()
    return docs.join(cut, "doc_id", "left").where(~changed | (F.length("_kept") > 0)) \
        .withColumn("n_chars", F.when(changed, F.length("_kept").cast("bigint")).otherwise(F.col("n_chars"))) \
        .withColumn("text", text).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences."""
    return queries.pack_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse folder; each result is written before the next stage."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
