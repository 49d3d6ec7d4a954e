"""Text-preparation jobs over a warehouse folder: each takes ``(spark, folder)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstat.llm import byte_bpe, language_id, mixing, near_duplicates, neighbours, packing, repeats, token_counts
from rollstat.llm.common import read_named, stored


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and return a digest of both.

    Comparing ``decoded_sha256`` with the digest of the stored text proves that
    a tokenized corpus still holds every byte.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_named(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and words of every document under a unigram vocabulary, to budget training runs."""
    return token_counts.count_tokens(read_named(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def pack_texts(documents: DataFrame) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens; each document ends with id 2."""
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few training sequences as the packing finds."""
    return pack_texts(read_named(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled documents.

    ``held_out`` marks the quarter that taught nothing, on which accuracy can be measured.
    """
    documents = read_named(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.fit_profiles(documents.where(~held_out))
    return language_id.identify_languages(documents, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to judge how well the embedding space groups."""
    return neighbours.nearest_vectors(read_named(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one of each to keep."""
    return near_duplicates.near_duplicates(read_named(spark, folder, "documents"), width=4)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that came earlier in the corpus."""
    cut = repeats.without_repeats(read_named(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a training mix of all sources takes.

    Sources weigh 1, 2, 3 and so on again, in the order of their names.  Among
    the documents of a source, those labelled good are twice as likely to be
    taken as unlabelled ones, and those labelled poor half as likely.
    """
    sized = stored(read_named(spark, folder, "documents").select(
        "doc_id", "source", mixing.count_words("text").alias("size")), "sizes")
    labels = read_named(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = sized.select("source").distinct().select("source", (1 + (F.row_number().over(order) - 1) % 3).alias("weight"))
    return mixing.mix_sources(sized.join(labels, "doc_id", "left").withColumn("quality", quality), weights).select(
        "doc_id", "size", "source_size", "target", "taken")
