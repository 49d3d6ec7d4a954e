"""What became of the documents sent to the index, from its logged replies.

A reply belongs to one document and one attempt; rows that share both are
copies of it.  Status 200 and 201 mean stored, 429 that the index was
overloaded and the document was to be sent again, anything else refused for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED, OVERLOADED = (200, 201), 429


def last_replies(replies: DataFrame) -> DataFrame:
    """``doc_id, last_attempt, last_status, last_error``: each document's reply with the largest attempt.

    A document resent many times is folded in every task before the shuffle.
    """
    last = F.max_by(F.struct("status", "error"), "attempt").alias("last")
    return replies.groupBy("doc_id").agg(F.max("attempt").alias("last_attempt"), last).select(
        "doc_id", "last_attempt", F.col("last.status").alias("last_status"), F.col("last.error").alias("last_error"))


def delivery_outcomes(replies: DataFrame, max_retries: int = 5) -> DataFrame:
    """How each document fares when overload rejections are resent at most ``max_retries`` times.

    Columns ``doc_id, attempts, status, error, outcome``.  The replies are
    followed up to the first that settles the document: ``stored`` or
    ``refused``.  If the index was still overloaded at the last attempt allowed,
    it is ``given_up``; if the log ends before, ``pending``.  ``attempts`` counts
    the logged attempts up to there, copies once.
    """
    allowed = replies.where(F.col("attempt") <= max_retries + 1)
    settling = F.when(F.col("status") != OVERLOADED, F.col("attempt"))
    ends = allowed.groupBy("doc_id").agg(F.coalesce(F.min(settling), F.max("attempt")).alias("end"))
    attempts = allowed.groupBy("doc_id", "attempt").agg(F.max(F.struct("status", "error")).alias("reply"))
    last = attempts.join(ends, "doc_id").where(F.col("attempt") <= F.col("end")).groupBy("doc_id").agg(
        F.count("*").alias("attempts"), F.max("attempt").alias("end"), F.max_by("reply", "attempt").alias("reply"))
    status = F.col("reply.status")
    outcome = F.when(status.isin(*STORED), "stored").when(status != OVERLOADED, "refused") \
        .when(F.col("end") > max_retries, "given_up").otherwise("pending")
    return last.select("doc_id", "attempts", status.alias("status"), F.col("reply.error").alias("error"), outcome.alias("outcome"))


def delivery_audit(stored: DataFrame, replies: DataFrame) -> DataFrame:
    """Documents on which the index and the log disagree: ``doc_id, finding, last_attempt, last_status, source``.

    ``missing``: stored by the last reply, but not in the index.
    ``unconfirmed``: in the index, but not stored by the last reply.
    ``unlogged``: in the index without any reply.
    """
    both = stored.select("doc_id", "source", F.lit(True).alias("present")).join(last_replies(replies), "doc_id", "full")
    confirmed = F.col("last_status").isin(*STORED)
    finding = F.when(F.col("present").isNull(), F.when(confirmed, "missing")) \
        .when(F.col("last_status").isNull(), "unlogged").when(~confirmed, "unconfirmed")
    return both.withColumn("finding", finding).where("finding is not null").select(
        "doc_id", "finding", "last_attempt", "last_status", "source")
