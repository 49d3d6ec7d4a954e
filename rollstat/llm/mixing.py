"""Mix sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstat.llm.common import field
from rollstat.llm.sums import running_sums

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target``, each source's share of the sum of all sizes by ``weight``.

    ``sources`` has one row per source: its name ``group``, its ``size`` and a
    ``weight`` over 0.
    No target is above ``most`` times the source's size; what such sources leave
    goes to the others by weight.  A source therefore gets its weight times a
    common level or its limit.  With the sources in order of their limit per
    weight, the level is the largest that any source finds when all before it
    are at their limits.
    """
    limit = F.col("size") * most
    order = Window.orderBy(limit / F.col("weight"), "group")
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = sources.withColumn("level", left / weight_left)
    target = F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def mix_sources(documents: DataFrame, weights: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """Rows ``(doc_id, source, size, source_size, target, taken)``, one per input row.

    ``documents`` has ``doc_id``, ``source``, ``size`` in words and ``quality``,
    a number over 0; ``weights`` has one row ``(source, weight)`` per source.
    Each source is taken in whole as often as its target allows.  For the rest,
    documents are drawn without replacement with chances in proportion to their
    quality: every document gets an exponential key divided by its quality, and
    those with the smallest keys are taken.  The last one gives only as many
    words as are missing, so a source's words add up to its rounded target.

    Keys depend on ``doc_id`` and ``seed`` alone, so a rerun takes the same.  A
    null source is a source of its own, null quality counts as 1, and documents
    without words give none.  Rows that repeat an id are documents of their own
    with the same key.  Sources without a weight are left out.
    """
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = documents.select("doc_id", "source", field("source").alias("group"), "size",
                            (-F.log(chance) / F.coalesce("quality", F.lit(1.0))).alias("key"))
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    targets = source_targets(sizes.join(weights.select(field("source").alias("group"), "weight"), "group"), most)
    placed = running_sums(rows, "group", ["key", "doc_id", "size"], "size", targets.select("group", "target"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("total") > 0, F.floor(budget / F.col("total"))).otherwise(0)
    rest = budget - epochs * F.col("total") - F.col("before")
    return placed.select(
        "doc_id", "source", "size",
        F.col("total").alias("source_size"), "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).alias("taken"))
