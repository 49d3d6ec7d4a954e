"""Licence of every file: texts, headers and notices matched to templates, and inheritance from licence files above."""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstat.llm.common import stored
from rollstat.llm.licence_templates import NOTICES, whole_texts

LICENCE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying|notice)([.-][^/]*)?$"
NOT_A_TERM = "[^a-z0-9]+"
LEAST_COSINE = 0.7
OPENING = 2000            # characters; the longest usual header has 1500
COMMENTS_WITHIN = 10_000  # characters from the start of a file in which comments can be its header
COMMENT = r"""(?m)(?:^[ \t]*(?:#|//|--|;|%|\*|dnl ).*\n?)++|/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"{3}[\s\S]*?\"{3}"""


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_A_TERM), lambda term: term != "")


def split_terms(text: str) -> Counter:
    """``terms`` with their counts, for a template on the driver."""
    return Counter("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def template_vector(text: str, weights: dict[str, float]) -> dict[str, float]:
    """TF-IDF vector of a template, of length 1."""
    vector = {term: (1 + math.log(n)) * weights[term] for term, n in split_terms(text).items()}
    length = math.sqrt(sum(value ** 2 for value in vector.values()))
    return {term: value / length for term, value in vector.items()}


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table that is part of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def header_parts(path: Column, text: Column) -> Column:
    """Parts of a file that can be a licence: its opening, its first comments and, of a licence file, the whole text."""
    comments = F.regexp_extract_all(F.substring(text, 1, COMMENTS_WITHIN), F.lit(COMMENT), F.lit(0))
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text))
    return F.array_distinct(F.concat(F.array(F.substring(text, 1, OPENING)), comments, F.coalesce(whole, F.array())))


def telling_terms(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Terms of which a text must hold at least one to reach the cosine ``least`` with any template.

    They are the heaviest terms of each template, as many as it takes for the
    rest to be shorter than ``least`` times the whole.
    """
    telling = set()
    for vector in vectors:
        rest = 0.0
        for value, term in sorted((value, term) for term, value in vector.items()):
            rest += value ** 2
            if rest >= least ** 2:
                telling.add(term)
    return sorted(telling)


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id",
                  path_column: str = "path", text_column: str = "text", least: float = LEAST_COSINE,
                  texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows ``(id_column, path_column, licence, score, found_in)``, one per input row, by DataFrame functions only.

    Whole licence files (LICENSE, COPYING, NOTICE), and the opening and first
    comments of every file, are compared with ``texts``: full licences and
    standard headers.  The most alike by the cosine of their TF-IDF vectors, of
    at least ``least``, gives the file its licence.  Where none is, the line most
    like one of the ``notices`` does.  Ties go to the later identifier.  Other
    files take the licence of the licence file in the nearest directory above
    them, if any.  ``found_in`` is the path of the file that holds the licence.

    Term weights come from all files; terms that no template has weigh 1, the
    least.  Null texts and paths match and inherit nothing.  Ids must be unique;
    rows that repeat one share the licence found for it.
    """
    spark = files.sparkSession
    templates = [(False, *notice) for notice in notices or NOTICES] + [(True, *text) for text in texts or whole_texts()]
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    vocabulary = sorted({term for _, _, text in templates for term in split_terms(text)})
    held = F.array_intersect(F.split(F.lower("text"), NOT_A_TERM), F.split(F.lit(" ".join(vocabulary)), " "))
    found = rows.select(F.explode(F.concat(F.array(F.lit("")), F.coalesce(held, F.array()))).alias("term")) \
        .groupBy("term").count().collect()
    frequency = {row["term"]: row["count"] for row in found}
    n_files = frequency.get("", 0)
    weights = {term: 1 + math.log((1 + n_files) / (1 + frequency.get(term, 0))) for term in vocabulary}

    vectors = [(whole, licence, template_vector(text, weights)) for whole, licence, text in templates]
    template_terms = literal_table(spark, [
        {"whole": whole, "template": number, "licence": licence, "term": term, "share": share}
        for number, (whole, licence, vector) in enumerate(vectors) for term, share in vector.items()
    ], "whole: boolean, template: int, licence: string, term: string, share: double")
    weight = literal_table(spark, [{"term": term, "weight": value} for term, value in weights.items()],
                           "term: string, weight: double")

    of_notices = telling_terms([vector for whole, _, vector in vectors if not whole], least)
    of_texts = telling_terms([vector for whole, _, vector in vectors if whole], least)
    telling = rf"(^|[^a-z0-9])({'|'.join(of_notices)})([^a-z0-9]|$)"
    lines = rows.where(F.lower("text").rlike(telling)) \
        .select("id", F.lit(False).alias("whole"), F.posexplode(F.split("text", "\n")).alias("part", "text")) \
        .where(F.lower("text").rlike(telling))
    parts = header_parts(F.col("path"), F.col("text"))
    headers = rows.select("id", F.lit(True).alias("whole"), F.posexplode(parts).alias("part", "text")) \
        .where(F.arrays_overlap(terms(F.col("text")), F.split(F.lit(" ".join(of_texts)), " ")))
    part = ["id", "whole", "part"]
    part_terms = lines.unionByName(headers).select(*part, F.explode(terms(F.col("text"))).alias("term")) \
        .groupBy(*part, "term").agg(F.count("*").alias("n")).join(F.broadcast(weight), "term", "left") \
        .withColumn("weight", (1 + F.log("n")) * F.coalesce("weight", F.lit(1.0)))
    lengths = part_terms.groupBy(*part).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    matches = part_terms.join(F.broadcast(template_terms), ["whole", "term"]).groupBy(*part, "licence", "template") \
        .agg(F.sum(F.col("weight") * F.col("share")).alias("product")).join(lengths, part) \
        .withColumn("score", F.least(F.col("product") / F.col("length"), F.lit(1.0))).where(F.col("score") >= least)
    own = matches.groupBy("id").agg(F.max(F.struct("whole", "score", "licence")).alias("own"))
    known = stored(rows.select("id", "path").join(own, "id", "left"), "own_licences")

    folder = F.regexp_replace("path", "[^/]*$", "")
    above = known.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)) \
        .groupBy(folder.alias("folder")).agg(F.max(F.struct("own.score", "own.licence", "path")).alias("given"))
    parts = F.split(folder, "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda depth: F.struct(
        depth.alias("depth"), F.when(depth == 0, "").otherwise(
            F.concat(F.array_join(F.slice(parts, F.lit(1), depth), "/"), F.lit("/"))).alias("folder")))
    inherited = known.where("own is null and path is not null").select("path", F.inline(folders)).distinct() \
        .join(above, "folder").groupBy("path").agg(F.max(F.struct("depth", "given")).alias("nearest"))
    return known.join(inherited, "path", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.coalesce("own.licence", "nearest.given.licence").alias("licence"),
        F.coalesce("own.score", "nearest.given.score").alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.given.path")).alias("found_in"))
