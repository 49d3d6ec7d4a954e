"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

import functools
import unicodedata
from collections import Counter
from collections.abc import Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstat.llm.common import map_batches

DIMENSIONS = 1024
UNKNOWN = "und"
SPACE = ord(" ")
UNIT = 1 << 20           # a document's profile is bundled as whole numbers, so sums don't depend on their order
REMEMBERED = 16_384      # letter triples whose vectors a task keeps
LETTERS = 4096           # letters whose vectors a task keeps
SCRIPT_SHARE = 0.01      # of a language's letters; rarer scripts are foreign words in its texts
FEWEST_LETTERS = 20      # a shorter text can be a name or a formula in letters of another script


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased letters; each run of anything else is one space, also at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    kinds, which = np.unique(points, return_inverse=True)
    points = np.where(np.array([chr(kind).isalpha() for kind in kinds])[which], points, SPACE)
    return points[np.concatenate(([True], (points[1:] != SPACE) | (points[:-1] != SPACE)))]


@functools.cache
def script(point: int) -> str:
    """Script of a letter, the first word of its Unicode name: LATIN, CYRILLIC, CJK and so on."""
    return unicodedata.name(unicodedata.normalize("NFKC", chr(point))[0], "").split(" ")[0]


def count_scripts(text: str | None) -> Counter:
    """Number of letters of each script."""
    points, counts = np.unique(letters(text or ""), return_counts=True)
    found = Counter()
    for point, count in zip(points.tolist(), counts.tolist(), strict=True):
        if point != SPACE:
            found[script(point)] += count
    return found


class Profiles:
    """Hypervectors of texts.

    Each letter has a fixed random vector of +1 and -1.  The vector of three
    letters in a row binds (multiplies) the letters' vectors, rotated by two,
    one and no places to keep their order.  A text's vector bundles (adds) those
    of all its triples.
    """

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.dimensions = dimensions
        self._forget()

    def _forget(self) -> None:
        self.letter_vectors: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((REMEMBERED, self.dimensions), dtype=np.float32)

    def letter(self, point: int) -> np.ndarray:
        if point not in self.letter_vectors:
            if len(self.letter_vectors) >= LETTERS:
                self.letter_vectors.clear()
            bits = np.random.default_rng(point).integers(0, 2, self.dimensions, dtype=np.int8)
            self.letter_vectors[point] = (2 * bits - 1).astype(np.float32)
        return self.letter_vectors[point]

    def _triples(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of at most REMEMBERED different triples."""
        if len(self.rows) + sum(code not in self.rows for code in codes.tolist()) > REMEMBERED:
            self._forget()
        for code in codes.tolist():
            if code not in self.rows:
                self.rows[code] = len(self.rows)
                first, second, third = (self.letter(code >> shift & 0x1FFFFF) for shift in (42, 21, 0))
                self.vectors[self.rows[code]] = np.roll(first, 2) * np.roll(second, 1) * third
        return self.vectors[[self.rows[code] for code in codes.tolist()]]

    def of_text(self, text: str | None) -> np.ndarray | None:
        """Unit vector of the whole text; None for null and for text without a letter."""
        points = letters(text or "").astype(np.uint64)
        if len(points) < 3:
            return None
        codes, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
        total = np.zeros(self.dimensions)
        for start in range(0, len(codes), REMEMBERED // 4):
            block = slice(start, start + REMEMBERED // 4)
            total += counts[block].astype(np.float32) @ self._triples(codes[block])
        return total / (np.linalg.norm(total) or 1.0)


def _sampled(labelled: DataFrame, per_language: int) -> Column:
    """True for about ``per_language`` rows of each language, chosen by a hash, and for all rows of rarer ones."""
    counts = labelled.groupBy("lang").count().collect()
    shares = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])))
    return F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)


def _labelled_texts(documents: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    return documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"),
    ).where("lang is not null and text is not null")


def fit_scripts(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                language_column: str = "lang", per_language: int = 5000) -> set[str]:
    """Scripts with at least SCRIPT_SHARE of the letters of some language, in the texts ``fit_profiles`` learns from."""
    labelled = _labelled_texts(labelled, id_column, text_column, language_column)
    if labelled.isEmpty():
        return set()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for text, language in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for name, n in count_scripts(text).items():
                    totals[language, name] += n
        yield pa.RecordBatch.from_arrays([pa.array([language for language, _ in totals], pa.string()),
                                          pa.array([name for _, name in totals], pa.string()),
                                          pa.array(totals.values(), pa.int64())], ["lang", "script", "n"])

    sample = labelled.where(_sampled(labelled, per_language)).select("text", "lang")
    rows = map_batches(sample, count, "lang string, script string, n bigint") \
        .groupBy("lang", "script").agg(F.sum("n").alias("n")).collect()
    totals = Counter()
    for row in rows:
        totals[row.lang] += row.n
    return {row.script for row in rows if row.n >= SCRIPT_SHARE * totals[row.lang]}


def fit_profiles(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang", per_language: int = 5000) -> dict[str, np.ndarray]:
    """One unit vector per language: the bundle of its texts' vectors.

    It learns from about ``per_language`` texts of each language, which bounds
    the cost of fitting on any corpus.  Rows without a language or without a
    letter teach nothing.  One vector per language comes to the driver.
    """
    labelled = _labelled_texts(labelled, id_column, text_column, language_column)
    if labelled.isEmpty():
        return {}

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, totals = Profiles(), {}
        for batch in batches:
            for text, language in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (vector := profiles.of_text(text)) is not None:
                    totals.setdefault(language, np.zeros(DIMENSIONS, dtype=np.int64))
                    totals[language] += np.rint(vector * UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()),
                                          pa.array([list(total) for total in totals.values()],
                                                   pa.list_(pa.int64()))], ["lang", "total"])

    sample = labelled.where(_sampled(labelled, per_language)).select("text", "lang")
    parts = map_batches(sample, bundle, "lang string, total array<bigint>")
    sums = parts.select("lang", F.posexplode("total").alias("place", "part")) \
        .groupBy("lang", "place").agg(F.sum("part").alias("total"))
    vectors = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("total"))
    found = {row.lang: np.array([entry.total for entry in row.total], dtype=np.float64) for row in vectors.collect()}
    return {language: found[language] / (np.linalg.norm(found[language]) or 1.0) for language in sorted(found)}


def identify_languages(documents: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id",
                       text_column: str = "text", scripts: Set[str] | None = None) -> DataFrame:
    """Rows ``(id_column, lang_pred, score)``, one per input row, judged by the whole text alone.

    ``score`` is the cosine between the text's vector and that of the language,
    negative values as 0.  Null text, text without a letter and an empty set of
    profiles give ``und`` and 0.  So do, if ``scripts`` are given, texts of
    FEWEST_LETTERS and more of which most letters belong to other scripts: their
    cosines are chance.  Ties go to the language first in the alphabet.
    Null ids stay null and repeated rows repeat.  Other columns are not read.
    """
    languages = sorted(profiles)
    known = np.array([profiles[language] for language in languages])

    def foreign(text: str | None) -> bool:
        found = count_scripts(text)
        return found.total() >= FEWEST_LETTERS and 2 * sum(found[name] for name in scripts) < found.total()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Profiles()
        for batch in batches:
            found, scores = [], []
            for value in batch.column(1):
                text = value.as_py()
                vector = texts.of_text(text) if languages and not (scripts is not None and foreign(text)) else None
                cosines = np.zeros(1) if vector is None else known @ vector
                found.append(UNKNOWN if vector is None else languages[int(cosines.argmax())])
                scores.append(min(1.0, max(0.0, float(cosines.max()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [id_column, "lang_pred", "score"])

    rows = documents.select(id_column, text_column)
    return map_batches(rows, judge, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, "
                                  "lang_pred string, score double")
