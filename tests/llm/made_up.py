"""Invented texts and tables for the tests of the text operators."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ner", "ti", "sho", "ra", "ve", "du", "é", "zö", "pim"]


def prose(seed: int, n: int) -> list[str]:
    """``n`` invented words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def documents(spark, rows, lang=None):
    """``rows`` of (doc_id, text), with columns whose names the operators use inside."""
    columns = "doc_id long, text string, lang string, source string, n_chars long, id string, first string, length string"
    return spark.createDataFrame(
        [(i, text, lang, "made up", len(text or ""), "x", "y", "z") for i, text in rows], columns)


# Null, empty, blank, letterless, repeated and very long texts; a null and a repeated id.
ODD_ROWS = [(1, None), (2, ""), (3, " \t\n "), (4, "?! 123"), (5, "ka lo mi"), (6, "ka lo mi"), (6, "ka lo mi"),
            (None, "ka lo mi"), (7, " ".join(prose(7, 30_000))), (8, "é" * 5000), (9, "\x00  a\x0b b  ")]
