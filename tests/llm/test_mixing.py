import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollstat.llm.mixing import count_words, mix_sources, source_targets


def shared_by_hand(sizes, weights, most=3):
    """Share all words by weight, and what exceeds a limit again, until nothing does."""
    full, targets = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[name] for name in full)
        shares = sum(weights[name] for name in sizes if name not in full)
        targets = {name: most * sizes[name] if name in full else left * weights[name] / shares for name in sizes}
        above = {name for name in sizes if targets[name] > most * sizes[name]}
        if not above:
            return targets
        full |= above


def test_targets_equal_sharing_in_turns(spark):
    rng = random.Random(5)
    for sources in (1, 2, 7, 40):
        sizes = {f"s{i}": int(10 ** rng.uniform(0, 5)) for i in range(sources)} | {"none": 0}
        weights = {name: rng.randint(1, 3) for name in sizes}
        table = spark.createDataFrame([(name, sizes[name], weights[name]) for name in sizes], "group string, size long, weight int")
        found = {row.group: row.target for row in source_targets(table).collect()}
        assert found == pytest.approx(shared_by_hand(sizes, weights))


def mix(spark, rows, weights):
    """``rows`` of (doc_id, source, size, quality), with columns whose names the operator uses inside."""
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    documents = documents.withColumns({name: F.lit("x") for name in ("group", "key", "slice", "total", "weight")})
    return mix_sources(documents, spark.createDataFrame(weights, "source string, weight int")).collect()


def test_every_source_gives_its_target(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["big"] * 8 + ["small", None]), rng.choice([0, 3, 50, 700]), rng.choice([0.5, 2.0, None]))
            for i in range(600)]
    rows += [(600, "big", 90_000, 1.0), (7, "small", 5, 1.0), (7, "small", 5, 1.0), (None, "small", 4, None)]
    weights = [("big", 1), ("small", 2), (None, 1)]
    found = mix(spark, rows, weights)
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mix(spark, rows[::-1], weights)))
    taken, sizes = defaultdict(int), defaultdict(int)
    for row in found:
        assert 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
        sizes[row.source] += row.size
    assert all(row.source_size == sizes[row.source] and taken[row.source] == math.floor(row.target + 0.5) for row in found)
    for source in taken:         # whole epochs come first: no document is taken twice before all are taken once
        times = [row.taken / row.size for row in found if row.source == source and row.size]
        assert math.floor(min(times)) >= math.ceil(max(times)) - 1


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "half", 10, 3.0 if i % 2 else 1.0) for i in range(4000)] + [(5000, "other", 20_000, 1.0)]
    taken = [row for row in mix(spark, rows, [("half", 1), ("other", 5)]) if row.source == "half"]
    good, poor = (sum(row.taken > 0 for row in taken if row.doc_id % 2 == side) for side in (1, 0))
    # 10,000 of 40,000 words.  With keys E/3 and E, about 38.0 % of the good and 14.7 % of the others lie below the last key.
    level = next(x / 10_000 for x in range(10_000) if 2 - math.exp(-3 * x / 10_000) - math.exp(-x / 10_000) >= 0.5)
    assert good / 2000 == pytest.approx(1 - math.exp(-3 * level), abs=0.04)
    assert poor / 2000 == pytest.approx(1 - math.exp(-level), abs=0.04)


def test_empty_tables_and_texts(spark):
    assert mix(spark, [], [("a", 1)]) == [] and mix(spark, [], []) == []
    assert [(row.target, row.taken) for row in mix(spark, [(1, "a", 0, None)], [("a", 1)])] == [(0.0, 0)]
    texts = spark.createDataFrame([(None,), ("",), (" \t\r\n\x0b\x0c",), ("a b c\n\nd",)], "text string")
    assert [row[0] for row in texts.select(count_words("text")).collect()] == [0, 0, 0, 3]
