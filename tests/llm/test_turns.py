import heapq
import itertools
import random

from pyspark.sql import functions as F

from rollstat.llm import turns

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plan_by_search(codes):
    """Cheapest and then first audit, by trying edits in the order of their cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, last = heapq.heappop(heap)
        if row == len(codes) and last in ("", "a"):
            return cost, audit
        if (row, last) in done:
            continue
        done.add((row, last))
        new = [NEXT[last, role] for role in "ua" if (last, role) in NEXT]
        heap_up = [(2, "I", row, role) for role in new]
        if row < len(codes):
            code = codes[row]
            heap_up.append((3, "D", row + 1, last))
            if code != "x":
                heap_up += [(2 + code.isupper(), "R", row + 1, role) for role in new]
                if (last, code.lower()) in NEXT:
                    heap_up.append((code.isupper(), "K", row + 1, NEXT[last, code.lower()]))
        for extra, letter, then, role in heap_up:
            heapq.heappush(heap, (cost + extra, audit + letter, then, role))


def test_plans_equal_a_search(monkeypatch):
    rng = random.Random(7)
    for size in range(5):
        for codes in itertools.product("suaUox", repeat=size):
            assert turns.plan_edits("".join(codes)) == plan_by_search("".join(codes))
    long = ["".join(rng.choices("suaSUAox", [1, 9, 9, 1, 3, 3, 1, 2], k=rng.randint(5, 300))) for _ in range(60)]
    whole = [turns.plan_edits(codes) for codes in long]
    assert whole == [plan_by_search(codes) for codes in long]
    monkeypatch.setattr(turns, "ROWS_AT_ONCE", 7)
    assert [turns.plan_edits(codes) for codes in long] == whole


def repaired(spark, rows):
    """Report and repaired turns by conversation; the table has columns whose names the operator uses inside."""
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {name: F.lit("x") for name in ("group", "id", "place", "part", "same")})
    report, lines = turns.repair_conversations(table)
    texts = {}
    for row in lines.orderBy("step").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    return {row.conv_id: tuple(row)[1:] for row in report.collect()}, texts


def test_faults_and_repairs(spark):
    # Conversations made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
            (2, 5, "assistant", "Yes."), (2, 1, "user", "Is it?"), (2, 1, "user", "Is it?"),
            (3, 0, "user", "One."), (3, 1, "user", "Two."), (3, 2, "assistant", "and"),
            (4, 0, "user", " \n"), (4, None, None, None),
            (5, None, "tool", "Result."), (5, 3, "assistant", "Done. \t"),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "You.")]
    report, texts = repaired(spark, rows)
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 0, 1, 3, "KDK"), 3: (0, 0, 0, 1, 1, 3, "KIKK"),
                      4: (0, 2, 0, 0, 1, 6, "DD"), 5: (0, 0, 0, 0, 1, 2, "RK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert texts == {1: [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello!")],
                     2: [("user", "Is it?"), ("assistant", "Yes.")],
                     3: [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "and")],
                     5: [("user", "Result."), ("assistant", "Done. \t")], None: [("user", "Who?"), ("assistant", "You.")]}


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(10_000)]
    report, texts = repaired(spark, rows + [(1, 10_000, "user", "Turn 0.")])
    assert report == {1: (0, 0, 1, 0, 0, 3, "K" * 10_000 + "D")}
    assert texts[1] == [row[2:] for row in rows]
    assert repaired(spark, []) == ({}, {})


def test_digests_read_turns_in_order(spark):
    import hashlib
    rows = [(conv, step, "user", f"text {step}") for conv in (1, 2, None) for step in range(50)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, step long, role string, text string")
    joined = hashlib.sha256("\n".join(f"user:text {step}" for step in range(50)).encode()).hexdigest()
    assert {tuple(row) for row in turns.text_digests(table).collect()} == {(1, joined), (2, joined), (None, joined)}
