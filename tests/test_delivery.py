"""Outcomes of index deliveries, derived from logged replies."""

import random

from rollstat.operators import delivery


def replies(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, attempt int, status int, error string")


def followed(log, limit):
    """Follow each document's replies one by one."""
    found = {}
    for doc in {row[0] for row in log}:
        for number, (_, attempt, status, error) in enumerate(sorted({r for r in log if r[0] == doc and r[1] <= limit + 1}), 1):
            outcome = "stored" if status in (200, 201) else "refused" if status != 429 else "given_up" if attempt > limit else "pending"
            found[doc] = (number, status, error, outcome)
            if status != 429:
                break
    return found


def test_outcomes_equal_following_each_document(spark):
    # Replies made up for the test; some documents are resent beyond the limit, some rows are copies.
    rng = random.Random(4)
    log = []
    for doc in range(200):
        for attempt in range(1, rng.randint(2, 12)):
            log.append((f"d{doc}", attempt, 429, "overloaded"))
        if rng.random() < 0.8:
            status = rng.choice([200, 201, 400])
            log.append((f"d{doc}", attempt + 1, status, "bad document" if status == 400 else None))
    copies = rng.choices(log, k=300)
    found = delivery.delivery_outcomes(replies(spark, log + copies), 5).collect()
    expected = followed(log, 5)
    assert {tuple(r)[0]: tuple(r)[1:] for r in found} == expected and len(found) == 200
    assert {row[3] for row in expected.values()} == {"stored", "refused", "given_up", "pending"}


def test_audit_names_each_disagreement(spark):
    log = replies(spark, [("lost", 1, 201, None), ("fine", 1, 429, "busy"), ("fine", 2, 200, None), ("odd", 1, 200, None),
                          ("odd", 2, 400, "bad"), ("gone", 1, 400, "bad"), ("lost", 1, 201, None)])
    stored = spark.createDataFrame([("fine", "{}"), ("odd", "{1}"), ("new", "{2}")], "doc_id string, source string")
    assert {tuple(r) for r in delivery.delivery_audit(stored, log).collect()} == {
        ("lost", "missing", 1, 201, None), ("odd", "unconfirmed", 2, 400, "{1}"), ("new", "unlogged", None, None, "{2}")}
    assert delivery.delivery_audit(stored.limit(0), log.limit(0)).count() == 0
