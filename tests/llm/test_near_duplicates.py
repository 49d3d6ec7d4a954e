import re

import numpy as np

from rollstat.llm import near_duplicates as nd
from rollstat.llm.components import connected_components
from rollstat.llm.shingles import shingle_set
from tests.llm.made_up import ODD_ROWS, documents, prose


def brute_force(rows, width, percent):
    """Component of each id, by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group, {i: len(s) for i, s in sets.items()}


def test_components_match_brute_force(spark):
    rows = []
    for base in range(6):
        words = prose(base, 80 + base)
        for copy in range(6):
            changed = words[:]
            for k in range(copy):
                changed[(7 + 13 * k) % len(words)] = f"new{copy}{k}"
            rows.append((100 * copy + base, " ".join(changed).upper() if copy == 1 else " ".join(changed)))
    group, sizes = brute_force(rows, 4, 80)
    found = nd.near_duplicates(documents(spark, rows), width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(set(group.values())) < len(rows)


def test_odd_rows(spark):
    found = nd.near_duplicates(documents(spark, ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS)
    component = {r.doc_id: r.component_id for r in found}
    assert component == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, None: None}
    assert [r.kept for r in found if r.doc_id is None] == [True]
    assert nd.near_duplicates(documents(spark, [])).count() == 0


def test_keys_meet_within_the_promised_distance():
    rng = np.random.default_rng(3)
    for _ in range(200):
        one = rng.integers(0, 1 << 16, nd.SYMBOLS).astype("<u2")
        other = one.copy()
        other[rng.permutation(nd.SYMBOLS)[:nd.FARTHEST]] ^= 1
        keys = nd.lookup_keys(np.stack([one, other]))
        assert set(keys[0]) & set(keys[1])


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "CELL", 2)
    same = np.arange(nd.SYMBOLS, dtype="<u2").tobytes()
    sets = spark.createDataFrame([(i, bytearray(same)) for i in range(9)], "id long, signature binary")
    # Neighbours in this chain share eight of ten shingles, others fewer.
    shingles = spark.createDataFrame([(i, bytearray((np.arange(i, i + 9, dtype="<u8") << np.uint64(32)).tobytes()))
                                      for i in range(9)], "id long, shingles binary")
    postings = spark.createDataFrame([(5, i) for i in range(9)] + [(6, 3), (6, 4)], "key long, id long")
    components = spark.createDataFrame([(1, 0), (0, 0)], "id long, component long")
    links = nd._links_between(postings, sets, shingles, components, 80)
    assert {(r.a, r.b) for r in links.collect()} == {(i + 1, i) for i in range(1, 8)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_shingles_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(prose(1, 500))
    whole = shingle_set(text, 5)
    monkeypatch.setattr("rollstat.llm.shingles.BLOCK_BYTES", 64)
    assert np.array_equal(shingle_set(text, 5), whole)
    assert len(whole) == 496


def test_hashes_that_agree_in_half_their_bits_hide_no_link(spark):
    same = bytearray(np.arange(nd.SYMBOLS, dtype="<u2").tobytes())
    high = np.arange(10, dtype="<u8") << np.uint64(32)
    # The sets 1 and 2 are alike; 0 shares only the upper half of each hash with both.
    sets = {0: high, 1: high + np.uint64(1), 2: np.append(high[:9] + np.uint64(1), np.uint64(1) << np.uint64(60))}
    links = nd._links_between(
        spark.createDataFrame([(5, i) for i in sets], "key long, id long"),
        spark.createDataFrame([(i, same) for i in sets], "id long, signature binary"),
        spark.createDataFrame([(i, bytearray(full.tobytes())) for i, full in sets.items()], "id long, shingles binary"),
        spark.createDataFrame([], "id long, component long"), 80)
    assert [(r.a, r.b) for r in links.collect()] == [(2, 1)]
