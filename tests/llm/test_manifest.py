import hashlib

import pytest
from pyspark.sql import functions as F

from rollstat.llm import manifest
from tests.llm.made_up import ODD_ROWS, documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_by_hand(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[start:start + 16]) for start in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 100, 255, 256])
@pytest.mark.parametrize("alone", [True, False])
def test_every_node_is_found_at_its_place(leaves, alone):
    nodes, levels = [digest(str(i)) for i in range(leaves)], manifest.height(leaves, alone)
    log, level, end = manifest.write_log(nodes, levels), 0, 1
    while level <= levels:
        for number, node in enumerate(nodes, 1):
            start = 64 * manifest.place_in_log(min(leaves, number * end), level)
            assert log[start:start + 64] == node
        nodes = [digest(*nodes[start:start + 16]) for start in range(0, len(nodes), 16)]
        level, end = level + 1, end * 16
    assert not alone or log[-64:] == root_by_hand([digest(str(i)) for i in range(leaves)])


def test_proofs_lead_to_the_root(spark):
    # One group of three tiers of blocks, groups of one row and of one block, a null and an empty name.
    sizes = {"hot": 66_000, "one": 1, "block: 256": 256, "é": 257, "": 3, None: 20}
    rows = [(i, name) for name, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "id long, name string").withColumn("leaf", F.sha2(F.concat_ws(" ", "id", "name"), 256)) \
        .withColumns({name: F.lit("x") for name in ("group", "place", "row", "root", "total")})
    proven = manifest.prove(table, "leaf", "name", ["id"])
    found = proven.select("id", "name", "subroot", "root", manifest.folded("leaf", "proof").alias("folded"),
                          manifest.folded(F.sha2("leaf", 256), "proof").alias("wrong")).collect()
    leaves = {name: [digest(str(i) if name is None else f"{i} {name}") for i in range(size)] for name, size in sizes.items()}
    subroots = {name: root_by_hand(nodes) for name, nodes in leaves.items()}
    root = root_by_hand([subroots[name] for name in sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))])
    assert sorted((r.id, str(r.name)) for r in found) == sorted((i, str(name)) for i, name in rows)
    assert all(r.subroot == subroots[r.name] and r.root == r.folded == root != r.wrong for r in found)


def test_odd_rows_and_empty_tables(spark):
    columns = ["doc_id", "text", "lang"]
    table = documents(spark, ODD_ROWS, None).withColumn("leaf", manifest.leaf(*columns))
    found = manifest.prove(table, "leaf", "source", ["doc_id"]).withColumn("folded", manifest.folded("leaf", "proof")).collect()
    assert len(found) == len(ODD_ROWS) and all(r.folded == r.root == r.subroot for r in found)
    assert len({r.leaf for r in found}) == len(set(ODD_ROWS))
    assert manifest.prove(table.limit(0), "leaf", "source", ["doc_id"]).collect() == []


def test_fields_cannot_be_confused(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "abc"), ("1:a", "")], "a string, b string")
    assert rows.select(manifest.leaf("a", "b")).distinct().count() == 6
