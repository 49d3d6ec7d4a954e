"""Merkle manifest of a dataset: one root hash for all rows, and a proof that a row belongs to it.

A row's leaf is a hash of its columns.  In each group the leaves are hashed
together in runs of FAN, the results again, and so on up to one hash; those of
the groups then likewise.  Whoever holds the root can check a copy of any row
with the few hashes of its proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstat.llm.common import field, python_ready, stored
from rollstat.llm.sums import running_sums

FAN = 16
BLOCK = FAN * FAN     # leaves that one builder hashes together; their tree has two levels
DIGEST = 64           # hex digits


def leaf(*columns: Column | str) -> Column:
    """The leaf of a row: a SHA-256 hash of its columns, null ones included."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    def up(node: Column, level: Column) -> Column:
        others, place = level["others"], level["place"] * DIGEST
        return F.sha2(F.concat(F.substring(others, F.lit(1), place), node,
                               F.substring(others, place + 1, F.length(others))), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def place_in_log(end: int, level: int) -> int:
    """Place of a node among the nodes of its tree in the order in which they are completed.

    ``end`` counts the leaves up to the last one below the node.  Before that
    leaf come all earlier leaves and every node whose whole subtree they fill;
    after it come the nodes that it completes, level by level.
    """
    place, subtree = level, 1
    while subtree <= end - 1:
        place += (end - 1) // subtree
        subtree *= FAN
    return place


def height(leaves: int, alone: bool) -> int:
    """Levels above the leaves of a block: up to one hash, or the full two if other blocks stand beside it."""
    return (leaves > 1) + (leaves > FAN) if alone else 2


def write_log(leaves: Sequence[str], levels: int) -> str:
    """All nodes of a block's tree, each appended when it is complete, so its root comes last."""
    log, open_runs = [], [[] for _ in range(levels + 1)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        open_runs[0].append(node)
        for level in range(levels):
            if len(open_runs[level]) < FAN and count < len(leaves):
                break
            log.append(hashlib.sha256("".join(open_runs[level]).encode()).hexdigest())
            open_runs[level].clear()
            open_runs[level + 1].append(log[-1])
    return "".join(log)


def read_proofs(log: str, leaves: int, levels: int) -> list[list[dict]]:
    """For each leaf of a block and each level: its node's place in the run, and the others of the run."""
    beside = []
    for level in range(levels):
        below = FAN ** level
        starts = [DIGEST * place_in_log(min(leaves, end), level) for end in range(below, leaves + below, below)]
        nodes = [log[start:start + DIGEST] for start in starts]
        runs = [nodes[start:start + FAN] for start in range(0, len(nodes), FAN)]
        beside.append([{"place": place, "others": "".join(run[:place] + run[place + 1:])}
                       for run in runs for place in range(len(run))])
    return [[steps[number // FAN ** level] for level, steps in enumerate(beside)] for number in range(leaves)]


@F.udf(T.StringType(), useArrow=True)
def block_log(leaves: list[str], alone: bool) -> str:
    return write_log(leaves, height(len(leaves), alone))


PROOF = T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("others", T.StringType())]))


def _blocks(nodes: DataFrame) -> DataFrame:
    """The log of each block of ``nodes`` (group, place, total, digest, row), with the block's rows in order."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
    blocks = nodes.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.max("total").alias("total"), members)
    log = block_log("members.digest", F.col("total") <= BLOCK)
    return stored(python_ready(blocks).withColumn("log", log), "manifest")


def _members(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks``, whose ``above`` holds the proof of the block's root, each with its own whole proof."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                group, members, log, alone, above = (column[number] for column in batch.columns)
                rows, upper = members.values, above.as_py()
                proofs = read_proofs(log.as_py(), len(rows), height(len(rows), alone.as_py()))
                same = pa.array([0] * len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group.as_py()], pa.string()).take(same), *rows.flatten(),
                     pa.array([[*proof, *upper["proof"]] for proof in proofs], schema_of_proof),
                     *(pa.array([upper[name]] * len(rows), pa.string()) for name in ("subroot", "root"))],
                    ["group", "place", "digest", "row", "proof", "subroot", "root"])

    schema_of_proof = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
    row = blocks.schema["members"].dataType.elementType["row"].dataType
    out = T.StructType([T.StructField("group", T.StringType()), T.StructField("place", T.LongType()),
                        T.StructField("digest", T.StringType()), T.StructField("row", row), T.StructField("proof", PROOF),
                        T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])
    return blocks.select("group", "members", "log", (F.col("total") <= BLOCK).alias("alone"), "above").mapInArrow(read, out)


def _only_tree(roots: DataFrame) -> DataFrame:
    """The end of all proofs if there is one group: its root is the root."""
    return roots.select("group", F.struct(F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"),
                                          F.col("digest").alias("root")).alias("above"))


def _tree(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Proofs for ``nodes``; ``crown`` gives the proofs of the groups' roots.

    Upwards, the roots of the blocks of a group are the nodes of the next tier
    until one is left.  Downwards, each block hands its proof on to its rows.
    """
    root = F.right("log", F.lit(DIGEST)).alias("digest")
    alone = F.col("total") <= BLOCK
    tiers = [_blocks(nodes)]
    while not (wide := tiers[-1].where(~alone)).isEmpty():
        tiers.append(_blocks(wide.select("group", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                         root, F.struct(F.lit(0).alias("none")).alias("row"))))
    roots = tiers[0].where(alone).select("group", root)
    for tier in tiers[1:]:
        roots = roots.unionByName(tier.where(alone).select("group", root))
    ends, below = crown(roots), None
    for tier in reversed(tiers):
        blocks = tier.where(alone).join(ends, "group")
        if below is not None:
            upper = below.select("group", F.col("place").alias("block"), F.struct("proof", "subroot", "root").alias("above"))
            blocks = blocks.unionByName(tier.where(~alone).join(upper, ["group", "block"]))
        below = _members(blocks)
    return below


def prove(rows: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, the hash of the row's group, ``root``, that of all rows, and ``proof`` to ``rows``.

    ``digest`` names the column of leaves.  Groups are ordered by ``group`` as
    text, null first, and their rows by ``order``, null first, then by leaf.  A proof lists,
    from the leaf up, the node's place in its run and the hashes of the others.
    Repeated rows are leaves of their own; a table without rows has no root.
    A group may hold most of the rows: builders take BLOCK leaves each.  Columns
    of ``rows`` with the names of the added ones are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    packed = rows.select(field(group).alias("group"), F.col(digest).alias("digest"), F.struct(*(rows[name] for name in rows.columns)).alias("row"))
    placed = running_sums(packed, "group", [*(F.col(f"row.`{name}`") for name in order), F.col("digest")], F.lit(1))
    nodes = placed.select("group", F.col("before").alias("place"), "total", "digest", "row")

    def crown(roots: DataFrame) -> DataFrame:
        name = F.when(F.col("group") != "-", F.substring("group", F.instr("group", F.lit(":")) + 1, F.length("group")))
        named = roots.select(F.lit("").alias("group"), name.alias("name"), "digest", F.struct("group").alias("row"))
        ranked = running_sums(named, "group", ["name"], F.lit(1)).withColumnRenamed("before", "place").drop("name")
        return _tree(ranked, _only_tree).select(
            "row.group", F.struct("proof", F.col("digest").alias("subroot"), "root").alias("above"))

    return _tree(nodes, crown).select("row.*", "subroot", "root", "proof")
