"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rollstat.llm.common import map_batches, python_ready, stored
from rollstat.llm.components import connected_components
from rollstat.llm.shingles import mixed, shingle_set

# A signature has 40 symbols of 16 bits, one for each MinHash.  Two signatures
# that differ in at most 19 symbols differ in at most one symbol of some chunk
# of four, as ten chunks with two errors each would make 20.  So each chunk is
# looked up with each of its symbols left out, and no such pair is missed.
# Of documents that share 80 % of their shingles, 1 in 60,000 lies farther apart.
SYMBOLS = 40
CHUNK = 4
CHUNKS = SYMBOLS // CHUNK
FARTHEST = 2 * CHUNKS - 1
CELL = 2048              # sets that are compared in one piece of a large bucket

_SEEDS = mixed(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))
XORS, FACTORS = _SEEDS[:SYMBOLS], _SEEDS[SYMBOLS:] | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The b-bit MinHash signature of a non-empty set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        block = shingles[start:start + 4096, None]
        least = np.minimum(least, ((block ^ XORS) * FACTORS).min(axis=0))
    return (mixed(least) >> np.uint64(48)).astype("<u2")


def lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, the key of each chunk with each of its symbols left out."""
    chunks = signatures.astype(np.int64).reshape(len(signatures), CHUNKS, CHUNK)
    keys = np.empty((len(signatures), CHUNKS, CHUNK), dtype=np.int64)
    for left_out in range(CHUNK):
        first, second, third = (chunks[:, :, place] for place in range(CHUNK) if place != left_out)
        keys[:, :, left_out] = np.arange(CHUNKS) << 52 | left_out << 48 | first << 32 | second << 16 | third
    return keys.reshape(len(signatures), SYMBOLS)


def unpacked(signatures: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype="<u2").reshape(-1, SYMBOLS)


@F.pandas_udf(IntegerType())
def distance(left: pd.Series, right: pd.Series) -> pd.Series:
    """Number of symbols in which two signatures differ."""
    return pd.Series((unpacked(left) != unpacked(right)).sum(axis=1), dtype="int32")


def _sign(documents: DataFrame, width: int) -> DataFrame:
    """Rows ``(id, n_shingles, digest, signature)``; the digest names the shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if sizes[-1] else None)
                signatures.append(signature(shingles).tobytes() if sizes[-1] else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "digest", "signature"])

    kind = documents.schema["id"].dataType.simpleString()
    return map_batches(documents, sign, f"id {kind}, n_shingles bigint, digest binary, signature binary")


def _postings(sets: DataFrame) -> DataFrame:
    """Rows ``(key, id, pivot)`` of all keys that several sets share; the pivot is the smallest of their ids."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = lookup_keys(unpacked(batch.column(1).to_pylist()))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), SYMBOLS)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), ids], ["key", "id"])

    kind = sets.schema["id"].dataType.simpleString()
    bucket = Window.partitionBy("key")
    return map_batches(sets.select("id", "signature"), post, f"key bigint, id {kind}") \
        .withColumn("pivot", F.min("id").over(bucket)).withColumn("n", F.count("*").over(bucket)) \
        .where("n > 1").drop("n")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``percent`` % of their union."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(side.as_py(), dtype=np.uint64) for side in (left, right))
                common = len(np.intersect1d(one, other, assume_unique=True))
                close.append(100 * common >= percent * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(close))

    kind = pairs.schema["a"].dataType.simpleString()
    sides = pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a") \
        .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
    return map_batches(sides.select("a", "b", "one", "other"), confirm, f"a {kind}, b {kind}")


def _whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Regroup the batches of a sorted partition so that no group of the first ``n_keys`` columns is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in range(n_keys)])
        ends = np.flatnonzero((keys[:, -1:] != keys).any(axis=0))
        cut = int(ends[-1]) + 1 if len(ends) else 0
        last = np.stack([waiting[-1].column(k).to_numpy()[-1:] for k in range(n_keys)]) if waiting else keys[:, :1]
        if waiting and (last != keys[:, :1]).any():
            yield pa.Table.from_batches(waiting)
            waiting = []
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _near_pairs(signatures: np.ndarray, sizes: np.ndarray, component: np.ndarray, apart: np.ndarray,
                percent: int) -> np.ndarray:
    """Rows of a cell that may be linked, nearest first: near by signature, of like size, in different components.

    ``apart`` is the block of each row where only pairs of two blocks count.
    """
    found = []
    for row in range(len(sizes) - 1):
        rest = np.arange(row + 1, len(sizes))
        rest = rest[(component[rest] != component[row]) & (apart[rest] != apart[row])
                    & (100 * np.minimum(sizes[rest], sizes[row]) >= percent * np.maximum(sizes[rest], sizes[row]))]
        if len(rest):
            distances = (signatures[rest] != signatures[row]).sum(axis=1)
            near = distances <= FARTHEST
            found.append(np.stack([distances[near], np.full(near.sum(), row), rest[near]]))
    pairs = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
    return pairs[1:, np.argsort(pairs[0], kind="stable")].T


def _links_in_cell(pairs: np.ndarray, shingles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that are linked by their sets, without those that earlier links of the cell have joined."""
    parent = list(range(len(shingles)))

    def root(row: int) -> int:
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    links = []
    for one, other in pairs.tolist():
        if (a := root(one)) != (b := root(other)):
            common = len(np.intersect1d(shingles[one], shingles[other], assume_unique=True))
            if 100 * common >= percent * (len(shingles[one]) + len(shingles[other]) - common):
                parent[max(a, b)] = min(a, b)
                links.append((one, other))
    return links


def _links_between(postings: DataFrame, sets: DataFrame, shingles: DataFrame, components: DataFrame,
                   percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets of one bucket that are not yet in one component.

    The sets are compared where the bucket lies, the nearest signatures first,
    and a cell returns fewer links than it has sets.  A bucket with more than
    CELL sets is cut into blocks, and each pair of blocks is a cell of its own.
    """
    bucket = Window.partitionBy("key")
    labelled = postings.select("key", "id").join(components, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    unsettled = labelled.withColumn("low", F.min("component").over(bucket)) \
        .withColumn("high", F.max("component").over(bucket)).withColumn("n", F.count("*").over(bucket)) \
        .where("low != high")
    blocks = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = unsettled.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "component")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 3):
            key, i, j, own, ids, component = (table.column(k).to_numpy() for k in range(6))
            signatures = unpacked(table.column(6).to_pylist())
            sets_ = [np.frombuffer(full, "<u8") for full in table.column(7).to_pylist()]
            sizes = np.array([len(full) for full in sets_])
            starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]))))
            links = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(key)], strict=True):
                cell = slice(start, end)
                apart = own[cell] if i[start] != j[start] else np.arange(end - start)
                pairs = _near_pairs(signatures[cell], sizes[cell], component[cell], apart, percent)
                links += [(start + a, start + b) for a, b in _links_in_cell(pairs, sets_[cell], percent)]
            ends = ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends.max(axis=1)), pa.array(ends.min(axis=1))], ["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    full = cells.join(sets.select("id", "signature"), "id").join(shingles, "id") \
        .select("key", "i", "j", "own", "id", "component", "signature", "shingles") \
        .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return map_batches(full, compare, f"a {kind}, b {kind}").distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Rows ``(id_column, n_shingles, component_id, kept)``, one per input row.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` % of their union; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks that document.

    Equal sets count as one set.  Then each set is confirmed against the nearest
    pivot of its buckets, which joins most groups of copies with one comparison
    per copy.  Last, sets of a bucket that are still in different components are
    compared with each other, so no link is lost.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id take no part: they are kept and have no component.  Ids
    should be unique; rows that repeat one are judged by their own texts.  Other columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(_sign(rows, width), "signatures")
    sets = stored(signed.where("id is not null and digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")), "sets")
    postings = stored(_postings(sets), "postings")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [shingle_set(text.as_py(), width).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shingles, pa.binary())], ["id", "shingles"])

    kind = rows.schema["id"].dataType.simpleString()
    shingles = stored(map_batches(rows.join(postings.select("id").distinct(), "id", "left_semi"), full_sets,
                                  f"id {kind}, shingles binary"), "shingles")

    signatures = sets.select("id", "signature")
    to_pivot = postings.where("id != pivot").select("id", "pivot").distinct() \
        .join(signatures, "id").join(signatures.toDF("pivot", "pivot_signature"), "pivot") \
        .select("id", "pivot", distance("signature", "pivot_signature").alias("distance")) \
        .where(F.col("distance") <= FARTHEST) \
        .groupBy("id").agg(F.min(F.struct("distance", "pivot")).alias("nearest"))
    links = stored(_confirmed(to_pivot.select(F.col("id").alias("a"), F.col("nearest.pivot").alias("b")),
                              shingles, percent), "pivot_links")
    components = connected_components(links)
    more = stored(_links_between(postings, sets, shingles, components, percent), "more_links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = sets.select("digest", "id").join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.drop("signature").join(named, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
