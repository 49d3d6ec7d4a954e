"""Exact removal of passages that repeat anywhere in the corpus.

Repeats are found by anchor hashing, without a suffix array.  A window of
``length`` bytes picks the gram with the smallest hash as its anchor, so equal
windows have equal anchors at the same place.  Neighbouring windows with one
anchor form a block.  Equal 64-bit hashes count as equal content.

1. All blocks are sorted by anchor, content and position (by Spark's external
   sort).  A block whose content came earlier is a repeat as a whole.  Repeats
   inside one batch of documents are found before, so a passage that most
   documents share sends one block per batch to the task of its anchor.
2. Only where one anchor has blocks of different content, single windows are
   named and sorted in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollstat.llm.common import map_batches, stored
from rollstat.llm.shingles import RangeHashes, mixed

GRAM = 32
CHUNK_WINDOWS = 1 << 21  # windows of a long text that are handled at a time


def _hashes(data: np.ndarray) -> RangeHashes:
    return RangeHashes(data.astype(np.uint64) + np.uint64(1))


def blocks(data: np.ndarray, length: int) -> np.ndarray:
    """Blocks of a chunk of bytes: columns anchor, content, first window and number of windows."""
    n = len(data) - length + 1
    if n < 1:
        return np.empty((4, 0), dtype=np.int64)
    gram, width = min(GRAM, length), length - min(GRAM, length) + 1
    hashes = _hashes(data)
    grams = hashes.of(slice(0, len(data) - gram + 1), slice(gram, None))
    # The smallest gram of each window, the first of equals: hash above, position below.
    least, reach = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach:][:n])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    windows = np.diff(np.append(first, n))
    place = (windows << 32 | anchors[first] - first).astype(np.uint64)
    content = mixed(hashes.of(first, first + windows + length - 1) + mixed(place))
    return np.stack([grams[anchors[first]].view(np.int64), content.view(np.int64), first, windows])


def all_blocks(text: str, length: int) -> np.ndarray:
    """Blocks of a whole text, chunk by chunk."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    parts = []
    for start in range(0, max(1, len(data)), CHUNK_WINDOWS):
        part = blocks(data[start:start + CHUNK_WINDOWS + length - 1], length)
        part[2] += start
        parts.append(part)
    return np.concatenate(parts, axis=1)


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted spans ``(start, end)`` with overlapping and touching ones joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    opens = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > ends[:-1]))) if len(spans) else np.arange(0)
    return np.stack([spans[opens, 0], ends[np.append(opens[1:], len(spans)) - 1] if len(spans) else ends], axis=1)


def came_earlier(documents: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """True for blocks whose anchor and content another one has in an earlier document or further ahead."""
    order = np.lexsort((columns[2], documents, columns[1], columns[0]))
    later = np.zeros(len(order), dtype=bool)
    later[order[1:]] = (columns[:2, order[1:]] == columns[:2, order[:-1]]).all(axis=0)
    return later


def _post_blocks(rows: DataFrame, length: int) -> DataFrame:
    """Rows ``(id, anchor, content, first, windows, repeated)``; repeats found here get an anchor of their own."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_blocks(text.as_py() or "", length) for text in batch.column(1)]
            source = np.repeat(np.arange(len(found)), [part.shape[1] for part in found])
            columns = np.concatenate(found, axis=1) if found else np.empty((4, 0), dtype=np.int64)
            order = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)[1][source]
            repeated = came_earlier(order, columns)
            place = (order[repeated] << 32 ^ columns[2, repeated]).astype(np.uint64)
            columns[0, repeated] = mixed(columns[1, repeated].view(np.uint64) + mixed(place)).view(np.int64)
            for start in range(0, len(source), 1 << 20):
                part = slice(start, start + (1 << 20))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source[part])), *(pa.array(column[part]) for column in columns[:3]),
                     pa.array(columns[3][part].astype(np.int32)), pa.array(repeated[part])],
                    ["id", "anchor", "content", "first", "windows", "repeated"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, post, f"id {kind}, anchor bigint, content bigint, first bigint, windows int, repeated boolean")


def _post_windows(rows: DataFrame, length: int) -> DataFrame:
    """Rows ``(id, name, first)`` of every single window in ``blocks``."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, listed) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                first = listed.values.field("first").to_numpy()
                counts = listed.values.field("windows").to_numpy()
                starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                starts = np.sort(starts[starts <= len(data) - length])
                for part in np.split(starts, np.searchsorted(starts, np.arange(CHUNK_WINDOWS, len(data), CHUNK_WINDOWS))):
                    if len(part):
                        hashes = _hashes(data[part[0]:part[-1] + length])
                        names = hashes.of(part - part[0], part - part[0] + length)
                        ids = batch.column(0).take(pa.array(np.full(len(part), row)))
                        yield pa.RecordBatch.from_arrays([ids, pa.array(names.view(np.int64)), pa.array(part)],
                                                         ["id", "name", "first"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, post, f"id {kind}, name bigint, first bigint")


def repeated_spans(documents: DataFrame, length: int = 100, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Rows ``(id, spans)`` for documents with repeats: byte ranges to remove from the UTF-8 text.

    A byte is in a span if a string of ``length`` bytes around it also starts
    earlier, in a document with a smaller id or further ahead in the same one.
    Strings may overlap but never cross documents.  Rows with a null id, and
    those with one id but different texts, take no part.  Equal rows count as
    one document.  Spans may overlap.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .where("id is not null")
    texts = rows.groupBy("id").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    # Written first, so that Spark knows its size and only moves the texts if it is large.
    rows = rows.join(stored(texts.where("low != high").select("id"), "several_texts"), "id", "left_anti")
    anchor = Window.partitionBy("anchor")
    earlier = Window.partitionBy("anchor", "content").orderBy("id", "first")
    sampled = stored(
        _post_blocks(rows, length).repartition("anchor")
        .withColumn("repeated", F.col("repeated") | (F.rank().over(earlier) > 1))
        .withColumn("unlike", F.min("content").over(anchor) != F.max("content").over(anchor))
        .where("repeated or unlike").select("id", "first", "windows", "repeated"), "blocks")
    unsettled = sampled.where("not repeated").groupBy("id").agg(F.collect_list(F.struct("first", "windows")).alias("blocks"))
    named = _post_windows(rows.join(unsettled, "id").select("id", "text", "blocks"), length)
    single = stored(named.withColumn("place", F.rank().over(Window.partitionBy("name").orderBy("id", "first")))
                    .where("place > 1").select("id", "first"), "windows")
    repeats = sampled.where("repeated").select("id", "first", "windows").union(
        single.select("id", "first", F.lit(1).alias("windows")))
    return repeats.groupBy("id").agg(F.collect_list(F.struct(
        F.col("first").alias("start"), (F.col("first") + F.col("windows") + (length - 1)).alias("end"))).alias("spans"))


def cut_text(text: str, spans: np.ndarray, whole_characters: bool) -> tuple[bytes, np.ndarray]:
    """The bytes outside ``spans``, and the spans removed; no character is split if ``whole_characters``."""
    encoded = text.encode()
    spans = merged(np.minimum(spans, len(encoded)))
    if whole_characters and len(spans):
        starts = np.append(np.flatnonzero(np.frombuffer(encoded, dtype=np.uint8) & 0xC0 != 0x80), len(encoded))
        spans = np.stack([starts[np.searchsorted(starts, spans[:, 0])],
                          starts[np.searchsorted(starts, spans[:, 1], side="right") - 1]], axis=1)
        spans = spans[spans[:, 0] < spans[:, 1]]
    edges = np.concatenate(([0], spans.ravel(), [len(encoded)]))
    return b"".join(encoded[a:b] for a, b in edges.reshape(-1, 2).tolist()), spans


def without_repeats(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                    whole_characters: bool = False) -> DataFrame:
    """Rows ``(id_column, kept, n_bytes, n_removed, n_spans)``, one per input row.

    ``kept`` is the UTF-8 text without its repeated spans (see
    ``repeated_spans``), joined without a gap; ``n_spans`` counts the removed
    runs.  As a span can start inside a character, ``kept`` is binary;
    ``whole_characters`` keeps characters that are only partly repeated.  Null
    texts count as empty.  Rows with a null id, or one that stands for several texts,
    keep all their text.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, counts = [], [], [], []
            for text, listed in zip(batch.column(1), batch.column(2), strict=True):
                spans = np.empty((0, 2), dtype=np.int64) if not listed.is_valid else np.stack(
                    [listed.values.field("start").to_numpy(), listed.values.field("end").to_numpy()], axis=1)
                rest, gone = cut_text(text.as_py() or "", spans, whole_characters)
                kept.append(rest)
                removed.append(int((gone[:, 1] - gone[:, 0]).sum()))
                sizes.append(len(rest) + removed[-1])
                counts.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts))],
                [id_column, "kept", "n_bytes", "n_removed", "n_spans"])

    kind = rows.schema["id"].dataType.simpleString()
    spans = stored(repeated_spans(documents, length, id_column, text_column), "spans")
    return map_batches(
        rows.join(spans, "id", "left").select("id", "text", "spans"), cut,
        f"`{id_column}` {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
