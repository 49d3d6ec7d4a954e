"""Byte-level BPE: whole texts to token ids and back, with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from rollstat.llm.common import python_ready

# Split pattern that belongs to the rank files; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between two visible characters always begins a new match of the split
# pattern, so texts cut in front of it encode to the same ids as whole texts.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
CUT_CHARS = 100_000


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a local rank file (base64 token and rank per line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = CUT_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of at least ``size`` characters (the last may be shorter), at safe places only."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Token ids of the whole text as little-endian unsigned 32-bit integers; nothing for null."""
    return b"".join(np.array(encoding.encode_ordinary(part), dtype="<u4").tobytes()
                    for part in safe_parts(text or ""))


def decode_ids(encoding: tiktoken.Encoding, packed: bytes | None) -> bytes:
    """The bytes that packed token ids stand for; ids may end in the middle of a character."""
    return encoding.decode_bytes(np.frombuffer(packed or b"", dtype="<u4").tolist())


def encode_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Rows ``(id_column, token_ids)``, one per input row, with the token ids of the whole text.

    ``token_ids`` is binary, little-endian unsigned 32-bit integers, the layout of
    token shards that training jobs map into memory.  Null and empty texts have
    no ids, null document ids stay null, repeated rows give repeated results.
    Other columns are not read.  ``rank_file`` must exist on every worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            ids = pa.array([encode_text(encoding, text.as_py()) for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_column, "token_ids"])

    rows = python_ready(documents).select(id_column, text_column)
    return rows.mapInArrow(encode, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, token_ids binary")


def decode_documents(encoded: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """Rows ``(id_column, token_ids, decoded)``: the raw bytes behind ``token_ids`` of ``encode_documents``.

    The result is binary because a sequence of ids need not end at a character boundary.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            texts = pa.array([decode_ids(encoding, ids.as_py()) for ids in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [id_column, "token_ids", "decoded"])

    rows = python_ready(encoded).select(id_column, "token_ids")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{id_column}` {kind}, token_ids binary, decoded binary")
