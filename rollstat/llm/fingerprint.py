"""Document fingerprints that stay alike when a text is edited."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 512
QUARTERS = BUCKETS // 4 * np.arange(1, 4) - 1
LENGTH_STEP = 1.25       # one step of the length digit is a quarter more bytes


def fingerprint_text(text: str | None) -> str:
    """Digest of a whole text as hex digits; null counts as empty, equal texts have equal digests.

    Every three bytes in a row (with two zero bytes at both ends) are hashed to
    a bucket.  A bucket keeps in two bits how many of the three quartiles of all
    bucket counts its own count exceeds.  The first byte holds the length on a
    logarithmic scale.
    """
    encoded = (text or "").encode()
    codes = np.zeros(BUCKETS, dtype=np.uint8)
    if encoded:
        data = np.frombuffer(b"\0\0" + encoded + b"\0\0", dtype=np.uint8).astype(np.uint32)
        triplets = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        triplets *= np.uint32(0x9E3779B1)
        triplets ^= triplets >> 15
        triplets *= np.uint32(0x85EBCA77)
        counts = np.bincount(triplets >> 16 & (BUCKETS - 1), minlength=BUCKETS)
        codes = (counts[:, None] > np.partition(counts, QUARTERS)[QUARTERS]).sum(axis=1, dtype=np.uint8)
    four = codes.reshape(-1, 4) << np.array([6, 4, 2, 0], dtype=np.uint8)
    size = min(255, round(np.log1p(len(encoded)) / np.log(LENGTH_STEP)))
    return bytes([size]).hex() + four.sum(axis=1, dtype=np.uint8).tobytes().hex()


def unpack(fingerprints: pd.Series) -> np.ndarray:
    """One row per fingerprint: the length digit, then the bucket codes."""
    packed = np.frombuffer(bytes.fromhex("".join(fingerprints)), dtype=np.uint8).reshape(-1, 1 + BUCKETS // 4)
    codes = packed[:, 1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3
    return np.hstack([packed[:, :1], codes.reshape(len(packed), BUCKETS)]).astype(np.int16)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """``fingerprint_text`` of a column."""
    return texts.map(fingerprint_text)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """From 1 (same digest) to 0: one less the sum of all differences over the sum of the larger values.

    Null where either fingerprint is null.
    """
    result = pd.Series(np.nan, index=left.index, dtype="Float64")
    known = left.notna() & right.notna()
    one, other = unpack(left[known]), unpack(right[known])
    most = np.maximum(one, other).sum(axis=1)
    result[known] = 1 - np.abs(one - other).sum(axis=1) / np.maximum(most, 1)
    return result.mask(~known, pd.NA)
