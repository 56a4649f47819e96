"""Lookups between blocks of documents and buckets of corpus-wide statistics.

A block is a few megabytes of whole documents, a bucket is a share of all keys
(hashes or n-grams). A block tells each bucket its distinct keys in sorted
order, packed into one binary value; the bucket merges what all blocks tell and
answers in the same order. So the cluster moves a few large rows, a frequent
key costs one entry per block however often it occurs, and nothing passes
through the driver.

Which block a document belongs to depends on its id and text alone, so a lost
task is repeated with the same documents.
"""

from __future__ import annotations

import math

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 * 1024 * 1024


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents with their column `block`, and a number of buckets that keeps both sides of a lookup small."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = math.ceil(total / block_bytes) + 1
    return docs.withColumn("block", F.expr(f"cast(pmod(xxhash64(doc_id, text), {blocks}) as int)")), max(12, math.ceil(8 * math.sqrt(blocks)))


def packed(numbers: np.ndarray) -> bytes:
    """Integers as compressed bytes; the bytes of equal weight stand together, since they are alike."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Ascending unsigned numbers, packed as their differences."""
    return packed(np.diff(numbers, prepend=np.zeros(1, np.uint64)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all parts in one array, and where each begins (with the end as last entry)."""
    return np.frombuffer(b"".join(parts), np.uint8), np.r_[0, np.cumsum([len(part) for part in parts], dtype=np.int64)]


def by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Positions of the keys in each bucket that has any, in their given order."""
    own = (keys % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)  # short numbers sort faster
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(buckets + 1))
    return [(b, order[cuts[b] : cuts[b + 1]]) for b in range(buckets) if cuts[b + 1] > cuts[b]]
