"""Near duplicates by SimHash with deletion-variant signatures.

A text's fingerprint holds, for each of 64 bits, whether more than half of the
hashes of its word shingles have it set. Fingerprints that differ in at most
three bits are linked. Cut into two halves, one half of such a pair differs in
at most one bit. So each half is indexed 32 times, each time without one of its
bits; an equality join on these variants meets every linked pair, and the whole
fingerprints are then compared.

The index holds distinct fingerprints only, so copies cost nothing, and a task
returns at most one link per fingerprint that it has seen, never all pairs.

Defined results for odd input: null texts count as empty; texts without words
have fingerprint zero and are linked like any other; texts shorter than a
shingle are hashed whole; every input row gives one row, repeated ids too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import python_ready, read_table, small_side, spare, written
from sanpulse.llm.graph import components, local_roots

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
LONG_RUN = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number. Words are runs of anything but ASCII blanks; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with the fingerprints of their whole texts."""
    python_ready(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    return docs.withColumn(name, fingerprints("text"))


def linked_in_runs(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that share a key and differ in few enough bits, as links that connect what is connected."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    nodes, own = np.unique(prints[order], return_inverse=True)
    bits = nodes[own].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    root = np.arange(len(nodes))
    left_in_run = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= LONG_RUN), sizes))
    step = 1
    while len(at):
        at = at[at + step < left_in_run[at]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most_bits]
        root = local_roots(len(nodes), own[near], own[near + step], root)
        step += 1
    for start, size in zip(starts[sizes > LONG_RUN], sizes[sizes > LONG_RUN]):
        # Walk from fingerprint to fingerprint; what has been reached is not compared again.
        rest, reached = np.arange(start, start + size), []
        while len(rest) or reached:
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            here = reached.pop()
            near = np.bitwise_count(bits[rest] ^ bits[here]) <= most_bits
            if near.any():
                found = rest[near]
                root = local_roots(len(nodes), own[found], np.full(len(found), own[here]), root)
                reached.extend(found)
                rest = rest[~near]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def near_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(fingerprint, component) for distinct fingerprints that are linked with others; up to three bits may differ."""
    if most_bits > 3:
        raise ValueError("two halves with one free bit each find pairs of at most three differing bits")
    half = "(shiftrightunsigned(fingerprint, 32 * (variant div 32)) & 4294967295L)"
    keyed = prints.select("fingerprint").distinct().withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(63))))
    keyed = keyed.select(F.expr(f"({half} & ~shiftleft(1L, variant % 32)) | shiftleft(cast(variant as bigint), 32)").alias("key"), "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (met := list(batches)):
            return
        table = pa.Table.from_batches(met)
        a, b = linked_in_runs(table["key"].to_numpy(), table["fingerprint"].to_numpy(), most_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    found = components(keyed.repartition("key").mapInArrow(links, "a long, b long"))
    return found.select(F.col("node").alias("fingerprint"), "component")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: doc_id, text_hash, fingerprint, component_id (the smallest id reachable over links), component (a number of the group, never null) and the columns to keep."""
    python_ready(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text", *keep), "fingerprint", shingle_words)
    stored = written(prints.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "fingerprint", *keep), "fingerprints")
    first = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = first.join(near_groups(stored, most_bits), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = written(groups, "groups")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id", "component")
    return stored.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "component", *keep)


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with the smallest id of their group, with their own columns.

    Where several texts carry that id, the one with the smallest hash stays;
    rows that repeat both id and text stay or go together.
    """
    marks = near_duplicates(docs, shingle_words, most_bits)
    own = F.col("doc_id").eqNullSafe(F.col("component_id"))
    stays = marks.filter(own).groupBy(F.col("component_id").alias("group_id")).agg(F.min("text_hash").alias("stay"))
    gone = marks.join(stays, F.col("component_id").eqNullSafe(F.col("group_id"))).filter(~(own & (F.col("text_hash") == F.col("stay"))))
    id_, hash_ = spare(docs.columns, "gone_id"), spare(docs.columns, "gone_hash")
    gone = gone.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)).distinct()
    gone = small_side(gone)
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone[id_]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone[hash_]), "left_anti")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    marks = near_duplicates(read_table(spark, tables_dir, "documents"))
    return marks.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
