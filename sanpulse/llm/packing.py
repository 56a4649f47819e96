"""Best-fit packing of documents into training sequences, with conflicts.

Sequences (bins) have a fixed number of bytes. A longer document fills bins of
its own, and its rest is packed like a short one. From the largest rest to the
smallest, each goes to the bin with the least room that is enough and in which
nothing conflicts with it: bins are kept by their room, and the search goes on
to the next larger room until a bin is compatible. A bin carries bitmaps of the
sources and duplicate clusters in it, and takes each of them only once. A cluster
is a group of near duplicates, which have similar sizes and would otherwise often
meet in a bin.

Documents are dealt evenly into groups of bounded size, which are packed side by
side, so no source or cluster decides how much one task has to do. Every byte of
every document is in exactly one bin.

Defined results for odd input: null and empty texts give one part of no bytes;
null sources conflict with nothing; texts that differ in letter case only never
share a bin either; repeated rows are documents of their own.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import python_ready, read_table, written
from sanpulse.llm.simhash import near_duplicates

SEQUENCE_BYTES = 8192
GROUP_ROWS = 4096


def best_fit(sizes: list[int], conflicts: list[tuple], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the place in it for each size; items that share a conflict key (other than None) never share a bin."""
    repeated = Counter(key for keys in conflicts for key in keys if key is not None)
    bit = {key: 1 << i for i, key in enumerate(key for key, n in repeated.items() if n > 1)}
    bins, places = [0] * len(sizes), [0] * len(sizes)
    held: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, own = sizes[item], 0
        for key in conflicts[item]:
            own |= bit.get(key, 0)
        larger, room, found = rooms >> size, size, None
        while larger:
            step = (larger & -larger).bit_length()
            room, larger = room + step, larger >> step
            found = next((b for b in by_room[room - 1] if not held[b] & own), None)
            if found is not None:
                room -= 1
                by_room[room].remove(found)
                if not by_room[room]:
                    rooms ^= 1 << room
                break
        if found is None:
            found, room = len(held), capacity
            held.append(0)
        held[found] |= own
        bins[item], places[item] = found, capacity - room
        left = room - size
        if not rooms >> left & 1:
            by_room[left] = []
            rooms |= 1 << left
        by_room[left].append(found)
    return bins, places


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_BYTES, row_column: str | None = None) -> DataFrame:
    """One row per part of a document: bin_id, place (its first byte in the bin), doc_id, part, start (its first byte in the text), n_bytes.

    A column that numbers the rows of the documents can be named; it is then returned too.
    """
    python_ready(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    items = docs.select((F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row"), "doc_id", "text", "source", F.xxhash64(F.lower(text)).alias("folded"), F.octet_length(text).cast("long").alias("size"))
    items = near_duplicates(items, keep=("row", "source", "folded", "size"))
    items = written(items.select("row", "doc_id", "source", "folded", F.col("component").alias("cluster"), "size"), "items")
    groups = items.count() // GROUP_ROWS + 1

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        whole = (rows["size"] // capacity).where(rows["size"] % capacity > 0, (rows["size"] // capacity - 1).clip(lower=0))
        rest = rows["size"] - whole * capacity
        keys = [(None if pd.isna(source) else ("source", source), ("folded", folded), ("cluster", cluster)) for source, folded, cluster in zip(rows["source"], rows["folded"], rows["cluster"], strict=True)]
        bins, places = best_fit(rest.tolist(), keys, capacity)
        last = rows.assign(bin=bins, place=places, part=whole, start=whole * capacity, n_bytes=rest)
        full = rows.loc[rows.index.repeat(whole)]
        part = full.groupby("row").cumcount()
        full = full.assign(bin=range(max(bins) + 1, max(bins) + 1 + len(full)), place=0, part=part, start=part * capacity, n_bytes=capacity)
        every = pd.concat([last, full])
        every["bin_id"] = (int(rows["group"].iat[0]) << 32) + every["bin"]
        return every[["bin_id", "place", "doc_id", "part", "start", "n_bytes", "row"]]

    dealt = items.withColumn("group", F.expr(f"cast(pmod(xxhash64(row), {groups}) as int)"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = dealt.groupBy("group").applyInPandas(packed, f"bin_id long, place long, doc_id {kind}, part long, start long, n_bytes long, row long")
    return parts.withColumnRenamed("row", row_column) if row_column else parts.drop("row")


def packed_contents(docs: DataFrame, capacity: int = SEQUENCE_BYTES) -> DataFrame:
    """The parts with their `content`: the contents of a bin, joined in order of place, are a training sequence.

    A part may begin or end inside a character, so the content is binary.
    """
    numbered = written(docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row")), "numbered")
    content = F.substr(F.coalesce("text", F.lit("")).cast("binary"), (F.col("start") + 1).cast("int"), F.col("n_bytes").cast("int"))
    parts = pack_documents(numbered, capacity, "row").join(numbered.select("row", "text"), "row")
    return parts.select("bin_id", "place", "doc_id", "part", "start", "n_bytes", content.alias("content"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
