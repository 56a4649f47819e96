"""Removal of repeated passages with a run-length index.

Every byte goes that is covered by a string of 50 bytes which also starts in a
document with a smaller id. Three lookups between blocks of documents and
buckets of keys find them:

1. Each window of 50 bytes is named by the smallest hash among its 24-byte
   strings, so equal windows have equal names. Neighbouring windows mostly share
   their name. Names that only one document has are done with. Under a name with
   very many stretches, as of a passage that stands in ever new surroundings,
   each window becomes a stretch of its own, named by a hash of its 50 bytes. So
   its windows spread over all buckets, and equal ones still meet.
2. For the other names, the stretches of text under a name go to the bucket of
   that name. It sorts their suffixes once and keeps a run-compressed
   Burrows-Wheeler transform, with the smallest document id sampled where a run
   of suffixes that share 50 bytes ends. Then it streams all stretches backwards
   through the index. The matching statistics of a window are its place in the
   index, and the sample there is the first document that has the window.
3. The blocks mark the windows whose first document comes before their own.

Defined results for odd input: a null text is empty; texts below 50 bytes stay
as they are; a null id counts as larger than every other; rows with the same id
never shorten each other. Removal can split a character of several bytes; the
text that is kept then drops the rest of that character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.blocks import by_bucket, in_blocks, joined, packed, packed_sorted, unpacked, unpacked_sorted, utf8
from sanpulse.llm.common import python_ready, read_table

WINDOW = 50
ANCHOR = 24
NAMED_AT_ONCE = 1 << 14  # what a processor's cache holds
MOST_WINDOWS = 62
INDEX_BYTES = 1 << 21
MOST_STRETCHES = INDEX_BYTES // 64  # under one name; about as many fill an index
NO_ID = np.iinfo(np.int64).max


def window_names(data: np.ndarray) -> np.ndarray:
    """For each window of 50 bytes the smallest 40-bit hash of its 24-byte strings."""
    count = max(len(data) - WINDOW + 1, 0)
    names = np.empty(count, np.uint64)
    for at in range(0, count, NAMED_AT_ONCE):
        code = data[at : at + NAMED_AT_ONCE + WINDOW - 1].astype(np.uint64)
        for width in (1, 2, 4):
            code = code[:-width] | (code[width:] << np.uint64(8 * width))
        with np.errstate(over="ignore"):
            name = code[:-16] * np.uint64(0x9E3779B97F4A7C15) + code[8:-8]
            name = (name ^ (name >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F) + code[16:]
            name = (name ^ (name >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(24)
        for width in (1, 2, 4, 8):
            name = np.minimum(name[:-width], name[width:])
        rest = WINDOW - ANCHOR + 1 - 16
        names[at : at + NAMED_AT_ONCE] = np.minimum(name[:-rest], name[rest:])
    return names


def whole_names(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A 40-bit hash of all 50 bytes of the windows that start at the given places."""
    name = np.zeros(len(start), np.uint64)
    with np.errstate(over="ignore"):
        for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            name = (name ^ _eight_bytes(data, start + at)) * np.uint64(0x9E3779B97F4A7C15)
            name ^= name >> np.uint64(32)
        return name * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(24)


def _eight_bytes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    code = np.zeros(len(start), np.uint64)
    for i in range(8):
        code |= data[start + i].astype(np.uint64) << np.uint64(8 * i)
    return code


class Stretches:
    """The runs of neighbouring windows with one name in a block of documents."""

    def __init__(self, texts: list[str | None], ids: np.ndarray) -> None:
        self.data, self.begins = joined([utf8(text) for text in texts])
        names = window_names(self.data)
        # A run ends where the name changes, where a document begins and where its last window lies behind.
        edge = np.ones(len(names), bool)
        np.not_equal(names[1:], names[:-1], out=edge[1:])
        for cut in (self.begins, self.begins[1:] - WINDOW + 1):
            edge[cut[(cut >= 0) & (cut < len(names))]] = True
        change = np.flatnonzero(edge)
        sizes = np.diff(np.r_[change, len(names)])
        pieces = -(-sizes // MOST_WINDOWS)  # a long run, as in periodic text, is cut
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(change, pieces) + nth * MOST_WINDOWS
        windows = np.minimum(np.repeat(sizes, pieces) - nth * MOST_WINDOWS, MOST_WINDOWS)
        doc = np.searchsorted(self.begins, start, side="right") - 1
        inside = start + WINDOW <= self.begins[doc + 1]
        self.start, self.windows, self.doc = start[inside], windows[inside], doc[inside]
        self.name = names[self.start]
        self.id = ids[self.doc]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct names in order, and whether several documents of the block have them."""
        if not len(self.name):
            return self.name, np.zeros(0, bool)
        pairs = np.sort(self.name << np.uint64(24) | self.doc.astype(np.uint64))  # a block has fewer than 2**24 documents
        first = np.flatnonzero(np.r_[True, np.diff(pairs >> np.uint64(24)) > 0])
        return pairs[first] >> np.uint64(24), pairs[np.r_[first[1:], len(pairs)] - 1] != pairs[first]

    def counts(self, names: np.ndarray) -> np.ndarray:
        """How many different stretches the block has under each of its distinct names, told apart by their first and last window."""
        if not len(names):
            return np.zeros(0, np.uint32)
        own = np.searchsorted(names, self.name)
        at = np.flatnonzero(np.bincount(own, minlength=len(names))[own] > 1)
        start = self.start[at]
        with np.errstate(over="ignore"):
            ends = whole_names(self.data, start) * np.uint64(0x9E3779B97F4A7C15) + whole_names(self.data, start + self.windows[at] - 1)
            ends = ends * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
        different = np.unique(own[at].astype(np.uint64) << np.uint64(32) | ends) >> np.uint64(32)
        return np.maximum(np.bincount(different.astype(np.int64), minlength=len(names)), 1).astype(np.uint32)

    def split(self, names: np.ndarray) -> np.ndarray:
        """Cuts the stretches under the given names into their windows, and returns the windows' distinct names."""
        many = np.isin(self.name, names)
        sizes = self.windows[many]
        start = np.repeat(self.start[many], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = whole_names(self.data, start)
        self.doc, self.id = (np.r_[x[~many], np.repeat(x[many], sizes)] for x in (self.doc, self.id))
        self.start, self.windows, self.name = np.r_[self.start[~many], start], np.r_[self.windows[~many], np.ones_like(start)], np.r_[self.name[~many], own]
        return np.unique(own)

    def shared(self, names: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, list[bytes]]:
        """The stretches under the given names, their bytes, and these without repetition in order of name and bytes, after their names."""
        at = np.flatnonzero(np.isin(self.name, names))
        raw = self.data.tobytes()
        start = self.start[at]
        texts = [raw[a:b] for a, b in zip(start.tolist(), (start + self.windows[at] + WINDOW - 1).tolist(), strict=True)]
        name_of = dict(zip(texts, self.name[at].tolist(), strict=True))
        distinct = sorted(name_of)
        named = np.fromiter(map(name_of.__getitem__, distinct), np.uint64, len(distinct))
        order = np.argsort(named, kind="stable")
        return at, texts, named[order], [distinct[i] for i in order.tolist()]


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of short texts, sampled with the first document of each window."""

    def __init__(self, texts: list[bytes], ids: np.ndarray) -> None:
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        data[self.ends] = 0
        self.data, self.lengths, n = data, lengths, len(data)
        # Ranks of the suffixes by their first 7, 21, 63 and 189 letters; a text's end sorts before every letter, ties by text.
        left = np.repeat(self.ends, lengths + 1) - np.arange(n)
        later = lambda values, by: np.where(left > by, np.r_[values[by:], np.zeros(min(by, n), np.int64)][:n], 0)
        code = np.zeros(n, np.int64)
        for i in range(7):
            code = (code << 9) | later(data, i)
        width, by_width = 7, {}
        while True:
            order = np.argsort(code)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(code[order], prepend=-1) != 0)
            by_width[width] = rank
            if width > MOST_WINDOWS + WINDOW - 1:
                break
            if n < 1 << 21:
                code = (rank << 42) | (later(rank, width) << 21) | later(rank, 2 * width)
            else:
                code = rank * (n + 1) + later(rank, width)
                code = np.unique(code, return_inverse=True)[1] * (n + 1) + later(rank, 2 * width)
            width *= 3
        order = np.argsort(rank * n + np.arange(n))
        before = np.where(np.r_[True, data[:-1] == 0], 0, np.r_[0, data[:-1]])[order]
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        letters, sizes = before[heads], np.diff(np.r_[heads, n])
        by_letter = np.lexsort((heads, letters))
        self.n = n
        self.run_key = letters[by_letter] * (n + 1) + heads[by_letter]
        # Where the suffixes go that one more letter in front of a run's suffixes makes.
        totals = np.cumsum(sizes[by_letter]) - sizes[by_letter]
        self.run_to = totals - totals[np.searchsorted(letters[by_letter], letters[by_letter])] + np.searchsorted(np.sort(data), letters[by_letter]) - heads[by_letter]
        # Suffixes share 50 letters if they share 21 at the places 0, 21 and 29.
        ranks = [later(by_width[21], by)[order] for by in (0, 21, 29)]
        long_ = left[order] >= WINDOW
        self.samples_at = np.flatnonzero(np.r_[True, np.logical_or.reduce([r[1:] != r[:-1] for r in ranks]) | ~long_[1:] | ~long_[:-1]])
        self.samples = np.minimum.reduceat(np.repeat(ids, lengths + 1)[order], self.samples_at)

    def first_documents(self) -> np.ndarray:
        """For all windows of all texts, in order: the smallest id of a text that holds the window."""
        counts = self.lengths - WINDOW + 1
        found = np.empty(counts.sum(), np.int64)
        base = np.cumsum(counts) - counts
        active = np.argsort(-self.lengths, kind="stable")
        longest_first = -self.lengths[active]
        place = active.copy()  # the end of text i is the i-th suffix
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            still = np.searchsorted(longest_first, -step, side="right")
            active, place = active[:still], place[:still]
            letter = self.data[self.ends[active] - step]
            place = place + self.run_to[np.searchsorted(self.run_key, letter * (self.n + 1) + place, side="right") - 1]
            if step >= WINDOW:
                found[base[active] + self.lengths[active] - step] = self.samples[np.searchsorted(self.samples_at, place, side="right") - 1]
        return found


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _told(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


ASKED = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("names", pa.binary()), ("more", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary())])
ANSWER = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("kind", pa.string()), ("data", pa.binary())])
ASKED_SQL = "bucket int, block int, names binary, more binary, sizes binary, texts binary"
ANSWER_SQL = "block int, bucket int, kind string, data binary"


def _shared_names(stretches: Stretches, answers: pa.Table, buckets: int) -> np.ndarray:
    """The block's names that other documents have too, from the answers to the first lookup; stretches under names that have too many are split."""
    names, _ = stretches.keys()
    told = {(b, kind): data for b, kind, data in zip(*(answers[c].to_pylist() for c in ("bucket", "kind", "data")), strict=True)}
    found = {"names": [np.zeros(0, np.uint64)], "split": [np.zeros(0, np.uint64)]}
    for bucket, at in by_bucket(names, buckets):
        for kind, keep in found.items():
            if (bucket, kind) in told:
                keep.append(names[at][np.unpackbits(np.frombuffer(told[bucket, kind], np.uint8), count=len(at)).astype(bool)])
    shared, many = np.concatenate(found["names"]), np.concatenate(found["split"])
    return np.union1d(np.setdiff1d(shared, many), stretches.split(many)) if len(many) else shared


def ask_names(table: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct names, which of them several of its documents have, and how many different stretches are under each."""
    stretches = Stretches(table["text"].to_pylist(), _ids(table))
    names, several = stretches.keys()
    counts = stretches.counts(names)
    block = table["block"][0].as_py()
    return _told([{"bucket": b, "block": block, "names": packed_sorted(names[at]), "more": np.packbits(several[at]).tobytes(), "sizes": packed(counts[at])} for b, at in by_bucket(names, buckets)], ASKED)


def answer_names(table: pa.Table, most_stretches: int = MOST_STRETCHES) -> pa.Table:
    """For each block which of its names are shared by documents, be it within a block or across blocks, and which of these have too many stretches for one index."""
    asked = [unpacked_sorted(data) for data in table["names"].to_pylist()]
    several = np.concatenate([np.unpackbits(np.frombuffer(more, np.uint8), count=len(names)) for more, names in zip(table["more"].to_pylist(), asked, strict=True)])
    every = np.concatenate(asked)
    order = np.argsort(every)
    first = np.flatnonzero(np.r_[True, np.diff(every[order]) > 0])
    sizes = np.diff(np.r_[first, len(every)])
    shared = np.empty(len(every), bool)
    shared[order] = np.repeat((sizes > 1) | (np.maximum.reduceat(several[order], first) > 0), sizes)
    counts = np.concatenate([unpacked(data, np.uint32) for data in table["sizes"].to_pylist()]).astype(np.int64)
    many = np.empty(len(every), bool)
    many[order] = np.repeat(np.add.reduceat(counts[order], first) > most_stretches, sizes)
    bucket, cuts = table["bucket"][0].as_py(), np.cumsum([len(names) for names in asked])[:-1]
    marks = [(block, kind, own) for kind, marked in (("names", shared), ("split", shared & many)) for block, own in zip(table["block"].to_pylist(), np.split(marked, cuts), strict=True)]
    return _told([{"block": block, "bucket": bucket, "kind": kind, "data": np.packbits(own).tobytes()} for block, kind, own in marks if kind == "names" or own.any()], ANSWER)


def ask_texts(table: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct stretches under shared names, each with the first document of the block that has it."""
    if not len(table):
        return _told([], ASKED)
    stretches = Stretches(table["text"].to_pylist(), _ids(table))
    at, texts, names, distinct = stretches.shared(_shared_names(stretches, answers, buckets))
    first: dict[bytes, int] = {}
    for text, id_ in zip(texts, stretches.id[at].tolist(), strict=True):
        if first.get(text, NO_ID) >= id_:
            first[text] = id_
    block, rows = table["block"][0].as_py(), []
    for bucket, own in by_bucket(names, buckets):
        pieces = [distinct[i] for i in own.tolist()]
        rows.append({"bucket": bucket, "block": block, "names": packed_sorted(names[own]), "more": packed(np.array([first[p] for p in pieces], np.int64)), "sizes": packed(np.array([len(p) for p in pieces], np.uint8)), "texts": zstandard.ZstdCompressor(level=3).compress(b"".join(pieces))})
    return _told(rows, ASKED)


def answer_texts(table: pa.Table) -> pa.Table:
    """For each block the first document of every window in its stretches."""
    number: dict[bytes, int] = {}
    ids, names, asked = [], [], []
    for row in table.to_pylist():
        ends = np.cumsum(unpacked(row["sizes"], np.uint8), dtype=np.int64).tolist()
        raw = zstandard.ZstdDecompressor().decompress(row["texts"])
        pieces = [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        asked.append(np.fromiter((number.setdefault(piece, len(number)) for piece in pieces), np.int64, len(pieces)))
        ids.append(unpacked(row["more"], np.int64))
        names.append(unpacked_sorted(row["names"]))
    every = np.concatenate(asked)
    first = np.full(len(number), NO_ID)
    np.minimum.at(first, every, np.concatenate(ids))
    name = np.empty(len(number), np.uint64)
    name[every] = np.concatenate(names)
    texts = list(number)
    windows = np.fromiter(map(len, texts), np.int64, len(texts)) - WINDOW + 1
    begins = np.cumsum(windows) - windows
    found = np.repeat(first, windows)
    # Stretches of one name are indexed together; a stretch that is alone under its name has no others to meet.
    order = np.argsort(name, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(name[order]) > 0])
    sizes = np.diff(np.r_[starts, len(order)])
    order, group = order[np.repeat(sizes > 1, sizes)], np.repeat(np.arange(len(sizes)), sizes)[np.repeat(sizes > 1, sizes)]
    filled = np.cumsum(windows[order] + WINDOW) // INDEX_BYTES
    cuts = np.flatnonzero(np.diff(filled, prepend=0) > 0)
    cuts = np.unique(np.searchsorted(group, group[cuts])) if len(cuts) else cuts
    for part in np.split(order, cuts):
        if len(part):
            nth = np.arange(windows[part].sum()) - np.repeat(np.cumsum(windows[part]) - windows[part], windows[part])
            found[np.repeat(begins[part], windows[part]) + nth] = RunLengthIndex([texts[i] for i in part.tolist()], first[part]).first_documents()
    bucket, rows = table["bucket"][0].as_py(), []
    for block, own in zip(table["block"].to_pylist(), asked, strict=True):
        nth = np.arange(windows[own].sum()) - np.repeat(np.cumsum(windows[own]) - windows[own], windows[own])
        rows.append({"block": block, "bucket": bucket, "kind": "firsts", "data": packed(found[np.repeat(begins[own], windows[own]) + nth])})
    return _told(rows, ANSWER)


def repeated_windows(docs: DataFrame, buckets: int, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """What the blocks need to know: which names are shared, and the first document of every window under them."""
    names = docs.groupBy("block").applyInArrow(lambda table: ask_names(table, buckets), ASKED_SQL).groupBy("bucket").applyInArrow(lambda table: answer_names(table, most_stretches), ANSWER_SQL)
    texts = docs.groupBy("block").cogroup(names.groupBy("block")).applyInArrow(lambda table, answers: ask_texts(table, answers, buckets), ASKED_SQL)
    return names.unionAll(texts.groupBy("bucket").applyInArrow(answer_texts, ANSWER_SQL))


def covered_bytes(stretches: Stretches, answers: pa.Table, buckets: int) -> np.ndarray:
    """Which bytes of a block are covered by windows that an earlier document has."""
    at, texts, names, distinct = stretches.shared(_shared_names(stretches, answers, buckets))
    told = {b: data for b, kind, data in zip(*(answers[c].to_pylist() for c in ("bucket", "kind", "data")), strict=True) if kind == "firsts"}
    place: dict[bytes, int] = {}
    firsts, base = [np.zeros(0, np.int64)], 0
    for bucket, own in by_bucket(names, buckets):
        for i in own.tolist():
            place[distinct[i]] = base
            base += len(distinct[i]) - WINDOW + 1
        firsts.append(unpacked(told[bucket], np.int64))
    windows = stretches.windows[at]
    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    offsets = np.fromiter(map(place.__getitem__, texts), np.int64, len(texts))
    earlier = np.concatenate(firsts)[np.repeat(offsets, windows) + nth] < np.repeat(stretches.id[at], windows)
    start = (np.repeat(stretches.start[at], windows) + nth)[earlier]
    edge = np.bincount(start, minlength=len(stretches.data) + 1) - np.bincount(start + WINDOW, minlength=len(stretches.data) + 1)
    return np.cumsum(edge[: len(stretches.data)]) > 0


def without_repeats(docs: DataFrame, as_text: bool = False, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """The documents with `kept` (the remaining bytes, or the text they make), n_bytes, n_removed and n_spans (the removed runs) added."""
    python_ready(docs.sparkSession)
    blocks, buckets = in_blocks(docs)
    kind = pa.string() if as_text else pa.binary()
    added = {"kept": "string" if as_text else "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    result = blocks.drop("block").withColumns({name: F.lit(None).cast(type_) for name, type_ in added.items()})

    def shorten(table: pa.Table, answers: pa.Table) -> pa.Table:
        stretches = Stretches(table["text"].to_pylist(), _ids(table))
        covered = covered_bytes(stretches, answers, buckets)
        begins = stretches.begins
        first = covered & ~np.r_[False, covered[:-1]] if len(covered) else covered
        kept, removed, spans = [], [], []
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            gone = covered[a:b]
            n = int(gone.sum())
            removed.append(n)
            spans.append(int(first[a:b].sum()) + int(b > a and gone[0] and not first[a]))
            rest = (stretches.data[a:b][~gone] if n else stretches.data[a:b]).tobytes()
            kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
        table = table.drop_columns(["block"])
        for name, values, type_ in (("kept", kept, kind), ("n_bytes", np.diff(begins), pa.int64()), ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64())):
            table = table.append_column(name, pa.array(values, type_))
        return table

    return blocks.groupBy("block").cogroup(repeated_windows(blocks.select("doc_id", "text", "block"), buckets, most_stretches).groupBy("block")).applyInArrow(shorten, result.schema)


def shorten_documents(docs: DataFrame) -> DataFrame:
    """The documents with their own columns and without repeated passages; n_chars, where there is one, follows the text."""
    found = without_repeats(docs.select("doc_id", "text", F.struct(*(name for name in docs.columns if name != "text")).alias("given")), as_text=True)
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("given.n_chars"))
    return found.select(*((new[name] if name in new else F.col("given").getField(name)).alias(name) for name in docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents, and the digest of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
