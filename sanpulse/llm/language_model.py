"""Language-model scores by context-tree weighting.

A text is read as bytes: A-Z as a-z, words joined by single blanks, and an end
mark. Each byte is eight binary decisions, and each decision is predicted from
the bytes before it. For every context of none to six bytes the model keeps how
often the decision fell either way, as a Krichevsky-Trofimov estimate. Context
trees weigh the estimates of all depths: a node's weight against its longer
contexts is the share of its own estimate in the probability of all training
data below it. A context that training never met leaves the prediction to the
next shorter one.

The tree is weighed in two parts. Contexts of four bytes and more are dealt to
buckets by their four newest bytes, below which few strings are possible, so a
frequent ending never outgrows a task. The buckets hand what they hold in total
to the shorter contexts, which are aggregated and weighed level by level as
rows, and each bucket gets back what these add to its own predictions.

The score of a text is the log10 of its probability; divided by its length it
is the code length per byte. A word model with additive smoothing gives the base
score to compare with. Blocks of documents look up both in buckets that hold the
counts of all training documents, so what is learned grows with the corpus.

Defined results for odd input: null texts count as empty and hold just the end
mark; documents with a null id are held out; an empty corpus gives no rows, and
without training documents every decision has even odds.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.blocks import by_bucket, in_blocks, joined, packed, packed_sorted, unpacked, unpacked_sorted, utf8
from sanpulse.llm.common import python_ready, read_table, written

DEPTH = 6
#: Contexts of this length and more are weighed in the buckets, shorter ones as rows.
SPLIT = 4
FOLDS = 10
SMOOTHING = 0.1
END = b"\n"
END_TOKEN = b" "


def log_gamma(x: np.ndarray | Column, log: Callable = np.log) -> np.ndarray | Column:
    """The logarithm of the gamma function for x > 0, by Stirling's series after eight steps of its recurrence."""
    shift = x
    for i in range(1, 8):
        shift = shift * (x + i)
    y = x + 8
    return (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - log(shift)


def own_estimate(n: np.ndarray | Column, ones: np.ndarray | Column, log: Callable = np.log) -> np.ndarray | Column:
    """The log of the Krichevsky-Trofimov probability of n decisions, of which some were ones."""
    return log_gamma(n - ones + 0.5, log) + log_gamma(ones + 0.5, log) - log_gamma(n + 1, log) - math.log(math.pi)


def shorter(codes: np.ndarray, by: int = 1) -> np.ndarray:
    """The strings without the oldest bytes of their context."""
    return ((codes >> np.uint64(8 * (by + 1))) << np.uint64(8)) | (codes & np.uint64(255))


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else np.zeros(0)


def contexts(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and their ends a number that holds the bytes before it, the newest first, and itself last; and where each text begins."""
    data, begins = joined([END * depth + text + END for text in texts])
    code = data[depth:].astype(np.uint64)
    for back in range(1, depth + 1):
        code |= data[depth - back : len(data) - back].astype(np.uint64) << np.uint64(8 * (depth + 1 - back))
    own = np.ones(len(data), bool)
    for i in range(depth):
        own[begins[:-1] + i] = False
    return code[own[depth:]], begins - depth * np.arange(len(begins))


class ContextTrees:
    """The trees of all contexts of `least` to `depth` bytes among the given byte strings, weighed."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depth: int = DEPTH, least: int = SPLIT) -> None:
        """codes: distinct and ascending, as `contexts` makes them."""
        self.depth, self.least = depth, least
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        counts = counts.astype(np.float64)
        #: By bit the shortest contexts and the log of the probability of all training data below each.
        self.below: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for d in range(depth, least - 1, -1):
            if d < depth:
                codes, counts = _distinct(shorter(codes), counts)
            for bit in range(8):
                node = node_of(codes, bit)
                first = runs(node)
                n, ones = sums(counts, first), sums(counts * ((codes >> np.uint64(7 - bit)) & np.uint64(1)), first)
                node = node[first]
                own = own_estimate(n, ones)
                weight, total = np.ones(len(node)), own
                if d < depth:
                    children, child_total = self.below[bit]
                    longer = np.bincount(np.searchsorted(node, shorter(children)), child_total, minlength=len(node))
                    total = np.logaddexp(own, longer) - math.log(2)
                    weight = np.exp(own - math.log(2) - total)
                self.below[bit] = node, total
                self.nodes[d, bit] = node, (ones + 0.5) / (n + 1), weight

    def log10(self, codes: np.ndarray, above: tuple[np.ndarray, ...] | None = None) -> np.ndarray:
        """The log10 of the probability of each string's last byte after the ones before it.

        above: what `shallow_levels` tells of the contexts one byte shorter than the shortest here, ascending
        by node; without it shorter contexts have no say.
        """
        result = np.zeros(len(codes))
        for bit in range(8):
            one = ((codes >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
            chance, known = np.full(len(codes), 0.5), np.zeros(len(codes), bool)
            for d in range(self.depth, self.least - 1, -1):
                node, estimate, weight = self.nodes[d, bit]
                if not len(node):
                    continue
                wanted = node_of(shorter(codes, self.depth - d) if d < self.depth else codes, bit)
                place = np.minimum(np.searchsorted(node, wanted), len(node) - 1)
                met = node[place] == wanted
                own = np.where(one, estimate[place], 1 - estimate[place])
                chance = np.where(met, np.where(known, weight[place] * own + (1 - weight[place]) * chance, own), chance)
                known |= met
            if above:
                node, said, left, alone = above
                place = np.searchsorted(node, node_of(shorter(codes, self.depth - self.least + 1), bit))
                said, left, alone = said[place], left[place], alone[place]
                chance = np.where(known, np.where(one, said, 1 - left - said) + left * chance, np.where(one, alone, 1 - alone))
            result += np.log10(np.maximum(chance, 1e-300))
        return result


def node_of(codes: np.ndarray, bit: int) -> np.ndarray:
    """The context with the bits of the byte that are already known."""
    return ((codes >> np.uint64(8)) << np.uint64(8)) | np.uint64(1 << bit) | ((codes & np.uint64(255)) >> np.uint64(8 - bit))


def _distinct(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings, ascending, with the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = runs(codes)
    return codes[first], sums(counts[order], first)


def tallied(codes: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings, ascending, with how many of their occurrences are marked as learned.

    A string takes seven of its eight bytes, so the mark fits beside it and one sort serves both.
    """
    marked = np.sort((codes << np.uint64(1)) | learned.astype(np.uint64))
    codes = marked >> np.uint64(1)
    first = runs(codes)
    return codes[first], sums(marked & np.uint64(1), first).astype(np.uint32)


def text_sums(codes: np.ndarray, begins: np.ndarray, distinct: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each text the sum of its strings' values, which are given for the distinct strings, ascending.

    The free byte of a string tells 256 texts apart, so that many are sorted together with plain numbers.
    """
    texts = []
    for first in range(0, len(begins) - 1, 256):
        cuts = begins[first : first + 257]
        marked = np.sort((codes[cuts[0] : cuts[-1]] << np.uint64(8)) | np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts)))
        strings = marked >> np.uint64(8)
        at = runs(strings)
        found = values[np.searchsorted(distinct, strings[at])]
        texts.append(np.bincount(marked.astype(np.uint8), np.repeat(found, np.diff(at, append=len(strings))), len(cuts) - 1))
    return np.concatenate(texts)


def handed_up(trees: ContextTrees, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every context one byte shorter than the trees' shortest: decisions, ones among them, and the log probability of what lies below.

    codes: all strings that will be asked for, also those with count 0.
    """
    codes, counts = _distinct(shorter(codes, trees.depth - trees.least + 1), counts.astype(np.float64))
    found = []
    for bit in range(8):
        node = node_of(codes, bit)
        first = runs(node)
        n, ones = sums(counts, first), sums(counts * ((codes >> np.uint64(7 - bit)) & np.uint64(1)), first)
        children, total = trees.below[bit]
        found.append((node[first], n, ones, np.bincount(np.searchsorted(node[first], shorter(children)), total, minlength=len(first))))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def shallow_levels(handed: DataFrame) -> DataFrame:
    """What all contexts shorter than `SPLIT` say together, for each of the longest of them.

    handed: rows (bucket, node, n, ones, longer), several per node. Returns for each bucket and node: said (the
    share of shorter contexts in the chance of a one), left (the weight left to longer contexts) and alone (the
    chance of a one where longer contexts are unknown).
    """
    parent = F.expr("shiftleft(shiftright(node, 16), 8) | (node & 255)")
    own, half = own_estimate(F.col("n"), F.col("ones"), F.log), math.log(2)
    totals = [F.sum(name).alias(name) for name in ("n", "ones", "longer")]
    # A node is in 256 buckets at most. Asking for some keeps the list in every use of this level, so that all share one shuffle.
    rows = handed.groupBy(F.coalesce("node", F.lit(0)).alias("node")).agg(*totals, F.collect_set("bucket").alias("buckets")).filter("size(buckets) > 0")
    levels = []
    for depth in range(SPLIT - 1, -1, -1):
        total = F.greatest("own", "longer") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("longer")))) - half
        rows = rows.withColumn("own", own).withColumn("total", total).withColumn("weight", F.exp(F.col("own") - half - F.col("total")))
        levels.append(rows.withColumn("parent", parent).withColumn("one", (F.col("ones") + 0.5) / (F.col("n") + 1)))
        if depth:
            rows = rows.select(parent.alias("node"), "n", "ones", F.col("total").alias("longer")).groupBy("node").agg(*totals)
    mixed = levels.pop().select("*", F.lit(0.0).alias("said"), F.lit(1.0).alias("left"), F.lit(0.5).alias("alone"))
    while True:
        said = [
            (F.col("said") + F.col("left") * F.col("weight") * F.col("one")).alias("said"),
            (F.col("left") * (1 - F.col("weight"))).alias("left"),
            F.when(F.col("n") > 0, F.col("said") + F.col("left") * F.col("one")).otherwise(F.col("alone")).alias("alone"),
        ]
        if not levels:
            return mixed.select(F.explode("buckets").alias("bucket"), "node", *said)
        above = mixed.select(F.col("node").alias("parent"), *said)
        # Contexts of one byte have at most 65,280 nodes, so what they say is always small.
        mixed = levels.pop().join(F.broadcast(above) if len(levels) >= SPLIT - 3 else above, "parent")


def _held_out(ids: list[int | None]) -> list[bool]:
    return [id_ is None or crc32(str(id_).encode()) % FOLDS == 0 for id_ in ids]


def _tokens(texts: list[str | None]) -> list[list[bytes]]:
    """Words are runs of anything but ASCII blanks; each text closes with the end token, which no word equals."""
    return [[*utf8(text).lower().split(), END_TOKEN] for text in texts]


def _word_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of distinct words, ascending, and the order of the words that makes them so."""
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def _summed(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys that each block asks for; all distinct keys, ascending, with the sums of their counts."""
    keys = [unpacked_sorted(data) for data in table["keys"].to_pylist()]
    counts = [unpacked(data, np.uint32) for data in table["counts"].to_pylist()]
    every, count = _distinct(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
    return keys, every, count


def _ending(codes: np.ndarray) -> np.ndarray:
    """The newest bytes of the context, which decide the bucket, mixed."""
    with np.errstate(over="ignore"):
        return (codes >> np.uint64(8 * (DEPTH + 1 - SPLIT))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)


ASKED = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
ANSWER = pa.schema([("block", pa.int32()), ("kind", pa.string()), ("bucket", pa.int32()), ("data", pa.binary())])
HANDED = pa.schema([("bucket", pa.int32()), ("node", pa.int64()), ("n", pa.float64()), ("ones", pa.float64()), ("longer", pa.float64())])
TOTALS = -1


def _ask(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct strings and words of a block, with their counts in its training documents."""
    block, out = table["block"][0].as_py(), np.array(_held_out(table["doc_id"].to_pylist()))
    tokens = _tokens(table["text"].to_pylist())
    codes, begins = contexts([b" ".join(words[:-1]) for words in tokens])
    distinct, counts = tallied(codes, np.repeat(~out, np.diff(begins)))
    rows = [{"kind": "strings", "bucket": b, "block": block, "keys": packed_sorted(distinct[at]), "counts": packed(counts[at])} for b, at in by_bucket(_ending(distinct), buckets)]
    words: Counter[bytes] = Counter()
    for own, held in zip(tokens, out, strict=True):
        if held:
            words.update(dict.fromkeys(own, 0))
        else:
            words.update(own)
    names = list(words)
    keys, order = _word_keys(names)
    counts = np.fromiter(words.values(), np.uint32, len(words))[order]
    rows += [{"kind": "words", "bucket": b, "block": block, "keys": packed_sorted(keys[at]), "counts": packed(counts[at])} for b, at in by_bucket(keys, buckets)]
    return pa.Table.from_pylist(rows, ASKED)


def _hand_up(table: pa.Table) -> pa.Table:
    """What a bucket's strings add to the shorter contexts; words add nothing."""
    if table["kind"][0].as_py() == "words":
        return HANDED.empty_table()
    _, every, count = _summed(table)
    node, *values = handed_up(ContextTrees(every[count > 0], count[count > 0]), every, count)
    return pa.Table.from_arrays([pa.array(np.full(len(node), table["bucket"][0].as_py(), np.int32)), pa.array(node.astype(np.int64)), *map(pa.array, values)], schema=HANDED)


def _answer(table: pa.Table, above: pa.Table) -> pa.Table:
    """Per asked string the log10 of its last byte's probability, per asked word its count; and the bucket's share of the totals."""
    kind, bucket = table["kind"][0].as_py(), table["bucket"][0].as_py()
    keys, every, count = _summed(table)
    rows = []
    if kind == "strings":
        above = above.sort_by("node")
        shallow = above["node"].to_numpy().astype(np.uint64), *(above[name].to_numpy() for name in ("said", "left", "alone"))
        values = ContextTrees(every[count > 0], count[count > 0]).log10(every, shallow).astype(np.float32)
    else:
        values = count
        rows.append({"block": TOTALS, "kind": kind, "bucket": bucket, "data": packed(np.array([count.sum(), (count > 0).sum()], np.int64))})
    rows += [{"block": block, "kind": kind, "bucket": bucket, "data": packed(values[np.searchsorted(every, own)])} for block, own in zip(table["block"].to_pylist(), keys, strict=True)]
    return pa.Table.from_pylist(rows, ANSWER)


def _looked_up(keys: np.ndarray, spread: np.ndarray, told: dict[int, bytes], kind: type, buckets: int) -> np.ndarray:
    values = np.empty(len(keys), kind)
    for bucket, at in by_bucket(spread, buckets):
        values[at] = unpacked(told[bucket], kind)
    return values


SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()), ("score", pa.float64()), ("n_bytes", pa.int64()), ("totals", pa.bool_())])


def _score(table: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    told: dict[str, dict[int, bytes]] = {"strings": {}, "words": {}}
    for kind, bucket, data in zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "data")), strict=True):
        told[kind][bucket] = data
    if not len(table):  # the totals: all tokens in n_tokens, the distinct ones in n_known
        n, distinct = np.sum([unpacked(data, np.int64) for data in told["words"].values()], axis=0).tolist()
        return pa.Table.from_pylist([{"n_tokens": n, "n_known": distinct, "totals": True}], SCORED)
    tokens = _tokens(table["text"].to_pylist())
    codes, begins = contexts([b" ".join(words[:-1]) for words in tokens])
    ascending = np.sort(codes)
    distinct = ascending[runs(ascending)]
    scores = text_sums(codes, begins, distinct, _looked_up(distinct, _ending(distinct), told["strings"], np.float32, buckets))
    place: defaultdict[bytes, int] = defaultdict()
    place.default_factory = place.__len__  # numbers the words as they come
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    at = np.fromiter(map(place.__getitem__, chain.from_iterable(tokens)), np.int64, sizes.sum())
    keys, order = _word_keys(list(place))
    counts = np.empty(len(keys), np.int64)
    counts[order] = _looked_up(keys, keys, told["words"], np.int64, buckets)
    first = np.cumsum(sizes) - sizes
    columns = [table["doc_id"].cast(pa.int64()), _held_out(table["doc_id"].to_pylist()), sizes, np.add.reduceat((counts > 0).astype(np.int64)[at], first), np.add.reduceat(np.log10(counts + SMOOTHING)[at], first), scores, np.diff(begins), [False] * len(table)]
    return pa.Table.from_arrays([x if isinstance(x, pa.ChunkedArray) else pa.array(x, field.type) for x, field in zip(columns, SCORED, strict=True)], schema=SCORED)


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: its tokens, how many of them training knows, the word model's score, the context trees' score and n_bytes, over which the score is spread."""
    python_ready(docs.sparkSession)
    blocks, buckets = in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    asked = blocks.groupBy("block").applyInArrow(lambda table: _ask(table, buckets), "kind string, bucket int, block int, keys binary, counts binary").groupBy("kind", "bucket")
    above = shallow_levels(asked.applyInArrow(_hand_up, "bucket int, node long, n double, ones double, longer double"))
    answers = asked.cogroup(above.withColumn("kind", F.lit("strings")).groupBy("kind", "bucket")).applyInArrow(_answer, "block int, kind string, bucket int, data binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda table, told: _score(table, told, buckets),
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long, totals boolean",
    )
    stored = written(scored, "scores")
    tokens, distinct = stored.filter("totals").agg(F.sum("n_tokens"), F.sum("n_known")).first()
    tokens, distinct = tokens or 0, distinct or 0
    every = math.log10(tokens + SMOOTHING * (distinct + 1))
    return stored.filter("not totals").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), (F.col("log_counts") - F.col("n_tokens") * every).alias("base_score"), "score", "n_bytes"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, after what nine tenths of them teach."""
    return score_documents(read_table(spark, tables_dir, "documents"))
