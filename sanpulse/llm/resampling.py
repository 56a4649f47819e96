"""Importance resampling: draws the documents that resemble a target collection.

Features are runs of consecutive words, counted in a fixed number of buckets.
A feature weighs as much as its bucket is more frequent in the target than in
the documents; the weight of a document is the mean over its features. Noise
that depends on the id alone is added to the weight, and the documents with the
highest sums are drawn, which is sampling without replacement by weight.

Corpora repeat many lines, and a line break always separates words. So the
counts are made per distinct line and multiplied by how often the line occurs;
runs that reach over a line break are added from the ends of the lines.

Defined results for odd input: a null text has no words; a document without
features weighs 0; a null id draws its noise like the empty text and loses ties;
rows that repeat an id are documents of their own. An empty table gives no rows,
an empty target favours what is rare in the documents. Of several equal rows at
the end of the quota any may be drawn. A line may be as long as a text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanpulse.llm.common import read_table, small_side, spare, written

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order: digits, letters (A-Z in lower case) and everything beyond ASCII."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _windows(items: Column, length: int) -> Column:
    """Every run of `length` neighbours in an array."""
    starts = F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.slice(items, start, length))


def runs_of(words: Column, longest: int) -> Column:
    """All runs of 1 to `longest` consecutive words, each joined by spaces, for a column that holds the words."""
    longer = [F.transform(_windows(words, n), lambda run: F.array_join(run, " ")) for n in range(2, longest + 1)]
    return F.concat(words, *longer) if longer else words


def runs_across_lines(texts: DataFrame, longest: int, text_column: str = "text") -> DataFrame:
    """(runs): per text, its runs of 2 to `longest` words that begin in one line and end in a later one.

    Only the words near the ends of a line can take part; a gap stands for those between.
    """
    reach = longest - 1
    gap = F.array(F.lit(None).cast("string"))
    ends = lambda words: F.when(F.size(words) <= 2 * reach, words).otherwise(F.concat(F.slice(words, 1, reach), gap, F.slice(words, -reach, reach)))
    numbered = lambda words, line: F.transform(words, lambda word: F.struct(line.alias("line"), word.alias("word")))
    across = lambda run: F.forall(run, lambda one: one["word"].isNotNull()) & (F.get(run, F.lit(0))["line"] != F.element_at(run, -1)["line"])
    lines = texts.select(F.transform(F.split(F.coalesce(text_column, F.lit("")), "\n"), words_of).alias("lines"))
    near = lines.select(F.flatten(F.transform(F.transform("lines", ends), numbered)).alias("near"))
    found = [F.transform(F.filter(_windows(F.col("near"), n), across), lambda run: F.array_join(run["word"], " ")) for n in range(2, longest + 1)]
    return near.select(F.concat(*found).alias("runs"))


def _buckets(runs: Column, buckets: int) -> Column:
    return F.transform(runs, lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))


def feature_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_column: str = "text") -> DataFrame:
    """(bucket, n): how many features of all texts fall in each bucket that has any."""
    lines = texts.select(F.explode(F.split(text_column, "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    words = lines.select("n", words_of(F.col("line")).alias("words"))
    found = words.select("n", F.explode(_buckets(runs_of(F.col("words"), longest), buckets)).alias("bucket"))
    if longest > 1:
        across = runs_across_lines(texts, longest, text_column)
        found = found.unionByName(across.select(F.lit(1).cast("long").alias("n"), F.explode(_buckets(F.col("runs"), buckets)).alias("bucket")))
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_column: str = "text") -> list[int]:
    """Per bucket, a thousand times the logarithm of its share in the target over its share in the documents, floored."""
    counts = [feature_counts(side, longest, buckets, text_column).withColumn("side", F.lit(place)) for place, side in enumerate((docs, target))]
    both = counts[0].unionByName(counts[1]).unionByName(docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("side")))
    each = both.groupBy("bucket").agg(*(F.sum(F.when(F.col("side") == place, F.col("n")).otherwise(0)).alias(name) for place, name in enumerate("st")))
    every = written(each, "feature-counts")
    total = every.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1).cast("double") * F.lit(float(total[0] + buckets)) / ((F.col("s") + 1).cast("double") * F.lit(float(total[1] + buckets)))
    return [row[0] for row in every.orderBy("bucket").select(F.floor(1000 * F.log(ratio))).collect()]


def with_weight(docs: DataFrame, gains: list[int], longest: int = 1, text_column: str = "text", names: tuple[str, str, str] = ("n_words", "n_features", "weight")) -> DataFrame:
    """The documents with their number of words and features and the floored mean gain of the features."""
    words, features, weight = names
    table = F.split(F.lit(" ".join(map(str, gains))), " ").cast("array<bigint>")
    found = docs.withColumn(words, words_of(F.col(text_column)))
    found = found.withColumn(features, _buckets(runs_of(F.col(words), longest), len(gains)))
    total = F.aggregate(features, F.lit(0).cast("long"), lambda so_far, bucket: so_far + F.get(table, bucket))
    found = found.withColumn(weight, total).withColumn(words, F.size(words).cast("long")).withColumn(features, F.size(features).cast("long"))
    count = F.when(F.col(features) > 0, F.col(features)).otherwise(1)
    return found.withColumn(weight, ((F.col(weight) - F.pmod(F.col(weight), count)) / count).cast("long"))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times a standard Gumbel value that follows from the id, floored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked(scored: DataFrame, eligible: Column, percent: int = PERCENT, score: str = "score", doc_id: str = "doc_id", rank: str = "rank") -> DataFrame:
    """The rows with their rank among the drawn ones, null for the others.

    Scores are whole numbers between bounds that logarithms of counts cannot
    leave, so there are some 100,000 at most. Their counts say at which rank
    each score begins; only rows of one score are sorted together.
    """
    level, before = spare(scored.columns, "level"), spare(scored.columns, "before")
    counts = scored.filter(eligible).groupBy(F.col(score).alias(level)).agg(F.count("*").alias("n"))
    everything = Window.orderBy(F.desc(level))
    starts = written(counts.select(level, "n", (F.sum("n").over(everything) - F.col("n")).alias(before)), "score-levels")
    quota = (starts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    reached = starts.filter(F.col(before) < quota).select(level, before)
    lowest = reached.agg(F.min(level)).first()[0]
    near = F.coalesce(eligible & (F.col(score) >= F.lit(lowest)), F.lit(False))
    place = F.col(before) + F.row_number().over(Window.partitionBy(score).orderBy(F.asc_nulls_last(doc_id)))
    drawn = scored.filter(near).join(small_side(reached), F.col(score) == F.col(level)).withColumn(rank, place)
    drawn = drawn.withColumn(rank, F.when(F.col(rank) <= quota, F.col(rank))).drop(level, before)
    return drawn.unionByName(scored.filter(~near).withColumn(rank, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = 1, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn documents with their own columns: `percent` of those with at least `least_words` words."""
    taken = list(docs.columns)
    names = []
    for wanted in ("n_words", "n_features", "weight", "score", "rank"):
        names.append(spare(taken + names, wanted))
    words, _, weight, score, rank = names
    weighed = with_weight(docs, bucket_gains(docs, target, longest, buckets), longest, names=tuple(names[:3]))
    scored = written(weighed.withColumn(score, F.col(weight) + noise(F.col("doc_id"), seed)), "scored")
    return ranked(scored, F.col(words) >= least_words, percent, score, rank=rank).filter(F.col(rank).isNotNull()).select(*taken)


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weighed = with_weight(docs, bucket_gains(docs, read_table(spark, tables_dir, "benchmark")))
    scored = written(weighed.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + noise(F.col("doc_id"))).alias("score")), "scored")
    return ranked(scored, F.col("n_words") >= LEAST_WORDS).select("doc_id", "n_features", "weight", "score", "rank")
