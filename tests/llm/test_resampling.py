"""Importance resampling against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sanpulse.llm import resampling

SCHEMA = "doc_id long, text string, weight string, level int"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def features(text, longest):
    found = words(text)
    return [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain(docs, target, longest, buckets, percent=10):
    """Every document's (id, features, weight, score), and the ids drawn, in order."""
    s, t = (Counter(crc32(f.encode()) % buckets for text in side for f in features(text, longest)) for side in ([text for _, text in docs], target))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        own = features(text, longest)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long_enough = [row for row, (_, text) in zip(rows, docs, strict=True) if len(words(text)) >= 20]
    order = sorted(long_enough, key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    return rows, [row[0] for row in order[: len(order) * percent // 100]]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß7X", k=rng.randint(1, 6))) for _ in range(300)]
    line = lambda: rng.choice([" ", ", ", "\t"]).join(rng.choices(vocabulary, k=rng.randint(0, 12)))
    shared = [line() for _ in range(10)]
    made = ["\n".join(rng.choice(shared) if rng.random() < 0.4 else line() for _ in range(rng.randint(1, 9))) for _ in range(300)]
    return [*made, made[0], None, "", "\n\n", "one", "a\nb\nc\nd", " ".join(rng.choices(vocabulary, k=30_000))]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_weights_and_draw_match_plain_version(spark, texts, longest):
    docs = [(i * 13 % 1009, text) for i, text in enumerate(texts)]
    target = [*texts[40:60], None]
    given = spark.createDataFrame([(*row, "x", 1) for row in docs], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    rows, drawn = plain(docs, target, longest, 500)
    gains = resampling.bucket_gains(given, wanted, longest, 500)
    weighed = resampling.with_weight(given.select("doc_id", "text"), gains, longest)
    found = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + resampling.noise(F.col("doc_id"))).alias("score")).collect()
    assert sorted(map(tuple, found)) == sorted(rows)
    kept = resampling.resample(given, wanted, longest=longest, buckets=500)
    assert kept.columns == given.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(drawn)


def test_ranks_follow_score_then_id(spark):
    scores = [(i, 5 if i % 3 else 9, i % 7 != 0) for i in range(200)] + [(None, 9, True), (3, 9, True)]
    scored = spark.createDataFrame(scores, "doc_id long, score long, fit boolean")
    found = resampling.ranked(scored, scored["fit"], percent=50).collect()
    order = sorted((row for row in scores if row[2]), key=lambda row: (-row[1], math.inf if row[0] is None else row[0]))
    order = order[: len(order) // 2]
    assert len(found) == len(scores)
    assert [row.doc_id for row in sorted((row for row in found if row["rank"]), key=lambda row: row["rank"])] == [row[0] for row in order]
    assert sorted(row["rank"] for row in found if row["rank"]) == list(range(1, len(order) + 1))


def test_empty_tables_repeated_rows_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    long_text = " ".join(f"w{i}" for i in range(25))
    few = spark.createDataFrame([(None, long_text), (1, long_text), (1, long_text), (2, None)], "doc_id long, text string")
    assert resampling.resample(empty, few.select("text")).count() == 0
    assert resampling.resample(few, empty.select("text"), percent=100).count() == 3
