"""The context-tree model against a plain version that walks one tree over all depths."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from sanpulse.llm import language_model

DEPTH = 6


def decisions(text):
    """Each binary decision of a text with its contexts, from none to six bytes."""
    data = b"\n" * DEPTH + b" ".join((text or "").encode().lower().split()) + b"\n"
    for at in range(DEPTH, len(data)):
        for bit in range(8):
            known = (1 << bit) | (data[at] >> (8 - bit))
            yield [(data[at - d : at], known) for d in range(DEPTH + 1)], (data[at] >> (7 - bit)) & 1


def plain_scores(rows):
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None and crc32(str(doc_id).encode()) % 10:
            for nodes, one in decisions(text):
                for d, node in enumerate(nodes):
                    counts[node][one] += 1
                    if d:
                        children[nodes[d - 1]].add(node)
    weight, total = {}, {}
    for node in sorted(counts, key=lambda node: -len(node[0])):
        zeros, ones = counts[node]
        total[node] = own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(node[0]) < DEPTH:
            longer = sum(total[child] for child in children[node])
            most = max(own, longer)
            total[node] = most + math.log((math.exp(own - most) + math.exp(longer - most)) / 2)
            weight[node] = math.exp(own - math.log(2) - total[node])
    for _, text in rows:
        score = 0.0
        for nodes, one in decisions(text):
            chance, known = 0.5, False
            for node in reversed(nodes):
                if node in counts:
                    own = (counts[node][one] + 0.5) / (sum(counts[node]) + 1)
                    chance = weight[node] * own + (1 - weight[node]) * chance if known else own
                    known = True
            score += math.log10(chance)
        yield score


def test_scores_equal_a_plain_tree_over_all_depths(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(25)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 25)))) for i in range(60)]
    rows += [(3, rows[3][1]), (3, rows[3][1]), (None, rows[5][1]), (None, None), (100, None), (101, "Ωmega never seen"), (102, "ab " * 700)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = Counter((doc_id, round(score, 2)) for (doc_id, _), score in zip(rows, plain_scores(rows), strict=True))
    assert len(found) == len(rows)
    for row in found:
        near = [key for key in expected if key[0] == row.doc_id and key[1] == pytest.approx(row.score, abs=0.02, rel=1e-5)]
        assert near, row
        expected[near[0]] -= 1
    assert not +expected


def test_without_training_every_decision_has_even_odds(spark):
    row = language_model.score_documents(spark.createDataFrame([(None, "abc")], "doc_id long, text string")).first()
    assert row.held_out and row.score == pytest.approx(-8 * 4 * math.log10(2))


def test_strings_are_counted_in_training_texts_and_listed_from_all():
    codes, begins = language_model.contexts([b"abab", b"", b"\xff\xff" * 9])
    learned = np.repeat([True, True, False], np.diff(begins))
    distinct, counts = language_model.tallied(codes, learned)
    assert distinct.tolist() == sorted(set(codes.tolist()))
    expected = Counter(codes[learned].tolist())
    assert counts.tolist() == [expected[code] for code in distinct.tolist()]


def test_each_of_many_texts_gets_the_sum_over_its_own_strings():
    texts = [b"ab" * (i % 7) + bytes([200 + i % 50]) for i in range(600)]
    codes, begins = language_model.contexts(texts)
    distinct = np.unique(codes)
    values = np.arange(len(distinct)) * 0.5
    value = dict(zip(distinct.tolist(), values.tolist(), strict=True))
    expected = [sum(value[code] for code in codes[a:b].tolist()) for a, b in zip(begins, begins[1:], strict=False)]
    assert language_model.text_sums(codes, begins, distinct, values).tolist() == expected
