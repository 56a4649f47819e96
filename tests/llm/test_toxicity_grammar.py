"""The composed grammar against a search over all paths of its parts, and classifiers on odd rows."""

from __future__ import annotations

import random
from zlib import crc32

import pytest

from sanpulse.llm import quality, toxicity
from sanpulse.llm.transducers import Arc, Machine, compose

PARTS = [toxicity.TARGETING, toxicity.REPORTING, toxicity.NEGATING, toxicity.CLOSING, toxicity.THREATENING]


def every_path(symbols):
    """What each accepted path writes: all guesses of all machines, followed one by one."""
    writings = [tuple(symbols)]
    for machine in PARTS:
        after = []
        for tape in writings:
            paths = [(state, ()) for state in machine.starts]
            for symbol in tape:
                steps = [(machine.step(state, symbol), done) for state, done in paths]
                paths = [(to, (*done, written)) for (written, following), done in steps for to in following]
            after += [done for state, done in paths if state in machine.finals]
        writings = after
    return writings


def test_the_composed_grammar_finds_the_heaviest_of_all_paths():
    rng = random.Random(4)
    alphabet = sorted({symbol for _, symbol in toxicity.grammar().arcs})
    deeds = [symbol for symbol in alphabet if symbol & toxicity.DEED]
    for _ in range(1500):
        symbols = [rng.choice(deeds if rng.random() < 0.3 else alphabet) for _ in range(rng.randint(0, 8))]
        weights = [rng.choice((1.0, 2.5, 4.0)) for _ in symbols]

        def weigh(marks, at, weights=weights):
            return weights[at] * toxicity.factor(marks)

        paths = every_path(symbols)
        best, path = toxicity.grammar().heaviest(symbols, weigh)
        assert len(paths) == 1  # the grammar has one reading for every clause
        assert best == pytest.approx(sum(weigh(marks, at) for at, marks in enumerate(paths[0])))
        assert path == [(at, marks) for at, marks in enumerate(paths[0]) if weigh(marks, at)]


def test_of_several_readings_the_heaviest_is_taken():
    either = Machine(("a", "b"), frozenset("ab"), {"a": (Arc(1, 2, ("a", "b")), Arc(0, 0, ("a",))), "b": (Arc(1, 4, ("b",)), Arc(0, 0, ()))})
    machine = compose([either], {0, 1})
    assert machine.heaviest([1, 1, 1], lambda marks, at: [1, 5, 1][at] if marks & 2 else [3, 1, 3][at]) == (9.0, [(0, 3), (1, 3), (2, 5)])
    assert machine.heaviest([0, 1], lambda marks, at: float(marks)) == (3.0, [(1, 3)])
    assert machine.heaviest([], lambda marks, at: 1.0) == (0.0, [])


def test_runs_of_other_words_change_no_reading():
    model = {4: 4.0}
    near, far = "not zorg", "not one two three zorg"  # a made-up insult
    assert toxicity.read_clause(near, 0, len(near), model) == toxicity.read_clause(far, 0, len(far), {far.index("zorg"): 4.0})


@pytest.mark.parametrize("add", [toxicity.with_toxicity, quality.with_quality])
def test_held_out_labels_repeated_rows_and_taken_names(spark, add):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(("plain", "words", "stand", "here", "in", "rows"), k=30)) + (" zorgful" if i % 3 == 0 else "") * 3, "kept") for i in range(150)]
    docs = spark.createDataFrame([*rows, rows[3], rows[3], (None, None, None), (900, "", None)], "doc_id long, text string, score string")
    labels = [(i, int(i % 3 == 0), int(i % 3 == 0)) for i in range(150)]
    turned = [(i, 1 - a, 1 - b) if crc32(str(i).encode()) % 5 == 0 else (i, a, b) for i, a, b in labels]
    schema = "doc_id long, quality int, toxic int"
    first, second = (sorted(add(docs, spark.createDataFrame(own, schema)).collect(), key=str) for own in (labels, turned))
    assert first == second and len(first) == 154
    assert first[0].asDict().keys() == {"doc_id", "text", "score", "score_"}
    assert {row.score for row in first} == {"kept", None} and all(0 <= row.score_ <= 1 for row in first)
    assert len({row.score_ for row in first if row.doc_id == 3}) == 1
