"""Conversation repair against a plain search over all edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from sanpulse.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
BLANKS = " \t\n\x0b\x0c\r"


def plain(turns):
    """The report of one conversation by trying every edit at every turn."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in turns)
    seen, faults = set(), []
    for _, role, text in rows:
        fault = "blank" if not text.strip(BLANKS) else "duplicate" if (role, text) in seen else "truncated" if text.strip(BLANKS)[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @cache
    def best(place, state, inserted):
        found = [(0, "", ())] if place == len(rows) and state in ("", "a") else []

        def add(cost, letter, rest, made=()):
            found.append((cost + rest[0], letter + rest[1], (*made, *rest[2])))

        if inserted < 3:
            for role in ("user", "assistant"):
                if role[0] in follows[state]:
                    add(2, "I", best(place, role[0], inserted + 1), [f"{role}:"])
        if place < len(rows):
            _, role, text = rows[place]
            add(3, "D", best(place + 1, state, 0))
            if faults[place] not in ("blank", "duplicate"):
                late = faults[place] == "truncated"
                if role[:1] in follows[state]:
                    add(late, "K", best(place + 1, role[0], 0), [f"{role}:{text}"])
                for new in ("user", "assistant"):
                    if new[0] in follows[state]:
                        add(2 + late, "R", best(place + 1, new[0], 0), [f"{new}:{text}"])
        return min(found) if found else (10**9, "", ())

    cost, audit, made = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "cut", "é. ", "", " \n", "a\nb.", None, "over. and"]
    found = []
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choices(["user", "assistant", "system", "tool", None, ""], [9, 9, 2, 1, 1, 1])[0]
            found.extend([(conv, rng.choice([turn, turn, turn, 3, None]), role, rng.choice(texts + [f"{turn}."] * 12), "x")] * rng.choice([1, 1, 1, 2]))
    found += [(None, turn, role, f"{turn}{role}.", "x") for turn in range(3) for role in ("user", "assistant")]
    found += [(999, turn, rng.choice(["user", "assistant", "assistant", "system"]), f"{turn}{rng.choice('.x')}", "x") for turn in range(150)]
    return found


@pytest.mark.parametrize("chunk_rows", [20_000, 30])
def test_report_matches_plain_search(spark, rows, chunk_rows, monkeypatch):
    monkeypatch.setattr(repair.in_order, "__defaults__", (chunk_rows,))
    given = spark.createDataFrame(rows, SCHEMA).repartition(7)
    known = spark.createDataFrame([(conv,) for conv in {row[0] for row in rows} | {5000}], "conv_id long")
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn, role, text))
    expected = {conv: plain(found) for conv, found in turns.items()} | {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    found = {row[0]: tuple(row)[1:] for row in repair.repair_report(given, known).collect()}
    assert found == expected


def test_repaired_turns_alternate(spark, rows):
    made = defaultdict(str)
    for row in sorted(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda row: (row["place"], row["part"])):
        made[row.conv_id] += row.role[0]
    for roles in made.values():
        rest = roles.removeprefix("s")
        assert rest == "ua" * (len(rest) // 2) and rest


def test_rerun_stops_where_costs_differ_by_a_constant():
    rng = random.Random(1)
    end = repair._packed(repair.END)
    for _ in range(200):
        turns = [rng.randrange(8) for _ in range(30)]
        right = repair.costs_after([rng.randrange(8) for _ in range(5)], end)[0]
        assert repair.costs_after(turns, right, repair.costs_after(turns, end)) == repair.costs_after(turns, right)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(none).count() == repair.repair_conversations(none).count() == 0
