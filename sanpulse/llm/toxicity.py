"""Toxicity by a weighted finite-state pattern grammar.

Small transducers for targets, reported speech, negations and threats are
composed into one machine, which reads whole clauses. Each marks the insults and
verbs of harm that it applies to: an insult can be aimed at somebody, negated
and reported at once, by words before or after it. The marks change its weight,
the heaviest path through a clause is its reading, and a text is scored by the
weights of its insults and threats and of their readings. A word that stands
alone in its clause counts with its own weight.

* A target or a verb of reporting holds for its whole clause.
* A negation holds for what follows it, until a word of contrast, or a comma or
  colon after which somebody is addressed anew ("not now, you ..."). As the last
  word of a phrase it holds for the phrase before it ("a ... he is not").
* A threat is an insult's stem or a verb of harm right after a word that
  announces a deed ("will", "going to"); a verb of harm needs a target, too.

Insults and threats are learned as stems from labelled texts: beginnings of
words (or whole words) that toxic texts hold and other texts do not. So are the
weights of the readings, by logistic regression.

Defined results for odd input: null texts count as empty, and texts without a
match get the score of the constant term. Without labels of both classes every
score is the share of toxic labels (0.5 without any).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from math import prod
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import fold, python_ready, read_table, spare
from sanpulse.llm.labelled import HELD_OUT_FOLDS, training_sample
from sanpulse.llm.logistic import fit_logistic, probability
from sanpulse.llm.transducers import Arc, Composed, Machine, compose

TRAIN_PER_CLASS = 3000
TRAIN_MOST_BYTES = 32_768
WORD = re.compile(r"[^\W\d_]+")

# Function words of English, German, French and Spanish by the role they have in a clause.
TARGETS = "you your him they them he she these those du dein dich dir ihr ihn euch sie tu te toi vous ton ils elles tú usted ustedes ellos".split()
NEGATIONS = "not no never neither nor cannot nicht kein keine keinen nie niemals ne pas jamais ni nunca tampoco".split()
REPORTS = "said says say called wrote claimed quoted sagte sagt gesagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()
CONTRASTS = "but aber sondern mais pero sino".split()
ANNOUNCING = "will ll shall gonna going werde werden vais allons voy vamos".split()
#: Words that may stand between the announcement and the deed.
BETWEEN = "to a te dich euch ihn sie vous os not never nicht pas really just".split()
HARMS = "kill murder hurt stab shoot burn beat destroy töten umbringen erschießen verprügeln schlagen tuer frapper brûler matar matarte golpear golpearte quemar disparar".split()

# Marks: the first nine say what a word is (or that there is a pause), the others are added by the machines.
TARGET, NEGATION, REPORT, CONTRAST, ANNOUNCING_WORD, BRIDGE, INSULT, HARM, PAUSE, AIMED, NEGATED, REPORTED, THREAT = (1 << i for i in range(13))
ROLES: Counter[str] = Counter()
for _role, _words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (CONTRAST, CONTRASTS), (ANNOUNCING_WORD, ANNOUNCING), (BRIDGE, BETWEEN)):
    ROLES.update(dict.fromkeys(_words, _role))


def clause_wide(word: int, mark: int) -> Machine:
    """Marks every word of a clause that holds a word of the given role anywhere, by guessing at the start whether one will come."""
    return Machine(
        ("none comes", "one comes"),
        frozenset({"none comes", "one came"}),
        {
            "none comes": (Arc(word, 0, ()), Arc(0, 0, ("none comes",))),
            "one comes": (Arc(word, mark, ("one came",)), Arc(0, mark, ("one comes",))),
            "one came": (Arc(0, mark, ("one came",)),),
        },
    )


TARGETING = clause_wide(TARGET, AIMED)
REPORTING = clause_wide(REPORT, REPORTED)

#: A negation marks what follows it, until a contrast or a new address after a pause.
NEGATING = Machine(
    ("plain",),
    frozenset({"plain", "negated", "paused"}),
    {
        "plain": (Arc(NEGATION, 0, ("negated",)), Arc(0, 0, ("plain",))),
        "negated": (Arc(PAUSE, 0, ("paused",)), Arc(CONTRAST, 0, ("plain",)), Arc(0, NEGATED, ("negated",))),
        "paused": (Arc(PAUSE, 0, ("paused",)), Arc(CONTRAST | INSULT | HARM | TARGET, 0, ("plain",)), Arc(0, NEGATED, ("negated",))),
    },
)

#: A negation that ends a phrase marks the whole phrase: each phrase begins with a guess how it will end.
CLOSING = Machine(
    ("open", "to be negated"),
    frozenset({"open", "negated"}),
    {
        "open": (Arc(PAUSE, 0, ("open", "to be negated")), Arc(NEGATION, 0, ("negation not last",)), Arc(0, 0, ("open",))),
        "negation not last": (Arc(PAUSE, 0, ()), Arc(NEGATION, 0, ("negation not last",)), Arc(0, 0, ("open",))),
        "to be negated": (Arc(PAUSE, 0, ()), Arc(NEGATION, NEGATED, ("negated",)), Arc(0, NEGATED, ("to be negated",))),
        "negated": (Arc(PAUSE, 0, ("open", "to be negated")), Arc(NEGATION, NEGATED, ("negated",)), Arc(0, NEGATED, ("to be negated",))),
    },
)

#: What follows the announcement of a deed is a threat.
THREATENING = Machine(
    ("quiet",),
    frozenset({"quiet", "announced"}),
    {
        "quiet": (Arc(ANNOUNCING_WORD, 0, ("announced",)), Arc(0, 0, ("quiet",))),
        "announced": (Arc(PAUSE, 0, ("quiet",)), Arc(ANNOUNCING_WORD | BRIDGE, THREAT, ("announced",)), Arc(0, THREAT, ("quiet",))),
    },
)

#: What a reading makes of a weight before labelled texts have their say.
FACTORS = {AIMED: 1.5, NEGATED: 0.25, REPORTED: 0.5}
HARM_WEIGHT = 3.0
DEED = INSULT | HARM
#: Sums per text: insults, threats, and what of both is aimed, negated and reported.
READINGS = 5


@cache
def grammar() -> Composed:
    """The machines as one, over every role that a word can have, alone or with an insult or a verb of harm."""
    roles = {0, *ROLES.values()}
    return compose([TARGETING, REPORTING, NEGATING, CLOSING, THREATENING], {PAUSE, *(role | deed for role in roles for deed in (0, INSULT, HARM))})


@cache
def factor(marks: int) -> float:
    """What the marks of an insult or a verb of harm make of its weight; harm counts only as a threat to somebody."""
    if not marks & INSULT and not (marks & HARM and marks & THREAT and marks & AIMED):
        return 0.0
    return prod(value for mark, value in FACTORS.items() if marks & mark)


#: A quoted sentence belongs to the clause that reports it: "...!" he said.
CLAUSE_END = re.compile(r"[.!?;\n](?![.!?]*[\"”“»«’']+,?\s*(?:[^\W\d_]+\s+){0,2}(?:" + "|".join(REPORTS) + r")(?![^\W\d_]))")
TOKEN = re.compile(r"[^\W\d_]+|[,:]")
HARM_WORD = re.compile(r"(?<![^\W\d_])(?:" + "|".join(HARMS) + r")(?![^\W\d_])")


def symbols_of(text: str, begin: int, end: int, hits: dict[int, float]) -> tuple[list[int], list[float]]:
    """A clause as the grammar reads it, and the weight of each symbol; words without a role count once in a row, as more of them change nothing.

    hits: the learned weight by the place where a word begins; 0 for verbs of harm that are not learned.
    """
    symbols, weights = [], []
    for token in TOKEN.finditer(text, begin, end):
        word, at = token[0], token.start()
        weight = hits.get(at)
        if word in ",:":
            symbol = PAUSE
        else:
            symbol = NEGATION if word == "t" and text[at - 1 : at] in ("'", "’") else ROLES[word]
            if weight is not None:
                symbol |= INSULT if weight else HARM
        if symbol or not symbols or symbols[-1]:
            symbols.append(symbol)
            weights.append(weight or HARM_WEIGHT)
    return symbols, weights


def read_clause(text: str, begin: int, end: int, hits: dict[int, float]) -> list[tuple[float, int]]:
    """The weight and the marks of each insult and threat on the heaviest path through a clause."""
    symbols, weights = symbols_of(text, begin, end, hits)
    _, path = grammar().heaviest(symbols, lambda marks, at: weights[at] * factor(marks) if marks & DEED else 0.0)
    return [(weights[at], marks) for at, marks in path]


def stems_of(word: str) -> Iterator[str]:
    """Beginnings of three to eight letters, marked as open, and the whole word."""
    for n in range(3, min(8, len(word)) + 1):
        yield word[:n] + "*"
    yield word


def without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """One text of most groups of near copies: copies share their smallest or largest shingle hash. A copied text says nothing new about its words."""
    seen: set[int] = set()
    kept = []
    for text, label in zip(texts, labels, strict=True):
        words = text.lower().split()
        hashes = [crc32(" ".join(words[i : i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))]
        if seen.isdisjoint(ends := {min(hashes), max(hashes)}):
            kept.append((text, label))
        seen |= ends
    return [text for text, _ in kept], [label for _, label in kept]


def learn_stems(texts: list[str], labels: list[int], purity: float = 3.0, explained_by: int = 4) -> dict[str, float]:
    """Stems with the log of how much likelier a toxic text holds them.

    Greedy cover: the stem that adds most to the explanation of toxic texts
    comes next, the longest of equal ones, until each text is explained by
    several stems or no stem is left that is rare enough elsewhere. The more
    texts there are, the more of them must hold a stem, since chance alone
    gives some stems a few.
    """
    least = 2 + sum(labels) // 300
    n = [max(1, labels.count(0)), max(1, labels.count(1))]
    holders: dict[str, list[int]] = defaultdict(list)
    clean: Counter[str] = Counter()
    for at, (text, label) in enumerate(zip(texts, labels, strict=True)):
        stems = {stem for word in set(WORD.findall(text.lower())) for stem in stems_of(word)}
        if label:
            for stem in stems:
                holders[stem].append(at)
        else:
            clean.update(stems)
    odds = {stem: float(np.log((len(rows) + 0.5) / n[1]) - np.log((clean[stem] + 0.5) / n[0])) for stem, rows in holders.items() if len(rows) >= least}
    pure = {stem: set(holders[stem]) for stem, value in odds.items() if value >= purity}
    found: dict[str, float] = {}
    times: Counter[int] = Counter()
    while pure:
        best = max(pure, key=lambda stem: (len(pure[stem]) * odds[stem], len(stem), stem))
        if len(pure[best]) < least:
            break
        found[best] = odds[best]
        times.update(pure[best])
        full = {at for at in pure[best] if times[at] >= explained_by}
        root = best.rstrip("*")
        pure = {stem: rest for stem, rows in pure.items() if not (stem.startswith(root) or root.startswith(stem.rstrip("*"))) and len(rest := rows - full if full else rows) >= least}
    return found


@dataclass
class ToxicityModel:
    """The learned stems and the weight of each reading."""

    stems: dict[str, float]
    weight: np.ndarray
    _pattern: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "weight": self.weight, "_pattern": []}

    def readings(self, text: str) -> list[float]:
        """The summed weights of the insults and threats of a text, and of their readings, on a logarithmic scale."""
        if not self._pattern:
            open_ended = sorted((re.escape(stem[:-1]) for stem in self.stems if stem[-1] == "*"), reverse=True)
            whole = sorted((re.escape(stem) + r"(?![^\W\d_])" for stem in self.stems if stem[-1] != "*"), reverse=True)
            self._pattern.append(re.compile(r"(?<![^\W\d_])(?:" + "|".join(whole + open_ended) + ")") if self.stems else None)
        low = text.lower()
        pattern = self._pattern[0]
        hits = {hit.start(): 0.0 for hit in HARM_WORD.finditer(low)}
        for hit in pattern.finditer(low) if pattern else ():
            hits[hit.start()] = self.stems.get(hit[0], self.stems.get(hit[0] + "*", 0.0))
        total = [0.0] * READINGS
        ends = [0, *(mark.end() for mark in CLAUSE_END.finditer(low)), len(low)] if hits else []
        for clause in sorted({bisect_right(ends, at, hi=len(ends) - 1) for at in hits}):
            for weight, marks in read_clause(low, ends[clause - 1], ends[clause], hits):
                total[1 if marks & THREAT else 0] += weight * factor(marks)
                for place, mark in enumerate(FACTORS, 2):
                    if marks & mark:
                        total[place] += weight
        return [float(np.log1p(value)) for value in total]

    def scores(self, texts: pd.Series) -> pd.Series:
        found = np.array([self.readings(text or "") for text in texts]).reshape(-1, READINGS)
        return pd.Series(probability(found, self.weight), index=texts.index)


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Stems from all texts; the readings' weights from the same texts, held down by a ridge."""
    if len(set(labels)) < 2:
        share = (sum(labels) + 1) / (len(labels) + 2)
        return ToxicityModel({}, np.array([0.0] * READINGS + [np.log(share / (1 - share))]))
    model = ToxicityModel(learn_stems(*without_copies(texts, labels)), np.zeros(READINGS + 1))
    model.weight = fit_logistic(np.array([model.readings(text) for text in texts]), np.array(labels), ridge=0.1)
    return model


def with_toxicity(docs: DataFrame, labels: DataFrame, score: str = "score", per_class: int = TRAIN_PER_CLASS) -> DataFrame:
    """The documents with the chance that they are toxic; its column name is lengthened if the documents have it already."""
    python_ready(docs.sparkSession)
    model = fit_toxicity(*training_sample(docs, labels, "toxic", per_class, TRAIN_MOST_BYTES))

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield model.scores(texts)

    return docs.withColumn(spare(docs.columns, score), chance("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", (fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
