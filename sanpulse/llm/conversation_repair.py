"""Repair of damaged conversations with the cheapest edits.

A sound conversation is one optional system turn, then user and assistant turns
in alternation, ending with an assistant. Turns can be kept, given another role,
deleted, or inserted without text; blank and repeated turns must go. Of equally
cheap repairs the one whose list of edits comes first in ASCII order is taken.

What the rest of a conversation costs from each state is found from its end to
its start. Long conversations are cut into chunks that tasks work on at once:
each chunk starts from a guessed vector of costs. Then fix-up passes rerun the
chunks whose right neighbour came to another vector, but only as far as the new
vectors differ from the old ones by more than a constant, since from there on
the choices are the same. With all vectors right, a trace from the start picks
the edits, again in all chunks at once: each says where it leads from every
state, which fixes the state that each chunk starts in.

Defined results for odd input: turns are ordered by number (null first), role
and text; a null role or text counts as one space; rows with a null conv_id form
one conversation; of repeated rows the first stays. An empty table gives no
rows. Other columns are ignored. A conversation may be of any length and hold
any share of the rows; only its digest is computed in one task, as a stream.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanpulse.llm.common import python_ready, small_side, written

CHUNK_ROWS = 20_000
VISIBLE = r"[^\x20\x09-\x0D]"
DELETE, CHANGE, INSERT = 3, 2, 2

# States: nothing yet, after the system turn, after a user, after an assistant.
# What a new or changed turn must be in each state, and where it leads.
NEEDED = ("user", "user", "assistant", "user")
LEADS = (2, 2, 3, 2)
# Where a kept turn leads, by the initial of its role.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
INITIALS = ("s", "u", "a", "")
# Costs at the end, where a turn may be missing.
END = (0, 2 * INSERT, INSERT, 0)
LAST_PLACE = 2**63 - 1


@cache
def _choices(after: tuple[int, ...], turn: int) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a turn and the edits taken from each state, given the costs after it.

    A turn is the number of its initial, plus 4 if it is cut off. Edits are K and
    D, the small initial of a changed role, the capital initial of an inserted one.
    """
    cut, initial = divmod(turn, 4)
    moves = []
    for state in range(4):
        found = [("D", DELETE + after[state], state)]
        if state in KEPT.get(INITIALS[initial], ()):
            to = KEPT[INITIALS[initial]][state]
            found.append(("K", cut + after[to], to))
        found.append((NEEDED[state][0], CHANGE + cut + after[LEADS[state]], LEADS[state]))
        moves.append(found)
    costs = [min(cost for _, cost, _ in found) for found in moves]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[LEADS[state]]) for state, cost in enumerate(costs)]
    edits = []
    for start in range(4):
        state, made = start, ""
        while True:
            kind, _, to = next((move for move in moves[state] if move[1] == costs[state]), ("", 0, 0))
            if kind != "D" and costs[state] == INSERT + costs[LEADS[state]]:
                made += NEEDED[state][0].upper()
                state = LEADS[state]
                continue
            edits.append((made + kind, to))
            break
    least = min(costs)
    return tuple(cost - least for cost in costs), tuple(edits)


def _packed(costs: tuple[int, ...]) -> int:
    return sum(cost << 8 * place for place, cost in enumerate(costs))


@cache
def _unpacked(number: int) -> tuple[int, ...]:
    return tuple(number >> 8 * place & 255 for place in range(4))


def costs_after(turns: list[int], right: int, before: list[int] | None = None) -> list[int]:
    """The cost vector after each turn, less a constant, from the vector at the right end; with the vector at the left end in front.

    Given the vectors of an earlier run, stops where the new ones meet them.
    """
    found = list(before) if before is not None else [-1] * (len(turns) + 1)
    vector = right
    for place in range(len(turns), -1, -1):
        if found[place] == vector:
            break
        found[place] = vector
        if place:
            vector = _packed(_choices(_unpacked(vector), turns[place - 1])[0])
    return found


def traced(turns: list[int], vectors: list[int], state: int) -> tuple[list[str], int]:
    """The edits at each turn from a state on, and the state that they lead to."""
    edits = []
    for turn, vector in zip(turns, vectors[1:], strict=True):
        made, state = _choices(_unpacked(vector), turn)[1][state]
        edits.append(made)
    return edits, state


def _missing(state: int) -> str:
    """The turns inserted at the end of a conversation that stops in a state."""
    made = ""
    while END[state]:
        made += NEEDED[state][0].upper()
        state = LEADS[state]
    return made


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _cut_off(text: Column) -> Column:
    """Whether the last visible character does not end a sentence."""
    return ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")


def in_order(conversations: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The turns with a place that follows their order; `chunk` numbers the ranges of rows that were sorted together."""
    turns = conversations.select(
        F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    chunks = math.ceil(turns.count() / chunk_rows) or 1
    order = ["conv", F.asc_nulls_first("turn"), "role"]
    dealt = turns.repartitionByRange(chunks, *order, F.substring("text", 1, 200)).sortWithinPartitions(*order, "text")
    return written(dealt.withColumn("place", F.monotonically_increasing_id()).withColumn("chunk", F.shiftright("place", 33)), "turns")


def distinct_turns(ordered: DataFrame) -> DataFrame:
    """One row per conversation and distinct (role, text): its first place, its copies, and whether it is blank or cut off."""
    text = F.col("text")
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS[:3])), _initial(F.col("role"))), F.lit(0))
    return ordered.groupBy(
        "conv",
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest"),
        (~text.rlike(VISIBLE)).alias("blank"),
        _cut_off(text).alias("cut"),
        F.when(initial > 0, initial - 1).otherwise(3).cast("int").alias("initial"),
    ).agg(F.min("place").alias("place"), F.count("*").alias("copies"))


def _edits(live: DataFrame) -> DataFrame:
    """(conv, place, edits) for the turns that may stay, and for those inserted at the end."""
    turn = F.struct("place", (F.col("initial") + 4 * F.col("cut").cast("int")).alias("turn"))
    chunks = live.groupBy("conv", F.shiftright("place", 33).alias("chunk")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chunks = written(chunks.select("conv", "chunk", F.col("turns.place").alias("places"), F.col("turns.turn").alias("turns")), "chunks")
    several = small_side(chunks.groupBy("conv").count().filter("count > 1").select("conv"))
    end = _packed(END)

    @F.pandas_udf("array<long>")
    def vectors(turns: pd.Series, right: pd.Series, before: pd.Series) -> pd.Series:
        return pd.Series([costs_after(t.tolist(), r, None if b is None else b.tolist()) for t, r, b in zip(turns, right, before, strict=True)])

    @F.pandas_udf("array<int>")
    def exits(turns: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([[traced(t.tolist(), v.tolist(), state)[1] for state in range(4)] for t, v in zip(turns, found, strict=True)])

    @F.pandas_udf("array<string>")
    def trace(turns: pd.Series, found: pd.Series, state: pd.Series, closing: pd.Series) -> pd.Series:
        every = []
        for t, v, start, last in zip(turns, found, state, closing, strict=True):
            edits, to = traced(t.tolist(), v.tolist(), start)
            every.append([*edits, _missing(to) if last else ""])
        return pd.Series(every)

    guessed = chunks.withColumn("vectors", vectors("turns", F.lit(end).cast("long"), F.lit(None).cast("array<long>")))
    whole = guessed.join(several, "conv", "left_anti").withColumn("state", F.lit(0)).withColumn("closing", F.lit(True))
    split = written(guessed.join(several, "conv", "left_semi"), "split")
    along = Window.partitionBy("conv").orderBy("chunk")
    while True:
        ends = split.select("conv", "chunk", F.element_at("vectors", -1).alias("used"), F.get("vectors", F.lit(0)).alias("left"))
        stale = ends.withColumn("right", F.lead("left", 1, end).over(along)).filter("right != used").select("conv", "chunk", "right")
        stale = written(stale, "stale")
        if stale.isEmpty():
            break
        joined = split.join(small_side(stale), ["conv", "chunk"], "left")
        right = F.coalesce("right", F.element_at("vectors", -1))
        split = written(joined.withColumn("vectors", vectors("turns", right, "vectors")).drop("right"), "split")
    steps = split.select("conv", F.struct("chunk", exits("turns", "vectors").alias("exits")).alias("step")).groupBy("conv").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    states = F.aggregate("steps", F.array(F.lit(0)), lambda so_far, step: F.concat(so_far, F.array(F.get(step["exits"], F.element_at(so_far, -1)))))
    starts = steps.select("conv", F.col("steps.chunk").alias("chunk"), states.alias("state"))
    starts = starts.select("conv", F.element_at("chunk", -1).alias("last"), F.explode(F.arrays_zip("chunk", "state")).alias("at")).filter("at.chunk is not null")
    split = split.join(starts.select("conv", "at.chunk", "at.state", (F.col("at.chunk") == F.col("last")).alias("closing")), ["conv", "chunk"])
    both = whole.unionByName(split)
    edits = both.withColumn("edits", trace("turns", "vectors", "state", "closing"))
    placed = edits.select("conv", F.explode(F.arrays_zip(F.concat("places", F.array(F.lit(LAST_PLACE))).alias("place"), F.col("edits").alias("edits"))).alias("at"))
    return placed.select("conv", "at.place", "at.edits").filter("edits != ''")


def edited_turns(ordered: DataFrame, distinct: DataFrame) -> DataFrame:
    """Every turn with its edits, in the order of `place`; turns inserted at the end have no number and no text."""
    python_ready(ordered.sparkSession)
    edits = written(_edits(distinct.filter("not blank")), "edits")
    given = ordered.join(edits.select("place", "edits"), "place", "left").select("conv", "place", "turn", "role", "text", F.coalesce("edits", F.lit("D")).alias("edits"))
    closing = edits.filter(F.col("place") == LAST_PLACE)
    return given.unionByName(closing.select("conv", "place", F.lit(None).cast(ordered.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "edits"))


def _made(edited: DataFrame) -> Column:
    """The turns (role, text) that the edits of a row leave, in order."""
    letters = F.filter(F.split("edits", ""), lambda letter: ~letter.isin("", "D"))
    role = lambda letter: F.when(letter == "K", edited["role"]).when(F.lower(letter) == "u", "user").otherwise("assistant")
    return F.transform(letters, lambda letter: F.struct(role(letter).alias("role"), F.when(letter.isin("U", "A"), "").otherwise(edited["text"]).alias("text")))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, part, role, text); within a conversation they are ordered by place and part."""
    ordered = in_order(conversations)
    edited = edited_turns(ordered, written(distinct_turns(ordered), "distinct-turns"))
    return edited.select(F.col("conv.conv_id").alias("conv_id"), "place", F.posexplode(_made(edited)).alias("part", "made")).select("conv_id", "place", "part", "made.role", "made.text")


def _digests(edited: DataFrame) -> DataFrame:
    """(conv, audit, unfinished, repaired_sha256): each conversation passes by as a stream, of which only the letters are kept."""
    lines = F.transform(_made(edited), lambda turn: F.concat(F.lit("\n"), turn["role"], F.lit(":"), turn["text"]))
    unfinished = ~F.col("edits").endswith("D") & (F.col("place") < LAST_PLACE) & _cut_off(F.col("text"))
    pieces = edited.select("conv", "place", F.translate("edits", "uaUA", "RRII").alias("audit"), unfinished.cast("int").alias("unfinished"), F.array_join(lines, "").alias("lines"))
    pieces = pieces.repartition("conv").sortWithinPartitions("conv", "place").select(F.col("conv.conv_id").cast("string").alias("conv_id"), "audit", "unfinished", "lines")
    columns = ["conv_id", "audit", "unfinished", "repaired_sha256"]

    def told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, unfinished, digest, begun = None, [], 0, None, False
        for batch in batches:
            done = []
            for conv_id, letters, open_end, lines in batch.itertuples(index=False):
                if digest is None or conv_id != conv:
                    if digest is not None:
                        done.append((conv, "".join(audit), unfinished, digest.hexdigest()))
                    conv, audit, unfinished, digest, begun = conv_id, [], 0, hashlib.sha256(), False
                audit.append(letters)
                unfinished += open_end
                digest.update((lines if begun else lines[1:]).encode("utf-8", "replace"))
                begun = begun or bool(lines)
            yield pd.DataFrame(done, columns=columns)
        if digest is not None:
            yield pd.DataFrame([(conv, "".join(audit), unfinished, digest.hexdigest())], columns=columns)

    kind = edited.schema["conv"].dataType["conv_id"].dataType
    found = pieces.mapInPandas(told, "conv_id string, audit string, unfinished long, repaired_sha256 string")
    return found.select(F.struct(F.col("conv_id").cast(kind).alias("conv_id")).alias("conv"), "audit", "unfinished", "repaired_sha256")


def _order_faults(ordered: DataFrame) -> DataFrame:
    """(conv, gaps, illegal): missing numbers, and neighbours whose roles must not follow each other.

    Neighbours are compared within each chunk, then across chunks.
    """
    rows = ordered.select("conv", "chunk", "place", "turn", _initial(F.col("role")).alias("initial"))
    inside = Window.partitionBy("conv", "chunk").orderBy("place")
    across = Window.partitionBy("conv").orderBy("chunk")
    one = F.struct("place", "turn", "initial")
    steps = rows.select("conv", F.lag(F.struct("turn", "initial")).over(inside).alias("before"), F.struct("turn", "initial").alias("here")).filter("before is not null")
    edges = rows.groupBy("conv", "chunk").agg(F.min(one).alias("first"), F.max(one).alias("last"))
    joints = edges.select("conv", F.lag("last").over(across).alias("before"), F.col("first").alias("here"))
    every = steps.unionByName(joints.select("conv", F.when(F.col("before").isNotNull(), F.struct("before.turn", "before.initial")).alias("before"), F.struct("here.turn", "here.initial").alias("here")))
    pair = F.concat("before.initial", "here.initial")
    fresh = F.col("here.turn").isNotNull() & ~F.col("here.turn").eqNullSafe(F.col("before.turn"))
    return every.groupBy("conv").agg(
        F.coalesce(F.max("here.turn") - F.min("here.turn") + 1 - F.count_if(fresh), F.lit(0)).cast("long").alias("gaps"),
        F.count_if(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )


def repair_report(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and list of the cheapest edits, and a digest of the repaired turns.

    `known` may name conversations (conv_id) that have no turns left.
    """
    ordered = in_order(conversations)
    distinct = written(distinct_turns(ordered), "distinct-turns")
    edited = edited_turns(ordered, distinct)
    faults = distinct.groupBy("conv").agg(
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - 1).otherwise(0)).alias("duplicate"),
        F.count_if(~F.col("blank") & F.col("cut")).alias("truncated"),
    )
    told = written(_digests(edited), "digests")
    ids = (known if known is not None else conversations).select(F.struct("conv_id").alias("conv")).distinct()
    joined = ids.join(_order_faults(ordered), "conv", "left").join(faults, "conv", "left").join(told, "conv", "left")
    letters = lambda letter: F.length("audit") - F.length(F.replace("audit", F.lit(letter), F.lit("")))
    cost = DELETE * letters("D") + CHANGE * letters("R") + INSERT * letters("I") + F.col("unfinished")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return joined.select(
        "conv.conv_id",
        *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal")),
        F.coalesce(cost, F.lit(0)).cast("long").alias("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
