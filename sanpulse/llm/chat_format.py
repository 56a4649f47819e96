"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: the text holds all turns up
to and including that one, and only the reply is trainable. Turns after the
last reply, or a conversation without any, give one closing example in which
nothing is trainable, so the examples hold the whole conversation.

A turn is written as `<|im_start|>role`, a line break, the text, `<|im_end|>`
and a line break. In roles and texts `<|` becomes `<||`, so that no text can
hold a control string, and a line break in a role becomes `<|n`; both can be
undone. Everything runs as DataFrame operations.

Defined results for odd input: a null role or text counts as empty; rows with a
null conv_id form one conversation; turns with equal numbers are ordered by
role and text, null numbers come first, and repeated rows are turns of their
own. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TARGET_ROLE = "assistant"


def _replaced(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escaped(text: Column) -> Column:
    return _replaced(text, "<|", "<||")


def unescaped(text: Column) -> Column:
    return _replaced(text, "<||", "<|")


def training_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, closing, text, loss_start, loss_chars): the trainable part starts after loss_start characters.

    `example` is the number of turns in the text, `closing` marks the last
    example of a conversation, which holds all its turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", turn.alias("one")).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    role = lambda t: _replaced(escaped(t["role"]), "\n", "<|n")
    parts = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), role(t), F.lit("\n"), escaped(t["text"]), F.lit(END))).alias("parts"),
        F.transform("turns", lambda t: F.when(t["role"] == TARGET_ROLE, F.length(escaped(t["text"])))).alias("replies"),
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda i: F.get("replies", i - 1).isNotNull() | (i == F.size("parts")))
    examples = parts.select("conv_id", "parts", "replies", F.explode(ends).alias("example"))
    return examples.select(
        "conv_id",
        "example",
        (F.col("example") == F.size("parts")).alias("closing"),
        F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("text"),
        F.coalesce(F.get("replies", F.col("example") - 1), F.lit(0)).alias("loss_chars"),
    ).select("conv_id", "example", "closing", "text", F.when(F.col("loss_chars") > 0, F.length("text") - len(END) - F.col("loss_chars")).otherwise(F.length("text")).alias("loss_start"), "loss_chars")


def read_back(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), unescaped."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    bodies = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.substr(p, F.lit(len(START) + 1)))
    return F.transform(
        bodies,
        lambda b: F.struct(
            unescaped(_replaced(F.substring_index(b, "\n", 1), "<|n", "\n")).alias("role"),
            unescaped(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: the turns, the trainable text and their sizes."""
    loss = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    turns = F.when(F.col("closing"), read_back(F.col("text")))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = examples.select("conv_id", "example", loss.alias("loss"), F.length("text").cast("long").alias("chars"), F.size(turns).cast("long").alias("n"), F.sha2(told, 256).alias("sha256"), "closing")
    grouped = rows.groupBy("conv_id").agg(
        F.max(F.when(F.col("closing"), F.col("n"))).alias("n_turns"),
        F.max("sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "loss")))["loss"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return grouped.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe the result per conversation."""
    return conversation_digests(training_examples(conversations))
