"""Format conversations for fine-tuning: one example per assistant turn.

Each assistant turn becomes an example of its own.  All turns before it are
context, and only its own text is trained on: characters ``loss_start`` (counted
from 0) to ``loss_start + loss_chars``.  A conversation that doesn't end with an
assistant turn has one more example without a trained part, so that nothing of
it is lost.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Control strings inside a role or
text get a backslash after their first character, and backslashes are doubled,
which ``unescape`` undoes.

Defined cases: a NULL text or role is empty; turns with the same number are
ordered by role and text; a NULL conversation id is one conversation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that mean something to a chat model's tokenizer.
CONTROL = [TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]",
           "[/INST]", "<<SYS>>", "<</SYS>>"]


def escape(text: Column) -> Column:
    """Break up control strings; NULL becomes an empty text."""
    controls = "|".join(re.escape(c[1:]) for c in CONTROL)
    firsts = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"([{firsts}])(?={controls})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def examples(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``formatted``, ``loss_start`` and ``loss_chars`` per example.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation is
    formatted as a whole, so it has to fit into one task.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turn = F.struct("turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    conversations = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))
    count = F.size("turns")
    each = conversations.select("conv_id", "turns", F.explode(F.filter(
        F.sequence(F.lit(1), count),
        lambda n: (F.get("turns", n - 1)["role"].eqNullSafe("assistant")) | (n == count))).alias("n"))
    last = F.get("turns", F.col("n") - 1)
    context = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("n") - 1),
        lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    each = each.select("conv_id", F.col("n").alias("n_turns"), last.alias("last"),
                       F.concat(context, last["head"]).alias("before"))
    trained = F.col("last.role").eqNullSafe("assistant")
    return each.select(
        "conv_id", "n_turns", F.concat("before", "last.body", F.lit(END)).alias("formatted"),
        F.char_length("before").alias("loss_start"),
        F.when(trained, F.char_length("last.body")).otherwise(0).alias("loss_chars"))


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted example."""
    parts = F.split(formatted, re.escape(END))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substr(part, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(part, TEXT, -1)).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read examples back and sum up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed of every turn), ``loss_chars`` and ``loss_sha256`` of all trained text, and
    ``formatted_chars`` of all examples.
    """
    trained = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    read = formatted.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max_by("formatted", "n_turns").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n_turns", trained.alias("text")))),
                                 lambda t: t["text"]), "").alias("trained"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform(parse_turns(F.col("longest")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
