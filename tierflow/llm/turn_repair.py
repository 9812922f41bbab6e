"""Find faults in conversations and repair them with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Every turn is kept (free), given the role that fits (1) or
deleted (2); turns without text can be inserted anywhere (5).  Blank turns and
turns that repeat an earlier one have to be deleted; a turn whose text breaks off
costs 5 more unless it is deleted.  Of the cheapest repairs, the one whose edit
letters (``D``, ``I``, ``K``, ``R``) sort first in ASCII is taken.

The costs of all later turns decide about an edit, so a repair is a walk through
a table of turns by states.  Only the costs at checkpoints are kept: turns are cut
into pieces of about the square root of the number of all turns, each piece is
summed up as a small matrix, and the matrices give the costs after each piece.
The walk then computes a piece's own costs again.  Pieces are independent rows, so
one long conversation is spread over many tasks.  Texts stay out of this; one
letter stands for a turn.

Defined cases: a NULL role or text reads as one space; turns with the same number
are ordered by role and text; a NULL turn number comes first; a NULL conversation
id is one conversation; columns other than ``conv_id``, ``turn``, ``role`` and
``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from tierflow.llm.common import stored

#: States: nothing yet, after a system, a user or an assistant turn.  For each, the
#: role that may follow and the state after it.
NEXT_ROLE, NEXT_STATE = "uuau", [2, 2, 3, 2]
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5
#: Costs after the last turn: the missing turns are inserted.
END_COSTS = [0, 2 * INSERT, INSERT, 0]
NEVER = 1 << 60

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

#: One letter per edit.  Capitals are turns of the conversation that were deleted,
#: kept, or made a user's or assistant's; the others are inserted turns.
EDITS = "DKUAua"
#: The same edits in an audit: delete, keep, rerole, insert.
AUDIT = "DKRRII"


def _kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn, or None if its role may not follow."""
    if initial == NEXT_ROLE[state]:
        return NEXT_STATE[state]
    return 1 if state == 0 and initial == "s" else None


def _before(costs: list, initial: str, fault: str) -> list:
    """Costs by state before a turn, from those after it.  A cost is a number, or
    a list with one number for each state that the piece may end in."""
    whole = isinstance(costs[0], list)

    def least(*options):
        if not whole:
            return min(cost + edit for cost, edit in options)
        return [min(cost[k] + edit for cost, edit in options) for k in range(4)]

    result = []
    for state in range(4):
        options = [(costs[state], DELETE)]
        if fault not in "bd":
            extra = BROKEN_OFF if fault == "t" else 0
            options.append((costs[NEXT_STATE[state]], REROLE + extra))
            kept = _kept_state(state, initial)
            if kept is not None:
                options.append((costs[kept], extra))
        result.append(least(*options))
    for _ in range(2):  # up to two turns inserted before this one
        result = [least((result[s], 0), (result[NEXT_STATE[s]], INSERT)) for s in range(4)]
    return result


def piece_matrix(initials: str, faults: str) -> list[int]:
    """The least cost from each state before a piece to each state after it."""
    costs = [[0 if s == t else NEVER for t in range(4)] for s in range(4)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        costs = _before(costs, initial, fault)
    return [min(c, NEVER) for row in costs for c in row]


def checkpoints(matrices: list) -> list[list[int]]:
    """The costs before each piece, and after the last one."""
    costs = [END_COSTS]
    for m in reversed(matrices):
        costs.append([min(m[4 * s + t] + costs[-1][t] for t in range(4)) for s in range(4)])
    return costs[::-1]


def piece_walks(initials: str, faults: str, after: list[int], last: bool) -> list[tuple[str, int]]:
    """For each state before a piece: its edits and the state after it."""
    costs = [list(after)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        costs.append(_before(costs[-1], initial, fault))
    costs.reverse()
    walks = []
    for state in range(4):
        edits, i = [], 0
        while i < len(initials) or last and costs[i][state] > 0:
            here = costs[i][state]
            inserted = INSERT + costs[i][NEXT_STATE[state]] == here
            if i < len(initials):
                if DELETE + costs[i + 1][state] == here:
                    edits.append("D")
                    i += 1
                    continue
                if not inserted:
                    extra = BROKEN_OFF if faults[i] == "t" else 0
                    kept = _kept_state(state, initials[i])
                    i += 1
                    if kept is not None and extra + costs[i][kept] == here:
                        edits.append("K")
                        state = kept
                    else:
                        edits.append(NEXT_ROLE[state].upper())
                        state = NEXT_STATE[state]
                    continue
            edits.append(NEXT_ROLE[state])
            state = NEXT_STATE[state]
        walks.append(("".join(edits), state))
    return walks


@F.pandas_udf(ArrayType(LongType()))
def _matrices(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([piece_matrix(*piece) for piece in zip(initials, faults)], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _checkpoints(matrices: pd.Series) -> pd.Series:
    return pd.Series([checkpoints(m) for m in matrices], dtype=object)


@F.pandas_udf(ArrayType(StringType()))
def _walks(initials: pd.Series, faults: pd.Series, after: pd.Series, last: pd.Series) -> pd.Series:
    """For each state: the state after the piece, as a digit, and the edits."""
    return pd.Series([[f"{state}{edits}" for edits, state in piece_walks(*piece)]
                      for piece in zip(initials, faults, after, last)], dtype=object)


def _in_order(name: str) -> Column:
    """The collected values of a column in the order of ``row_id``."""
    return F.transform(F.sort_array(F.collect_list(F.struct("row_id", name))), lambda x: x[name])


def examined_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number all turns in order (``row_id``) and store them: first their ``initial``
    (of the role) and ``fault`` (``b`` blank, ``d`` repeated, ``t`` broken off, ``-``
    none), then their ``role`` and ``text``."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    # Copies of one row differ in ``copy``, so that even they are spread over tasks.
    rows = turns.select("conv_id", "turn", role, text).withColumn(
        "copy", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "text", "copy"]
    white = r"[\x20\x09-\x0D]"
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("row_id"), "conv_id", "turn", "role", "text",
        F.when(~F.col("text").rlike(white.replace("[", "[^")), "b")
         .when(~F.col("text").rlike(rf"[.!?]{white}*\z"), "t").otherwise("-").alias("fault"),
        F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role").alias("h2")), "turns")
    first = rows.groupBy("conv_id", "h1", "h2").agg(F.min("row_id").alias("row_id")).select(
        "row_id", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    faults = rows.select("row_id", "conv_id", "turn", "fault", F.when(
        initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"))
    return stored(faults.join(first, "row_id", "left").withColumn("fault", F.when(
        F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
        .drop("first"), "faults"), rows.select("row_id", "role", "text")


def _edited_pieces(faults: DataFrame) -> DataFrame:
    """Per conversation: ``initials`` of its turns and ``pieces``, each with the
    ``row_id`` of its first turn and its ``edits``."""
    size = math.isqrt(faults.count()) + 1
    in_task = F.col("row_id").bitwiseAND((1 << 33) - 1)
    pieces = stored(faults.groupBy("conv_id", (F.col("row_id") - in_task % size).alias("piece")).agg(
        F.array_join(_in_order("initial"), "").alias("initials"),
        F.array_join(_in_order("fault"), "").alias("faults"), F.min("row_id").alias("row_id"))
        .drop("piece").withColumn("matrix", _matrices("initials", "faults")), "pieces")
    chains = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row_id")).alias("ids"), _in_order("matrix").alias("matrices"))
    costs = chains.select(F.size("ids").alias("n"), _checkpoints("matrices").alias("costs"),
                          F.posexplode("ids").alias("k", "row_id")).select(
        "row_id", (F.col("k") == F.col("n") - 1).alias("last"), F.col("costs")[0][0].alias("cost"),
        F.get("costs", F.col("k") + 1).alias("after"))
    walked = pieces.join(costs, "row_id").select(
        "conv_id", "row_id", "initials", "cost", _walks("initials", "faults", "after", "last").alias("walks"))
    chosen = F.aggregate(
        "all", F.struct(F.lit(0).alias("state"), F.array().cast(
            "array<struct<row_id:bigint,edits:string>>").alias("pieces")),
        lambda done, piece: F.struct(
            F.substring(F.get(piece["walks"], done["state"]), 1, 1).cast("int").alias("state"),
            F.concat(done["pieces"], F.array(F.struct(
                piece["row_id"].alias("row_id"),
                F.substr(F.get(piece["walks"], done["state"]), F.lit(2)).alias("edits")))).alias("pieces")),
        lambda done: done["pieces"])
    return stored(walked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("row_id", "initials", "walks"))).alias("all"),
        F.max("cost").alias("cost")).select(
        "conv_id", "cost", F.array_join(F.transform("all", lambda p: p["initials"]), "").alias("initials"),
        chosen.alias("pieces")), "repairs")


def _repaired(repairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The turns after the repair, ordered by ``row_id`` and ``k``."""
    edits = repairs.select("conv_id", F.explode("pieces").alias("piece")).select(
        "conv_id", "piece.row_id", F.posexplode(F.regexp_extract_all(
            "piece.edits", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))).alias("i", "edits")).select(
        "conv_id", (F.col("row_id") + F.col("i")).alias("row_id"), "edits").filter("edits != 'D'")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(
        F.col("role"))
    return edits.join(texts, "row_id").select(
        "*", F.posexplode(F.split("edits", "")).alias("k", "edit")).filter("edit != 'D'").select(
        "conv_id", "row_id", "k", role.alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
        F.translate("edit", EDITS, AUDIT).alias("edit"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``row_id`` and ``k`` (their order),
    ``role``, ``text`` and ``edit`` (``K`` kept, ``R`` new role, ``I`` inserted)."""
    faults, texts = examined_turns(turns)
    return _repaired(_edited_pieces(faults), texts)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation from its sorted lines, which pass by in batches."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conversation"], batch["line"]):
            if digest is not None and conv == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conversation", "sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conversation", "sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit``
    (edit letters) and ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    faults, texts = examined_turns(turns)
    repairs = _edited_pieces(faults)
    counts = faults.groupBy("conv_id", "turn").agg(*[
        F.count_if(F.col("fault") == f).alias(f) for f in "bdt"]).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        F.sum("b").alias("blank"), F.sum("d").alias("duplicate"), F.sum("t").alias("truncated"))
    # A digest needs its lines in order, so one task reads a conversation; it holds one batch.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation")
    lines = _repaired(repairs, texts).select(
        key, "row_id", "k", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = lines.repartition("conversation").sortWithinPartitions(
        "conversation", "row_id", "k").mapInPandas(_digests, "conversation string, sha256 string")
    audit = F.translate(F.array_join(F.transform("pieces", lambda p: p["edits"]), ""), EDITS, AUDIT)
    pairs = F.char_length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    report = repairs.select("conv_id", key, pairs.cast("long").alias("illegal"), "cost", audit.alias("audit"))
    counts = counts.select(key, "gaps", "blank", "duplicate", "truncated")
    return report.join(counts, "conversation").join(digests, "conversation", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"))
