"""Repairs conversations so that their turns follow the chat grammar.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  The cheapest edits that make a conversation sound
are an alignment of its turns with a string of this grammar.  Turns are aligned
with the string of each length that can still win, by dynamic programming within
a band that the best cost so far allows; among equally cheap alignments the one
whose edits spell the least string wins.

Long conversations are aligned in pieces.  What a piece costs depends only on the
last turn written before it, so the best way to each such state is all that goes
on to the next piece, and the result is that of the whole.  Alignment sees two
letters for each turn; texts never come together.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import running_total
from tidemark.session import materialize

# Edits by their letters, and what they cost.  A turn that ends in the middle of
# a sentence costs one more unless it is deleted.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1
# What a turn suffers from, first fault first.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
# Turns that are aligned at once, and turns of a conversation that one task
# numbers or joins at once.
PIECE = 16
BLOCK_TURNS = 4_096
NEVER = 1 << 60


def target(last: str, length: int, system: bool) -> str:
    """What follows ``last`` (the last role written, or nothing) in a sound
    conversation: ``length`` roles, the first of them a system turn or not."""
    turns = "au" if last == "u" else "ua"
    return "s" * system + (turns * length)[:length - system]


def align(roles: str, faults: str, goal: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``roles`` into ``goal``, and of those the
    least string; None if they cost more than ``limit``.

    ``best[i][j]`` is the least cost from turn i and role j on.  As each insertion
    and each deletion has its price, cells further from the diagonal than
    ``limit`` pays for are never looked at."""
    n, m = len(roles), len(goal)
    over, under = limit // COSTS[INSERT], limit // COSTS[DELETE]
    if not -under <= m - n <= over:
        return None

    def steps(i: int, j: int) -> list[tuple[str, int, int, int]]:
        """The edits possible here, least letter first, with where they lead."""
        found = [(DELETE, COSTS[DELETE], i + 1, j)] if i < n else []
        if j < m and goal[j] != "s":
            found.append((INSERT, COSTS[INSERT], i, j + 1))
        if i < n and j < m and faults[i] not in (BLANK, DUPLICATE):
            extra = CUT_OFF if faults[i] == TRUNCATED else 0
            if roles[i] == goal[j]:
                found.append((KEEP, COSTS[KEEP] + extra, i + 1, j + 1))
            elif goal[j] != "s":
                found.append((REROLE, COSTS[REROLE] + extra, i + 1, j + 1))
        return found

    best = {(n, m): 0}
    for i in range(n, -1, -1):
        for j in range(min(m, i + over), max(0, i - under) - 1, -1):
            if (i, j) != (n, m):
                best[i, j] = min((price + best.get((down, right), NEVER) for _, price, down, right in steps(i, j)), default=NEVER)
    cost = best.get((0, 0), NEVER)
    if cost > limit:
        return None
    i = j = 0
    audit = ""
    while (i, j) != (n, m):
        letter, _, i, j = next(step for step in steps(i, j) if step[1] + best.get(step[2:], NEVER) == best[i, j])
        audit += letter
    return cost, audit


@lru_cache(50_000)
def ways(last: str, roles: str, faults: str) -> dict[str, tuple[int, str]]:
    """For each role that may stand last after these turns: the least cost to
    get there, and the least edits of that cost."""
    found: dict[str, tuple[int, str]] = {}
    # Deleting everything and writing up to two turns anew is always possible.
    ceiling = COSTS[DELETE] * len(roles) + 2 * COSTS[INSERT]
    lengths = sorted(range(len(roles) + ceiling // COSTS[INSERT] + 1), key=lambda length: abs(length - len(roles)))
    for length in lengths:
        for system in (False, True) if last == "" and length else (False,):
            goal = target(last, length, system)
            end = goal[-1:] or last
            way = align(roles, faults, goal, found[end][0] if end in found else ceiling)
            if way and (end not in found or way < found[end]):
                found[end] = way
    return found


def repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits for a whole conversation, given the first letter of each
    turn's role and its fault."""
    reached = {"": (0, "")}
    for low in range(0, len(roles), PIECE):
        after: dict[str, tuple[int, str]] = {}
        for last, (paid, edits) in reached.items():
            for end, (cost, more) in ways(last, roles[low:low + PIECE], faults[low:low + PIECE]).items():
                way = (paid + cost, edits + more)
                if end not in after or way < after[end]:
                    after[end] = way
        reached = after
    # A sound conversation ends with an assistant turn, or has no turn at all.
    return min(reached[end] for end in ("", "a") if end in reached)


def repaired_turns(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the result: the place of the turn it was, if any, and
    its role if that is new."""
    out: list[tuple[int | None, str | None]] = []
    place, last = 0, ""
    for letter in audit:
        if letter != DELETE:
            role = roles[place] if letter == KEEP else "a" if last == "u" else "u"
            out.append((None if letter == INSERT else place, None if letter == KEEP else ROLES[role]))
            last = role
        place += letter != INSERT
    return out


def marked_turns(turns: DataFrame) -> DataFrame:
    """All turns with ``place``, their position in the conversation from 0 on,
    and ``fault``.

    Turns are ordered by number, null first, then by role and text.  A null role
    or text counts as one space, and null conversation ids as one conversation.
    Each conversation is handled in blocks of turn numbers."""
    rows = turns.select(F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62)))
    placed = materialize(running_total(rows, ["conv"], block, order, F.lit(1), "place").withColumn("place", F.col("place") - 1), "turns")
    # The first of equal turns is found by hash, so texts stay where they are.
    hashed = placed.select("conv", "place", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("same"))
    first = hashed.groupBy("conv", "same").agg(F.min("place").alias("first"), F.count("*").alias("times")).filter("times > 1")
    copies = hashed.join(first, ["conv", "same"]).filter("place > first").select("conv", "place", F.lit(True).alias("copy"))
    last_letter = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return placed.join(copies, ["conv", "place"], "left").withColumn(
        "fault", F.when(last_letter == "", BLANK).when(F.col("copy"), DUPLICATE).when(~last_letter.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)).drop("copy")


def _spelled(marked: DataFrame) -> DataFrame:
    """Per conversation, two strings with a letter for each turn: of its role
    (``?`` if no role has that initial) and of its fault."""
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault")
    blocks = marked.groupBy("conv", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", letters.alias("letters")))).alias("turns"))
    roles = F.array_join(F.transform("turns", lambda turn: F.substring(turn["letters"], 1, 1)), "")
    faults = F.array_join(F.transform("turns", lambda turn: F.substring(turn["letters"], 2, 1)), "")
    whole = blocks.select("conv", F.struct("block", roles.alias("roles"), faults.alias("faults")).alias("part")).groupBy("conv").agg(
        F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select("conv", F.array_join("parts.roles", "").alias("roles"), F.array_join("parts.faults", "").alias("faults"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reports, repaired turns) of all conversations in ``turns``, which needs
    ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Reports: conv_id, gaps (missing turn numbers), blank, duplicate, truncated
    (turns by their first fault), illegal (neighbours that the grammar does not
    allow), cost and audit (the letters of the edits, in order).  Repaired turns:
    conv_id, turn (numbered from 0), role and text.  A conversation without any
    sound turn has a report and no repaired turns.
    """
    marked = marked_turns(turns)

    @F.pandas_udf("illegal bigint, cost bigint, audit string")
    def repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        rows = [(sum(pair not in LEGAL_PAIRS for pair in map("".join, zip(role, role[1:]))), *repair(role, fault)) for role, fault in zip(roles, faults)]
        return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])

    @F.pandas_udf("array<struct<place: bigint, role: string>>")
    def results(roles: pd.Series, audits: pd.Series) -> pd.Series:
        return pd.Series([[{"place": place, "role": role} for place, role in repaired_turns(*row)] for row in zip(roles, audits)], dtype=object)

    # A few letters take long to align, so tasks must not be merged by their size.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    planned = materialize(_spelled(marked).repartition(tasks, "conv").withColumn("repair", repairs("roles", "faults")).select("conv", "roles", "repair.*"), "repairs")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = marked.groupBy("conv").agg(gaps.alias("gaps"), *[F.count_if(F.col("fault") == fault).alias(name) for fault, name in (
        (BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])
    reports = counts.join(planned, "conv").select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    wanted = planned.select("conv", F.posexplode(results("roles", "audit")).alias("turn", "made")).select(
        "conv", F.col("turn").cast("bigint").alias("turn"), "made.place", F.col("made.role").alias("new_role"))
    known = marked.select("conv", "place", "role", "text")
    return reports, wanted.join(known, ["conv", "place"], "left").select(
        "conv.conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def joined(role: Column, text: Column) -> Column:
    """A turn as one line of a transcript."""
    return F.concat(role, F.lit(":"), text)
