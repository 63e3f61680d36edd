"""Cheapest repairs that make conversations alternate, found in a stream of sorted turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
EDITS = ["conversation", "turn", "old_role", "fault", "edit", "role", "text"]
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5
# What may follow: at the start, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: What it costs to end in each state: missing turns are inserted.
_AT_END = (0, 2 * PRICE[INSERT], PRICE[INSERT], 0)


@lru_cache(maxsize=1 << 16)
def _step(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], str]:
    """The cost of each state before a turn, less the least of them, and the edit to make there.

    ``after`` has the costs behind the turn. Of equally cheap edits the first by letter counts.
    """
    here: list[dict[str, int]] = []
    for state in range(4):
        edits = {DELETE: PRICE[DELETE] + after[state]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            if (state, initial) in _NEXT:
                edits[KEEP] = PRICE[KEEP] + extra + after[_NEXT[state, initial]]
            edits[REROLE] = PRICE[REROLE] + extra + after[_NEXT[state, _WANTED[state]]]
        here.append(edits)
    cost = [min(edits.values()) for edits in here]
    for _ in range(2):  # more than two turns in a row are never worth inserting
        for state in range(4):
            here[state][INSERT] = PRICE[INSERT] + cost[_NEXT[state, _WANTED[state]]]
        cost = [min(edits.values()) for edits in here]
    best = "".join(min(edits, key=lambda edit: (edits[edit], edit)) for edits in here)
    return tuple(c - min(cost) for c in cost), best


def _plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads each conversation from its end and adds to every turn the best edit for each state."""
    conversation, costs, left = None, _AT_END, 0
    for frame in frames:
        plans, places = [], []
        for key, initial, fault in zip(frame["conversation"], frame["initial"], frame["fault"]):
            if key != conversation:
                conversation, costs, left = key, _AT_END, 0
            costs, best = _step(costs, initial if initial in "sua" else "", fault)
            plans.append(best)
            places.append(left)
            left += 1
        yield frame.assign(plan=plans, left=places)


def _apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads each conversation from its start and follows the plans."""
    conversation, state = None, START

    def insert() -> tuple:
        nonlocal state
        wanted = _WANTED[state]
        state = _NEXT[state, wanted]
        return conversation, None, None, None, INSERT, ROLES[wanted], ""

    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            if row.conversation != conversation:
                conversation, state = row.conversation, START
            while (edit := row.plan[state]) == INSERT:
                out.append(insert())
            if edit == DELETE:
                role = text = None
            else:
                initial = row.initial if edit == KEEP else _WANTED[state]
                role, text = row.role if edit == KEEP else ROLES[initial], row.text
                state = _NEXT[state, initial]
            out.append((conversation, row.turn, row.role, row.fault, edit, role, text))
            while row.left == 0 and state in (SYSTEM, USER):
                out.append(insert())
        yield pd.DataFrame(out, columns=EDITS, dtype=object)


def repair(turns: DataFrame) -> DataFrame:
    """``conversation, conv_id, turn, old_role, fault, edit, role, text``: one row per edit, in order.

    ``turns`` has ``conv_id, turn, role, text``. A repaired conversation is empty, or alternates
    between user and assistant, beginning with a user and ending with an assistant, after at most
    one system turn. Roles are told apart by their first letter. ``edit`` is ``K`` for a turn kept,
    ``R`` for one given the other role, ``D`` for one deleted and ``I`` for an empty one inserted;
    they cost 0, 1, 2 and 5. ``fault`` is the first that applies: ``blank`` without any character
    but white space, ``duplicate`` if role and text stood earlier, ``truncated`` without ``.``,
    ``!`` or ``?`` at the end, else empty. Blank and duplicate turns are always deleted, and a
    truncated one costs 5 more if it stays. The edits are the cheapest; of equally cheap ones, those
    whose letters come first. ``role`` and ``text`` are the repaired turn's, null if it is deleted.

    Turns are taken in order, null first; turns with one number go by role and text. A null role
    or text is empty. Rows without a conversation id form one conversation. ``conversation`` is the
    id as text, empty if null and else after an equals sign.

    A conversation's rows go to one partition, where Spark sorts them from the last to the first.
    Python then carries the costs of four states from row to row and batch to batch, and leaves
    with each row the edit that is best in each state: four letters. Spark's sort spills these
    with the rows if a conversation is too long for memory, and brings them back from first to last,
    where the edits are followed. Python never holds more than one batch.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
        F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Copies lie together in the partition of their conversation, so this needs no other shuffle.
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    end = F.rtrim("text", F.lit(SPACE))
    rows = rows.repartition("conversation").withColumn("repeat", earlier).select(
        "conversation", "turn", "role", "text", "repeat", F.substring("role", 1, 1).alias("initial"),
        F.when(end == "", "blank").when(F.col("repeat") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))
    backwards = ["conversation", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("repeat")]
    shape = "conversation string, turn string, role string, text string, initial string, fault string"
    planned = rows.sortWithinPartitions(*backwards).select(
        "conversation", F.col("turn").cast("string").alias("turn"), "role", "text", "initial", "fault").mapInPandas(_plan, f"{shape}, plan string, left bigint")
    edits = planned.sortWithinPartitions("conversation", F.desc("left")).mapInPandas(_apply, ", ".join(f"{name} string" for name in EDITS))
    conv_id = F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2))).cast(dict(turns.dtypes)["conv_id"])
    return edits.select("conversation", conv_id.alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), *EDITS[2:])


class _Report:
    """Figures of one conversation, from its edits in order."""

    def __init__(self) -> None:
        self.faults, self.audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.digest, self.between = hashlib.sha256(), ""

    def add(self, turn: str | None, old_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += PRICE[edit]
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != DELETE)
            if self.before is not None:
                self.illegal += self.before[:1] + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role
            if turn is not None and (self.last is None or int(turn) != self.last):
                self.last, self.numbers = int(turn), self.numbers + 1
                self.first = self.last if self.first is None else self.first
        if edit != DELETE:
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    now, report = None, _Report()
    for frame in frames:
        done = []
        for key, *edit in frame.itertuples(index=False, name=None):
            if key != now:
                if now is not None:
                    done.append((now, *report.row()))
                now, report = key, _Report()
            report.add(*edit)
        yield pd.DataFrame(done, columns=columns)
    if now is not None:
        yield pd.DataFrame([(now, *report.row())], columns=columns)


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`, read in the order in which it comes from there.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the faults; ``illegal`` the neighbours that may not follow each
    other; ``cost`` is the price of the edits and ``audit`` their letters. ``repaired_sha256``
    covers ``role:text`` of the repaired turns, with line feeds between.
    """
    figures = edits.select("conversation", F.col("turn").cast("string").alias("turn"), *EDITS[2:]).mapInPandas(
        _report, "conversation string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
    conv_id = F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2))).cast(dict(edits.dtypes)["conv_id"])
    return figures.select(conv_id.alias("conv_id"), *figures.columns[1:])
