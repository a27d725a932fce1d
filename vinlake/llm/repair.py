"""Repair of conversation structure by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Each row is kept, given another role or deleted, and empty turns may be inserted.  The
edits with the lowest cost win; among equally cheap ones, those whose initials (D, I, K, R)
come first in ASCII order.

A Viterbi pass reads a conversation row by row and keeps one surviving chain of edits for each
role that may come last.  The chains form a tree of back pointers.  Branches that no survivor
needs are cut as soon as their last reference goes, and once all survivors share an ancestor,
the edits up to it are final and leave memory.  So memory holds only the turns whose edits are
still open.  That is a handful as a rule; it is all of them where two chains stay possible up
to the last turn, as when every turn is by the user.

Tied chains are compared over all their open edits.  As no survivor's edits begin with all of
another's, their order is settled at the first difference and kept as a rank.

Rows are ordered by turn (nulls first), role and text.  Null roles and texts count as one space,
rows without conv_id form one conversation, and an empty table gives no rows.  A conversation
streams through one task after an external sort, however long it is; it is never collected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# Turns to insert before a role (or, under None, before the end) so that it may follow another.
MISSING = {
    "s": {"": ""},
    "u": {"": "", "s": "", "a": "", "u": "a"},
    "a": {"u": "", "": "u", "s": "u", "a": "u"},
    None: {"": "", "a": "", "u": "a", "s": "ua"},
}

EDITS = """conv_id long, edit string, cost long, fault string, turn long, old_role string, role string,
 text string"""
REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
 audit string, repaired_sha256 string"""


class Step:
    """One edit; ``after`` holds the steps that refer back to it."""

    __slots__ = ("before", "after", "edit")

    def __init__(self, before: Step | None, edit: tuple | None):
        self.before, self.after, self.edit = before, [], edit
        if before is not None:
            before.after.append(self)


def fault_of(text: str, repeated: bool) -> str | None:
    said = text.rstrip(WHITE_SPACE)
    if not said:
        return "blank"
    if repeated:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


class Repair:
    """The surviving edits of one conversation: {last role's initial: (cost, rank, step)}."""

    def __init__(self):
        self.settled = Step(None, None)
        self.survivors = {"": (0, 0, self.settled)}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        """Take the next row; return the edits that it settles."""
        fault = fault_of(text, repeated)
        best: dict[str, tuple] = {}

        def offer(state, cost, rank, edits, *how):
            if state not in best or (cost, rank, edits) < best[state][:3]:
                best[state] = (cost, rank, edits, *how)

        for last, (cost, rank, step) in self.survivors.items():
            offer(last, cost + DELETE, rank, "D", step, "", DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            for state in {role[:1], *ROLES} & MISSING.keys():
                gap = MISSING[state].get(last)
                if gap is not None:
                    kept = state == role[:1]
                    price = (0 if kept else RENAME) + (UNFINISHED if fault else 0)
                    offer(state, cost + INSERT * len(gap) + price, rank, "I" * len(gap) + ("K" if kept else "R"),
                          step, gap, price, role if kept else ROLES[state])
        self.drop_hopeless(best)
        before, self.survivors = self.survivors, {}
        for rank, state in enumerate(sorted(best, key=lambda state: best[state][1:3])):
            cost, _, edits, step, gap, price, new_role = best[state]
            edit = (edits[-1], price, fault, turn, role, new_role, text)
            self.survivors[state] = (cost, rank, Step(inserted(step, gap), edit))
        for _, _, step in before.values():
            self.release(step)
        return self.settle()

    @staticmethod
    def drop_hopeless(best: dict[str, tuple]) -> None:
        """Drop survivors that can't win: what may follow them may also follow an assistant turn.

        Only a system turn may not; deleting it there costs ``DELETE`` at most.
        """
        if "a" in best:
            if "s" in best and best["a"][:3] < best["s"][:3]:
                del best["s"]
            if "" in best and best["a"][0] + DELETE < best[""][0]:
                del best[""]

    def release(self, step: Step) -> None:
        while not step.after and step.before is not None:
            step.before.after.remove(step)
            step = step.before

    def settle(self) -> Iterator[tuple]:
        while len(self.settled.after) == 1:
            self.settled = self.settled.after[0]
            self.settled.before = None
            yield self.settled.edit

    def finish(self) -> Iterator[tuple]:
        """The remaining edits of the cheapest sound conversation."""
        ends = [(cost + INSERT * len(MISSING[None][last]), rank, last) for last, (cost, rank, _) in
                self.survivors.items()]
        _, _, last = min(ends)
        step = inserted(self.survivors[last][2], MISSING[None][last])
        open_edits = []
        while step.before is not None:
            open_edits.append(step.edit)
            step = step.before
        return reversed(open_edits)


def inserted(step: Step, gap: str) -> Step:
    for initial in gap:
        step = Step(step, ("I", INSERT, None, None, None, ROLES[initial], ""))
    return step


def conversation_edits(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of all conversations (conv_id, turn, role, text), one row per edit.

    ``edit`` is K (keep), R (new role), D (delete) or I (insert); ``role`` is null for deleted
    turns.  Within a partition, the edits of a conversation follow each other in order.
    """
    one_space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    same_words = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), one_space("role"), one_space("text"))
            .withColumn("repeated", F.row_number().over(same_words) > 1)
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))
    names = [field.split()[0] for field in EDITS.split(",")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, current = None, None
        for batch in batches:
            edits: list[tuple] = []
            for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated"))):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        edits += [(current, *edit) for edit in conversation.finish()]
                    conversation, current = Repair(), conv_id
                edits += [(conv_id, *edit) for edit in conversation.add(*row)]
            if edits:
                yield table(edits)
        if conversation is not None:
            yield table([(current, *edit) for edit in conversation.finish()])

    def table(edits: list[tuple]) -> pa.RecordBatch:
        columns = zip(*edits) if edits else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return rows.mapInArrow(repair, EDITS)


class Report:
    """What the edits of one conversation say, added up as they pass."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = self.last_role = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.separator = ""

    def add(self, edit, cost, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if self.last_role is not None and self.last_role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = old_role
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
        if role is not None:
            self.digest.update(f"{self.separator}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired conversation for every id in ``conv_ids``.

    An id without rows has zeros, no edits and the digest of an empty text.
    """
    names = [field.split()[0] for field in REPORT.split(",")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            rows = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or conv_id != report.conv_id:
                    if report is not None:
                        rows.append(report.row())
                    report = Report(conv_id)
                report.add(*edit)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)
        if report is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, report.row()))], schema)

    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
    found = conversation_edits(conversations).mapInArrow(digest, REPORT).withColumnRenamed("conv_id", "found_id")
    ids = conv_ids.select("conv_id").distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in names[1:]])
