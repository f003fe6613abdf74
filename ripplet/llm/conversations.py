"""Repair of conversations whose turns are damaged, at the least cost.

A good conversation has an optional system turn and then pairs of a user's and an
assistant's turn.  Turns are read in order by a Viterbi search over what came last.
It keeps the cheapest edits that lead to each state as a tree, in which every edit
points to the one before and counts what leads on from it.  As soon as all survivors
share an edit it is final and leaves the tree, so memory holds only what is undecided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
START, SYSTEM, USER, ASSISTANT = range(4)
#: From which states a turn of each role may follow, by the role's first letter.
FOLLOWS = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERTS = [(START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)]
NO_NUMBER = -(1 << 63)  # sorts turns without a number first


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None = None


class Edit:
    """One edit in the tree of survivors, and the cost up to it.

    A survivor knows the letters of all undecided edits up to it.  Equally cheap ways to
    a state are compared by these.  Neither begins with the other: having used the same
    turns, that one would cost less.
    """

    __slots__ = ("before", "after", "letter", "turn", "cost", "letters")

    def __init__(self, before: Edit | None, letter: str, turn: Turn | None, cost: int, letters: str | None):
        self.before, self.letter, self.turn, self.cost, self.letters = before, letter, turn, cost, letters
        self.after: list[Edit] = []  # its length is the reference count

    def release(self) -> None:
        """Let a survivor go, with all edits before it that lead nowhere else."""
        self.letters, edit = None, self
        while not edit.after and edit.letters is None and edit.before:
            edit.before.after.remove(edit)
            edit.before, edit = None, edit.before


def _offer(best: dict[int, Edit], state: int, before: Edit, letter: str, turn: Turn | None, extra: int = 0) -> None:
    """Make an edit the survivor of ``state`` if it is cheaper, or as cheap and sorts first."""
    cost, rival = before.cost + COST[letter] + extra, best.get(state)
    if rival and rival.cost < cost:
        return
    letters = before.letters + letter
    if rival and rival.cost == cost and rival.letters <= letters:
        return
    best[state] = Edit(before, letter, turn, cost, letters)
    before.after.append(best[state])
    if rival:
        rival.release()


def _with_inserts(best: dict[int, Edit]) -> dict[int, Edit]:
    for state, to in INSERTS:
        if state in best:
            _offer(best, to, best[state], INSERT, Turn(ROLES[to], ""))
    return best


def cheapest_edits(turns: Iterator[Turn]) -> Iterator[tuple[str, Turn | None, int]]:
    """The cheapest edits that repair a conversation: letter, resulting turn (none where
    one is deleted) and cost so far.  Of equally cheap ways the one whose letters sort first is taken."""
    root = Edit(None, "", None, 0, "")
    survivors = _with_inserts({START: root})
    for turn in turns:
        best: dict[int, Edit] = {}
        late = TRUNCATED_COST if turn.fault == "truncated" else 0
        for state, edit in survivors.items():
            _offer(best, state, edit, DELETE, None)
            if turn.fault not in ("blank", "duplicate"):
                to, states = FOLLOWS.get(turn.role[:1], (None, ()))
                if state in states:
                    _offer(best, to, edit, KEEP, turn, late)
                for to, role in ROLES.items():
                    if state in FOLLOWS[role[0]][1]:
                        _offer(best, to, edit, REROLE, turn._replace(role=role), late)
        _with_inserts(best)
        # What can follow a start or a system turn can follow an assistant's for at most
        # a deletion more, or for nothing more.  Survivors that cost more can't win.
        for state, margin in ((START, COST[DELETE]), (SYSTEM, 0)):
            if state in best and ASSISTANT in best and best[state].cost > best[ASSISTANT].cost + margin:
                best.pop(state).release()
        for edit in survivors.values():
            edit.release()
        survivors = best
        final = 0
        while len(root.after) == 1 and root.letters is None:
            root = root.after[0]
            root.before = None
            final += 1
            yield root.letter, root.turn, root.cost
        for edit in survivors.values():
            edit.letters = edit.letters[final:]

    edit, other = (survivors.get(s) for s in (START, ASSISTANT))
    if edit is None or (other and (other.cost < edit.cost or other.cost == edit.cost and other.letters < edit.letters)):
        edit = other
    last = []
    while edit is not root:
        last.append((edit.letter, edit.turn, edit.cost))
        edit = edit.before
    yield from reversed(last)


def _with_faults(rows: Iterator[tuple]) -> Iterator[Turn]:
    """Turns with their first fault.  Equal turns of one number are next to each other."""
    last = None
    for _, place, role, text, earlier, _ in rows:
        role, text = role or "", text or ""
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = None
        if not end:
            fault = "blank"
        elif earlier or (place, role, text) == last:
            fault = "duplicate"
        elif end not in ".!?":
            fault = "truncated"
        last = place, role, text
        yield Turn(role, text, fault)


def _summary(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    places: list[int] = []  # first, last and how many
    illegal = 0

    def counted() -> Iterator[tuple]:
        for row in rows:
            if row[1] != NO_NUMBER:
                if not places:
                    places[:] = [row[1], row[1], 1]
                elif row[1] != places[1]:
                    places[1:] = [row[1], places[2] + 1]
            yield row

    def watched() -> Iterator[Turn]:
        nonlocal illegal
        last = None
        for turn in _with_faults(counted()):
            if turn.fault:
                counts[turn.fault] += 1
            if last is not None and last + turn.role[:1] not in ("su", "ua", "au"):
                illegal += 1
            last = turn.role[:1]
            yield turn

    text, audit, cost, first = sha256(), [], 0, True
    for letter, turn, cost in cheapest_edits(watched()):
        audit.append(letter)
        if turn:
            text.update(f"{'' if first else chr(10)}{turn.role}:{turn.text}".encode())
            first = False
    gaps = places[1] - places[0] + 1 - places[2] if places else 0
    yield conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), text.hexdigest()


def _repaired(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    place = 0
    for letter, turn, _ in cheapest_edits(_with_faults(rows)):
        if turn:
            yield conv_id, place, turn.role, turn.text, letter
            place += 1


def _by_conversation(job: Callable[[int | None, Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, batch_rows: int = 1000):
    """Run ``job`` over each conversation as its rows stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done: list[tuple] = []
        for conv_id, turns in groupby(rows, itemgetter(0)):
            for result in job(conv_id, (row for row in turns if row[5])):
                done.append(result)
                if len(done) == batch_rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
                    done = []
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)

    return run


def _ordered_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, with whether an earlier turn has the same role and text."""
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_NUMBER)).alias("place"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumn("print", F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256))
    key = ["conv_id", "print"]
    repeated = rows.groupBy(*key).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    same = F.col("turns.conv_id").eqNullSafe(F.col("again.conv_id")) & (F.col("turns.print") == F.col("again.print"))
    rows = rows.alias("turns").join(repeated.alias("again"), same, "left")
    earlier = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    rows = rows.select("turns.conv_id", "place", "role", "text", earlier.alias("earlier"), F.lit(True).alias("is_turn"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.union(ids.select("conv_id", F.lit(NO_NUMBER), F.lit(""), F.lit(""), F.lit(False), F.lit(False)))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the
    ``edit`` that made the turn: K kept, R given another role, I inserted with an empty text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; odd rows are treated as
    ``repair_summary`` says.  A conversation of which nothing is left has no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    rows = _ordered_turns(turns, None)
    return rows.mapInArrow(_by_conversation(_repaired, schema), "conv_id long, place long, role string, text string, edit string")


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    Gives ``conv_id``, ``gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns (each counts for its first fault), ``illegal``
    changes of role, the ``cost`` of the cheapest repair, its edits as ``audit`` and
    ``repaired_sha256`` over the repaired turns.  Blank and duplicate turns are always deleted.

    Turns without a number come first, and turns with the same number go by role, then
    text.  A null role or text counts as empty, rows with a null ``conv_id`` are one
    conversation, and repeated rows are duplicates.  ``conversations`` may list ids to
    report on even if no turn is left; these get zeros, an empty audit and the hash of an
    empty text.  An empty table gives no rows.

    The hash needs a conversation's turns one after another, so one task reads all of a
    conversation, but holds only those turns whose repair is undecided.
    """
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(c, pa.int64()) for c in ["conv_id", *columns]] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
    ddl = ", ".join(f"{c} long" for c in ["conv_id", *columns]) + ", audit string, repaired_sha256 string"
    return _ordered_turns(turns, conversations).mapInArrow(_by_conversation(_summary, schema), ddl)
