"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation is an optional system turn followed by user and assistant turns in
alternation. The cheapest edits that lead there are found by dynamic programming over the rows of
a conversation, last row first: Spark deals rows out by conversation and sorts them, and one task
carries the costs from row to row, and from one Arrow batch to the next. Each row leaves one byte,
the best edit in each of four states; rows and bytes wait in a file once they outgrow a fixed
amount of memory, so a conversation may be larger than a worker. At the first row the
choices are read back in order and give the repaired turns.

Edits have a letter and a cost: keep a row (K, 0), give it the role user or assistant (R, 3),
delete it (D, 4; blank and repeated rows have to go), insert an empty turn (I, 3). A cut-off row
that stays costs 3 more. Of equally cheap repairs, the one whose letters sort first is taken.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
HELD_BYTES = 16 << 20  # of one conversation's rows in memory; more go to a file
FAR = 1 << 60

START, SYSTEM, USER, ASSISTANT = range(4)  # states: the role of the last turn
_NEXT = (USER, USER, ASSISTANT, USER)  # state after a new or renamed turn
_ROLE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {"su", "ua", "au"}
_LETTERS = "DIKR"

BLANK, REPEATED, CUT = "blank", "duplicate", "truncated"

TURN_COLUMNS = "conv_id long, place long, edit string, role string, text string"
REPORT_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string")


def fault(text: str, repeated: str) -> Column:
    """First fault of a row, or NULL: nothing but white space, the same role and text as an
    earlier row, or no closing mark at the end."""
    shown = F.right(F.rtrim(F.col(text), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(shown == "", BLANK).when(F.col(repeated), REPEATED).when(~shown.isin(".", "!", "?"), CUT)


class _Tape:
    """Records written one after another and read back last first, in memory or in a file."""

    def __init__(self):
        self.file = tempfile.SpooledTemporaryFile(max_size=HELD_BYTES)

    def add(self, record: tuple) -> None:
        data = pickle.dumps(record)
        self.file.write(data + len(data).to_bytes(8, "little"))

    def backwards(self) -> Iterator[tuple]:
        end = self.file.tell()
        while end:
            self.file.seek(end - 8)
            size = int.from_bytes(self.file.read(8), "little")
            end -= size + 8
            self.file.seek(end)
            yield pickle.loads(self.file.read(size))


def _with_inserts(costs: list[int]) -> tuple[list[int], list[bool]]:
    """Costs when turns may be inserted first, and in which states that is as cheap."""
    best = list(costs)
    for _ in range(3):
        best = [min(c, best[_NEXT[s]] + INSERT) for s, c in enumerate(best)]
    return best, [best[s] == best[_NEXT[s]] + INSERT for s in range(4)]


class _Conversation:
    """Costs and choices of one conversation, fed with its rows from the last to the first."""

    def __init__(self, conv_id):
        self.conv_id, self.tape = conv_id, _Tape()
        self.counts = {BLANK: 0, REPEATED: 0, CUT: 0}
        self.turns, self.highest, self.lowest, self.illegal, self.following = 0, None, None, 0, None
        # Complete before any turn and after an assistant's; otherwise turns have to be added.
        self.costs, self.inserts_at_end = _with_inserts([0, FAR, FAR, 0])

    def add(self, turn, role: str, text: str, found: str | None) -> None:
        if found:
            self.counts[found] += 1
        if turn is not None and turn != self.lowest:
            self.turns, self.lowest = self.turns + 1, turn
            self.highest = turn if self.highest is None else self.highest
        initial = role[:1]
        self.illegal += self.following is not None and initial + self.following not in _LEGAL
        self.following = initial
        after, extra = self.costs, CUT_OFF if found == CUT else 0
        own = _STATE.get(initial, START)
        options = []
        for state in range(4):
            delete = after[state] + DELETE
            keep = rename = FAR
            if found not in (BLANK, REPEATED):
                rename = after[_NEXT[state]] + REROLE + extra
                if own and (own == _NEXT[state] or own == SYSTEM and state == START):
                    keep = after[own] + extra
            options.append((delete, keep, rename))
        self.costs, inserts = _with_inserts([min(o) for o in options])
        choice = 0
        for state, (delete, keep, rename) in enumerate(options):
            best = self.costs[state]
            letter = 0 if delete == best else 1 if inserts[state] else 2 if keep == best else 3
            choice |= letter << 2 * state
        self.tape.add((choice, role, text))

    def edits(self) -> Iterator[tuple[str, str, str]]:
        """(letter, role, text) of the repair in order; deleted rows keep their role and text."""
        state = START
        for choice, role, text in self.tape.backwards():
            while (letter := _LETTERS[choice >> 2 * state & 3]) == "I":
                state = _NEXT[state]
                yield letter, _ROLE[state], ""
            if letter == "K":
                state = _STATE[role[:1]]
            elif letter == "R":
                state = _NEXT[state]
                role = _ROLE[state]
            yield letter, role, text
        while self.inserts_at_end[state] and state not in (START, ASSISTANT):
            state = _NEXT[state]
            yield "I", _ROLE[state], ""

    def report(self) -> tuple:
        audit, digest, first = bytearray(), hashlib.sha256(), True
        for letter, role, text in self.edits():
            audit += letter.encode()
            if letter != "D":
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode("utf-8", "replace"))
                first = False
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, self.costs[START], audit.decode(), digest.hexdigest())


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Conversations of rows sorted by conversation and falling turn, each when it is complete."""
    current = None
    for frame in frames:
        turns = [None if pd.isna(t) else int(t) for t in frame["turn"]]
        for conv_id, turn, role, text, found in zip(frame["conv_id"], turns, frame["role"], frame["text"], frame["fault"]):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id)
            current.add(turn, role, text, found)
    if current is not None:
        yield current


def _sorted_rows(turns: DataFrame) -> DataFrame:
    """Rows with their faults, dealt out by conversation and sorted from the last to the first.
    One shuffle serves the search for repeated rows and the repair."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("repeated", F.col("copy") > 1)
    rows = rows.withColumn("fault", fault("text", "repeated"))
    order = ["conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    return rows.sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): every conversation's edits in order, from 0.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are taken by
    turn, NULL turns first, rows of one turn by role, then text. A NULL role or text counts as
    empty, and rows with a NULL conv_id are one conversation. A role counts by its first letter.
    Deleted rows are listed with the edit D; the others are the repaired conversation.
    """

    def emit(frames):
        for conversation in _conversations(frames):
            rows = []
            for place, (letter, role, text) in enumerate(conversation.edits()):
                rows.append((conversation.conv_id, place, letter, role, text))
                if len(rows) == 4096:
                    yield pd.DataFrame(rows, columns=["conv_id", "place", "edit", "role", "text"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["conv_id", "place", "edit", "role", "text"])

    return _sorted_rows(turns).mapInPandas(emit, TURN_COLUMNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: turn numbers missing between its lowest and
    highest (``gaps``), rows by first fault, neighbouring roles that may not follow each other
    (``illegal``), the cost and letters of the cheapest repair, and the SHA-256 of the repaired
    ``role:text`` lines. Rows are read as by :func:`repaired_turns`."""
    names = [c.split()[0] for c in REPORT_COLUMNS.split(", ")]

    def emit(frames):
        rows = []
        for conversation in _conversations(frames):
            rows.append(conversation.report())
            if len(rows) == 4096:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    return _sorted_rows(turns).mapInPandas(emit, REPORT_COLUMNS)


def no_turns_left(conv_ids: DataFrame) -> DataFrame:
    """The report of conversations without any row."""
    zeros = [F.lit(0).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return conv_ids.select("conv_id", *zeros, F.lit("").alias("audit"), F.lit(hashlib.sha256().hexdigest()).alias("repaired_sha256"))
