"""Repair the structure of conversations at the least cost.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing.  Turns may be kept, given another role, deleted or
inserted without text; blank and repeated turns have to go.

The cheapest edits are found as in Viterbi decoding: each turn extends the best
edits for every state the conversation can be in.  These survivors are leaves
of a tree of back pointers with reference counts.  Once all of them descend from
one node, the edits up to there can't change any more and are passed on.  So a
conversation streams through a task, however long it is, and memory holds only
the edits that are still open.  Equally cheap survivors are told apart by
comparing all their open edits.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the function below so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = (START, ASSISTANT)
NEXT_ROLE = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: At most so much more do the edits to come cost from the first state than from the second.
DETOUR = {(ASSISTANT, START): DELETE, (USER, START): INSERT + DELETE, (SYSTEM, START): 2 * INSERT,
          (START, SYSTEM): 0, (ASSISTANT, SYSTEM): 0, (USER, SYSTEM): INSERT,
          (START, USER): INSERT, (SYSTEM, USER): INSERT, (ASSISTANT, USER): INSERT,
          (START, ASSISTANT): 0, (SYSTEM, ASSISTANT): 2 * INSERT, (USER, ASSISTANT): INSERT}

REPORT = T.StructType([T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [T.StructField(c, T.StringType()) for c in ("audit", "sha256")])


class Edit:
    """A node of the tree: one edit, the one before it, and how many edits and survivors build on it."""

    __slots__ = ("before", "letter", "turn", "depth", "uses")

    def __init__(self, before: Edit | None, letter: str, turn: tuple[str, str] | None):
        self.before, self.letter, self.turn, self.uses = before, letter, turn, 1
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1

    def release(self) -> None:
        """One use less; edits without any are no use to those before them."""
        edit = self
        edit.uses -= 1
        while edit.uses == 0 and edit.before:
            edit = edit.before
            edit.uses -= 1

    def precedes(self, other: Edit) -> bool:
        """Whether the letters up to here sort before those up to ``other``, from where the two part."""
        a, b, mine, others = self, other, [], []
        while a is not b:
            if a.depth >= b.depth:
                mine.append(a.letter)
                a = a.before
            else:
                others.append(b.letter)
                b = b.before
        return mine[::-1] < others[::-1]


class Repair:
    """The cheapest repair of one conversation, passed on edit by edit to ``emit(letter, turn)``."""

    def __init__(self, emit: Callable[[str, tuple[str, str] | None], None]):
        self.emit, self.root = emit, Edit(None, "", None)
        self.best: dict[int, tuple[int, Edit]] = {}
        self._move({START: (0, self.root)})

    def add(self, role: str, text: str, fault: str | None) -> None:
        found: dict[int, tuple[int, Edit]] = {}
        more = TRUNCATED if fault == "truncated" else 0
        for state, (cost, edit) in self.best.items():
            self._offer(found, state, cost + DELETE, edit, "D", None)
            if fault not in ("blank", "duplicate"):
                kept = KEPT.get((state, role[:1]))
                if kept is not None:
                    self._offer(found, kept, cost + more, edit, "K", (role, text))
                after, other = NEXT_ROLE[state]
                self._offer(found, after, cost + REROLE + more, edit, "R", (other, text))
        self._move(found)

    def end(self) -> int:
        """Pass on what is left, and return the cost of all edits."""
        whole = {state: self.best[state] for state in WHOLE if state in self.best}
        cost = min(cost for cost, _ in whole.values())
        chosen = None
        for other, edit in whole.values():
            if other == cost and (chosen is None or edit.precedes(chosen)):
                chosen = edit
        path = []
        while chosen is not self.root:
            path.append(chosen)
            chosen = chosen.before
        for edit in reversed(path):
            self.emit(edit.letter, edit.turn)
        return cost

    def _offer(self, found: dict, state: int, cost: int, before: Edit, letter: str, turn) -> bool:
        """Take an edit if it is the best way into ``state`` so far."""
        rival = found.get(state)
        if rival and rival[0] < cost:
            return False
        edit = Edit(before, letter, turn)
        if rival and rival[0] == cost and not edit.precedes(rival[1]):
            edit.release()
            return False
        found[state] = cost, edit
        if rival:
            rival[1].release()
        return True

    def _move(self, found: dict[int, tuple[int, Edit]]) -> None:
        """Try insertions, drop hopeless states, and pass on the edits that all others share."""
        changed = True
        while changed:
            changed = False
            for state in list(found):
                cost, edit = found[state]
                after, role = NEXT_ROLE[state]
                changed |= self._offer(found, after, cost + INSERT, edit, "I", (role, ""))
        for state in list(found):
            if any(found[other][0] + DETOUR[other, state] < found[state][0] for other in found if other != state):
                found.pop(state)[1].release()
        for _, edit in self.best.values():
            edit.release()
        self.best = found

        if self.root.uses == 1:
            path, edit = [], next(iter(found.values()))[1]
            while edit is not self.root:
                path.append(edit)
                edit = edit.before
            while path and self.root.uses == 1:
                self.root = path.pop()
                self.root.before = None
                self.emit(self.root.letter, self.root.turn)


class Conversation:
    """Counts the faults of one conversation, repairs it and reports on it."""

    def __init__(self, conv_id):
        self.conv_id, self.rows, self.audit, self.digest = conv_id, [], [], hashlib.sha256()
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.turn, self.role, self.written, self.place = None, None, False, 0
        self.repair = Repair(self._emit)

    def _emit(self, letter: str, turn: tuple[str, str] | None) -> None:
        self.audit.append(letter)
        if turn:
            self.digest.update(("\n" * self.written + f"{turn[0]}:{turn[1]}").encode())
            self.written = True
        self.rows.append((self.conv_id, self.place, letter, *(turn or (None, None)), None))
        self.place += 1

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None:
            if self.turn is not None and turn > self.turn + 1:
                self.counts["gaps"] += turn - self.turn - 1
            self.turn = turn
        self.role = role
        self.repair.add(role, text, fault)

    def end(self) -> None:
        cost = self.repair.end()
        report = self.counts | {"cost": cost, "audit": "".join(self.audit), "sha256": self.digest.hexdigest()}
        self.rows.append((self.conv_id, None, None, None, None, report))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, place, edit, role, text and report: every edit in order, and a last row with the report.

    ``edit`` is K for a kept turn, R for one with another role, D for a deleted
    and I for an inserted one; role and text are those of the repaired turn.  Of
    equally cheap repairs, the one whose edits come first in the alphabet is
    taken.  ``report`` is null but in the last row, which has no place.  It counts
    missing turn numbers, faults and neighbours with the wrong roles, and holds
    the cost, all edits, and the digest of the repaired conversation.

    A turn's fault is the first that applies: ``blank``; ``duplicate``, with role
    and text of an earlier turn; ``truncated``, not ending in a full stop,
    exclamation or question mark.  Turns without a number come first; those with
    the same one are ordered by role and text.  A null role or text counts as a
    blank, a null conv_id as a conversation.  Other columns are ignored.  One
    task reads a conversation from start to end and never holds it whole.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    counted = turns.repartition("conv_id").withColumn("times", F.row_number().over(same))
    end = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(end == "", "blank").when(F.col("times") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = counted.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "times").drop("times")
    schema = T.StructType([turns.schema["conv_id"]]).add("place", "long").add("edit", "string").add("role", "string").add(
        "text", "string").add("report", REPORT)
    return ordered.mapInArrow(_repairer(schema), schema)


def _repairer(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            ready = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        current.end()
                        ready += current.rows
                    current = Conversation(conv_id)
                current.add(*turn)
            if current:
                ready += current.rows
                current.rows = []
            yield table(ready)
        if current:
            current.end()
            yield table(current.rows)

    return repair
