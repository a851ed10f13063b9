"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Repair parses the turns with a weighted
grammar in Chomsky normal form.  Its symbols are pairs of speakers: ``(p, q)``
stands for turns that may follow ``p`` and end with ``q``, with the rules
``(p, q) -> (p, r) (r, q)``.  A cell of the parse holds, for each symbol, the
cheapest edits that turn a span of turns into it, as ``(cost, audit)``.  Single
turns are kept, given to another speaker or deleted, and a closure adds
inserted turns on both sides.  Longer spans join two shorter ones.

All splits of a span give the same cell, since a symbol says all that its
neighbours need to know.  Spans therefore double in length, and a
conversation of ``n`` turns takes ``n`` joins instead of the cube of ``n``.

One task reads a conversation as a stream of sorted rows.  It holds about a
hundred bytes for each turn; texts beyond a few megabytes wait in a temporary
file until the edits are known.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import ASCII_SPACES
from rentlake.session import ship_package

KEEP, REASSIGN, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs, and what it costs to keep a turn that was cut off.
COSTS = {KEEP: 0, REASSIGN: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3

#: Speakers before a turn: nobody, the system, the user, the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
            (ASSISTANT, "u"): USER}
_MAY_END = (NOBODY, ASSISTANT)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

_SPACES = ASCII_SPACES.decode()
#: Spans of up to this many turns are parsed once for all conversations.
_SHARED_SPAN = 8
_SPOOL_BYTES = 1 << 23
_BATCH_ROWS, _BATCH_CHARS = 1000, 1 << 22

#: The cheapest edits for each pair of speakers, or None where there are none.
Cell = tuple[tuple[int, str] | None, ...]


def _cell(found: list[tuple[int, int, tuple[int, str]]]) -> Cell:
    best: list[tuple[int, str] | None] = [None] * 16
    for before, after, edits in found:
        at = 4 * before + after
        if best[at] is None or edits < best[at]:
            best[at] = edits
    return tuple(best)


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _cell([(p, q, (a[0] + b[0], a[1] + b[1])) for p in range(4) for r in range(4) if (a := left[4 * p + r])
                  for q in range(4) if (b := right[4 * r + q])])


_join_short = lru_cache(maxsize=1 << 13)(join_cells)


@lru_cache(maxsize=1)
def _insertions() -> Cell:
    """Inserted turns alone: closed, so that any number of them may follow one another."""
    one = _cell([(p, p, (0, "")) for p in range(4)]
                + [(p, q, (COSTS[INSERT], INSERT)) for (p, _), q in _FOLLOWS.items() if q != SYSTEM])
    return join_cells(one, join_cells(one, one))


@lru_cache(maxsize=1 << 10)
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, by the first letter of its role and what is wrong with it."""
    found = [(p, p, (COSTS[DELETE], DELETE)) for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF_COST if fault == "truncated" else 0
        found += [(p, q, (COSTS[KEEP] + extra, KEEP)) for (p, letter), q in _FOLLOWS.items() if letter == initial]
        found += [(p, q, (COSTS[REASSIGN] + extra, REASSIGN)) for (p, _), q in _FOLLOWS.items() if q != SYSTEM]
    return join_cells(_insertions(), join_cells(_cell(found), _insertions()))


class Parse:
    """Cells of the turns so far, as spans whose lengths are falling powers of two."""

    def __init__(self) -> None:
        self._spans: list[tuple[int, Cell]] = []

    def add(self, initial: str, fault: str | None) -> None:
        self._spans.append((1, turn_cell(initial, fault)))
        while len(self._spans) > 1 and self._spans[-1][0] == self._spans[-2][0]:
            self._join_last()

    def _join_last(self) -> None:
        (size, right), (more, left) = self._spans.pop(), self._spans.pop()
        join = _join_short if size + more <= _SHARED_SPAN else join_cells
        self._spans.append((size + more, join(left, right)))

    def edits(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair; of several, the first in the order of their letters."""
        while len(self._spans) > 1:
            self._join_last()
        cell = self._spans[0][1] if self._spans else _insertions()
        return min(cell[4 * NOBODY + q] for q in _MAY_END if cell[4 * NOBODY + q])


def fault_of(text: str, seen: bool) -> str | None:
    """The first fault of a turn; ``seen`` says that its role and text came earlier."""
    shown = text.strip(_SPACES)
    if not shown:
        return "blank"
    if seen:
        return "duplicate"
    return None if shown[-1] in ".!?" else "truncated"


def _rows_by_batch(columns: dict[str, pa.DataType], rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, chars = [], 0
    schema = pa.schema(list(columns.items()))
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == _BATCH_ROWS or chars > _BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)],
                                             schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)],
                                         schema=schema)


def _values(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), _BATCH_ROWS):
            part = batch.slice(first, _BATCH_ROWS)
            yield from zip(*(part.column(n).to_pylist() for n in names), strict=True)


class _Conversation:
    """One conversation while its turns stream by."""

    def __init__(self, key: object):
        self.key, self._parse, self._seen = key, Parse(), set()
        self._texts = tempfile.SpooledTemporaryFile(max_size=_SPOOL_BYTES)
        self._count = 0

    def add(self, turn: object, role: str, text: str) -> None:
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = fault_of(text, mark in self._seen)
        self._seen.add(mark)
        self._parse.add(role[:1], fault)
        pickle.dump((turn, role, text, fault), self._texts)
        self._count += 1

    def repaired(self) -> Iterator[tuple]:
        _, audit = self._parse.edits()
        self._texts.seek(0)
        before = NOBODY
        for place, edit in enumerate(audit):
            turn, role, text, fault = (None, None, "", None) if edit == INSERT else pickle.load(self._texts)
            new = None
            if edit == KEEP:
                before, new = _FOLLOWS[before, role[:1]], role
            elif edit != DELETE:
                before = ASSISTANT if before == USER else USER
                new = _ROLES[before]
            yield self.key, place, turn, edit, fault, role, new, text
        self._texts.close()


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The turns of every conversation with the cheapest edits that make it sound.

    Returns a row for each turn and each inserted turn: ``key``, ``place`` (from
    0), ``turn``, ``edit`` (K keep, R give to another speaker, D delete, I insert),
    ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), ``old_role`` (null if
    inserted), ``role`` (null if deleted) and ``text``.  The rows of a
    conversation are neighbours and in order.

    Turns are taken by number, null first, and equal numbers by role and text.
    Turns with a null ``key`` are a conversation.  A null role or text is empty; a
    role without a known first letter has to change or go.  Repeated rows are
    duplicates, which are deleted.  Other columns are left out, whatever their
    names.  An empty table gives an empty one.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([
        T.StructField(key, rows.schema["key"].dataType), T.StructField("place", T.LongType()),
        T.StructField("turn", rows.schema["turn"].dataType), T.StructField("edit", T.StringType()),
        T.StructField("fault", T.StringType()), T.StructField("old_role", T.StringType()),
        T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field("key").type, pa.int64(), first.schema.field("turn").type, *[pa.string()] * 5]

        def repaired() -> Iterator[tuple]:
            now = None
            for value, number, speaker, said in _values(_chain(first, batches), ["key", "turn", "role", "text"]):
                if now is None or now.key != value:
                    if now is not None:
                        yield from now.repaired()
                    now = _Conversation(value)
                now.add(number, speaker, said)
            if now is not None:
                yield from now.repaired()

        yield from _rows_by_batch(dict(zip(schema.names, kinds, strict=True)), repaired())

    return (rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").mapInArrow(run, schema))


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


class _Summary:
    """Counts over one conversation's repaired turns."""

    def __init__(self, key: object):
        self.key, self._audit, self._digest = key, [], hashlib.sha256()
        self._numbers: list[int] = []  # smallest, largest and how many different ones
        self._faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self._cost = self._illegal = self._kept = 0
        self._last: str | None = None

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str | None,
            text: str) -> None:
        self._audit.append(edit)
        self._cost += COSTS[edit] + (CUT_OFF_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if turn is not None:
                if not self._numbers:
                    self._numbers = [turn, turn, 1]
                elif turn != self._numbers[1]:
                    self._numbers = [self._numbers[0], turn, self._numbers[2] + 1]
            if fault:
                self._faults[fault] += 1
            if self._last is not None:
                self._illegal += self._last + old_role[:1] not in ("su", "ua", "au")
            self._last = old_role[:1]
        if edit != DELETE:
            self._digest.update(("\n" * (self._kept > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self._kept += 1

    def row(self) -> tuple:
        gaps = self._numbers[1] - self._numbers[0] + 1 - self._numbers[2] if self._numbers else 0
        return (self.key, gaps, *self._faults.values(), self._illegal, self._cost, "".join(self._audit),
                self._digest.hexdigest())


def summarise(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation that :func:`repair` returned, taken straight from it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    count faults, ``illegal`` neighbouring turns whose speakers may not follow each
    other; ``cost`` and ``audit`` are those of the edits; ``repaired_sha256`` is the
    digest of the repaired turns as lines of ``role:text``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([repaired.schema[key], *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field(key).type, *[pa.int64()] * len(counts), pa.string(), pa.string()]

        def rows() -> Iterator[tuple]:
            now = None
            names = [key, "place", "turn", "edit", "fault", "old_role", "role", "text"]
            for value, place, *turn in _values(_chain(first, batches), names):
                if place == 0:
                    if now is not None:
                        yield now.row()
                    now = _Summary(value)
                now.add(*turn)
            if now is not None:
                yield now.row()

        yield from _rows_by_batch(dict(zip(schema.names, kinds, strict=True)), rows())

    return repaired.mapInArrow(run, schema)
