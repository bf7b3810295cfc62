"""Repair of the turn structure of conversations at the least cost.

A conversation should open with at most one system turn and then alternate between user and
assistant, ending with the assistant. Each turn is written as one letter for its role and
fault, so a conversation becomes a short string and most strings occur many times. From the
end backwards, equal endings of these strings share the nodes of one automaton; the
cheapest edits from a node on are worked out once, for each state of the grammar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givenstats.scratch import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Letters of turns: the role's initial, in upper case if the text is cut short; other roles; turns that must go.
OTHER, UNWANTED = "o", "x"

#: States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that comes next in a state, if it is not the system's.
ONWARDS = (USER, USER, ASSISTANT, USER)
KEPT = {("s", START): SYSTEM} | {("ua"[ONWARDS[state] - USER], state): ONWARDS[state] for state in range(4)}


@dataclass(frozen=True, slots=True)
class Node:
    """One ending of conversations: for each grammar state the least cost, the edits up to the node's turn, and the state after it."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]
    states: tuple[int, ...]


def _node(ways: list[tuple[int, str, int]]) -> Node:
    """The node whose turn can be treated as ``ways`` say, with turns inserted before it where that is cheaper."""
    best = list(ways)
    # From the user state on, one insertion leads back to it; so two rounds settle all states.
    for _ in range(2):
        best = [min(ways[s], (best[ONWARDS[s]][0] + INSERT_COST, INSERT + best[ONWARDS[s]][1], best[ONWARDS[s]][2])) for s in range(4)]
    return Node(*zip(*best))


_NEVER = 1 << 60
#: The end of every conversation: nothing may be missing.
END = _node([(0, "", START), (_NEVER, "", SYSTEM), (_NEVER, "", USER), (0, "", ASSISTANT)])


def before(letter: str, after: Node) -> Node:
    """The node of an ending that starts with the turn ``letter`` and goes on as ``after``."""
    ways, cut = [], TRUNCATED_COST * letter.isupper()
    for state in range(4):
        options = [(after.costs[state] + DELETE_COST, DELETE, state)]
        if letter != UNWANTED:
            onwards = ONWARDS[state]
            options.append((after.costs[onwards] + REROLE_COST + cut, REROLE, onwards))
            if (kept := KEPT.get((letter.lower(), state))) is not None:
                options.append((after.costs[kept] + cut, KEEP, kept))
        # Different ways start with different letters, so the first letter settles ties of whole audits.
        ways.append(min(options))
    return _node(ways)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each string of turns, given backwards and in order, so that equal endings follow each other."""
    path, last = [END], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch["backwards"].to_pylist():
            shared = len(commonprefix([last, backwards]))
            del path[shared + 1 :]
            for letter in backwards[shared:]:
                path.append(before(letter, path[-1]))
            last, state, edits = backwards, START, []
            for node in reversed(path):
                edits.append(node.edits[state])
                state = node.states[state]
            costs.append(path[-1].costs[START])
            audits.append("".join(edits))
        yield pa.record_batch({"backwards": batch["backwards"], "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string())})


def _faults() -> tuple[Column, Column]:
    """Whether a text is blank, and whether its last visible character ends no sentence."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return blank, ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with how ``often`` they occur and their first fault, if any: 'blank', 'duplicate' or 'truncated'.

    Further occurrences of a turn are duplicates.
    """
    filled = conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    turns = filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("often"))
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    blank, truncated = _faults()
    fault = F.when(blank, "blank").when(said_before, "duplicate").when(truncated, "truncated")
    return turns.withColumn("fault", fault)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in tasks, turn by turn. Tasks read them as a stream, so a long one takes no more memory."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


class _Structure:
    """What one conversation's turns amount to, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.letters, self.last = conv_id, [], None
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn: int | None, role: str, often: int, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += (self.last is not None and self.last + initial not in ("su", "ua", "au")) + (often - 1)
        self.last = initial
        again = "blank" if fault == "blank" else "duplicate"
        self.faults[again] += often - 1
        if fault:
            self.faults[fault] += 1
        letter = initial if initial in ("s", "u", "a") else OTHER
        letter = {None: letter, "truncated": letter.upper()}.get(fault, UNWANTED)
        self.letters.append(letter + UNWANTED * (often - 1))

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "backwards": "".join(self.letters)[::-1]}


_STRUCTURES = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal")] + [("backwards", pa.string())])


def _structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        rows = []
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "often", "fault"))):
            if current is None or current.conv_id != conv_id:
                rows += [current.row()] if current else []
                current = _Structure(conv_id)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(rows, _STRUCTURES)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], _STRUCTURES)


class _Repair:
    """The repaired turns of one conversation, made by following its audit."""

    def __init__(self, conv_id: int, audit: str):
        self.conv_id, self.audit, self.next, self.state = conv_id, audit, 0, START
        self.end = len(audit.rstrip(INSERT))

    @property
    def at_end(self) -> bool:
        """Whether only insertions are left; those before a turn are made with that turn."""
        return self.next == self.end

    def insertions(self) -> Iterator[tuple[str, str]]:
        """Turns inserted at this point."""
        while self.audit[self.next : self.next + 1] == INSERT:
            self.next, self.state = self.next + 1, ONWARDS[self.state]
            yield "user" if self.state == USER else "assistant", ""

    def turns(self, role: str, text: str, often: int) -> Iterator[tuple[str, str]]:
        """What takes the place of a turn, turns inserted before it included."""
        for _ in range(often):
            yield from self.insertions()
            edit = self.audit[self.next]
            self.next += 1
            if edit == KEEP:
                self.state = KEPT[role[0], self.state]
                yield role, text
            elif edit == REROLE:
                self.state = ONWARDS[self.state]
                yield "user" if self.state == USER else "assistant", text

_TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of conversations whose first row holds their audit."""
    current, place = None, 0
    for batch in batches:
        rows = []

        def put(turns: Iterator[tuple[str, str]]) -> None:
            nonlocal place
            for role, text in turns:
                place += 1
                rows.append((current.conv_id, place, role, text))

        for conv_id, audit, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text", "often"))):
            if audit is None:
                put(current.turns(*turn))
            else:
                current, place = _Repair(conv_id, audit), 0
            if current.at_end:
                put(current.insertions())
        columns = zip(*rows) if rows else [[]] * len(_TURNS)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TURNS.types)], schema=_TURNS)


@dataclass(frozen=True)
class Repair:
    """``conversations``: one row per conversation. ``turns``: ``conv_id``, ``place``, ``role`` and ``text`` of what is left.

    A task holds whole conversations in ``turns``, in order.
    """

    conversations: DataFrame
    turns: DataFrame


def repair(conversations: DataFrame) -> Repair:
    """Mend the turns of ``conv_id``, ``turn``, ``role`` and ``text`` with the cheapest edits.

    Each conversation gets its ``gaps`` in turn numbers, the number of turns whose first fault is that
    they are ``blank``, ``duplicate`` or ``truncated``, the number of ``illegal`` neighbours, the least
    ``cost`` and its ``audit``: one letter per edit, K to keep a turn, R to give it the other role, D to
    delete it and I to insert an empty one. Blank and duplicate turns are always deleted. Of audits
    that cost the same, the first in the alphabet is taken.

    Turns follow their number, null first, then role and text. A null role or text is read as a space.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = staged(marked_turns(conversations), "marked-turns")
    structures = staged(_in_order(turns).select("conv_id", "turn", "role", "often", "fault").mapInArrow(_structures, _ddl(_STRUCTURES)), "structures")
    endings = structures.select("backwards").distinct().repartitionByRange("backwards").sortWithinPartitions("backwards")
    audits = staged(endings.mapInArrow(_audits, "backwards string, cost bigint, audit string"), "audits")
    whole = staged(structures.join(audits, "backwards").drop("backwards"), "audited-conversations")
    first = whole.select("conv_id", "audit")
    rows = first.unionByName(turns.select("conv_id", "turn", "role", "text", "often"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), "turn", "role", "text")
    return Repair(whole, rows.mapInArrow(_repairs, _ddl(_TURNS)))


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'bigint' if field.type == pa.int64() else 'string'}" for field in schema)


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its turns, written as ``role:text`` and joined by line ends, for ``turns`` of a repair.

    Texts are digested as they pass, so a conversation of any length takes no more memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id == current:
                    sha.update(b"\n")
                else:
                    done += [(current, sha.hexdigest())] if sha else []
                    current, sha = conv_id, hashlib.sha256()
                sha.update(f"{role}:{text}".encode())
            yield _digests(done)
        yield _digests([(current, sha.hexdigest())] if sha else [])

    return turns.mapInArrow(digest, "conv_id bigint, sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch({"conv_id": pa.array([r[0] for r in rows], pa.int64()), "sha256": pa.array([r[1] for r in rows], pa.string())})
