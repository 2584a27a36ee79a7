"""Give broken conversations a proper turn order again, at the least cost, and log every edit.

A conversation may open with a system turn; after that user and assistant turns take
turns, and the assistant has the last word.  Each turn is kept (K), given to the user or
the assistant (R) or deleted (D), and empty turns can be inserted (I) anywhere.

The cheapest way to each possible state is carried from turn to turn.  Ways share their
beginnings: each is a chain of edits linked to the one before it, with links that jump 2, 4,
8, ... edits back and a rolling hash of all letters so far.  Equally dear ways are compared
at their first different letter, which the jumps find by hash.  Edits that all remaining ways
share are final: they are written out and forgotten, so that long conversations fit in memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COST = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Keeping a turn that breaks off in mid-sentence costs this much more.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
#: State after a turn with a role of this initial, by the state before; other turns cannot stand there.
FOLLOWS = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}
#: Pairs of initials that may stand next to each other.
LEGAL_PAIRS = {"su", "ua", "au"}
#: Two insertions and one deletion less one keep: no state is worth more than another by more than this.
REACH = 5
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1
#: Turns held back before final edits are looked for.
HOLD = 256

LOG_SCHEMA = "conv_id long, step long, edit string, turn long, fault string, given_role string, role string, text string"
SUMMARY_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """One edit and, through its links, all edits before it."""

    __slots__ = ("letter", "state", "cost", "length", "print", "up")

    def __init__(self, before: Edit | None, letter: str, state: str, cost: int):
        self.letter, self.state, self.cost = letter, state, cost
        self.length = before.length + 1 if before else 0
        self.print = (before.print * HASH_BASE + ord(letter)) % HASH_MODULUS if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])


def chain(edit: Edit) -> list[Edit]:
    """All edits up to this one, the oldest first."""
    out = []
    while edit.up:
        out.append(edit)
        edit = edit.up[0]
    return out[::-1]


def first_edits(edit: Edit, length: int) -> Edit:
    """The edit after which the chain is ``length`` long."""
    while edit.length > length:
        edit = edit.up[(edit.length - length).bit_length() - 1]
    return edit


def comes_first(x: Edit, y: Edit) -> bool:
    """Whether the letters up to ``x`` stand before those up to ``y`` in ASCII order."""
    length = min(x.length, y.length)
    a, b = first_edits(x, length), first_edits(y, length)
    if a is b:
        return x.length < y.length
    if a.print != b.print:
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].print != b.up[k].print:
                a, b = a.up[k], b.up[k]
        # Equal letters are always one shared chain, so this holds unless two hashes collided.
        if a.up[0] is b.up[0]:
            return a.letter < b.letter
    return [e.letter for e in chain(x)] < [e.letter for e in chain(y)]


def offer(ways: dict[str, Edit], before: Edit, letter: str, state: str, extra: int = 0) -> None:
    """Take this edit as the way to ``state`` if it is cheaper, or as cheap and first in order."""
    cost, now = before.cost + COST[letter] + extra, ways.get(state)
    if now is None or cost <= now.cost:
        new = Edit(before, letter, state, cost)
        if now is None or cost < now.cost or comes_first(new, now):
            ways[state] = new


def with_insertions(ways: dict[str, Edit]) -> dict[str, Edit]:
    for state in ("", "s", "a"):
        if state in ways:
            offer(ways, ways[state], "I", "u")
    if "u" in ways:
        offer(ways, ways["u"], "I", "a")
    return ways


def after_turn(ways: dict[str, Edit], turn: Turn) -> dict[str, Edit]:
    """The best way to each state once the turn is dealt with."""
    out: dict[str, Edit] = {}
    extra = TRUNCATED_COST if turn.fault == "truncated" else 0
    for state, way in ways.items():
        offer(out, way, "D", state)
        if turn.fault not in ("blank", "duplicate"):
            for letter, initial in (("K", turn.role[:1]), ("R", "u"), ("R", "a")):
                if state in FOLLOWS.get(initial, {}):
                    offer(out, way, letter, FOLLOWS[initial][state], extra)
    least = min(way.cost for way in with_insertions(out).values())
    return {state: way for state, way in out.items() if way.cost <= least + REACH}


def settle(ways: dict[str, Edit]) -> tuple[list[Edit], dict[str, Edit]]:
    """(edits that all ways share, the ways without them)."""
    chains = {state: chain(way) for state, way in ways.items()}
    shared = 0
    for edits in zip(*chains.values()):
        if any(e is not edits[0] for e in edits):
            break
        shared += 1
    final = next(iter(chains.values()))[:shared]
    start = Edit(None, "", "", 0)
    again: dict[int, Edit] = {}
    for state, edits in chains.items():
        ways[state] = start
        for e in edits[shared:]:
            ways[state] = again.setdefault(id(e), Edit(ways[state], e.letter, e.state, e.cost))
        if not edits[shared:]:
            start.state, start.cost = state, edits[-1].cost if edits else 0
    return final, ways


def edit_log(turns: Iterable[Turn]) -> Iterator[tuple]:
    """(edit, turn, fault, role as given, role, text) in order for the turns of one conversation."""
    ways = with_insertions({"": Edit(None, "", "", 0)})
    held: deque[Turn] = deque()
    look_at = HOLD

    def written(edits: list[Edit]) -> Iterator[tuple]:
        for e in edits:
            if e.letter == "I":
                yield "I", None, None, None, ROLES[e.state], ""
            else:
                t = held.popleft()
                yield e.letter, t.turn, t.fault, t.role, ROLES[e.state] if e.letter == "R" else t.role, t.text

    for turn in turns:
        held.append(turn)
        ways = after_turn(ways, turn)
        if len(held) >= look_at:
            final, ways = settle(ways)
            yield from written(final)
            look_at = max(HOLD, 2 * len(held))
    ends = [ways[state] for state in ("", "a") if state in ways]
    best = ends[0]
    for end in ends[1:]:
        if end.cost < best.cost or end.cost == best.cost and comes_first(end, best):
            best = end
    yield from written(chain(best))


def batches_of(rows: Iterator[tuple], schema: pa.Schema, max_rows: int = 5_000, max_chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; the last field counts as the long one."""
    waiting, chars = [], 0
    for row in rows:
        waiting.append(row)
        chars += len(row[-1] or "")
        if len(waiting) >= max_rows or chars >= max_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, chars = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def rows_of(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def repair(turns: DataFrame) -> DataFrame:
    """The log of edits: one row per edit, from which ``edit <> 'D'`` leaves the repaired conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are taken
    by number, those without one first, equal numbers by role and text.  A missing role or
    text counts as one space, missing conversation ids as one conversation.  A turn is
    ``blank`` without a visible character, a ``duplicate`` if its role and text stood earlier
    in the conversation, and ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``; the first that holds counts.
    Blank and duplicate turns are always deleted.

    Each conversation lies in one partition, its edits in order.  One task reads a
    conversation from beginning to end but holds only the turns still in doubt.
    """
    space = F.lit(" ")
    given = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("earlier"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    ordered = (given.withColumn("earlier", earlier).withColumn("fault", fault)
               .sortWithinPartitions("conv_id", "turn", "role", "text", "earlier").select("conv_id", "turn", "role", "text", "fault"))
    schema = arrow_schema(LOG_SCHEMA)

    def log(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows_of(batches, ["conv_id", "turn", "role", "text", "fault"]), key=itemgetter(0))
        yield from batches_of(((conv, step, *entry) for conv, own in conversations
                               for step, entry in enumerate(edit_log(Turn(*row[1:]) for row in own), 1)), schema)

    return ordered.mapInArrow(log, LOG_SCHEMA)


def summary(entries: list | Iterator[tuple]) -> tuple:
    """Counts, cost, letters and digest of one conversation's log."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    letters, digest = [], hashlib.sha256()
    first = last = before = None
    distinct = illegal = cost = written = 0
    for step, edit, turn, fault, given_role, role, text in entries:
        if step != len(letters) + 1:
            raise ValueError("the edits of a conversation must stand together, in order")
        letters.append(edit)
        cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + given_role[:1] not in LEGAL_PAIRS
            before = given_role[:1]
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
        if edit != "D":
            digest.update((f"\n{role}:{text}" if written else f"{role}:{text}").encode("utf-8", "surrogatepass"))
            written += 1
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def summaries(log: DataFrame) -> DataFrame:
    """One row per conversation of an edit log that lies as ``repair`` leaves it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow
    each other, both before the repair; ``audit`` holds the letters of all edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    schema = arrow_schema(SUMMARY_SCHEMA)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["conv_id", "step", "edit", "turn", "fault", "given_role", "role", "text"]
        conversations = groupby(rows_of(batches, columns), key=itemgetter(0))
        yield from batches_of(((conv, *summary(row[1:] for row in own)) for conv, own in conversations), schema)

    return log.mapInArrow(summed, SUMMARY_SCHEMA)
