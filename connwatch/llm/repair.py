"""Repair of damaged conversations by a dynamic program with square-root checkpoints.

A conversation is sound if it begins with a system turn or none and then
alternates between user and assistant, ending with the assistant.  The cheapest
edits that lead there depend on what follows, so costs are worked out from the
last turn back, for each of the few states that a conversation can be in.  Of
these cost vectors only about the square root of their number is stored.  Walking
forward, the turns between two stored vectors get theirs back, and each step takes
the first edit by name that keeps to the lowest cost.

Conversations stream through the tasks turn by turn, first backward without their
texts, then forward, so that one of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from connwatch.llm.rows import schema_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn costs that stays although its text breaks off.
LEFT_TRUNCATED = 1

#: The states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
#: The state that a role, by its first letter, leads to, and the role that may always follow.
FOLLOWS = ({"s": OPENED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
NEXT = (("user", ASKED), ("user", ASKED), ("assistant", ANSWERED), ("user", ASKED))
#: What is left to pay behind the last turn.
COMPLETE = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

Costs = tuple[int, ...]

EDIT = "conv_id long, step long, edit string, cost long, turn long, old_role string, fault string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def edits(state: int, initial: str, fault: str | None, after: Costs) -> Iterator[tuple[int, str, int]]:
    """What can be done with a turn in a state: total cost, edit and next state, by name of the edit.

    ``after`` has the costs from behind the turn.
    """
    yield COSTS[DELETE] + after[state], DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    left = LEFT_TRUNCATED if fault else 0
    if (to := FOLLOWS[state].get(initial)) is not None:
        yield COSTS[KEEP] + left + after[to], KEEP, to
    to = NEXT[state][1]
    yield COSTS[REROLE] + left + after[to], REROLE, to


def costs_before(initial: str, fault: str | None, after: Costs) -> Costs:
    """The lowest cost from before a turn to the end, for each state."""
    own = [min(edits(state, initial, fault, after))[0] for state in range(4)]
    for _ in range(2):  # no more than two insertions in a row can pay
        own = [min(cost, COSTS[INSERT] + own[to]) for cost, (_, to) in zip(own, NEXT)]
    return tuple(own)


class Checkpoints:
    """Cost vectors at evenly spaced places, counted from the end; every other one goes when they are too many."""

    def __init__(self) -> None:
        self.costs: Costs = COMPLETE
        self.stored: list[Costs] = [COMPLETE]
        self.turns, self.spacing = 0, 1

    def add(self, initial: str, fault: str | None) -> None:
        """Take the turn before those taken so far."""
        self.costs = costs_before(initial, fault, self.costs)
        self.turns += 1
        if self.turns % self.spacing == 0:
            self.stored.append(self.costs)
            if len(self.stored) > 2 * self.spacing + 2:
                del self.stored[1::2]
                self.spacing *= 2


def repaired(backward: Iterator[tuple[str, str | None]], forward: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest edits of a conversation as (cost, edit, new role, turn or None).

    ``backward`` has the initial and the fault of every turn from the last one to
    the first; ``forward``, read afterwards, begins with the same two and goes from
    the first turn to the last.  Of the cheapest edits, those whose names come first win.
    """
    known = Checkpoints()
    for initial, fault in backward:
        known.add(initial, fault)
    state, left = START, known.turns
    while left:
        place = (left - 1) // known.spacing
        block = list(islice(forward, left - place * known.spacing))
        left = place * known.spacing
        vectors = [known.stored[place]]
        for initial, fault, *_ in reversed(block):
            vectors.append(costs_before(initial, fault, vectors[-1]))
        for turn in block:
            here, after = vectors.pop(), vectors[-1]
            while True:
                tight = {edit: to for cost, edit, to in edits(state, *turn[:2], after) if cost == here[state]}
                role, to = NEXT[state]
                if COSTS[INSERT] + here[to] == here[state]:
                    tight[INSERT] = to
                edit = min(tight)
                if edit != INSERT:
                    break
                yield COSTS[INSERT], INSERT, role, None
                state = to
            stays = LEFT_TRUNCATED if turn[1] and edit != DELETE else 0
            yield COSTS[edit] + stays, edit, role if edit == REROLE else None, turn
            state = tight[edit]
    while COMPLETE[state]:
        role, state = NEXT[state]
        yield COSTS[INSERT], INSERT, role, None


def stream(rows: DataFrame, run, schema: str, size: int = 1000) -> DataFrame:
    """What a generator makes of each task's rows, taken one by one."""
    target = to_arrow_schema(schema_of(schema))

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, size) for batch in given for at in range(0, batch.num_rows, size))
        made = run(chain.from_iterable(zip(*(c.to_pylist() for c in part.columns)) for part in slices))
        while part := list(islice(made, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), target)], schema=target)

    return rows.mapInArrow(batches, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation at the lowest cost, one row each.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, those without one first, and equal numbers by role and
    text.  A null role or text counts as one space.  The first of these is a turn's
    ``fault``: ``blank`` without a character other than white space, ``duplicate``
    with the role and text of an earlier turn, ``truncated`` if it doesn't end in a
    full stop, an exclamation mark or a question mark.  Blank and duplicate turns
    are deleted.

    Returns ``conv_id``, ``step``, which counts from 0, ``edit`` (``K``\\ eep,
    ``R``\\ erole, ``D``\\ elete or ``I``\\ nsert), its ``cost``, the ``turn``,
    ``old_role`` and ``fault`` of the turn, and the ``role`` and ``text`` that
    result, null if it is deleted.  An empty table gives an empty result.
    """
    text, role = (F.coalesce(x, F.lit(" ")) for x in ("text", "role"))
    by_place = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    told = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("place", F.row_number().over(by_place).cast("long"))
        .withColumn("repeat", F.row_number().over(same) > 1)
        .withColumn("fault", F.expr(rf"""case
            when not text rlike r'[^\x20\x09-\x0D]' then '{BLANK}'
            when repeat then '{DUPLICATE}'
            when not text rlike r'[.!?][\x20\x09-\x0D]*\z' then '{TRUNCATED}' end"""))
    )
    twice = told.select("conv_id", F.expr("""inline(array(
        named_struct('at', -place, 'turn', null, 'role', left(role, 1), 'fault', fault, 'text', null),
        named_struct('at', place, 'turn', turn, 'role', role, 'fault', fault, 'text', text)))"""))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            own = iter(own)

            def backward():
                for _, at, _, initial, fault, _ in own:
                    yield initial, fault
                    if at == -1:
                        return

            forward = ((role[:1], fault, turn, role, text) for _, _, turn, role, fault, text in own)
            for step, (cost, edit, new_role, given) in enumerate(repaired(backward(), forward)):
                if given is None:
                    yield conv_id, step, edit, cost, None, None, None, new_role, ""
                    continue
                _, fault, turn, role, text = given
                left = (None, None) if edit == DELETE else (new_role or role, text)
                yield conv_id, step, edit, cost, turn, role, fault, *left

    return stream(twice.sortWithinPartitions("conv_id", "at"), run, EDIT)


def report_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``conversations``: its faults and how it was repaired.

    ``gaps`` counts the turn numbers that are missing, ``illegal`` the neighbours
    whose roles may not follow each other, and the faults the turns that have them.
    ``audit`` joins the edits' letters, and ``repaired_sha256`` is the digest of the
    repaired turns as lines of ``role:text``.  A conversation without edits has
    zeros, an empty audit and the digest of an empty text.
    """
    legal = {"su", "ua", "au"}

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
            audit, digest, behind = [], hashlib.sha256(), b""
            low = high = before = None
            numbers = illegal = total = 0
            for _, _, edit, cost, turn, old_role, fault, role, text in own:
                audit.append(edit)
                total += cost
                if edit != INSERT:
                    if fault:
                        faults[fault] += 1
                    illegal += before is not None and before + old_role[:1] not in legal
                    before = old_role[:1]
                    if turn is not None and turn != high:
                        low, high, numbers = turn if low is None else low, turn, numbers + 1
                if edit != DELETE:
                    digest.update(behind + f"{role}:{text}".encode())
                    behind = b"\n"
            gaps = high - low + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

    found = stream(edits.repartition("conv_id").sortWithinPartitions("conv_id", "step"), run, REPORT)
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    nothing = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(nothing)
