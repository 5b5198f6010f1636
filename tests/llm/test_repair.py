"""Repair of conversations against a search of all repairs; all turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import product

from connwatch.llm import repair

GAPS = [(), *product("ua"), *product("ua", repeat=2)]


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The lowest cost and the first audit that has it, over all repairs of a few turns."""
    choices = []
    for initial, fault in turns:
        own = [("D", "", 3)]
        if fault not in ("blank", "duplicate"):
            own += [(e, x, c + (fault is not None)) for e, x, c in [("K", initial, 0), ("R", "u", 2), ("R", "a", 2)]]
        choices.append([("I" * len(g) + e, "".join(g) + (x or "?" * (e == "K")), 2 * len(g) + c) for g in GAPS for e, x, c in own])
    choices.append([("I" * len(g), "".join(g), 2 * len(g)) for g in GAPS])
    sound = re.compile("(s?(ua)+)?")
    found = (tuple(map("".join, zip(*((e, x) for e, x, _ in way)))) + (sum(c for *_, c in way),) for way in product(*choices))
    return min((cost, audit) for audit, roles, cost in found if sound.fullmatch(roles))


def audit_of(turns):
    found = [*repair.repaired(reversed(turns), iter(turns))]
    return sum(x[0] for x in found), "".join(x[1] for x in found)


def random_turns(rng, n):
    return [(rng.choice(["s", "u", "u", "a", "a", " ", ""]), rng.choice([None, None, None, *"bdt"])) for _ in range(n)]


NAMES = {"b": "blank", "d": "duplicate", "t": "truncated", None: None}


def test_repairs_are_the_cheapest_and_first_of_all():
    rng = random.Random(7)
    for n in [0, 1, 1, 2, 2, 2] * 4 + [3] * 12:
        turns = [(initial, NAMES[fault]) for initial, fault in random_turns(rng, n)]
        assert audit_of(turns) == cheapest(turns), turns


def test_stored_costs_give_the_repair_of_a_full_table():
    rng = random.Random(8)
    for n in (5, 40, 700):
        turns = [(initial, NAMES[fault]) for initial, fault in random_turns(rng, n)]

        @lru_cache(maxsize=None)
        def best(i, state, inserted=0):
            if i == n and not repair.COMPLETE[state]:
                return 0, ""
            ways = []
            if inserted < 2:
                cost, audit = best(i, repair.NEXT[state][1], inserted + 1)
                ways.append((cost + 2, "I" + audit))
            if i < n:
                for cost, edit, to in repair.edits(state, *turns[i], (0,) * 4):
                    after = best(i + 1, to)
                    ways.append((cost + after[0], edit + after[1]))
            return min(ways, default=(10**9, ""))

        for i in range(n, 0, -50):
            best(i, 0)
        assert audit_of(turns) == best(0, 0)
        known = repair.Checkpoints()
        for turn in reversed(turns):
            known.add(*turn)
        assert len(known.stored) <= 3 * n**0.5 + 3 and known.spacing <= 2 * n**0.5


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "So"),
        (2, None, None, None), (2, None, "user", " \t "), (3, 0, "system", "Be brief."),
        (4, 2, "assistant", "Fine!  \n"), (4, 1, "user", "Well?"), (5, None, "user", "a.\n."),
    ]
    turns = spark.createDataFrame([(*x, "more", 1) for x in rows], "conv_id long, turn long, role string, text string, place string, at int")
    wanted = turns.union(turns.selectExpr("9L", "turn", "role", "text", "place", "at"))
    found = {r.conv_id: r for r in repair.report_repairs(repair.repair_conversations(turns), wanted).collect()}

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:8] == (3, 0, 1, 1, 1, 6, "KKDD")
    assert (found[2].gaps, found[2].blank, found[2].truncated, found[2].illegal, found[2].audit) == (0, 1, 1, 1, "DD")
    assert (found[3].audit, found[3].cost, found[3].repaired_sha256) == ("D", 3, digest(""))
    assert (found[4].audit, found[4].repaired_sha256) == ("KK", digest("user:Well?\nassistant:Fine!  \n"))
    assert (found[5].audit, found[5].repaired_sha256) == ("KI", digest("user:a.\n.\nassistant:"))
    assert tuple(found[9])[1:8] == (0, 0, 0, 0, 0, 0, "") and found[9].repaired_sha256 == digest("")
    assert repair.report_repairs(repair.repair_conversations(turns.limit(0)), wanted).count() == 6


def test_edits_hold_the_repaired_turns_of_a_long_conversation(spark):
    rng = random.Random(9)
    texts = [f"{'word ' * rng.randrange(9)}{i % 300}{rng.choice('.!? ')}" for i in range(3000)]
    rows = [(7, i, rng.choice(["user", "assistant", "tool"]), x) for i, x in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair.repair_conversations(turns).orderBy("step").collect()
    left = [x for x in edits if x.edit != "D"]
    assert re.fullmatch("(s?(ua)+)?", "".join(x.role[0] for x in left))
    assert [x.turn for x in edits if x.edit != "I"] == [*range(3000)]
    assert all(x.text == ("" if x.edit == "I" else texts[x.turn]) for x in left)
